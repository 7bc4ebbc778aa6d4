"""Writing jobs: cut-off bundle, exception sets, landing, keyed merge and streams."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from recoverykit.plans import audit, erp, ingest, ledger, reconcile
from recoverykit.plans.cutoff import BUNDLE, MATRIX, run_cutoff, write_bundle, write_cutoff
from recoverykit.plans.ingest import CurrentLedgerTable, land_erp_items, land_extract, land_ledger
from recoverykit.sinks.publication import Version, published, read_published
from recoverykit.sources.tables import Sources, table_path


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_cutoff_rerun_replaces_outputs(spark, sf0001, out_dir):
    first = run_cutoff(spark, sf0001, out_dir, run_date=dt.date(2022, 11, 4))
    assert "cutoff=2022-11-04/run=221104/" in first.folder
    counts = {n: read_published(spark, first.root, n).count() for n in first.written}
    assert counts == {n: w.rows for n, w in first.written.items()}
    second = run_cutoff(spark, sf0001, out_dir, run_date=dt.date(2022, 11, 4))
    listed = published(spark, second.root).collect()
    assert {r.dataset: r.rows for r in listed} == counts and set(BUNDLE) <= set(counts)
    assert {r.version for r in listed} == {second.folder.rpartition("=")[2]}
    detail = read_published(spark, second.root, "F4 Detalle")
    assert _same(detail, reconcile.reconcile_recoveries(spark, sf0001))
    assert _same(read_published(spark, second.root, MATRIX), audit.recovery_month_matrix(spark, sf0001))
    unmatched = read_published(spark, second.root, "yf4_ncd")
    assert _same(unmatched, detail.where("match = 'yf4-ncd'"))


def test_a_stopped_run_leaves_the_earlier_one_readable(spark, sf0001, out_dir):
    class Stopped(Version):
        def write(self, dataset, rows):
            if len(self.written) == 2:
                raise KeyboardInterrupt
            return super().write(dataset, rows)

    root, src = f"{out_dir}/reports", Sources(spark, sf0001)
    write_bundle(early := Version(spark, root, "1"), src.known_by(dt.date(2022, 3, 1)))
    early.publish()
    before = published(spark, root).collect()
    with pytest.raises(KeyboardInterrupt):
        write_cutoff(Stopped(spark, root, "2"), src)
    assert published(spark, root).collect() == before
    assert {n: read_published(spark, root, n).count() for n in BUNDLE} == {r.dataset: r.rows for r in before}
    write_bundle(late := Version(spark, root, "2"), src)
    late.publish()
    assert {r.run for r in published(spark, root).collect()} == {"2"}


def test_a_run_reads_each_export_once(spark, sf0001, out_dir, monkeypatch):
    """Reports are made from stored rows, so a second look at the extract or the ledger would fail."""
    src, version = Sources(spark, sf0001), Version(spark, f"{out_dir}/reports", "1")
    copies = {n: table_path(f"{out_dir}/tables", n) for n in ("writeoff_lines", "recovery_ledger")}
    for name, path in copies.items():
        src.table(name).write.parquet(path)
    frames = {n: spark.read.parquet(path) for n, path in copies.items()}
    write = Version.write

    def write_without_exports(self, dataset, rows):
        assert not [f for f in rows.inputFiles() if f"{out_dir}/tables" in f], dataset
        return write(self, dataset, rows)

    monkeypatch.setattr(Version, "write", write_without_exports)
    write_cutoff(version, Sources(spark, sf0001, frames))
    assert _same(read_published(spark, version.root, "F4"), reconcile.writeoff_recovery_summary(spark, sf0001))


def test_publishing_empty_and_emptied_sets(spark, out_dir):
    rows = spark.createDataFrame([(1, 2.5), (2, None)], "id long, cost double")
    other = rows.drop("cost").withColumn("note", F.lit("x"))
    version = Version(spark, out_dir, "1")
    version.write_sets({"a": rows, "b": other, "none": rows.limit(0)}, "sets")
    version.publish()
    found = {r.dataset: (r.rows, r.cost) for r in published(spark, out_dir).collect()}
    assert found == {"a": (2, decimal.Decimal("2.50")), "b": (2, None)}
    assert read_published(spark, out_dir, "b").columns == ["id", "note"] and not os.path.exists(f"{version.folder}/sets/set_name=none")
    emptied = Version(spark, out_dir, "2")
    emptied.write("table", rows.where("id > 5"))
    emptied.write_sets({"a": rows.where("id > 5"), "b": other.limit(0)}, "sets")
    emptied.publish()
    assert [(r.dataset, r.rows, r.cost) for r in published(spark, out_dir).collect()] == [("table", 0, 0)]
    with pytest.raises(ValueError):
        read_published(spark, out_dir, "a")


def test_landing_jobs_split_and_keep_every_row(spark, sf0001, out_dir):
    cutoff = dt.date(2022, 11, 4)
    paths = land_extract(spark, sf0001, out_dir, cutoff)
    typed = spark.read.parquet(paths["writeoffs"]).count()
    quarantined = spark.read.parquet(paths["quarantine"]).count()
    assert typed + quarantined == Sources(spark, sf0001).writeoff_lines.count()
    assert quarantined > 0
    empty = {r.column_name for r in spark.read.parquet(paths["empty_columns"]).collect()}
    assert "legacy_code" in empty
    items = land_erp_items(spark, sf0001, out_dir, cutoff)
    assert spark.read.parquet(items["items"]).count() == erp.all_items(Sources(spark, sf0001)).count()
    assert _same(spark.read.parquet(items["first"]).select("ref", "src_file", "src_row"),
                 erp.ingest_erp_items(spark, sf0001).select("ref", "src_file", "src_row"))
    led = land_ledger(spark, sf0001, out_dir, cutoff)
    current = spark.read.parquet(led["current"])
    assert current.agg(F.sum("n_rows")).first()[0] == Sources(spark, sf0001).recovery_ledger.count()
    assert _same(current, ledger.ingest_recovery_ledger(spark, sf0001))


def test_keyed_merge_is_order_free_and_idempotent(spark, odd, out_dir):
    rows = Sources(spark, odd).recovery_ledger
    parts = rows.randomSplit([1.0, 1.0, 1.0], seed=7)
    table = CurrentLedgerTable(spark, os.path.join(out_dir, "current"), buckets=4)
    for part in (parts[2], parts[0], parts[1], parts[0]):
        table.merge(part)
    single = CurrentLedgerTable(spark, os.path.join(out_dir, "single"), buckets=4)
    single.merge(rows)
    assert _same(table.read(), single.read())
    chosen = ledger.ingest_recovery_ledger(spark, odd).select("writeoff_id", "src_row")
    assert _same(table.read().select("writeoff_id", "src_row"), chosen)


def test_snapshot_is_unchanged(spark, odd):
    snap = ingest.snapshot_writeoff_table(spark, odd)
    src = Sources(spark, odd).writeoff_lines
    assert _same(snap, src)


def test_case_header_load_log_and_return_lines(spark, sf0001, out_dir):
    cutoff = dt.date(2022, 11, 4)
    paths = ingest.land_case_headers(spark, sf0001, out_dir, cutoff)
    log = {r.measure: r.n for r in spark.read.parquet(paths["load_log"]).collect()}
    assert log["case_lines"] == Sources(spark, sf0001).case_lines.count()
    assert log["case_headers"] == spark.read.parquet(paths["headers"]).count()
    path = ingest.land_unsupported_returns(spark, sf0001, out_dir, cutoff)
    stored = spark.read.parquet(path)
    assert "loc_class" in stored.columns and stored.count() > 0


def test_ledger_table_keeps_its_bucket_count(spark, out_dir):
    from recoverykit.plans.ingest import LEDGER_STORED, CurrentLedgerTable
    batch = spark.range(20).select(*[
        (F.col("id") if c == "src_row" else F.col("id").cast("string")).alias(c) for c in LEDGER_STORED])
    CurrentLedgerTable(spark, f"{out_dir}/ledger", buckets=4).merge(batch)
    again = CurrentLedgerTable(spark, f"{out_dir}/ledger", buckets=7)
    again.merge(batch)
    assert again.read().count() == 20


def test_buckets_split_as_the_table_grows(spark, out_dir):
    rows = spark.range(3_000).select(*[
        (F.col("id") if c == "src_row" else (F.col("id") % 2_000).cast("string")).alias(c) for c in ingest.LEDGER_STORED])
    table, counts = CurrentLedgerTable(spark, f"{out_dir}/grown", bucket_rows=150), []
    for low, high in ((2_000, 2_100), (0, 300), (300, 320), (320, 1_900), (1_500, 3_000), (1_500, 3_000)):
        table.merge(rows.where(F.col("src_row").between(low, high - 1)))
        counts.append(len(table.bucket_sizes()))
        assert max(table.bucket_sizes().values()) < 3 * 150
    assert counts == sorted(counts) and counts[0] == 1 and counts[-1] >= 13
    single = CurrentLedgerTable(spark, f"{out_dir}/single")
    single.merge(rows)
    assert _same(table.read(), single.read()) and table.read().count() == 2_000


def test_a_merge_without_rows_changes_nothing(spark, out_dir):
    rows = spark.range(5).select(*[
        (F.col("id") if c == "src_row" else F.lit(None).cast("string")).alias(c) for c in ingest.LEDGER_STORED])
    table = CurrentLedgerTable(spark, out_dir)
    with pytest.raises(ValueError):
        table.read()
    table.merge(rows)
    table.merge(rows.limit(0))
    assert [r.src_row for r in table.read().collect()] == [0]  # a missing write-off is a key as well


def test_released_rows_leave_the_quarantine(spark, odd, out_dir):
    cutoff = dt.date(2022, 11, 4)
    paths, folder = land_extract(spark, odd, out_dir, cutoff), f"{out_dir}/cutoff=2022-11-04"
    lines = Sources(spark, odd).writeoff_lines.count()

    def sizes():
        return spark.read.parquet(paths["writeoffs"]).count(), spark.read.parquet(paths["quarantine"]).count()

    landed = sizes()
    released = ingest.release_quarantine(spark, folder).where("released").count()
    assert released > 0 and sizes() == (landed[0] + released, landed[1] - released) and sum(sizes()) == lines
    ingest.release_quarantine(spark, folder)
    assert sizes() == (landed[0] + released, landed[1] - released)
    held = spark.read.parquet(paths["quarantine"])
    assert held.where("failing IS NULL").isEmpty() and "legacy_code" not in held.columns
    # Landing again starts over.
    land_extract(spark, odd, out_dir, cutoff)
    assert sizes() == landed
