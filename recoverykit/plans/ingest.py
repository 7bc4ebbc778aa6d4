"""Landing jobs: typed extract with quarantine, typed ledger and items, keyed merges."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoverykit.functions.parsing import (
    DATE_FORMATS, concat_label, date_is_valid, is_missing, money_is_valid, parse_date, parse_money,
)
from recoverykit.operators.columns import drop_empty_columns, non_null_counts
from recoverykit.plans.erp import conform_items, first_items, unparseable_items
from recoverykit.plans.ledger import current_ledger_typed, typed_ledger
from recoverykit.plans.params import DEFAULT_PARAMS
from recoverykit.session import scratch_path
from recoverykit.sinks.datasets import write_dataset
from recoverykit.sinks.keyed_table import KeyedTable
from recoverykit.sources.tables import Sources, register_snapshot, table_path

EXTRACT_COLUMNS = ["writeoff_id", "type_code", "state_code", "cause", "destination", "reserved_on",
                   "registered_on", "cost", "upc", "product_name", "qty_shipped", "loc_label", "notes"]
# Day formats seen in exports that someone edited in a spreadsheet.
EXPORT_DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "dd/MM/yyyy", "dd-MM-yyyy")
CHECKED = (("cost", "money"), ("reserved_on", "date"), ("registered_on", "date"))


def _acceptable(c: str, kind: str):
    valid = money_is_valid(c) if kind == "money" else date_is_valid(c)
    return valid | is_missing(c)  # most cells are valid, and then the second test is skipped


def extract_is_clean():
    """True for rows whose money and dates are each missing or valid."""
    cond = F.lit(True)
    for c, kind in CHECKED:
        cond = cond & F.coalesce(_acceptable(c, kind), F.lit(False))
    return cond


def type_extract(clean: DataFrame, formats: Sequence[str] = DATE_FORMATS) -> DataFrame:
    """The typed extract layout: parsed money and dates, lower-cased destination."""
    return clean.select(
        "writeoff_id", "type_code", "state_code", "cause",
        F.lower("destination").alias("destination"),
        parse_date("reserved_on", formats).alias("reserved_on"),
        parse_date("registered_on", formats).alias("registered_on"),
        parse_money("cost").alias("cost"),
        "upc", "product_name", "qty_shipped",
        concat_label("loc_id", "loc_name").alias("loc_label"), "notes")


def split_extract(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined rows as stored); together they are every input row."""
    flagged = lines.withColumn("__clean", extract_is_clean())
    typed = type_extract(flagged.where("__clean"))
    quarantine = flagged.where(~F.col("__clean")).drop("__clean")
    return typed, quarantine


def ingest_writeoff_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The write-off extract typed, rows with unparseable money or dates set aside."""
    typed, _ = split_extract(Sources(spark, tables_dir).writeoff_lines)
    return typed


def reread_quarantine(held: DataFrame, formats: Sequence[str] = EXPORT_DATE_FORMATS) -> DataFrame:
    """Quarantined rows plus ``failing``, the columns that still do not parse, and ``released``.

    Dates are read with the declared ``formats``; money keeps its rule.
    """
    checks = [(c, money_is_valid(c) if kind == "money" else date_is_valid(c, formats)) for c, kind in CHECKED]
    failing = F.concat_ws(",", *[F.when(~is_missing(c) & ~valid, c) for c, valid in checks])
    return (held.withColumn("failing", F.when(failing != "", failing))
            .withColumn("released", F.col("failing").isNull()))


def release_quarantine(spark: SparkSession, folder: str,
                       formats: Sequence[str] = EXPORT_DATE_FORMATS) -> DataFrame:
    """Moves quarantined rows that parse with ``formats`` to a landed extract's typed table.

    Each run starts from the rows set aside at landing and replaces both the
    typed table's load of released rows and the quarantine, so no row is in
    both and no run adds a row twice.  Returns the rows set aside with
    ``failing`` and ``released``.
    """
    rows = reread_quarantine(spark.read.parquet(f"{folder}/writeoffs_set_aside"), formats)
    write_dataset(type_extract(rows.where("released"), formats), f"{folder}/writeoffs/load=released")
    write_quarantine(rows, folder)
    return rows


def write_quarantine(rows: DataFrame, folder: str) -> str:
    """Writes the rows that still fail as stored, with the reason, without columns that none of them fills."""
    failing = rows.where("NOT released").drop("released")
    return write_dataset(drop_empty_columns(failing, keep=["writeoff_id", "upc", *(c for c, _ in CHECKED), "failing"]),
                         f"{folder}/writeoffs_quarantine")


def release_quarantined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined write-off lines read again with more date formats: what parses now, what fails and why."""
    cutoff, out_root = DEFAULT_PARAMS.cutoff, scratch_path(spark, "release")
    land_extract(spark, tables_dir, out_root, cutoff)
    rows = release_quarantine(spark, f"{out_root}/cutoff={cutoff.isoformat()}")
    return rows.select("writeoff_id", "upc", parse_date("reserved_on", EXPORT_DATE_FORMATS).alias("reserved_on"),
                       parse_date("registered_on", EXPORT_DATE_FORMATS).alias("registered_on"),
                       parse_money("cost").alias("cost"), "failing", "released")


def land_extract(spark: SparkSession, tables_dir: str, out_root: str, cutoff: dt.date) -> dict[str, str]:
    """Writes the typed extract, its quarantine and the empty-column report under a cut-off.

    Overwrite mode makes a rerun of the same cut-off replace its output.  The
    typed table is partitioned by load, as rows released from quarantine come
    as a load of their own.
    """
    lines = Sources(spark, tables_dir).writeoff_lines
    folder = f"{out_root.rstrip('/')}/cutoff={cutoff.isoformat()}"
    typed, set_aside = split_extract(lines)
    stored = spark.read.schema(set_aside.schema).parquet(write_dataset(set_aside, f"{folder}/writeoffs_set_aside"))
    paths = {
        "writeoffs": write_dataset(typed.withColumn("load", F.lit("extract")), f"{folder}/writeoffs",
                                   partition_by=("load",)),
        "quarantine": write_quarantine(reread_quarantine(stored, DATE_FORMATS), folder),
        "empty_columns": write_dataset(
            non_null_counts(lines).where("non_null = 0"), f"{folder}/writeoffs_empty_columns"),
    }
    return paths


def land_erp_items(spark: SparkSession, tables_dir: str, out_root: str, cutoff: dt.date) -> dict[str, str]:
    """Writes all items in the conformed layout, the first item per reference and the
    items whose amount or posting date does not parse."""
    src = Sources(spark, tables_dir)
    folder = f"{out_root.rstrip('/')}/cutoff={cutoff.isoformat()}"
    items_path = write_dataset(conform_items(src.receivable_items, src.payable_items), f"{folder}/erp_items")
    stored = spark.read.parquet(items_path)
    return {
        "items": items_path,
        "first": write_dataset(first_items(stored), f"{folder}/erp_items_first"),
        "unparseable": write_dataset(unparseable_items(stored), f"{folder}/erp_items_unparseable"),
    }


def land_ledger(spark: SparkSession, tables_dir: str, out_root: str, cutoff: dt.date) -> dict[str, str]:
    """Writes every ledger row typed with its sheet position, and the current row per write-off."""
    ledger = Sources(spark, tables_dir).recovery_ledger
    folder = f"{out_root.rstrip('/')}/cutoff={cutoff.isoformat()}"
    return {
        "ledger": write_dataset(typed_ledger(ledger), f"{folder}/ledger"),
        "current": write_dataset(current_ledger_typed(ledger), f"{folder}/ledger_current"),
    }


def land_case_headers(spark: SparkSession, tables_dir: str, out_root: str, cutoff: dt.date) -> dict[str, str]:
    """Writes the case headers and a load log counting case lines read and headers made."""
    from recoverykit.plans.audit import header_load_counts, headers_from_lines

    lines = Sources(spark, tables_dir).case_lines
    folder = f"{out_root.rstrip('/')}/cutoff={cutoff.isoformat()}"
    return {
        "headers": write_dataset(headers_from_lines(lines), f"{folder}/case_headers"),
        "load_log": write_dataset(header_load_counts(lines).coalesce(1), f"{folder}/case_headers_load_log"),
    }


def land_unsupported_returns(spark: SparkSession, tables_dir: str, out_root: str,
                             cutoff: dt.date) -> str:
    """Writes the return lines lacking supporting documents with their location class."""
    from recoverykit.plans.returns import flagged_return_lines

    src = Sources(spark, tables_dir)
    folder = f"{out_root.rstrip('/')}/cutoff={cutoff.isoformat()}"
    return write_dataset(flagged_return_lines(src.return_lines, src.unsupported_returns),
                         f"{folder}/unsupported_return_lines")


def snapshot_writeoff_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole write-off extract as a catalog table, unchanged."""
    return register_snapshot(spark, table_path(tables_dir, "writeoff_lines"), "writeoff_lines_snapshot")


LEDGER_STORED = ["writeoff_id", "src_row", "case_no", "doc_type", "erp_ref", "ledger_status",
                 "cost_total", "received_on"]


class CurrentLedgerTable(KeyedTable):
    """The current ledger row of every write-off, the one with the smallest ``src_row``."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 1, bucket_rows: int = 2_000_000):
        super().__init__(spark, path, "writeoff_id", ["src_row"], LEDGER_STORED, buckets, bucket_rows)
