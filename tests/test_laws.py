"""Laws the reports must satisfy, checked against brute-force Python on the tables."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from recoverykit.operators.dedupe import first_per_key
from recoverykit.plans import cutoff, eligibility, reconcile, returns
from recoverykit.sources.tables import Sources, table_path


def _duck(tables_dir: str, name: str):
    return duckdb.connect().execute(f"SELECT * FROM read_parquet('{table_path(tables_dir, name)}')").df()


class _UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def _money(text) -> Decimal | None:
    return Decimal(text) if isinstance(text, str) and re.fullmatch(r"-?\d+(\.\d{0,2})?", text) else None


def test_approx_products_by_location_within_five_percent(spark, tables):
    got = {r.loc_id: r for r in returns.approx_products_by_location(spark, tables).collect()}
    for name, col in (("writeoff_lines", "writeoff_products"), ("return_lines", "return_products")):
        exact = duckdb.connect().execute(
            f"SELECT loc_id, count(DISTINCT upc) FROM read_parquet('{table_path(tables, name)}') GROUP BY 1"
        ).fetchall()
        for loc, n in exact:
            assert abs(getattr(got[loc], col) - n) <= 0.05 * n


def test_lag_quantiles_within_rank_band(spark, tables):
    lags = defaultdict(list)
    for r in reconcile.reconcile_recoveries(spark, tables).collect():
        if r.found == "Encontrado en SAP" and r.reserved_on and r.posted_on:
            lags[r.carrier].append((r.posted_on - r.reserved_on).days)
    got = {r.carrier: r for r in reconcile.recovery_lag_quantiles(spark, tables).collect()}
    assert set(got) == set(lags)
    for carrier, values in lags.items():
        values.sort()
        n = len(values)
        assert got[carrier].rows == n
        for q, v in ((0.5, got[carrier].p50), (0.9, got[carrier].p90)):
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert hi >= math.floor((q - 0.01) * n) and lo <= math.ceil((q + 0.01) * n)


def test_control_totals_conserve_cost(spark, tables):
    totals = {r.measure: r.value for r in cutoff.control_totals(spark, tables).collect()}
    assert (totals["eligible_cost"] == totals["detail_cost"] == totals["writeoff_summary_cost"]
            == totals["document_summary_cost"])


def test_summary_fast_path_equals_grouped_detail(spark, tables):
    src = Sources(spark, tables)
    slow = (reconcile.reconcile_detail(src).groupBy(*reconcile.WRITEOFF_SUMMARY_KEYS)
            .agg(F.sum("cost").cast("decimal(38,2)").alias("cost")))
    fast = reconcile.writeoff_summary(src)
    assert slow.exceptAll(fast).count() == 0 and fast.exceptAll(slow).count() == 0


def test_preview_and_top_are_ordered(spark, tables):
    preview = eligibility.preview_eligible_lines(spark, tables).collect()
    key = lambda r: [(v is not None, v or 0) for v in (r.writeoff_id, r.upc, r.cost)]
    lines = sorted(eligibility.eligible_writeoffs(spark, tables).collect(), key=key)
    assert [key(r) for r in preview] == [key(r) for r in lines[:5]]
    top = eligibility.top_writeoffs_by_cost(spark, tables).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert all(a.cost > b.cost or (a.cost == b.cost and a.writeoff_id < b.writeoff_id)
               for a, b in zip(top, top[1:]))


def test_keep_first_survives_repartitioning(spark, tables):
    ledger = spark.read.parquet(table_path(tables, "recovery_ledger"))
    a = first_per_key(ledger, ["writeoff_id"], ["src_row"])
    b = first_per_key(ledger.repartition(7, "src_row"), ["writeoff_id"], ["src_row"])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
