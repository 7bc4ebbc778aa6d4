"""Hot keys are split; property tests of parsers and keep-first."""

from __future__ import annotations

import re
from decimal import Decimal

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recoverykit.functions.parsing import parse_money
from recoverykit.operators.columns import sentinel_to_null
from recoverykit.operators.dedupe import first_per_key, rank_within_key
from recoverykit.operators.skew import splittable_join
from recoverykit.plans import reconcile


def test_hot_key_join_is_split_at_runtime(spark):
    # One key holds most rows; the keyed side comes from an aggregate on the same key.
    big = spark.range(0, 60_000).select(
        F.when(F.col("id") < 50_000, F.lit("HOT")).otherwise(F.col("id").cast("string")).alias("k"),
        F.sha2(F.col("id").cast("string"), 256).alias("payload"))
    keyed = big.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k"}
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        joined = splittable_join(big, keyed, "k", "left")
        rows = joined.collect()
        assert len(rows) == 60_000
        assert all(r.n == (50_000 if r.k == "HOT" else 1) for r in rows)
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def test_sentinels_round_trip_to_the_detail(spark, sf0001):
    from recoverykit.sources.tables import Sources
    detail = reconcile.reconcile_detail(Sources(spark, sf0001)).select(*reconcile.DETAIL_COLUMNS)
    back = sentinel_to_null(reconcile.detail_with_sentinels(spark, sf0001))
    # cost and amount stay 0; text 'nan' and 2000-01-01 were not real values in this data
    assert detail.exceptAll(back).count() == 0 and back.exceptAll(detail).count() == 0


_MONEY = re.compile(r"-?[0-9]+(\.[0-9]{0,2})?")


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(
    st.from_regex(r"-?[0-9]{1,12}(\.[0-9]{0,3})?", fullmatch=True),
    st.text(alphabet=" 0123456789.,-#NA/\t", max_size=8)), min_size=1, max_size=30))
def test_parse_money_agrees_with_the_rule(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(
        "v", parse_money("v").alias("m")).collect()
    for r in rows:
        expected = Decimal(r.v).quantize(Decimal("0.01")) if _MONEY.fullmatch(r.v) else None
        assert r.m == expected


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 10_000),
                          st.text(max_size=3)), min_size=1, max_size=40,
                unique_by=lambda t: t[1]))
def test_first_per_key_matches_pandas(spark, rows):
    df = spark.createDataFrame(rows, "k string, src_row long, payload string")
    got = {r.k: (r.src_row, r.payload) for r in first_per_key(df, ["k"], ["src_row"]).collect()}
    frame = pd.DataFrame(rows, columns=["k", "src_row", "payload"]).sort_values("src_row")
    expected = {}
    for k, src_row, payload in frame.itertuples(index=False):
        key = None if k is None or (isinstance(k, float) and pd.isna(k)) else k
        expected.setdefault(key, (src_row, payload))
    assert got == expected


def test_null_keys_are_spread_and_never_match(spark):
    # Most rows carry no key, as many ledger rows carry no reference.
    big = spark.range(0, 3000).select(
        F.when(F.col("id") < 2500, F.lit(None)).otherwise(F.col("id").cast("string")).alias("k"), "id")
    keyed = spark.createDataFrame([(None, 1), ("2600", 2)], "k string, v int")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = splittable_join(big, keyed, "k", "left")
        nulls = joined.where(F.col("k").isNull())
        assert nulls.count() == 2500 and nulls.where(F.col("v").isNotNull()).count() == 0
        assert nulls.select(F.spark_partition_id()).distinct().count() >= 4
        assert joined.where(F.col("v") == 2).count() == 1
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(["f1", "f2"]),
                          st.integers(-40, 200)),
                min_size=1, max_size=60, unique_by=lambda t: (t[1], t[2])),
       st.integers(1, 3))
def test_rank_within_key_matches_pandas(spark, rows, min_count):
    df = spark.createDataFrame(rows, "k string, src_file string, src_row long")
    # Blocks of four positions, so a key's rows span many blocks.
    ranked = rank_within_key(df, ["k"], ["src_file", "src_row"], count_name="copies",
                             min_count=min_count, block_bits=2)
    got = sorted((r.k, r.src_file, r.src_row, r.position, r.copies) for r in ranked.collect())
    frame = pd.DataFrame(rows, columns=["k", "src_file", "src_row"])
    frame = frame.sort_values(["k", "src_file", "src_row"])
    frame["position"] = frame.groupby("k").cumcount() + 1
    frame["copies"] = frame.groupby("k")["src_row"].transform("size")
    frame = frame[frame["copies"] >= min_count]
    assert got == sorted(frame.itertuples(index=False, name=None))


def test_hot_key_ranking_is_split_over_blocks(spark):
    # One key holds most rows; its ranking must not run in one task.
    df = spark.range(0, 20_000).select(
        F.when(F.col("id") % 10 == 0, F.col("id").cast("string")).otherwise(F.lit("hot")).alias("k"),
        F.col("id").alias("src_row"))
    ranked = rank_within_key(df, ["k"], ["src_row"], count_name="copies", min_count=2,
                             block_bits=10)
    hot = ranked.where(F.col("k") == "hot")
    assert hot.count() == 18_000
    stats = hot.agg(F.min("position"), F.max("position"), F.countDistinct("position"),
                    F.max("copies")).first()
    assert tuple(stats) == (1, 18_000, 18_000, 18_000)
    assert hot.select(F.spark_partition_id()).distinct().count() >= 4
    first_rows = hot.where(F.col("position") <= 3).orderBy("position").select("src_row")
    assert [r.src_row for r in first_rows.collect()] == [1, 2, 3]
