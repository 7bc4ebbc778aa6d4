"""Selection of the write-off lines charged back to a carrier, and reports on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recoverykit.functions import rules
from recoverykit.functions.parsing import (
    TOTAL_TYPE, concat_label, parse_date, parse_money, total, year_month,
)
from recoverykit.plans.params import DEFAULT_PARAMS, CutoffParams
from recoverykit.sources.tables import Sources


def select_eligible(lines: DataFrame, params: CutoffParams = DEFAULT_PARAMS,
                    extra: tuple[str, ...] = ()) -> DataFrame:
    """Eligible lines, repeats kept, typed and labelled.

    Exact-text filters on type, state and cause go first so they reach the
    Parquet scan; the reservation date must be valid text on or after
    ``params.since``.
    """
    return (lines
            .where((F.col("type_code") == rules.ELIGIBLE_TYPE)
                   & (F.col("state_code") == rules.ELIGIBLE_STATE)
                   & (F.col("cause") == rules.ELIGIBLE_CAUSE))
            .withColumn("reserved_on", parse_date("reserved_on"))
            .where(F.col("reserved_on") >= F.lit(params.since))
            .select("writeoff_id", "upc", "reserved_on",
                    parse_money("cost").alias("cost"),
                    rules.carrier_of("destination").alias("carrier"),
                    concat_label("loc_id", "loc_name").alias("loc_label"),
                    "loc_id", "destination", *extra))


ELIGIBLE_COLUMNS = ["writeoff_id", "upc", "reserved_on", "cost", "carrier", "loc_label"]


def eligible_writeoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write-off lines charged back to a carrier since 2022, with carrier and location."""
    return select_eligible(Sources(spark, tables_dir).writeoff_lines).select(*ELIGIBLE_COLUMNS)


def carrier_from_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier derived from each distinct destination text, with its line count."""
    lines = Sources(spark, tables_dir).writeoff_lines
    return (lines.groupBy("destination").agg(F.count(F.lit(1)).alias("lines"))
            .select("destination", rules.carrier_of("destination").alias("carrier"), "lines"))


def funnel_counts(lines: DataFrame, params: CutoffParams = DEFAULT_PARAMS) -> DataFrame:
    """Lines, write-offs and cost left after each cumulative eligibility filter.

    Lines are first reduced per write-off (map-side), so a write-off with a
    huge number of lines costs one row in the final pass.
    """
    cost = F.coalesce(parse_money("cost"), F.lit(0))
    steps = [
        ("all", F.lit(True)),
        ("type", F.col("type_code") == rules.ELIGIBLE_TYPE),
        ("state", F.col("state_code") == rules.ELIGIBLE_STATE),
        ("since", parse_date("reserved_on") >= F.lit(params.since)),
        ("cause", F.col("cause") == rules.ELIGIBLE_CAUSE),
    ]
    conds, acc = [], F.lit(True)
    for _, cond in steps:
        acc = acc & F.coalesce(cond, F.lit(False))
        conds.append(acc)
    flagged = lines.select("writeoff_id", cost.alias("cost"),
                           *[c.alias(f"s{i}") for i, c in enumerate(conds)])
    per_writeoff = flagged.groupBy("writeoff_id").agg(*[
        a for i in range(len(steps)) for a in (
            F.count(F.when(F.col(f"s{i}"), 1)).alias(f"n{i}"),
            F.sum(F.when(F.col(f"s{i}"), F.col("cost"))).alias(f"c{i}"),
        )])
    overall = per_writeoff.agg(*[
        a for i in range(len(steps)) for a in (
            F.sum(f"n{i}").alias(f"n{i}"),
            F.count(F.when(F.col(f"n{i}") > 0, 1)).alias(f"w{i}"),
            F.sum(f"c{i}").alias(f"c{i}"),
        )])
    rows = F.array(*[
        F.struct(F.lit(i).cast("bigint").alias("step"), F.lit(name).alias("filter"),
                 F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("bigint").alias("lines"),
                 F.col(f"w{i}").cast("bigint").alias("writeoffs"),
                 F.coalesce(F.col(f"c{i}"), F.lit(0)).cast(TOTAL_TYPE).alias("cost"))
        for i, (name, _) in enumerate(steps)])
    return overall.select(F.inline(rows))


def eligibility_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, write-offs and cost left after each eligibility filter, in job order."""
    return funnel_counts(Sources(spark, tables_dir).writeoff_lines)


def preview_eligible_lines(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first eligible lines in key order: a quick look at a cut-off."""
    return (eligible_writeoffs(spark, tables_dir)
            .orderBy(F.col("writeoff_id").asc_nulls_first(), F.col("upc").asc_nulls_first(),
                     F.col("cost").asc_nulls_first())
            .limit(n))


def top_writeoffs_by_cost(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The write-offs with the largest charged-back cost (a top-k report)."""
    per_writeoff = (eligible_writeoffs(spark, tables_dir).groupBy("writeoff_id")
                    .agg(total("cost").alias("cost"), F.count(F.lit(1)).alias("lines"),
                         F.min("carrier").alias("carrier")))
    top = per_writeoff.orderBy(F.desc("cost"), F.asc("writeoff_id")).limit(n)
    # The window runs over the n rows left after the top-k cut.
    w = Window.orderBy(F.desc("cost"), F.asc("writeoff_id"))
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"),
                      "writeoff_id", "cost", "lines", "carrier")


def writeoffs_without_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Destinations of eligible lines that no carrier pattern recognises."""
    lines = select_eligible(Sources(spark, tables_dir).writeoff_lines)
    return (lines.where(F.col("carrier").isNull()).groupBy("destination")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("writeoff_id").alias("writeoffs"),
                 total("cost").alias("cost")))


def monthly_eligible_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charged-back cost per reservation month and carrier."""
    lines = eligible_writeoffs(spark, tables_dir)
    return (lines.groupBy(year_month("reserved_on").alias("month"), "carrier")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("writeoff_id").alias("writeoffs"),
                 total("cost").alias("cost")))


def location_cost_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible cost per location and location class."""
    lines = select_eligible(Sources(spark, tables_dir).writeoff_lines)
    return (lines.groupBy(rules.location_class("loc_id").alias("loc_class"), "loc_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct("writeoff_id").alias("writeoffs"),
                 total("cost").alias("cost")))
