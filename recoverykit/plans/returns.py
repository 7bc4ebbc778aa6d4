"""Product returns flagged as lacking supporting documents, by location class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoverykit.functions import rules
from recoverykit.functions.parsing import approx_distinct, parse_money, total
from recoverykit.operators.skew import splittable_join
from recoverykit.sources.tables import Sources

RETURN_COLUMNS = ["return_no", "loc_id", "upc", "qty", "cost", "returned_on", "reason"]
COUNTED_COLUMNS = ["return_no", "loc_id", "upc", "qty", "cost", "state_code", "type_code",
                   "returned_on", "reason"]


def flagged_return_lines(returns: DataFrame, flagged: DataFrame) -> DataFrame:
    """Return lines whose number (exact text) is flagged; a line appears once however often
    its number is flagged, and repeated lines stay."""
    numbers = flagged.select("return_no").distinct()
    return (splittable_join(returns, numbers, "return_no", "left_semi")
            .withColumn("loc_class", rules.location_class("loc_id")))


def unsupported_return_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return lines lacking supporting documents, with their location class."""
    src = Sources(spark, tables_dir)
    return flagged_return_lines(src.return_lines, src.unsupported_returns).select(
        *RETURN_COLUMNS, "loc_class")


def unsupported_returns_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location class, the non-null count of every column of the flagged lines."""
    src = Sources(spark, tables_dir)
    lines = flagged_return_lines(src.return_lines, src.unsupported_returns)
    return lines.groupBy("loc_class").agg(*[F.count(c).alias(c) for c in COUNTED_COLUMNS])


def unsupported_return_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of flagged return lines per location class and overall."""
    src = Sources(spark, tables_dir)
    lines = flagged_return_lines(src.return_lines, src.unsupported_returns) \
        .withColumn("cost", parse_money("cost"))
    per_class = lines.groupBy("loc_class").agg(
        F.count(F.lit(1)).alias("lines"), total("cost").alias("cost"),
        F.count(F.when(F.col("cost").isNull(), 1)).alias("unparsed"))
    # An ungrouped aggregate has a row even when no line is flagged.
    overall = per_class.agg(
        F.lit(rules.TOTAL_LABEL).alias("loc_class"), F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        total("cost").alias("cost"), F.coalesce(F.sum("unparsed"), F.lit(0)).alias("unparsed"))
    return per_class.unionByName(overall)


def location_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every location code classed as store, distribution centre or other, with usage."""
    src = Sources(spark, tables_dir)
    codes = (src.writeoff_lines.select("loc_id", F.lit(1).alias("w"), F.lit(0).alias("r"))
             .unionByName(src.return_lines.select("loc_id", F.lit(0).alias("w"), F.lit(1).alias("r"))))
    return (codes.groupBy("loc_id")
            .agg(F.sum("w").cast("bigint").alias("writeoff_rows"),
                 F.sum("r").cast("bigint").alias("return_rows"))
            .select("loc_id", rules.location_class("loc_id").alias("loc_class"),
                    "writeoff_rows", "return_rows"))


def approx_products_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct products written off and returned per location, estimated in one pass.

    Each group keeps a fixed-size HLL sketch merged across tasks, so a
    location holding most lines costs no more memory than any other.
    """
    src = Sources(spark, tables_dir)
    both = (src.writeoff_lines.select("loc_id", "upc", F.lit(True).alias("is_w"))
            .unionByName(src.return_lines.select("loc_id", "upc", F.lit(False).alias("is_w"))))
    return both.groupBy("loc_id").agg(
        F.count(F.when(F.col("is_w"), 1)).alias("writeoff_lines"),
        F.count(F.when(~F.col("is_w"), 1)).alias("return_lines"),
        approx_distinct(F.when(F.col("is_w"), F.col("upc"))).alias("writeoff_products"),
        approx_distinct(F.when(~F.col("is_w"), F.col("upc"))).alias("return_products"))
