"""Case closures: which eligible write-offs were closed as charged to third parties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoverykit.functions import rules
from recoverykit.operators.skew import splittable_join
from recoverykit.plans.eligibility import select_eligible
from recoverykit.sources.tables import Sources


def third_party_closures(closures: DataFrame) -> DataFrame:
    """Closure rows whose final status is exactly the third-party closure."""
    return closures.where(F.col("final_status") == rules.THIRD_PARTY_CLOSURE)


def closed_writeoff_ids(closures: DataFrame) -> DataFrame:
    """Distinct write-offs with a third-party closure; repeated closures never multiply lines."""
    return third_party_closures(closures).select("writeoff_id").distinct()


def flag_closures(lines: DataFrame, closures: DataFrame) -> DataFrame:
    """Adds ``closure_flag`` (P-CF11 / N-CF11) to each line without changing the row count."""
    closed = closed_writeoff_ids(closures).withColumn("__closed", F.lit(True))
    return (splittable_join(lines, closed, "writeoff_id", "left")
            .select(*lines.columns,
                    F.when(F.col("__closed"), rules.CLOSED_FLAG)
                    .otherwise(rules.OPEN_FLAG).alias("closure_flag")))


def closure_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each eligible line tagged by whether its write-off has a third-party closure."""
    src = Sources(spark, tables_dir)
    lines = select_eligible(src.writeoff_lines).select("writeoff_id", "upc", "cost")
    return flag_closures(lines, src.case_closures)


def closure_gap_sets(lines: DataFrame, closures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Eligible lines lacking a closure, and closures lacking an eligible line; repeats stay."""
    closed = third_party_closures(closures)
    closed_ids = closed.select("writeoff_id").distinct()
    line_ids = lines.select("writeoff_id").distinct()
    # Lines never carry a null id: a null closure id is kept by the anti join,
    # and closures without an id are spread rather than sent to one task.
    without_closure = splittable_join(lines, closed_ids, "writeoff_id", "left_anti")
    without_line = splittable_join(closed, line_ids, "writeoff_id", "left_anti")
    return without_closure, without_line


def closure_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both directions of the closure check in one table, tagged by side."""
    src = Sources(spark, tables_dir)
    lines = select_eligible(src.writeoff_lines)
    no_closure, no_line = closure_gap_sets(lines, src.case_closures)
    return (no_closure.select(F.lit("yf4_ncf11").alias("side"), "writeoff_id", "cost",
                              F.lit(None).cast("string").alias("closure_no"))
            .unionByName(no_line.select(F.lit("nf4_ycf11").alias("side"), "writeoff_id",
                                        F.lit(None).cast("decimal(18,2)").alias("cost"),
                                        "closure_no")))
