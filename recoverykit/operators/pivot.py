"""Month matrices: cells with margins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoverykit.functions.parsing import TOTAL_TYPE

TOTAL = "Total"


def cells_with_margins(df: DataFrame, row: str, col: str, value: str,
                       total_label: str = TOTAL) -> DataFrame:
    """Sum of ``value`` per (row, col) plus row, column and grand totals.

    One ``cube`` aggregation produces cells and margins in a single pass;
    ``grouping()`` tells a margin from a real null label.
    """
    agg = df.cube(row, col).agg(F.sum(value).cast(TOTAL_TYPE).alias(value),
                                F.grouping(row).alias("__gr"), F.grouping(col).alias("__gc"))
    return agg.select(
        F.when(F.col("__gr") == 1, F.lit(total_label)).otherwise(F.col(row)).alias(row),
        F.when(F.col("__gc") == 1, F.lit(total_label)).otherwise(F.col(col)).alias(col),
        value)
