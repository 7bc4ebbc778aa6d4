"""Ranking of small, already aggregated report tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_small(df: DataFrame, order: Sequence, name: str = "rank") -> DataFrame:
    """Adds a dense 1..n rank in ``order``.

    The window has no partition key, so it must only run on a table whose
    size is bounded by a rule set (comments, states) or by a top-k cut,
    never on raw rows.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
