"""Joins on a key that may be null or hold a large share of all rows.

Adaptive execution splits an oversized partition of a join by itself, at any
size and without counting keys first, but only where both sides are shuffled
for that join.  A side that was just aggregated on the same key is already
partitioned by it, so Spark reuses that partitioning and can no longer split
the other side.  The joins here add a second key column derived from the
first, which always asks for a fresh shuffle of both sides.  Rows with a null
key, which can never match, get a hash of the row instead, so they spread
over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SPREAD = "__spread"


def splittable_join(big: DataFrame, keyed: DataFrame, key: str, how: str = "left",
                    spread_by: Sequence[str] | None = None) -> DataFrame:
    """``big`` joined to ``keyed`` on ``key`` (plain equality), hot keys split at runtime.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    ``spread_by`` names the columns hashed to spread rows whose key is null
    (default: every column of ``big``).
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    row = [F.col(f"`{c}`") for c in (spread_by or big.columns)]
    big = big.withColumn(_SPREAD, F.when(F.col(key).isNull(), F.xxhash64(*row)).otherwise(F.xxhash64(key)))
    keyed = keyed.withColumn(_SPREAD, F.xxhash64(key))
    return big.join(keyed, [key, _SPREAD], how).drop(_SPREAD)
