"""Keep-first deduplication and duplicate reports.

"First" is load order, given by explicit order columns (``src_row``, or
``src_file`` then ``src_row``), never by file listing order.  The first row
per key is found with a ``min`` over a struct whose leading fields are the
order columns: it is an aggregate, so every map task reduces its rows per
key before the shuffle and a key holding a large share of the table never
lands whole in one task.  Null keys form one group, like any other value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PICK = "__first"
_BLOCK, _ROWS, _OFFSET = "__block", "__rows", "__offset"


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  extra_aggs: Sequence = ()) -> DataFrame:
    """One row per key: the row with the smallest ``order`` values.

    The order columns must identify a row within a key.  ``extra_aggs`` are
    further aggregate columns computed over the same groups (for example a
    row count).
    """
    keys, order = list(keys), list(order)
    payload = [c for c in df.columns if c not in keys and c not in order]
    picked = (df.groupBy(*keys)
              .agg(F.min(F.struct(*order, *payload)).alias(_PICK), *extra_aggs))
    extra_names = [c for c in picked.columns if c not in keys and c != _PICK]
    return picked.select(*keys, *[F.col(f"{_PICK}.{c}").alias(c) for c in order + payload],
                         *extra_names)


def key_counts(df: DataFrame, keys: Sequence[str], name: str = "copies") -> DataFrame:
    """Rows per key, reduced map-side before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


BLOCK_BITS = 18


def rank_within_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    name: str = "position", count_name: str | None = None,
                    min_count: int | None = None, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Position of each row among the rows of its key, 1 for the first.

    The order columns must be non-null and identify a row within a key, and
    the last one must be an integer load position (``src_row``).  Keys must
    not be null.  A plain window per key would sort all rows of a key in one
    task, which breaks when one key holds a large share of the table.  Here
    the last order column is cut into blocks of ``2**block_bits`` positions:

    * rows are counted per (key, leading order columns, block), map-side;
    * over that block table (one row per block, not per row) a running sum
      per key gives each block's offset and, with ``count_name``, the key's
      row count; ``min_count`` keeps only keys with at least that many rows;
    * rows meet their block's offset in a join on the block key, and the
      position is the offset plus the rank inside the block.

    A block holds at most ``2**block_bits`` rows of a key, so no task ever
    sorts more than one block of a hot key at once, and the join and the
    in-block ranking share one shuffle on the block key.
    """
    keys, order = list(keys), list(order)
    lead, last = order[:-1], order[-1]
    if min_count is not None and count_name is None:
        raise ValueError("min_count needs count_name")
    block_key = keys + lead + [_BLOCK]
    framed = df.withColumn(_BLOCK, F.shiftright(F.col(last).cast("bigint"), block_bits))
    per_key = Window.partitionBy(*keys)
    blocks = (framed.groupBy(*block_key).agg(F.count(F.lit(1)).alias(_ROWS))
              .withColumn(_OFFSET, F.coalesce(
                  F.sum(_ROWS).over(per_key.orderBy(*lead, _BLOCK)
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0))))
    if count_name:
        blocks = blocks.withColumn(count_name, F.sum(_ROWS).over(per_key))
    if min_count is not None:
        blocks = blocks.where(F.col(count_name) >= min_count)
    blocks = blocks.drop(_ROWS)
    joined = framed.join(blocks, block_key, "inner")
    in_block = F.row_number().over(Window.partitionBy(*block_key).orderBy(*order))
    extra = [count_name] if count_name else []
    return joined.select(*df.columns, (F.col(_OFFSET) + in_block).alias(name), *extra)
