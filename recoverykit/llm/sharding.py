"""Even, stable placement of rows on named shards by a lookup table.

Each shard has its own order of preference over the slots of a table of prime
size, and the shards take turns claiming their next free slot.  All shards
thus get as many slots as each other, give or take one, and adding or
removing a shard moves few rows besides its own (the table of the load
balancer Maglev, Eisenbud et al., NSDI 2016).  A row's key is hashed to a
slot; the table is small and fixed in size, so it is broadcast and rows are
placed without a shuffle.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537  # a prime; over 100 slots a shard keeps shards within 1 % of each other


def claim_slots(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """For every slot of the table, the index of the shard that claimed it."""
    if not 0 < len(shards) <= size or len(set(shards)) != len(shards):
        raise ValueError("shards must have distinct names, at most one a slot")
    if size < 2 or any(size % d == 0 for d in range(2, int(size ** 0.5) + 1)):
        raise ValueError("the table size must be a prime, or preferences would skip slots")
    hashes = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(h[:8], "big") % size for h in hashes]
    step = [int.from_bytes(h[8:16], "big") % (size - 1) + 1 for h in hashes]
    table = [-1] * size
    for turn in range(size):
        shard = turn % len(shards)
        while table[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % size
        table[at[shard]] = shard
    return table


def assign_shards(df: DataFrame, keys: Sequence[str], shards: Sequence[str],
                  size: int = TABLE_SIZE, column: str = "shard") -> DataFrame:
    """``df`` with the name of each row's shard in ``column`` (which replaces one of that name).

    Rows with equal keys share a shard.  Rows whose keys are all null have no
    key to share; they are spread by a hash of the whole row.
    """
    spark, taken = df.sparkSession, set(df.columns) | {column}
    slot = next(name for i in range(len(taken) + 1) if (name := f"slot_{i}") not in taken)
    owner = next(name for i in range(len(taken) + 1) if (name := f"owner_{i}") not in taken)
    named = [shards[i] for i in claim_slots(shards, size)]
    table = spark.range(0, 1, 1, 1).select(
        F.posexplode(F.from_json(F.lit(json.dumps(named)), "array<string>")).alias(slot, owner))
    key = [F.col(f"`{k}`") for k in keys]
    row = [F.col(f"`{c}`") for c in df.columns]
    keyless = reduce(and_, (k.isNull() for k in key))
    hashed = F.when(keyless, F.xxhash64(*row)).otherwise(F.xxhash64(*key))
    placed = df.withColumn(slot, F.pmod(hashed, F.lit(size)).cast("int")).join(F.broadcast(table), slot)
    return placed.withColumn(column, F.col(owner)).drop(slot, owner)


def write_shards(placed: DataFrame, path: str, rows_per_file: int = 250_000, column: str = "shard") -> None:
    """Writes placed rows as Parquet, a folder per shard with as many files as its rows need.

    A row's file follows from its hash, so one task writes about
    ``rows_per_file`` rows also where one key has very many.  Rows without a
    shard get a folder of their own; an empty table leaves no shards.
    """
    taken = set(placed.columns)
    files, part = (next(name for i in range(len(taken) + 1) if (name := f"{stem}_{i}") not in taken) for stem in ("files", "part"))
    sizes = placed.groupBy(F.col(f"`{column}`").alias(part)).agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias(files))
    tasks = int(sizes.agg(F.sum(files)).first()[0] or 1)
    row = F.xxhash64(*(F.col(f"`{c}`") for c in placed.columns))
    sized = placed.join(F.broadcast(sizes), F.col(f"`{column}`").eqNullSafe(F.col(part)), "left")
    numbered = sized.withColumn(part, F.pmod(row, F.col(files))).drop(files)
    numbered.repartition(tasks, F.col(f"`{column}`"), F.col(part)).drop(part).write.partitionBy(column).parquet(path)
