"""Verified links between items that share a hash bucket, however full a bucket is.

Locality-sensitive hashing puts likely partners into common buckets.  Here the
members of a bucket are compared in matrix form inside the tasks that hold
them, which report how many partners each item has and one tree of links per
group.  Pairs themselves never become rows.  A crowded bucket is cut into
blocks, and every pair of blocks is a group of its own, so no task gets more
than two blocks at a time.

Crowded buckets mostly hold near copies of one item.  By the triangle
inequality, all items within half the allowed distance of a common centre are
linked to each other.  Such a tight group is found by comparing its members with
the centre only, and its links are counted from its size; pairs of blocks
within it are left out.

Buckets with a single member are dropped before payloads are shuffled, and of
buckets with the same members only one is kept.  A pair that shares several
buckets counts in the one with the smallest key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoverykit.operators.graph import connected_components
from recoverykit.operators.skew import splittable_join
from recoverykit.session import scratch_path

BLOCK = 512
_COLUMN_CHUNK = 4096


def store(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back, so that it is computed once."""
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of these arrays of distinct values have in common."""
    m = len(sets)
    if m == 2:
        common = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return np.array([[len(sets[0]), common], [common, len(sets[1])]], np.float32)
    values, owners = np.concatenate(sets), np.repeat(np.arange(m), [len(s) for s in sets])
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    common = times[column] > 1  # a value of one set only adds nothing
    owners = owners[common]
    _, column = np.unique(column[common], return_inverse=True)
    order = np.argsort(column, kind="stable")
    owners, column = owners[order], column[order]
    counts = np.zeros((m, m), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMN_CHUNK):
        low, high = np.searchsorted(column, (start, start + _COLUMN_CHUNK))
        held = np.zeros((m, _COLUMN_CHUNK), np.float32)
        held[owners[low:high], column[low:high] - start] = 1
        counts += held @ held.T
    np.fill_diagonal(counts, [len(s) for s in sets])
    return counts


def _groups(batches: Iterator[pd.DataFrame], by: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """Runs of rows with equal ``by`` columns, as arrays by column name; batches may cut a run."""
    held: list[dict] = []
    for batch in batches:
        if not len(batch):
            continue
        columns = {c: batch[c].to_numpy() for c in batch.columns}
        changed = np.zeros(len(batch), bool)
        for c in by:
            changed[1:] |= columns[c][1:] != columns[c][:-1]
        starts = [0, *np.flatnonzero(changed), len(batch)]
        for start, end in zip(starts, starts[1:]):
            part = {c: v[start:end] for c, v in columns.items()}
            if held and any(held[-1][c][-1] != part[c][0] for c in by):
                yield {c: np.concatenate([h[c] for h in held]) for c in columns}
                held = []
            held.append(part)
    if held:
        yield {c: np.concatenate([h[c] for h in held]) for c in held[0]}


def _tree(ids: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For each member the smallest id that it reaches by links."""
    _, rank = np.unique(ids, return_inverse=True)
    reach = linked | np.eye(len(ids), dtype=bool)
    while True:
        lower = np.where(reach, rank[None, :], len(ids)).min(axis=1)
        if (lower == rank).all():
            return np.sort(np.unique(ids))[rank]
        rank = lower


def _tight_groups(crowded: DataFrame, payloads: DataFrame, distance: Callable[[list[bytes]], np.ndarray],
                  radius: float, block: int) -> DataFrame:
    """Items of crowded buckets that lie within ``radius`` of a centre, each with one centre (``id, copies, centre``).

    The centre of a bucket is the member that shares crowded buckets with the
    most items, as that one tends to lie in their middle.
    """
    centres = crowded.groupBy("key").agg(F.max(F.struct("company", "id")).alias("best"))
    chosen = (splittable_join(crowded.select("key", "id", "copies"), centres, "key", "inner")
              .groupBy("id", "copies").agg(F.max("best").alias("best")).select("id", "copies", F.col("best.id").alias("centre")))
    parts = chosen.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / block).alias("parts"))
    members = splittable_join(chosen, parts, "centre", "inner").select(
        "id", "copies", "centre", F.pmod(F.xxhash64("id"), "parts").alias("part"), F.lit(False).alias("leads"))
    leads = parts.select(F.col("centre").alias("id"), F.lit(0).cast("long").alias("copies"), "centre",
                         F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit(True).alias("leads"))
    asked = members.unionByName(leads)

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for g in _groups(batches, ["centre", "part"]):
            centre = g["payload"][g["leads"].astype(bool)][0]
            inside = [not leads and distance([centre, payload])[0, 1] <= radius for leads, payload in zip(g["leads"], g["payload"])]
            yield pd.DataFrame({c: g[c][inside] for c in ("id", "copies", "centre")})

    return store(asked.join(payloads, "id").repartition("centre", "part")
                 .sortWithinPartitions("centre", "part").mapInPandas(near, "id binary, copies long, centre binary"), "tight_groups")


def _places(crowded: DataFrame, tight: DataFrame) -> DataFrame:
    """Per item of crowded buckets its centre and, by bucket, the size of the bucket's largest tight group and whether it is in it."""
    located = crowded.select("id", "key").join(tight.select("id", "centre"), "id", "left")
    largest = (located.where(F.col("centre").isNotNull()).groupBy("key", "centre").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("key").agg(F.max(F.struct("n", "centre")).alias("largest")))
    place = F.struct(F.col("largest.n").alias("n"), (F.col("centre") == F.col("largest.centre")).alias("inside"))
    return (splittable_join(located, largest, "key", "inner").groupBy("id").agg(
        F.any_value("centre").alias("centre"), F.map_from_entries(F.collect_list(F.struct("key", place))).alias("places")))


def block_pairs(rows: DataFrame, block: int) -> DataFrame:
    """``rows`` once for each pair of blocks to compare, with the blocks ``first`` and ``second`` and the row's ``own``.

    A row is an ``id`` in a bucket of ``size`` members, ``n`` of which form a
    tight group; ``inside`` tells whether the row is in it.  The group has blocks
    of its own, which are compared with the other blocks only.
    """
    tight = F.ceil(F.col("n") / block)
    others = F.ceil((F.col("size") - F.col("n")) / block)
    number = F.xxhash64("id")
    own = F.when(F.col("inside"), F.pmod(number, F.greatest(tight, F.lit(1)))).otherwise(
        tight + F.pmod(number, F.greatest(others, F.lit(1))))
    start = F.when(F.col("inside"), tight).otherwise(0)
    return (rows.where(~F.col("inside") | (F.col("size") > F.col("n"))).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(start, tight + others - 1)))
            .withColumns({"first": F.least("own", "other"), "second": F.greatest("own", "other")}).drop("other", "size", "n", "inside"))


def verified_links(items: DataFrame, payloads: Callable[[DataFrame], DataFrame], distance: Callable[[list[bytes]], np.ndarray],
                   limit: float, block: int | None = None, count: bool = True) -> tuple[DataFrame, DataFrame]:
    """Number of partners of linked items (``id, links``) and their components (``node, component``).

    ``items`` has distinct binary ``id``, ``copies`` (what a link to the item
    counts) and ``keys`` (its buckets, array of long).  ``payloads`` gets a table
    of the ``id`` of items that share a bucket and returns their binary
    ``payload`` by ``id``, which is read twice.  ``distance`` gets the payloads of some items and
    returns their distances, as a matrix; it must obey the triangle inequality.
    Items at a distance of at most ``limit`` are linked.

    Where only components are wanted (not ``count``), everything linked to a
    centre counts as its group, which saves more comparisons; ``links`` then has
    no meaning.
    """
    block = block or BLOCK
    exploded = items.select("id", F.explode(F.array_distinct("keys")).alias("key"))
    buckets = (exploded.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("id")).alias("members"))
               .where(F.col("size") > 1).groupBy("members", "size").agg(F.min("key").alias("key")).drop("members"))
    placed = store(splittable_join(exploded, buckets, "key", "inner")
                   .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("key", "size"))).alias("buckets"))
                   .join(items.select("id", "copies"), "id"), "buckets")
    crowded = placed.select(
        "id", "copies", F.aggregate("buckets", F.lit(0).cast("long"), lambda n, b: n + b["size"]).alias("company"),
        F.explode(F.filter("buckets", lambda b: b["size"] > block)).alias("b")).select("id", "copies", "company", "b.key")
    held = payloads(placed.select("id"))
    # The margin keeps rounding from linking items that are just too far apart.
    tight = _tight_groups(crowded, held, distance, limit / 2 * (1 - 1e-9) if count else limit, block)
    wanted = placed.join(_places(crowded, tight), "id", "left").join(held, "id")
    place = F.try_element_at("places", F.col("b.key"))
    rows = (wanted.withColumn("keys", F.col("buckets.key")).withColumn("b", F.explode("buckets"))
            .select("id", "copies", "payload", "keys", "centre", "b.key", "b.size", F.coalesce(place["n"], F.lit(0)).alias("n"),
                    F.coalesce(place["inside"], F.lit(False)).alias("inside")))
    groups = block_pairs(rows, block)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for g in _groups(batches, ["key", "first", "second"]):
            if len(g["id"]) < 2:
                continue
            pairs = distance(list(g["payload"])) <= limit
            np.fill_diagonal(pairs, False)
            if g["first"][0] != g["second"][0]:
                pairs &= g["own"][:, None] != g["own"][None, :]
            if not pairs.any():
                continue
            key = g["key"][0]
            earlier = [k[k < key] for k in g["keys"]]
            counted = pairs & (shared_counts(earlier) == 0) if any(map(len, earlier)) else pairs
            centre, _ = pd.factorize(np.array([c and bytes(c) for c in g["centre"]], object))
            if (centre >= 0).any():  # links within a tight group are counted from its size
                counted = counted & ((centre[:, None] != centre[None, :]) | (centre[:, None] < 0))
            ids = np.array([bytes(i) for i in g["id"]], object)
            some = pairs.any(axis=1)
            found.append(pd.DataFrame({"id": ids[some], "links": (counted @ g["copies"].astype(np.int64))[some],
                                       "root": _tree(ids, pairs)[some]}))
            if len(found) >= 500:
                yield pd.concat(found)
                found = []
        if found:
            yield pd.concat(found)

    found = store(groups.repartition("key", "first", "second").sortWithinPartitions("key", "first", "second")
                  .mapInPandas(compare, "id binary, links long, root binary"), "links")
    totals = tight.groupBy("centre").agg(F.sum("copies").alias("total"))
    found = found.unionByName(splittable_join(tight, totals, "centre", "inner").select(
        "id", (F.col("total") - F.col("copies")).alias("links"), F.col("centre").alias("root")))
    components = connected_components(found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    return found.groupBy("id").agg(F.sum("links").alias("links")), components
