"""Near-duplicate embeddings by lattice hashing.

A random projection takes a vector to eight dimensions, where the nearest
point of the E8 lattice, the densest packing there, is its cell (Andoni and
Indyk, "Near-optimal hashing algorithms", FOCS 2006; Jégou et al., 2008).  A
bucket key joins the cells of two projections.  Close vectors may fall on two
sides of a cell wall, so each vector is also entered under the neighbouring
cell beyond its nearest wall, for either projection.  Several such tables make
misses rare, and all pairs from a bucket are verified by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoverykit.llm.bucket_links import store, verified_links
from recoverykit.operators.skew import splittable_join

TABLES = 12
CELLS = 2  # lattice cells in a key; one more makes buckets some 200 times smaller
SCALE = 4.0  # at 64 dimensions; a vector at cosine 0.95 then lies about half a cell away
_SEED = 8


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """The nearest point of the E8 lattice to each row: integers or halves with an even sum."""
    def even_sum(y: np.ndarray) -> np.ndarray:
        point = np.rint(y)
        odd = np.flatnonzero(point.sum(axis=1) % 2)
        off = y[odd] - point[odd]
        worst = np.abs(off).argmax(axis=1)
        point[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
        return point

    whole, half = even_sum(x), even_sum(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def _neighbour(x: np.ndarray, cell: np.ndarray) -> np.ndarray:
    """The cell met on the way from the cell's centre through the vector."""
    way = x - cell
    return nearest_e8(x + 0.9 * way / (np.linalg.norm(way, axis=1, keepdims=True) + 1e-12))


def _hash_rows(cells: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """64-bit hashes of lattice points, whose doubled coordinates are whole numbers."""
    return ((2 * cells).astype(np.int64) * multipliers).sum(axis=1)


def lattice_keys(unit: np.ndarray, tables: int = TABLES, cells: int = CELLS, scale: float = SCALE) -> np.ndarray:
    """The bucket keys of unit vectors (one a row): per table the own key and one for each neighbouring cell."""
    random = np.random.Generator(np.random.PCG64(_SEED))
    keys = []
    for table in range(tables):
        own, beside = [], []
        for _ in range(cells):
            basis = np.linalg.qr(random.normal(size=(max(8, unit.shape[1]), 8)))[0][:unit.shape[1]]
            x = unit @ basis * scale * np.sqrt(unit.shape[1] / 64)
            multipliers = random.integers(-(1 << 62), 1 << 62, 8) | 1
            cell = nearest_e8(x)
            own.append(_hash_rows(cell, multipliers))
            beside.append(_hash_rows(_neighbour(x, cell), multipliers))
        total = sum(own) + table
        keys += [total, *(total - o + b for o, b in zip(own, beside))]
    return np.stack(keys, axis=1)


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95, id_column: str = "vec_id",
                           vector_column: str = "embedding", tables: int = TABLES) -> DataFrame:
    """Each vector with its number of near duplicates and the smallest id of its component.

    Returns the id, ``n_links`` (other vectors with at least this cosine, in
    double precision), ``component_id`` (the smallest id reachable by links)
    and ``kept`` (whether that is the vector's own).  Vectors that are null,
    zero or hold null or non-finite components link with nothing.  Vectors of
    different lengths are never linked.  Equal vectors are one item inside.
    """
    vectors = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).cast("array<double>").alias("v"))
    usable = (F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("v", lambda x: x != 0))
    # Adding 0 makes -0.0 and 0.0 one value, so equal vectors have equal hashes.
    named = vectors.withColumn("id", F.when(usable, F.unhex(F.md5(F.concat_ws(",", F.transform("v", lambda x: (x + 0.0).cast("string")))))))
    items = named.where(F.col("id").isNotNull()).groupBy("id").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.any_value("v").alias("v"))

    def enter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby(batch["v"].map(len)):
                data = np.stack(part["v"].to_list()).astype(np.float64)
                data /= np.abs(data).max(axis=1, keepdims=True)  # squares of tiny or huge numbers stay finite
                data /= np.linalg.norm(data, axis=1, keepdims=True)
                yield part.drop(columns="v").assign(keys=list(lattice_keys(data, tables)), payload=[r.tobytes() for r in data])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    entered = store(items.mapInPandas(
        enter, f"id binary, first {id_type}, copies long, keys array<bigint>, payload binary"), "cells")

    def angles(payloads: list[bytes]) -> np.ndarray:
        lengths = np.array([len(p) for p in payloads])
        found = np.full((len(payloads), len(payloads)), np.inf)
        for n in np.unique(lengths):
            at = np.flatnonzero(lengths == n)
            data = np.stack([np.frombuffer(payloads[i], np.float64) for i in at])
            found[np.ix_(at, at)] = np.arccos(np.clip(data @ data.T, -1, 1))
        return found

    links, components = verified_links(entered, lambda ids: entered.select("id", "payload").join(ids, "id"), angles,
                                       float(np.arccos(cosine)))
    found = (entered.select("id", "first", "copies").join(links, "id", "left")
             .join(components.withColumnRenamed("node", "id"), "id", "left")
             .select("id", "first", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "id").alias("component")))
    smallest = found.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = splittable_join(found, smallest, "component", "inner").select("id", "n_links", "component_id")
    joined = splittable_join(named.select("vec_id", "id"), classes, "id", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(F.col("vec_id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
