"""Connected components of a large undirected graph, as DataFrame rounds.

Implements the alternating Large-Star / Small-Star algorithm of Kiveris,
Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in
MapReduce and Beyond" (SoCC 2014), which converges in O(log^2 n) rounds.
Each star step is a map-side reduced ``min`` per node joined back to the
node's edges.  The join shuffles both sides afresh (see
:mod:`recoverykit.operators.skew`), so adaptive execution splits the edges of
a node of very high degree over many tasks; no neighbour list is ever
collected into one row.  Edges are written to the shared checkpoint folder
after every round, so lineage stays short and a lost executor only repeats
the current round.  Whether a round changed anything is known from a row
count and hash totals taken while its edges are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from recoverykit.operators.skew import splittable_join
from recoverykit.session import scratch_path


def _undirected(edges: DataFrame) -> DataFrame:
    """Edges as (u, v) with u > v, self loops removed."""
    return (edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
            .where(F.col("u") != F.col("v")))


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select("u", "v").unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
    m = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    emitted = splittable_join(both, m, "u", "inner").where(F.col("v") > F.col("u")).select(
        F.col("v").alias("src"), F.col("m").alias("dst"))
    return _undirected(emitted)


def _small_star(e: DataFrame) -> DataFrame:
    m = e.groupBy("u").agg(F.min("v").alias("m"))
    emitted = (splittable_join(e, m, "u", "inner").select(F.col("v").alias("src"), F.col("m").alias("dst"))
               .unionByName(m.select(F.col("u").alias("src"), F.col("m").alias("dst"))))
    return _undirected(emitted).distinct()


def _delete_own(spark, path: str) -> None:
    """Removes a folder this run wrote (an earlier round's edges)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(node, component) for every node that appears in ``edges`` (columns src, dst).

    The component label is the smallest node id of the component.  Nodes
    without edges are not in the input and must be added by the caller.
    Each round's edges are written as Parquet under a fresh folder of the
    shared checkpoint folder and read back, so a round is computed once and
    its lineage starts at stored files.
    """
    spark = edges.sparkSession
    root = scratch_path(spark, "components")

    def store(df: DataFrame, i: int) -> tuple[DataFrame, dict]:
        path, seen = f"{root}/round={i}", Observation()
        (df.observe(seen, F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64("u", "v")).alias("uv"),
                    F.bit_xor(F.xxhash64("v", "u")).alias("vu"))
         .write.mode("overwrite").parquet(path))
        return spark.read.schema(df.schema).parquet(path), seen.get

    e, before = store(_undirected(edges).distinct(), 0)
    for i in range(1, max_rounds + 1):
        if not before["rows"]:
            break
        e, after = store(_small_star(_large_star(e)), i)
        if i >= 2:
            _delete_own(spark, f"{root}/round={i - 2}")
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # Converged edges form stars (node, centre) with the centre the component minimum.
    leaves = e.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return leaves.unionByName(e.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
