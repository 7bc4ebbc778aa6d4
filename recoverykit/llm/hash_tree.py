"""A manifest of a dataset: a hash tree whose nodes keep SHA-256 midstates.

Rows are the leaves.  Those of a group are ordered and hashed in runs of eight,
level by level, to the group's root; the groups' roots are hashed in the same
way to the root of the dataset.  A node hashes its children's digests as hex
text, 64 characters each, which is one block of SHA-256.  So the hash's state
before each child is just 32 bytes, and every node keeps a copy of it.  When a
child changes, hashing resumes from the state before it with the new digest
and the siblings to its right; those to its left are not read again.

A tree of any size is cut into blocks of consecutive nodes, a few levels high.  One task
hashes a block, the blocks' roots are the nodes of the next tier, and a row is
checked with its own block and the path from there to the root.

Odd rows: nulls and empty texts are values like others, repeated rows are
leaves of their own in adjacent places, rows without a group form the first
group, and an empty table has no root.  Texts of any length count as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FAN_OUT = 8
LEVELS = 4  # of a block

PARENT = np.dtype([("children", "u1"), ("states", "u1", (FAN_OUT, 32)), ("digests", "u1", (FAN_OUT, 32))])
STEP = np.dtype([("slot", "u1"), ("parent", PARENT)])
_HEX = np.frombuffer("".join(f"{i:02x}" for i in range(256)).encode(), np.uint8).reshape(256, 2)


def _root_bits(prime: int, degree: int) -> int:
    """The first 32 bits behind the point of a prime's square or cube root."""
    root = 0
    for bit in reversed(range(40)):
        if (root | 1 << bit) ** degree <= prime << 32 * degree:
            root |= 1 << bit
    return root & 0xFFFFFFFF


_PRIMES = [p for p in range(2, 312) if all(p % d for d in range(2, int(p ** 0.5) + 1))]
_START = np.array([_root_bits(p, 2) for p in _PRIMES[:8]], np.uint32)
_ROUND = np.array([_root_bits(p, 3) for p in _PRIMES], np.uint32)


def _turn(x: np.ndarray, *right: int) -> np.ndarray:
    """``x`` rotated right by each number of bits, combined by exclusive or."""
    out = x >> np.uint32(right[0]) | x << np.uint32(32 - right[0])
    for r in right[1:]:
        out ^= x >> np.uint32(r) | x << np.uint32(32 - r)
    return out


def compress(state: np.ndarray, block: np.ndarray) -> np.ndarray:
    """SHA-256's step for many hashes at once: ``state`` is 8 x n words, ``block`` 16 x n."""
    w = list(block)
    for t in range(16, 64):
        early, late = w[t - 15], w[t - 2]
        w.append(w[t - 16] + w[t - 7] + (_turn(early, 7, 18) ^ early >> np.uint32(3))
                 + (_turn(late, 17, 19) ^ late >> np.uint32(10)))
    a, b, c, d, e, f, g, h = state
    for t in range(64):
        first = h + _turn(e, 6, 11, 25) + (g ^ e & (f ^ g)) + _ROUND[t] + w[t]
        second = _turn(a, 2, 13, 22) + (a & b | c & (a | b))
        a, b, c, d, e, f, g, h = first + second, a, b, c, d + first, e, f, g
    return state + np.stack([a, b, c, d, e, f, g, h])


def _words(data: np.ndarray) -> np.ndarray:
    """Rows of bytes as columns of 32-bit words."""
    return np.ascontiguousarray(data).view(">u4").astype(np.uint32).T


def _bytes(state: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(state.T.astype(">u4")).view(np.uint8)


def _absorb(state: np.ndarray, digests: np.ndarray) -> np.ndarray:
    return compress(state, _words(_HEX[digests].reshape(len(digests), 64)))


def _finish(state: np.ndarray, children: np.ndarray) -> np.ndarray:
    last = np.zeros((16, len(children)), np.uint32)
    last[0], last[15] = 0x80000000, children.astype(np.uint32) * 512
    return _bytes(compress(state, last))


def hash_runs(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parents of consecutive nodes, with the state before each child, and the parents' digests."""
    count = -(-len(nodes) // FAN_OUT)
    parents = np.zeros(count, PARENT)
    parents["children"] = np.minimum(FAN_OUT, len(nodes) - FAN_OUT * np.arange(count))
    room = np.zeros((count * FAN_OUT - len(nodes), 32), np.uint8)
    parents["digests"] = np.concatenate([nodes, room]).reshape(count, FAN_OUT, 32)
    state = np.repeat(_START[:, None], count, axis=1)
    for slot in range(FAN_OUT):
        parents["states"][:, slot] = _bytes(state)
        here = parents["children"] > slot
        state[:, here] = _absorb(state[:, here], parents["digests"][here, slot])
    return parents, _finish(state, parents["children"])


def replace_child(parents: np.ndarray, slots: np.ndarray, digests: np.ndarray) -> np.ndarray:
    """The parents' digests with the child in each one's slot replaced."""
    state = _words(parents["states"][np.arange(len(slots)), slots])
    for slot in range(int(slots.min(initial=FAN_OUT)), FAN_OUT):
        here = (slots <= slot) & (parents["children"] > slot)
        child = np.where((slots == slot)[:, None], digests, parents["digests"][:, slot])
        state[:, here] = _absorb(state[:, here], child[here])
    return _finish(state, parents["children"])


def _levels(parents: np.ndarray, nodes: int) -> list[np.ndarray]:
    """A block's parents, level by level."""
    levels, at = [], 0
    while at < len(parents):
        nodes = -(-nodes // FAN_OUT)
        levels.append(parents[at:at + nodes])
        at += nodes
    return levels


def _steps(levels: list[np.ndarray], place: int) -> np.ndarray:
    """The path from a node of the block to the block's root."""
    steps = np.zeros(len(levels), STEP)
    for step, parents in zip(steps, levels):
        step["slot"], step["parent"] = place % FAN_OUT, parents[place // FAN_OUT]
        place //= FAN_OUT
    return steps


def _sibling_text(digests: np.ndarray, children: int, slot: int) -> bytes:
    return digests[:slot].tobytes().hex().encode() + digests[slot + 1:children].tobytes().hex().encode()


def field(column: str) -> Column:
    """A value as text that no other value gives: ``-`` for null, else its length in bytes, a colon and itself."""
    text = F.col(f"`{column}`").cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(columns: Sequence[str]) -> Column:
    """The digest of a row, as hex text, over the named columns in this order."""
    return F.sha2(F.concat(*[field(c) for c in columns]), 256)


def _in_places(rows: DataFrame, order: Sequence, folder: str) -> DataFrame:
    """``rows`` with each one's ``place`` in its ``key`` and the key's ``total``.

    Rows are stored in order by as many tasks as needed; a place is the row's
    position in its file plus the rows of the key in earlier files.
    """
    order = ["key", *order]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(folder)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    at = stored.metadataColumn("_metadata")
    stored = stored.select("*", at["file_name"].alias("file"), at["row_index"].alias("row"))
    number = F.regexp_extract("file", r"^part-(\d+)", 1).cast("long")
    files = Window.partitionBy("key").orderBy(number, "file")
    starts = (stored.groupBy("key", "file").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
              .select("key", "file", (F.sum("n").over(files) - F.col("n") - F.col("first")).alias("shift"),
                      F.sum("n").over(Window.partitionBy("key")).alias("total")))
    return (stored.join(starts, ["key", "file"]).withColumn("place", F.col("row") + F.col("shift"))
            .drop("file", "row", "shift"))


def _hash_block(rows: pd.DataFrame, height: int) -> pd.DataFrame:
    rows, span = rows.sort_values("place"), FAN_OUT ** height
    nodes = np.frombuffer(b"".join(rows["digest"]), np.uint8).reshape(-1, 32)
    levels, count = [], len(nodes)
    # A block among others always has all levels, so that blocks' roots are on one level.
    while len(nodes) > 1 or (rows["total"].iloc[0] > span and len(levels) < height):
        parents, nodes = hash_runs(nodes)
        levels.append(parents.tobytes())
    first = rows.iloc[0]
    return pd.DataFrame({"key": [first["key"]], "block": [first["place"] // span], "total": [first["total"]],
                         "nodes": [count], "digest": [nodes.tobytes()], "parents": [b"".join(levels)]})


_BLOCK = "key string, block long, total long, nodes long, digest binary, parents binary"


def _hash_tiers(nodes: DataFrame, folder: str, height: int) -> list[DataFrame]:
    """Blocks of ``key, place, total, digest`` rows, then blocks of their roots, until each key has one block."""
    tiers, span = [], FAN_OUT ** height
    while True:
        path = f"{folder}/tier={len(tiers)}"
        (nodes.select("key", "place", "total", "digest", F.floor(F.col("place") / span).alias("block"))
         .groupBy("key", "block").applyInPandas(lambda rows: _hash_block(rows, height), _BLOCK).write.parquet(path))
        blocks = nodes.sparkSession.read.schema(_BLOCK).parquet(path)
        tiers.append(blocks)
        if blocks.where(F.col("total") > span).isEmpty():
            return tiers
        nodes = blocks.select("key", F.col("block").alias("place"), F.ceil(F.col("total") / span).alias("total"), "digest")


def _paths_below(blocks: DataFrame, span: int) -> DataFrame:
    """For every node of blocks with a ``path`` to the root: ``key``, ``block`` (its place) and its own path."""
    carried = [f for f in blocks.schema.fields if f.name in ("subroot", "root")]

    def extend(batches):
        for batch in batches:
            for row in batch.itertuples():
                levels = _levels(np.frombuffer(row.parents, PARENT), row.nodes)
                paths = [_steps(levels, i).tobytes() + row.path for i in range(row.nodes)]
                yield pd.DataFrame({"key": row.key, "block": row.block * span + np.arange(row.nodes), "path": paths,
                                    **{f.name: getattr(row, f.name) for f in carried}})

    schema = "key string, block long, path binary" + "".join(f", {f.name} binary" for f in carried)
    return blocks.select("key", "block", "nodes", "parents", "path", *[f.name for f in carried]).mapInPandas(extend, schema)


@dataclass(frozen=True)
class Manifest:
    """``leaves``: each row's ``id``, ``leaf``, ``candidate``, ``key`` (its group) and ``place``;
    ``blocks``: the lowest tier with each block's path to the root, the group's root (``subroot``)
    and the dataset's (``root``); ``span``: leaves in a block."""

    leaves: DataFrame
    blocks: DataFrame
    span: int


def write_manifest(rows: DataFrame, group: str, id_column: str, folder: str, levels: int = LEVELS) -> Manifest:
    """Builds the tree over ``rows`` with a hex digest ``leaf`` each and stores it in ``folder``.

    Leaves ascend by ``id_column`` within their ``group``, groups by their value
    as text (null first); rows equal in both are ordered by their digest.  A
    second digest ``candidate``, say of a copy of the row, is kept for checking.
    One task hashes so many ``levels`` of a block, 8 ** levels rows.
    """
    # Equal rows may swap places, so a number spreads very many of them over tasks.
    keyed = rows.select(field(group).alias("key"), F.col(f"`{id_column}`").alias("id"), "leaf",
                        "candidate" if "candidate" in rows.columns else F.col("leaf").alias("candidate"),
                        F.monotonically_increasing_id().alias("spread"))
    leaves = _in_places(keyed, ["id", "leaf", "spread"], f"{folder}/leaves").drop("spread")
    tiers = _hash_tiers(leaves.select("key", "place", "total", F.unhex("leaf").alias("digest")), f"{folder}/groups", levels)
    value = F.when(F.col("key") != "-", F.expr("substring(key, locate(':', key) + 1)"))
    subroots = _in_places(tiers[-1].select(F.lit("").alias("key"), F.col("key").alias("group"), value.alias("value"), "digest"),
                          ["value"], f"{folder}/subroots")
    top = _hash_tiers(subroots, f"{folder}/root", levels)
    paths = top[-1].select("*", F.lit(b"").alias("path"), F.col("digest").alias("root"))
    for lower in [*reversed(top[:-1]), None]:
        paths = _paths_below(paths, FAN_OUT ** levels)
        if lower is not None:
            paths = lower.join(paths, ["key", "block"])
    paths = subroots.join(paths.drop("key"), F.col("place") == F.col("block")).select(
        F.col("group").alias("key"), F.lit(0).cast("long").alias("block"), "path", F.col("digest").alias("subroot"), "root")
    for tier in reversed(tiers):
        blocks = tier.join(paths, ["key", "block"])
        paths = _paths_below(blocks, FAN_OUT ** levels) if tier is not tiers[0] else paths
    return Manifest(leaves, blocks, FAN_OUT ** levels)


def fold_candidates(manifest: Manifest) -> DataFrame:
    """The root that each leaf's ``candidate`` digest leads to, with all other leaves as they are.

    Returns ``id, leaf, subroot, root, proof_sha256, folded_root, verified``;
    ``proof_sha256`` is the digest of the leaf's siblings on all levels, from
    the bottom up and left to right.
    """
    span = manifest.span

    def fold(leaves: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        block = blocks.iloc[0]
        levels, path = _levels(np.frombuffer(block["parents"], PARENT), block["nodes"]), np.frombuffer(block["path"], STEP)
        place = leaves["place"].to_numpy() % span
        folded, at = np.frombuffer(b"".join(leaves["candidate"]), np.uint8).reshape(-1, 32), place
        for parents in levels:
            folded, at = replace_child(parents[at // FAN_OUT], at % FAN_OUT, folded), at // FAN_OUT
        # Above the block all its leaves share a path; most have not changed and share a digest, too.
        folded, which = np.unique(folded, axis=0, return_inverse=True)
        for step in path:
            folded = replace_child(np.repeat(step["parent"][None], len(folded)), np.full(len(folded), step["slot"]), folded)
        above = b"".join(_sibling_text(s["parent"]["digests"], s["parent"]["children"], s["slot"]) for s in path)
        proofs = []
        for at in place:
            proof = hashlib.sha256()
            for parents in levels:
                parent = parents[at // FAN_OUT]
                proof.update(_sibling_text(parent["digests"], parent["children"], at % FAN_OUT))
                at //= FAN_OUT
            proof.update(above)
            proofs.append(proof.hexdigest())
        roots = [r.tobytes().hex() for r in folded]
        return pd.DataFrame({"id": leaves["id"], "leaf": leaves["leaf"], "subroot": block["subroot"].hex(),
                             "root": block["root"].hex(), "proof_sha256": proofs,
                             "folded_root": [roots[i] for i in which.reshape(-1)]})

    rows = manifest.leaves.select("id", "leaf", F.unhex("candidate").alias("candidate"), "key", "place",
                                  F.floor(F.col("place") / span).alias("block"))
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, leaf string, subroot string, "
              "root string, proof_sha256 string, folded_root string")
    return (rows.groupBy("key", "block").cogroup(manifest.blocks.groupBy("key", "block")).applyInPandas(fold, schema)
            .withColumn("verified", F.col("folded_root") == F.col("root")))
