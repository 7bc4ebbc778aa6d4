"""Similarity join of documents on the Jaccard index of their word n-grams.

MinHash signatures are cut into bands; documents that agree on a band share a
bucket, and pairs from a bucket are verified on their full n-gram sets
(Broder 1997; band and row counts follow from the wanted recall).  Documents
with equal n-gram sets are one item throughout, so groups of exact copies cost
no more than one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recoverykit.llm.bucket_links import shared_counts, store, verified_links
from recoverykit.operators.skew import splittable_join

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
_STEP = np.uint64(0x9E3779B97F4A7C15)
_CHUNK = 1 << 16


def banding(similarity: float, recall: float, max_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows a band: the most rows for which pairs at ``similarity`` are found with ``recall``."""
    best = None
    for rows in range(1, 33):
        bands = int(np.ceil(np.log(1 - recall) / np.log1p(-similarity ** rows)))
        if bands * rows <= max_hashes:
            best = bands, rows
    if best is None:
        raise ValueError("no banding of that many hashes reaches the recall")
    return best


def _mix(x: np.ndarray) -> np.ndarray:
    """The finishing steps of the splitmix64 generator, on unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64."""

    def __init__(self, base: int):
        self.bases, self.up, self.down = (base, pow(base, -1, 1 << 64)), np.ones(1, np.uint64), np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)], dtype=np.uint64)
                                  for b in self.bases)
        return self.up[:n], self.down[:n]


_POWERS = _Powers(0xD6E8FEB86659FD93)
_WORD_CHARACTER: list[np.ndarray] = []


def _word_character() -> np.ndarray:
    if not _WORD_CHARACTER:
        _WORD_CHARACTER.append(np.fromiter((c.isalnum() for c in map(chr, range(0x110000))), bool, 0x110000))
    return _WORD_CHARACTER[0]


def ngram_hashes(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's n-grams of lower-case words.

    Words are runs of letters and digits.  A text of fewer words has one
    n-gram of them all; one without any word, but not blank, has itself.
    """
    text = (text or "").lower()
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    inside = _word_character()[points]
    if not inside.any():
        blank = not text.strip()
        return np.array([] if blank else [int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest())],
                        np.uint64)
    # Characters between words become one space, so an n-gram is one stretch of characters.
    keep = inside | np.r_[False, inside[:-1]]
    letters = np.where(inside, points, 32)[keep].astype(np.uint64)
    if letters[-1] != 32:
        letters = np.r_[letters, np.uint64(32)]
    ends = np.flatnonzero(letters == 32)
    starts = np.r_[0, ends[:-1] + 1]
    n = min(words, len(ends))
    up, down = _POWERS.get(len(letters) + 1)
    sums = np.r_[np.uint64(0), np.cumsum(_mix(letters * _STEP) * up[:len(letters)], dtype=np.uint64)]
    first, last = starts[:len(ends) - n + 1], ends[n - 1:]
    return np.unique(_mix((sums[last] - sums[first]) * down[first]))


def band_keys(hashes: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One bucket key a band, from the smallest values of ``bands * rows`` hash functions."""
    random = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, (2, bands * rows), dtype=np.uint64)
    multiply, add = random[0] | np.uint64(1), random[1]
    least = np.full(bands * rows, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(hashes), _CHUNK // 16):
        part = hashes[start:start + _CHUNK // 16]
        # The low bits of a product depend on few bits of the hash, so the order comes from the high ones.
        np.minimum(least, (part[None, :] * multiply[:, None] + add[:, None]).min(axis=1), out=least)
    keys = np.arange(bands, dtype=np.uint64)
    for row in range(rows):
        keys = _mix(keys * _STEP + least[row::rows])
    return keys.view(np.int64)


def _compact(hashes: np.ndarray) -> np.ndarray:
    """The set in half the bytes; two n-grams fall together once in 2**32."""
    return np.unique((hashes >> np.uint64(32)).astype(np.uint32))


def row_key(docs: DataFrame):
    """128 bits that tell a row of ``doc_id, text`` from others."""
    return F.unhex(F.md5(F.concat_ws("\x00", F.coalesce(F.col("doc_id").cast("string"), F.lit("-")),
                                     F.coalesce("text", F.lit("\x01"))))).alias("row_key")


def similar_documents(docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS,
                      recall: float = RECALL, count_links: bool = True) -> DataFrame:
    """Every document with its class of similar documents and its number of links.

    Returns ``doc_id, class_id, n_links, first, row_key``: ``n_links`` counts
    the other documents with at least the wanted similarity, ``class_id`` is
    the smallest ``doc_id`` reachable by links, and ``first`` marks one document
    of each class (repeated rows are all marked; ``row_key`` tells them).
    Null and blank texts link with nothing.  Without ``count_links``, ``n_links``
    is null, and large groups of near copies take fewer comparisons.
    """
    bands, rows = banding(similarity, recall)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets, keys = [], []
            for text in batch["text"]:
                hashes = ngram_hashes(text, words)
                sets.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None)
                keys.append(band_keys(hashes, bands, rows) if len(hashes) else None)
            yield batch.drop(columns="text").assign(id=sets, keys=keys)

    keyed = docs.select("doc_id", "text", row_key(docs))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row_key binary, id binary, keys array<bigint>"
    signed = store(keyed.select("doc_id", "row_key", "text").mapInPandas(sign, schema), "signatures")

    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first")
    sets = store(signed.where(F.col("id").isNotNull()).groupBy("id").agg(
        first, F.count(F.lit(1)).alias("copies"), F.any_value("keys").alias("keys")), "sets")

    @F.pandas_udf("binary")
    def payload(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _compact(ngram_hashes(t, words)).tobytes())

    def distance(payloads: list[bytes]) -> np.ndarray:
        grams = [np.frombuffer(p, np.uint32) for p in payloads]
        common, size = shared_counts(grams).astype(np.float64), np.array([len(g) for g in grams])
        return 1 - common / (size[:, None] + size[None, :] - common)

    def payloads(ids: DataFrame) -> DataFrame:
        rows = sets.join(ids, "id").select("id", F.col("first.row_key").alias("row_key"))
        return store(keyed.join(rows, "row_key").select("id", "text").dropDuplicates(["id"])
                     .select("id", payload("text").alias("payload")), "ngrams")

    links, components = verified_links(sets, payloads, distance, 1 - similarity + 1e-9, count=count_links)
    found = (sets.select("id", "first", "copies").join(links, "id", "left")
             .join(components.withColumnRenamed("node", "id"), "id", "left")
             .select("id", "first", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "id").alias("component")))
    leaders = found.groupBy("component").agg(F.min("first").alias("leader"))
    classes = splittable_join(found, leaders, "component", "inner").select("id", "n_links", "leader")
    joined = splittable_join(signed.select("doc_id", "row_key", "id"), classes, "id", "left")
    return joined.select(
        "doc_id", F.coalesce("leader.doc_id", "doc_id").alias("class_id"),
        (F.coalesce("n_links", F.lit(0)) if count_links else F.lit(None)).cast("long").alias("n_links"),
        F.coalesce(F.col("leader.row_key") == F.col("row_key"), F.lit(True)).alias("first"), "row_key")


def keep_first_similar(docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS) -> DataFrame:
    """``docs`` with one document of each class of similar documents, the one with the smallest id.

    Of rows with the same id and text one stays, whichever partition they are in.
    """
    kept = similar_documents(docs, similarity, words, count_links=False).where("first").select(F.col("row_key").alias("key")).distinct()
    rows = docs.select(row_key(docs).alias("key"), F.struct("*").alias("doc"))
    one = rows.groupBy("key").agg(F.min_by("doc", F.md5(F.to_json("doc"))).alias("doc"))
    return one.join(kept, "key", "left_semi").select("doc.*")
