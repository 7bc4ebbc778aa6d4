"""Document quality by co-training of two views.

One classifier sees only the text's content (hashed character triples, kinds of
characters and how often words repeat), the other only what a crawler records
about a page: its source, stated language and size.  Both start from labelled
documents.  In every round each classifier goes through all unlabelled
documents and labels those it is sure about for the other (Blum and Mitchell,
"Combining labeled and unlabeled data with co-training", 1998).  Held-back
labelled documents calibrate both views and weigh them into one score, by
which all documents are judged.

Features of all documents are stored once.  In a round Spark adds up what the
newly labelled documents say about the weights, so only sums reach the driver;
the labelled documents are a bounded sample.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recoverykit.session import scratch_path

CONTENT_BUCKETS = 256
METADATA_BUCKETS = 24
VIEWS = ("content", "metadata")
_LAYOUT = b"\n|.,"
_MOST_PARTS = 16


def content_features(text: str) -> np.ndarray:
    """What the text says: square roots of the shares of hashed byte triples and kinds of bytes, and repeated words."""
    out = np.zeros(CONTENT_BUCKETS + 12, np.float32)
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    points = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    if len(points) >= 3:
        triples = points[:-2] * 0x9E3779B1 + points[1:-1] * 0x85EBCA77 + points[2:] * 0xC2B2AE3D
        out[:CONTENT_BUCKETS] = np.sqrt(np.bincount((triples ^ triples >> 15) >> 7 & CONTENT_BUCKETS - 1,
                                                    minlength=CONTENT_BUCKETS) / len(triples))
    kinds, words = np.bincount(data, minlength=256), text.split()
    symbols = int(kinds[33:48].sum() + kinds[58:65].sum() + kinds[91:97].sum() + kinds[123:127].sum())
    plain = sum(int(kinds[c]) for c in _LAYOUT)
    shares = np.sqrt(np.array([kinds[65:91].sum(), kinds[48:58].sum(), max(0, symbols - plain), kinds[124], kinds[32], kinds[44],
                               kinds[46], kinds[10] + 1]) / max(1, len(data)))
    repeated = sum(map(str.__eq__, words, words[1:])) / max(1, len(words))
    out[CONTENT_BUCKETS:] = (1.0, float(bool(words)), repeated, np.count_nonzero(kinds) / 100, *shares)
    return out


def metadata_features(size: int, source: str | None, lang: str | None) -> np.ndarray:
    """What is known about the page besides its text: where it comes from, its language and size."""
    out = np.zeros(METADATA_BUCKETS + 3, np.float32)
    for name in (f"source={source}", f"lang={lang}"):
        out[zlib.crc32(name.encode("utf-8", "replace")) % METADATA_BUCKETS] = 1.0
    scale = np.log10(max(1, size)) / 5
    out[METADATA_BUCKETS:] = (1.0, scale, scale * scale)
    return out


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.3, steps: int = 15) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression, by Newton's method."""
    x, w = x.astype(np.float64), np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def _sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class QualityModel:
    """Weights of both views and of their calibrated combination (bias, content, metadata)."""

    content: np.ndarray
    metadata: np.ndarray
    combination: np.ndarray

    def scores(self, content: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        views = np.stack([np.ones(len(content)), np.clip(content @ self.content, -12, 12),
                          np.clip(metadata @ self.metadata, -12, 12)], axis=1)
        return _sigmoid(views @ self.combination)


def label_for_other(views: dict[str, np.ndarray], weights: dict[str, np.ndarray], sure: float) -> dict[str, np.ndarray]:
    """What documents that one view is sure about say about the other view's weights.

    For each view and label: the number of documents, their gradient and their curvature, in one row.
    """
    sums = {}
    for view, other in (VIEWS, VIEWS[::-1]):
        belief, x = _sigmoid(views[view] @ weights[view]), views[other].astype(np.float64)
        for label, picked in ((0, belief <= 1 - sure), (1, belief >= sure)):
            own = x[picked]
            gradient = own.T @ (label - _sigmoid(own @ weights[other]))
            sums[f"{other}_{label}"] = np.concatenate([[len(own)], gradient, (own.T @ own).reshape(-1)])
    return sums


def co_train(content: np.ndarray, metadata: np.ndarray, labels: np.ndarray,
             unlabelled: Callable[[dict[str, np.ndarray]], dict[str, np.ndarray]], rounds: int = 3,
             ridge: float = 0.3) -> QualityModel:
    """Fits both views to ``labels`` (0 or 1) and to what ``unlabelled`` documents add, given the weights so far.

    The documents labelled by the other view weigh as much together as the
    labelled ones of that label, however many there are.  A step assumes the
    largest curvature that a logistic regression can have, so it can't overshoot.
    """
    held = np.arange(len(labels)) % 4 == 0
    views = {"content": content.astype(np.float64), "metadata": metadata.astype(np.float64)}
    known = labels[~held]
    weights = {v: _fit_logistic(x[~held], known, ridge) for v, x in views.items()}
    for _ in range(rounds):
        found, steps = unlabelled(weights), {}
        for v, x in views.items():
            own, n = x[~held], x.shape[1]
            gradient = own.T @ (known - _sigmoid(own @ weights[v])) - ridge * weights[v]
            curvature = own.T @ own / 4 + ridge * np.eye(n)
            for label in (0, 1):
                sums = found[f"{v}_{label}"]
                scale = (known == label).sum() / max(1.0, sums[0])
                gradient += scale * sums[1:n + 1]
                curvature += scale * sums[n + 1:].reshape(n, n) / 4
            steps[v] = np.linalg.solve(curvature, gradient)
        weights = {v: w + steps[v] for v, w in weights.items()}
    logits = np.stack([np.ones(held.sum()), *(np.clip(views[v][held] @ weights[v], -12, 12) for v in VIEWS)], axis=1)
    return QualityModel(weights["content"], weights["metadata"], _fit_logistic(logits, labels[held], ridge=1.0))


def _view_columns(docs: DataFrame) -> list[Column]:
    """Text and metadata; a table without source or language has nulls there."""
    extra = [F.col(c).cast("string").alias(c) if c in docs.columns else F.lit(None).cast("string").alias(c)
             for c in ("source", "lang")]
    return [F.coalesce("text", F.lit("")).alias("text"), *extra]


def _features(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    rows = list(zip(batch["text"], batch["source"], batch["lang"]))
    return (np.stack([content_features(t) for t, _, _ in rows]),
            np.stack([metadata_features(len(t), s, g) for t, s, g in rows]))


def _unpack(batch: pd.DataFrame) -> dict[str, np.ndarray]:
    return {v: np.frombuffer(b"".join(map(bytes, batch[v])), np.float16).reshape(len(batch), -1).astype(np.float32) for v in VIEWS}


def _sum_on_spark(features: DataFrame, weights: dict[str, np.ndarray], sure: float) -> dict[str, np.ndarray]:
    """:func:`label_for_other` over all rows; ever fewer tasks add up the parts, so the driver gets a few."""
    names = [f"{v}_{label}" for v in VIEWS for label in (0, 1)]

    def added(sums: Iterator[dict[str, np.ndarray]]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for found in sums:
            total = {k: total.get(k, 0) + found[k] for k in names}
        if total:
            yield pd.DataFrame({k: [total[k].tobytes()] for k in names})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[dict[str, np.ndarray]]:
        for batch in batches:
            for row in batch.to_dict("records"):
                yield {k: np.frombuffer(row[k], np.float64) for k in names}

    schema = ", ".join(f"{k} binary" for k in names)
    parts = features.select(*VIEWS).mapInPandas(
        lambda batches: added(label_for_other(_unpack(b), weights, sure) for b in batches if len(b)), schema)
    tasks = features.rdd.getNumPartitions()
    while tasks > _MOST_PARTS:
        tasks = -(-tasks // _MOST_PARTS)
        parts = parts.repartition(tasks).mapInPandas(lambda batches: added(read(batches)), schema)
    found = list(read([parts.toPandas()]))
    return {k: sum(f[k] for f in found) for k in names}


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 8_000, sure: float = 0.97) -> QualityModel | None:
    """A model from documents and their labels (``doc_id, quality``).

    About ``max_labelled`` labelled documents are used, picked evenly by a hash,
    and all others as unlabelled ones.  Where labels of one document differ, the
    lower counts, and equal labelled rows count once.  None if there are not
    labels of both kinds.  Texts of any length count as a whole.
    """
    labels = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min("quality").cast("double").alias("label")))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * max_labelled / max(1, labels.count()))
    rows = docs.select("doc_id", *_view_columns(docs)).join(F.broadcast(sample), "doc_id", "left").drop("doc_id")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                found = dict(zip(VIEWS, _features(batch)))
                yield pd.DataFrame({"label": batch["label"], **{v: [r.tobytes() for r in x.astype(np.float16)] for v, x in found.items()}})

    schema, path = "label double, content binary, metadata binary", scratch_path(docs.sparkSession, "quality")
    rows.mapInPandas(describe, schema).write.parquet(path)
    features = docs.sparkSession.read.schema(schema).parquet(path)
    known = features.where(F.col("label").isNotNull()).dropDuplicates().toPandas()
    known = known.sort_values(["content", "metadata", "label"], kind="stable")  # the order of tasks must not matter
    if known["label"].nunique() < 2:
        return None
    others = features.where(F.col("label").isNull())
    return co_train(**_unpack(known), labels=known["label"].to_numpy(float),
                    unlabelled=lambda weights: _sum_on_spark(others, weights, sure))


def quality_score(docs: DataFrame, model: QualityModel | None) -> Column:
    """The probability that a document is good, from 0 to 1.

    Texts that are null or blank score 0.  Without a model all others score 1.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for text, source, lang in batches:
            batch = pd.DataFrame({"text": text, "source": source, "lang": lang})
            if model is None or not len(batch):
                found = np.ones(len(batch))
            else:
                found = model.scores(*_features(batch))
            yield pd.Series(np.where(text.str.strip() == "", 0.0, found))

    return score(*_view_columns(docs))
