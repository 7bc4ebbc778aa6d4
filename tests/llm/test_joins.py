"""Similarity joins against brute force, with hot groups and odd rows."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from recoverykit.llm import bucket_links
from recoverykit.llm.lattice_dedup import near_duplicate_vectors, nearest_e8
from recoverykit.llm.ngram_join import banding, keep_first_similar, ngram_hashes, similar_documents


def _grams(text: str | None) -> frozenset:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    if not words:
        return frozenset([text] if text and text.strip() else [])
    return frozenset(" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def _components(ids: list, linked: list[set[int]]) -> list:
    """The smallest id of each row's component, by a plain search."""
    out = [None] * len(ids)
    for start in range(len(ids)):
        if out[start] is None:
            seen, todo = {start}, [start]
            while todo:
                new = linked[todo.pop()] - seen
                seen |= new
                todo += new
            for i in seen:
                out[i] = min(ids[j] for j in seen)
    return out


@pytest.mark.parametrize("length", [150, 240, 600])  # the longer the texts, the closer their near copies
def test_document_classes_equal_brute_force(spark, prose, monkeypatch, length):
    monkeypatch.setattr(bucket_links, "BLOCK", 8)
    rows = []
    for group, size in ((0, 40), (1, 3), (2, 2)):
        base = prose(group, length).split()
        for i in range(size):  # near copies: one word differs, some are exact
            words = list(base)
            words[(i // 2 * 7) % length] = f"changed{i // 2}"
            rows.append((len(rows), " ".join(words)))
    rows += [(len(rows) + i, prose(100 + i, 60)) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    grams = [_grams(t) for _, t in rows]
    linked = [{j for j, b in enumerate(grams) if i != j and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(grams)]
    classes = _components([i for i, _ in rows], linked)
    found = {r.doc_id: r for r in similar_documents(docs).collect()}
    assert [found[i].n_links for i, _ in rows] == [len(v) for v in linked]
    assert [found[i].class_id for i, _ in rows] == classes
    assert sorted(r.doc_id for r in keep_first_similar(docs).collect()) == sorted(set(classes))


def test_odd_documents_join(spark, odd_docs):
    rows = similar_documents(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    links = {r.doc_id: r.n_links for r in rows}
    assert links[1] == links[2] == 2 and all(links[i] == 0 for i in (3, 4, 5, 6, 7, 8, 9))
    kept = keep_first_similar(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count() - 2
    assert similar_documents(odd_docs.limit(0)).count() == 0


def test_ngrams_and_banding():
    assert len(ngram_hashes("one two three four five six")) == 2
    assert (ngram_hashes("One, two; three four FIVE") == ngram_hashes("one two three four five")).all()
    assert len(ngram_hashes(None)) == len(ngram_hashes(" \n")) == 0
    bands, rows = banding(0.8, 0.999)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.999


def test_lattice_points_are_nearest():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 8)) * 2
    point = nearest_e8(x)
    assert (np.abs(2 * point - np.rint(2 * point)) < 1e-9).all() and (point.sum(axis=1) % 2 == 0).all()
    assert (((x - point) ** 2).sum(axis=1) <= 1 + 1e-9).all()  # the covering radius of E8 is 1


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 64))
    vectors = [centres[i % 30 if i < 150 else 0] + rng.normal(size=64) * 0.12 for i in range(260)]
    unit = np.stack(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    odd = [None, [0.0] * 64, [float("nan")] * 64, [None] * 64, [], [float("inf")] + [1.0] * 63]
    table = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    table += [(2000, vectors[5].tolist()), (2000, vectors[5].tolist()), (None, [1.0, 2.0])]
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>")
    rows = near_duplicate_vectors(df).collect()
    assert len(rows) == len(table)
    found = {r.vec_id: r for r in rows}
    copies = linked[:, 5] | (np.arange(260) == 5)
    expected = linked.sum(axis=1) + 2 * copies
    got = np.array([found[i].n_links for i in range(260)])
    assert (got <= expected).all() and got.sum() >= 0.99 * expected.sum()
    components = _components(list(range(260)), [set(np.flatnonzero(row)) for row in linked])
    assert np.mean([found[i].component_id == c for i, c in enumerate(components)]) > 0.98
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))
    assert near_duplicate_vectors(df.limit(0)).count() == 0


def test_vector_links_of_tight_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(bucket_links, "BLOCK", 8)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(3, 64))
    vectors = np.stack([centres[i % 3] + rng.normal(size=64) * (0.02 if i % 4 else 0.2) for i in range(240)])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    expected = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in near_duplicate_vectors(df).collect()}
    got = np.array([found[i] for i in range(240)])
    assert (got <= expected).all() and got.sum() >= 0.98 * expected.sum()


def test_comparisons_grow_with_a_tight_group_not_with_its_square(spark):
    def rows(members: int, others: int = 10) -> int:
        ids = spark.range(members + others).select(
            F.col("id").cast("string").cast("binary").alias("id"), F.lit(members + others).alias("size"),
            F.lit(members).alias("n"), (F.col("id") < members).alias("inside"))
        return bucket_links.block_pairs(ids, 16).count()

    assert rows(8000) < 2.1 * rows(4000)
    assert rows(4000, others=0) == 0


def test_survivor_among_rows_of_equal_id_and_text_does_not_depend_on_partitions(spark):
    docs = spark.createDataFrame([(1, "one two three", f"s{i}") for i in range(20)], "doc_id long, text string, source string")
    kept = {keep_first_similar(docs.repartition(n, "source")).first() for n in (1, 3, 7)}
    assert len(kept) == 1


def test_shared_counts(spark):
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 50, rng.integers(0, 30))).astype(np.uint32) for _ in range(9)]
    expected = [[len(set(a) & set(b)) for b in sets] for a in sets]
    assert (bucket_links.shared_counts(sets) == expected).all()
    assert (bucket_links.shared_counts(sets[:2]) == np.array(expected)[:2, :2]).all()
