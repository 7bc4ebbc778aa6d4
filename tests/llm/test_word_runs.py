"""Runs of repeated words against a search that tries every period."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recoverykit.llm.word_runs import collapse_runs, run_summary, runs_of_texts


def _try_every_period(words, min_words, min_periods):
    found = {}
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(min_words, min_periods * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


_loops = st.builds(lambda unit, n: (unit * n)[:n], st.text("abc", min_size=1, max_size=6), st.integers(1, 45))
_texts = st.lists(st.lists(_loops | st.text("ab", max_size=8), max_size=6).map("".join), min_size=1, max_size=4)


@settings(max_examples=400, deadline=None)
@given(_texts, st.sampled_from([(24, 3), (6, 3), (4, 2), (10, 4)]))
def test_runs_equal_those_of_every_period(texts, limits):
    found = runs_of_texts([list(t) for t in texts], *limits)
    assert [found.get(i, []) for i in range(len(texts))] == [_try_every_period(t, *limits) for t in texts]


def test_long_loops_and_passages_that_texts_share():
    shared = [str(i) for i in range(40)]
    texts = [["x"] * 30_000, shared, [str(i % 900) for i in range(30_000)], shared, shared * 2]
    assert runs_of_texts(texts, 24, 3) == {0: [(0, 30_000, 1)], 2: [(0, 30_000, 900)]}


def test_odd_rows(spark, odd_docs):
    loop = "go on\x0band so " * 12
    rows = odd_docs.withColumnRenamed("score", "runs").unionByName(
        spark.createDataFrame([(20, loop, None, None, None), (20, loop, None, None, None)],
                              "doc_id long, text string, lang string, source string, runs string"))
    found = rows.select("doc_id", "text", "runs", collapse_runs(F.col("text")).alias("found"))
    by_id = {r.doc_id: r.found for r in found.collect()}
    assert by_id[20].runs == [(0, 36, 3)] and by_id[20].collapsed == "go on and so"
    assert all(by_id[i] == ([], "") for i in (3, 4, 5)) and by_id[6].collapsed == "!!! ???"
    summary = {r.doc_id: r for r in found.select("doc_id", *run_summary(F.col("found"))).collect()}
    assert summary[20].n_runs == 1 and summary[20].exponent_milli == 12_000
    assert summary[3].n_runs == 0 and summary[3].start is None and summary[3].runs_sha256 == summary[6].runs_sha256
    assert rows.limit(0).select(collapse_runs(F.col("text"))).count() == 0


def test_the_run_with_most_periods_is_reported(spark):
    words = ["a"] * 24 + ["b"] + ["c", "d"] * 24 + ["e"] + ["f"] * 24  # 24 periods each
    row = spark.createDataFrame([(" ".join(words),)], "text string").select(collapse_runs(F.col("text")).alias("found"))
    best = row.select(*run_summary(F.col("found"))).first()
    assert (best.n_runs, best.start, best.length, best.period, best.exponent_milli) == (3, 0, 24, 1, 24_000)
