"""Stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words that repeats with a period of so many
words and cannot be extended without breaking it.  Runs are read from an
enhanced suffix array (the suffix array, its inverse and the lengths of common
prefixes), without building a tree:

* Suffixes with a common prefix of ``depth`` words are neighbours in the array
  and form an interval, whose parts go on with different words.
* If a suffix starts ``depth`` words before or after another one of its
  interval, in another part, both begin a square: the same ``depth`` words
  twice, not followed by the word that would repeat again.  It is enough to
  look for partners of the suffixes in the smaller part, by their places in
  the inverse array, so a text of n words needs n log n looks at most.
* Every run ends in exactly one such square.  Rotating it to the left, word by
  word, as long as the words agree gives the whole run.

Texts of a batch share one array; a mark of its own ends each text, so no
prefix reaches from one into the next.  Null and empty texts and texts
without words have no runs; a very long text is searched as a whole.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
MIN_WORDS = 24
MIN_PERIODS = 3
_BATCH_WORDS = 200_000


def suffix_array(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array and its inverse; ``codes`` must hold unique marks so that no suffix starts another."""
    order = np.argsort(codes, kind="stable")
    place = np.empty(len(codes), np.int64)
    place[order] = _first_of_equals(codes[order])
    step, open_ = 1, _shared(place, np.arange(len(codes)))
    while len(open_):
        # Suffixes alike in their first words are ordered by what follows them.
        after = place[open_ + step]
        order = np.lexsort((after, place[open_]))
        open_, after, group = open_[order], after[order], place[open_][order]
        new = np.concatenate([[True], (group[1:] != group[:-1]) | (after[1:] != after[:-1])])
        at = np.arange(len(open_))
        place[open_] = group + np.maximum.accumulate(np.where(new, at, 0)) - _first_of_equals(group)
        open_, step = _shared(place, open_), 2 * step
    array = np.empty(len(codes), np.int64)
    array[place] = np.arange(len(codes))
    return array, place


def _first_of_equals(values: np.ndarray) -> np.ndarray:
    """For sorted values, the position of each one's first equal."""
    new = np.concatenate([[True], values[1:] != values[:-1]])
    return np.maximum.accumulate(np.where(new, np.arange(len(values)), 0))


def _shared(place: np.ndarray, among: np.ndarray) -> np.ndarray:
    return among[np.bincount(place[among], minlength=len(place))[place[among]] > 1]


def common_prefixes(codes: np.ndarray, array: np.ndarray, place: np.ndarray) -> list[int]:
    """Per suffix in the array's order, how many words it has in common with the one before it."""
    words, before = codes.tolist(), np.concatenate([[-1], array[:-1]])[place].tolist()
    lengths, length = [0] * len(words), 0
    for start, other in enumerate(before):
        if other < 0:
            length = 0
            continue
        while words[start + length] == words[other + length]:
            length += 1
        lengths[start] = length
        length -= length > 0
    return np.asarray(lengths)[array].tolist()


def _interval_borders(depths: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For the border before each suffix, the interval it splits: the first suffix, and the one after the last."""
    first, end, stack = [0] * len(depths), [len(depths)] * len(depths), [0]
    for at in range(1, len(depths)):
        depth = depths[at]
        while len(stack) > 1 and depths[stack[-1]] > depth:
            end[stack.pop()] = at
        first[at] = stack[-1]
        stack.append(at)
    return np.asarray(first), np.asarray(end)


def last_squares(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that the next word does not carry on."""
    array, place = suffix_array(codes)
    depths = common_prefixes(codes, array, place)
    first, end = _interval_borders(depths)
    border = np.arange(len(codes))
    depth = np.asarray(depths)
    used = depth > 0
    first, end, border, depth = first[used], end[used], border[used], depth[used]
    left = border - first <= end - border  # the smaller part lies before the border
    low, size = np.where(left, first, border), np.where(left, border - first, end - border)
    other_low, other_end = np.where(left, border, first), np.where(left, end, border)
    starts, periods = [], []
    cuts = np.searchsorted(np.cumsum(size), np.arange(0, size.sum() + 1, 4 * _BATCH_WORDS)[1:])
    for part in np.split(np.arange(len(size)), cuts):
        of = np.repeat(part, size[part])
        within = np.arange(len(of)) - np.repeat(np.cumsum(size[part]) - size[part], size[part])
        suffix = array[low[of] + within]
        for shift in (depth[of], -depth[of]):
            partner = suffix + shift
            inside = (partner >= 0) & (partner < len(codes))
            at = place[np.where(inside, partner, 0)]
            found = inside & (at >= other_low[of]) & (at < other_end[of])
            starts.append(np.minimum(suffix, partner)[found])
            periods.append(depth[of][found])
    return np.concatenate(starts), np.concatenate(periods)


def _rotate(codes: np.ndarray, start: int, period: int) -> int:
    """Where the run begins that ends in the square at ``start``."""
    look = 64
    while start > 0:
        low = max(0, start - look)
        differ = np.flatnonzero(codes[low:start] != codes[low + period:start + period])
        if len(differ):
            return low + int(differ[-1]) + 1
        start, look = low, 2 * look
    return start


def find_runs(codes: np.ndarray, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs in ``codes``, in order."""
    starts, periods = last_squares(codes)
    missing = np.maximum(min_words, min_periods * periods) - 2 * periods  # words still to come on the left
    for back in range(1, 17):
        alike = codes[np.maximum(starts - back, 0)] == codes[np.maximum(starts - back, 0) + periods]
        keep = (missing < back) | (starts >= back) & alike
        starts, periods, missing = starts[keep], periods[keep], missing[keep]
    found: dict[tuple[int, int], int] = {}
    for square, period, need in zip(starts.tolist(), periods.tolist(), missing.tolist()):
        start = _rotate(codes, square, period)
        if square - start >= need:  # a multiple of the smallest period spans the same words
            span = start, square + 2 * period - start
            found[span] = min(period, found.get(span, period))
    return sorted((start, length, period) for (start, length), period in found.items())


def _repeats_passage(codes: np.ndarray, text: np.ndarray, words: int) -> np.ndarray:
    """The texts in which a passage of ``words`` words occurs twice; by chance a few others."""
    value, width = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 1
    value ^= value >> np.uint64(29)
    while width < words:
        shift = min(width, words - width)
        value = value[:-shift] * np.uint64(0xD6E8FEB86659FD93) + value[shift:]
        value ^= value >> np.uint64(32)
        width += shift
    inside = text[:len(value)] == text[words - 1:]
    value, text = value[inside], text[:len(value)][inside]
    order = np.argsort(value, kind="stable")  # equal passages stay in the order of their texts
    value, text = value[order], text[order]
    return np.unique(text[1:][(value[1:] == value[:-1]) & (text[1:] == text[:-1])])


def runs_of_texts(texts: list[list[str]], min_words: int, min_periods: int) -> dict[int, list[tuple[int, int, int]]]:
    """The runs of each text (a list of words) that has any, by the text's position."""
    numbers: defaultdict[str, int] = defaultdict(count().__next__)
    coded = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in texts]
    sizes = np.array([len(c) for c in coded])
    # A run goes on for this many words after its first period, and so do the words one period later.
    passage = min_words - min_words // min_periods
    if sizes.sum() < passage:
        return {}
    chosen = _repeats_passage(np.concatenate(coded), np.repeat(np.arange(len(texts)), sizes), passage)
    if not len(chosen):
        return {}
    marks = len(numbers) + np.arange(len(chosen))
    codes = np.concatenate([part for i, mark in zip(chosen, marks) for part in (coded[i], [mark])])
    begins = np.concatenate([[0], np.cumsum(sizes[chosen] + 1)])
    found: dict[int, list[tuple[int, int, int]]] = {}
    for start, length, period in find_runs(codes, min_words, min_periods):
        at = int(np.searchsorted(begins, start, side="right")) - 1
        found.setdefault(int(chosen[at]), []).append((start - int(begins[at]), length, period))
    return found


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words, joined by spaces, less those that only repeat the first period of a run."""
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [w for w, k in zip(words, keep.tolist()) if k]
    return " ".join(words)


def _in_batches(texts: pd.Series) -> Iterator[list[list[str]]]:
    split, held, size = re.compile(WORD).findall, [], 0
    for text in texts:
        held.append(split(text or ""))
        size += len(held[-1])
        if size >= _BATCH_WORDS:
            yield held
            held, size = [], 0
    yield held


def collapse_runs(text: Column, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> Column:
    """A struct for each text: its ``runs`` (word number ``start``, ``length`` and ``period`` in words), in
    order, and its words with each run cut down to its first period (``collapsed``)."""
    @F.pandas_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def collapse(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs, collapsed = [], []
            for texts in _in_batches(batch):
                found = runs_of_texts(texts, min_words, min_periods)
                for i, words in enumerate(texts):
                    own = found.get(i, [])
                    runs.append([{"start": s, "length": n, "period": p} for s, n, p in own])
                    collapsed.append(without_repeats(words, own))
            yield pd.DataFrame({"runs": runs, "collapsed": collapsed})

    return collapse(text)


def run_summary(text: Column) -> list[Column]:
    """Columns on the runs of each text: their number, the one with the most periods, and digests.

    ``runs_sha256`` covers all runs, ``collapsed_sha256`` the text without
    repeats.  Ties go to the run that starts first, then to the smaller period.
    """
    runs = text["runs"]
    best = F.array_min(F.transform(runs, lambda r: F.struct(
        (-r["length"] / r["period"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"),
        r["length"].alias("length"))))
    lines = F.transform(runs, lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return [
        F.size(runs).cast("long").alias("n_runs"), *[best[c].alias(c) for c in ("start", "length", "period")],
        F.floor(1000 * best["length"] / best["period"]).alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2(text["collapsed"], 256).alias("collapsed_sha256")]
