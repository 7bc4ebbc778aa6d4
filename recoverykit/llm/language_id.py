"""Language identification with hyperdimensional profiles of letter n-grams.

Every letter has a fixed pseudo-random vector of +1 and -1.  An n-gram's
vector binds those of its letters: each is rotated by its place, then all are
multiplied.  A document's profile bundles (sums) the vectors of its n-grams, a
language's prototype bundles the profiles of labelled documents, and a
document belongs to the language whose prototype has the highest cosine with
its profile (Joshi, Halseth and Kanerva, "Language geometry using random
indexing", 2016).  Profiles without common n-grams have a cosine near 0, so a
longer text that is no closer to any language than chance allows is most
likely in none of them (:func:`is_unlike_all`).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NGRAM = 3
DIMENSIONS = 1024
UNKNOWN = "und"
MIN_LETTERS = 40
_CHUNK = 1 << 20


def _is_letter() -> np.ndarray:
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


class Profiler:
    """Builds profiles; keeps at most ``cache_rows`` n-gram vectors."""

    def __init__(self, dimensions: int = DIMENSIONS, cache_rows: int = 40_000):
        self.dimensions, self.cache_rows = dimensions, cache_rows
        self.letters: dict[int, np.ndarray] = {}
        self.letter = _is_letter()
        self._forget()

    def _forget(self) -> None:
        self.codes = np.empty(0, np.int64)  # known n-grams, sorted
        self.at = np.empty(0, np.int64)  # and the row of each in vectors
        self.vectors = np.empty((1024, self.dimensions), np.float32)

    def _letter_vector(self, code: int) -> np.ndarray:
        if code not in self.letters:
            bits = np.random.Generator(np.random.PCG64(zlib.crc32(str(code).encode()))).integers(0, 2, self.dimensions)
            self.letters[code] = (2 * bits - 1).astype(np.float32)
        return self.letters[code]

    def _bind(self, ngram: int) -> np.ndarray:
        bound = np.ones(self.dimensions, np.float32)
        for place in range(NGRAM):
            bound *= np.roll(self._letter_vector(ngram >> (21 * place) & 0x1FFFFF), place)
        return bound

    def _rows(self, codes: np.ndarray) -> np.ndarray:
        """Where the vectors of these sorted n-grams are, after adding missing ones."""
        place = np.searchsorted(self.codes, codes)
        known = place < len(self.codes)
        known[known] = self.codes[place[known]] == codes[known]
        if known.all():
            return self.at[place]
        if len(self.codes) + len(codes) > self.cache_rows:
            self._forget()
            return self._rows(codes)
        new, used = codes[~known], len(self.codes)
        if used + len(new) > len(self.vectors):
            room = np.empty((max(2 * len(self.vectors), used + len(new)), self.dimensions), np.float32)
            room[:used] = self.vectors[:used]
            self.vectors = room
        for i, code in enumerate(new, used):
            self.vectors[i] = self._bind(int(code))
        self.codes = np.insert(self.codes, place[~known], new)
        self.at = np.insert(self.at, place[~known], np.arange(used, used + len(new)))
        return self.at[np.searchsorted(self.codes, codes)]

    def profile(self, text: str | None) -> np.ndarray | None:
        """The text's bundled vector; None for a text without letters."""
        total = None
        for start in range(0, len(text or ""), _CHUNK):
            points = np.frombuffer(text[start:start + _CHUNK].lower().encode("utf-32-le", "surrogatepass"), "<u4")
            letter = self.letter[points]
            if not letter.any():
                continue
            # Runs of other characters count as one word boundary, as do both ends.
            points = np.where(letter, points, 32)
            points = points[letter | np.concatenate([[True], letter[:-1]])].astype(np.int64)
            points = np.concatenate([[32], points, [32]])
            codes = sum(points[place:len(points) - NGRAM + 1 + place] << (21 * place) for place in range(NGRAM))
            codes, counts = np.unique(codes, return_counts=True)
            for i in range(0, len(codes), self.cache_rows // 2):
                rows = self._rows(codes[i:i + self.cache_rows // 2])
                part = counts[i:i + self.cache_rows // 2].astype(np.float32) @ self.vectors[rows]
                total = part if total is None else total + part
        return total


_PROFILERS: dict[int, Profiler] = {}


def profiler(dimensions: int) -> Profiler:
    """The profiler of this Python process."""
    if dimensions not in _PROFILERS:
        _PROFILERS[dimensions] = Profiler(dimensions)
    return _PROFILERS[dimensions]


def _unit(vector: np.ndarray) -> np.ndarray:
    return vector / max(float(np.linalg.norm(vector)), 1e-9)


def learn_prototypes(labelled: DataFrame, dimensions: int = DIMENSIONS,
                     max_documents: int = 4_000) -> dict[str, np.ndarray]:
    """A unit vector for each language, from rows ``text, lang``.

    About ``max_documents`` different texts a language are used at most, picked
    evenly by a hash; repeated texts count once and rows without a label not at all.
    """
    labelled = labelled.select("text", F.col("lang").cast("string").alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r.lang: r.texts for r in labelled.groupBy("lang").agg(
        F.approx_count_distinct(F.xxhash64("text"), 0.02).alias("texts")).collect()}
    if not counts:
        return {}
    part = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    keep = F.lit(False)
    for lang, n in counts.items():
        keep = keep | ((F.col("lang") == lang) & (part < max_documents / n))

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        build, sums = profiler(dimensions), {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                if (vector := build.profile(text)) is not None:
                    sums[lang] = sums.get(lang, 0) + _unit(vector).astype(np.float64)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "bundle": [v.tolist() for v in sums.values()]})

    # The sample is small, so a few tasks hold it and send one vector a language each.
    parts = labelled.where(keep).dropDuplicates().repartition(12).mapInPandas(bundle, "lang string, bundle array<double>").collect()
    prototypes: dict[str, np.ndarray] = {}
    for r in parts:
        prototypes[r.lang] = prototypes.get(r.lang, 0) + np.asarray(r.bundle)
    return {lang: _unit(v).astype(np.float32) for lang, v in sorted(prototypes.items())}


def chance_cosine(languages: int, dimensions: int = DIMENSIONS, risk: float = 0.01) -> float:
    """The cosine that a random profile's nearest of so many prototypes exceeds with probability ``risk``.

    Cosines of random profiles are normal with a deviation of 1 / sqrt(dimensions).
    """
    return NormalDist().inv_cdf(1 - risk / languages) / dimensions ** 0.5


def predict_language(text: Column, prototypes: dict[str, np.ndarray], dimensions: int = DIMENSIONS) -> Column:
    """A struct ``lang, score`` for each text: the nearest prototype and its cosine, 0 if that is negative.

    Null texts, texts without a letter, and all texts if there are no prototypes
    get language ``und`` and score 0.  Texts of any length count as a whole.
    """
    names = list(prototypes)
    matrix = np.stack([prototypes[n] for n in names]) if names else None

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        build = profiler(dimensions)
        for batch in batches:
            found = []
            for text in batch:
                vector = build.profile(text) if names else None
                if vector is None:
                    found.append((UNKNOWN, 0.0))
                    continue
                cosines = matrix @ _unit(vector)
                best = int(cosines.argmax())
                found.append((names[best], min(1.0, max(0.0, float(cosines[best])))))
            yield pd.DataFrame(found, columns=["lang", "score"])

    return predict(text)


def is_unlike_all(text: Column, score: Column, languages: int, dimensions: int = DIMENSIONS,
                  min_letters: int = MIN_LETTERS) -> Column:
    """True for texts no nearer to their best of so many prototypes than chance allows.

    Texts with fewer than ``min_letters`` letters are too short to tell, so this is false for them.
    """
    letters = F.length(F.regexp_replace(F.coalesce(text, F.lit("")), r"\P{L}+", ""))
    return (score <= chance_cosine(languages, dimensions)) & (letters >= min_letters)
