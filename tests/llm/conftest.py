"""Small made-up tables with odd rows, for all operators."""

from __future__ import annotations

import random

import pytest


def sentence(rng: random.Random, words: int, vocabulary: str) -> str:
    return " ".join("".join(rng.choice(vocabulary) for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="session")
def prose():
    """Makes up repeatable text of so many words."""
    return lambda seed, words, vocabulary="etaoinshrdlu": sentence(random.Random(seed), words, vocabulary)


@pytest.fixture(scope="session")
def odd_docs(spark, prose):
    """Null and empty texts, nulls everywhere, repeated rows and a column whose name operators use."""
    long_text = prose(1, 6000)
    rows = [(1, prose(2, 80), "en", "a", "x"), (2, prose(2, 80), "en", "a", "x"), (2, prose(2, 80), "en", "a", "x"),
            (3, None, "en", None, None), (4, "", None, "b", None), (None, prose(3, 40), None, None, None),
            (5, "  \n ", "de", "b", "y"), (6, "!!! ???", "de", "b", "y"), (7, long_text, "de", "a", "y"),
            (8, "one two", "en", "a", "y"), (9, "É̀ ß 日本 \U0001F600", "de", "c", "z")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string").coalesce(2)
