"""The main text of web pages, found by boosted trees over the nodes of the page.

A gradient-boosted classifier sees each node of a page (its tag, the words in
its class and id, how dense text and links are below it, how deep it lies and
how it compares with its siblings) and says how likely it holds main text,
given that its parent does.  A node's chance is its parent's times its own, so
it never exceeds that of an ancestor, and keeping the nodes with a chance of a
half or more can't keep a node without its ancestors or drop one and keep what
is below it.

The classifier is trained on a bounded number of pages with marked text; its
trees are small and go to the tasks, which read every page as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from recoverykit.llm.boosted_trees import BoostedTrees, fit_boosted_trees
from recoverykit.llm.page_tree import Forest, parse_page
from recoverykit.llm.training_pages import MARK, marked_pages

_BATCH_CHARS = 4 << 20


@dataclass(frozen=True)
class PageModel:
    """``names``: the column of each word that elements of the training pages carry as class, id or role."""

    names: dict[str, int]
    trees: BoostedTrees


def fit_page_model(pages: Sequence[str] | None = None, trees: int = 120) -> PageModel:
    """Trains on ``pages``, in which runs of main text start with ``MARK`` (default: 1,200 made-up pages)."""
    forest = Forest([parse_page(page) for page in (marked_pages(1_200) if pages is None else pages)])
    names = {name: i for i, name in enumerate(sorted({n for stems in forest.names for n in stems}))}
    main = forest.subtree_sum(np.array([MARK in text for text in forest.text])) > 0
    # A node below one without main text is settled, as is text that is all its element holds.
    undecided = main[forest.parent] & ~forest.root & ~forest.only_child_text()
    return PageModel(names, fit_boosted_trees(forest.features(names)[undecided], main[undecided], trees))


def main_texts(pages: Sequence[str | None], model: PageModel) -> list[str]:
    """The main text of each page, blocks in page order and joined by a space."""
    forest = Forest([parse_page(page or "") for page in pages])
    judged = ~forest.root & ~forest.only_child_text()
    chance = np.ones(len(judged))
    chance[judged] = model.trees.chance(forest.features(model.names)[judged])
    kept = forest.along_path(np.log(np.maximum(chance, 1e-9))) >= np.log(0.5)
    texts = []
    for begin, end in zip(forest.begins[:-1].tolist(), forest.begins[1:].tolist()):
        texts.append(" ".join(t for t, k in zip(forest.text[begin:end], kept[begin:end].tolist()) if k and t))
    return texts


def extract_main_text(html: Column, model: PageModel) -> Column:
    """The main text of each page.

    Null and empty pages and pages without main text give an empty text; a
    page of any length is read whole; equal pages give equal texts.
    """
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found, held, size = [], [], 0
            for page in batch:
                held.append(page)
                size += len(page or "")
                if size >= _BATCH_CHARS:
                    found += main_texts(held, model)
                    held, size = [], 0
            yield pd.Series(found + (main_texts(held, model) if held else []), dtype=object)

    return extract(html)
