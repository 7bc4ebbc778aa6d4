"""Main text of pages: held-out made-up pages, pages written by hand, and odd ones."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from recoverykit.llm.boosted_trees import fit_boosted_trees
from recoverykit.llm.main_text import extract_main_text, fit_page_model, main_texts
from recoverykit.llm.page_tree import Forest, parse_page
from recoverykit.llm.training_pages import MARK, marked_pages


@pytest.fixture(scope="module")
def model():
    return fit_page_model()


def test_held_out_pages(model):
    pages = marked_pages(300, seed=7)
    expected = [" ".join(t for t in parse_page(page).text if MARK in t) for page in pages]
    found = main_texts(pages, model)
    assert np.mean([a == b for a, b in zip(found, expected)]) > 0.95
    shared = sum((Counter(a.split()) & Counter(b.split())).total() for a, b in zip(found, expected))
    assert shared / sum(len(t.split()) for t in found) > 0.99
    assert shared / sum(len(t.split()) for t in expected) > 0.98


# Both pages and all their texts are made up.
NEWS = """<html><head><title>River rises</title><script>if (a<b) x("<p>no</p>")</script></head><body>
<div id="page"><header class="site-header"><a href="/">The Daily Example</a></header>
<ul class="main-nav"><li><a href="/a">News</a><li><a href="/b">Sport</a><li><a href="/c">Weather</a></ul>
<div class="cookie-banner">We use cookies to improve this site. By going on you agree.</div>
<div class="content"><h1>River rises &amp; falls</h1><p>The river <b>rose</b> by two
 metres&nbsp;overnight.<p>Nobody was hurt,<br>the mayor said.</p>
<div class="ad">Buy new boots today. They are very good boots.</div>
<ul><li>Bridge closed</li><li>Trains late</li></ul><p>More rain is due on Friday, forecasters said.</div>
<div class="comments"><h3>Comments</h3><div class="comment"><p>I have lived here for forty years and never saw the water as high
as this, and nobody told us anything about it.</p></div></div>
<div class="sidebar"><h3>Most read</h3><a href="/1">Cat found</a></div></div><footer>&copy; Example Press</footer></body></html>"""
NEWS_TEXT = ("River rises & falls The river rose by two metres overnight. Nobody was hurt, the mayor said. "
             "Bridge closed Trains late More rain is due on Friday, forecasters said.")


def test_a_page_written_by_hand(model):
    assert main_texts([NEWS, NEWS.replace('class="content"', 'class="post-body"')], model) == [NEWS_TEXT] * 2


def test_no_kept_node_below_a_dropped_one(model):
    forest = Forest([parse_page(page) for page in marked_pages(40, seed=3)])
    chance = np.random.default_rng(0).uniform(0.3, 1, len(forest.parent))
    path = forest.along_path(np.log(chance))
    assert (path <= path[forest.parent] + 1e-9).all()
    at = 17
    by_hand = 0.0
    while True:
        by_hand += np.log(chance[at])
        if forest.root[at]:
            break
        at = forest.parent[at]
    assert path[17] == pytest.approx(by_hand)


def test_odd_pages(spark, model):
    nested = "<div>" * 3_000 + "deep" + "</div>" * 3_000
    pages = [None, "", "   ", "<", "<p", "<a href='", "</p></div></html>", "<!-- open", "<script>var a", "\x00<table><td>a<td>b",
             NEWS, NEWS, NEWS[:900], nested]
    table = spark.createDataFrame([(i, p, "x") for i, p in enumerate(pages)], "page_id long, html string, text string")
    found = [r.found for r in table.select("page_id", extract_main_text(F.col("html"), model).alias("found")).orderBy("page_id").collect()]
    assert found[:9] == ["" if p != "<" else found[3] for p in pages[:9]] and all(t is not None for t in found)
    assert found[10] == found[11] == NEWS_TEXT and NEWS_TEXT.startswith(found[12][:60])
    assert table.limit(0).select(extract_main_text(F.col("html"), model)).count() == 0


def test_a_very_long_page_is_read_whole(model):
    paragraphs = [f"Paragraph number {i} of a very long story about nothing." for i in range(30_000)]
    page = "<body><nav><a href='/'>Home</a></nav><article>" + "".join(f"<p>{p}</p>" for p in paragraphs) + "</article></body>"
    assert main_texts([page], model) == [" ".join(paragraphs)]


def test_trees_learn_a_rule_of_two_features():
    rows = np.random.default_rng(1).uniform(size=(3_000, 3)).astype(np.float32)
    labels = (rows[:, 0] > 0.5) ^ (rows[:, 2] > 0.3)
    trees = fit_boosted_trees(rows[:2_000], labels[:2_000], trees=40)
    assert np.mean((trees.chance(rows[2_000:]) > 0.5) == labels[2_000:]) > 0.96
