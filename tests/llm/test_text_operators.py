"""Language identification, quality, fingerprints and packing on small tables."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recoverykit.llm import language_id, multiset_hash, packing, quality
from recoverykit.llm.tokens import default_tokenizer_path, encoder


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=" \n\t\x1c　ab'é.1日<|endoftext|>", max_size=40))
def test_encoding_in_parts_equals_encoding_at_once(text):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(default_tokenizer_path()).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder(default_tokenizer_path()).encode(text), "<u4").tolist() == whole


def test_languages_of_held_out_texts(spark, prose):
    letters = {"aa": "aeioulmn", "bb": "krstzuei", "cc": "bdgpqvwy"}
    rows = [(i, prose(f"{g}{i}", 30, v), g) for g, v in letters.items() for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = language_id.learn_prototypes(docs.where("doc_id < 40"))
    found = docs.where("doc_id >= 40").select("lang", language_id.predict_language(F.col("text"), known).alias("p"))
    assert all(r.lang == r.p.lang and 0 <= r.p.score <= 1 for r in found.collect())


def test_language_of_odd_texts(spark, odd_docs):
    known = language_id.learn_prototypes(odd_docs)
    found = odd_docs.select("doc_id", language_id.predict_language(F.col("text"), known).alias("p")).collect()
    by_id = {r.doc_id: r.p for r in found}
    assert len(found) == odd_docs.count()
    assert all(by_id[i] == (language_id.UNKNOWN, 0.0) for i in (3, 4, 5, 6))
    assert by_id[1].lang in ("en", "de") and by_id[9].lang in ("en", "de")
    assert language_id.learn_prototypes(odd_docs.limit(0)) == {}
    untrained = odd_docs.select(language_id.predict_language(F.col("text"), {}).alias("p")).collect()
    assert {r.p.lang for r in untrained} == {language_id.UNKNOWN}


def test_every_text_with_a_letter_has_a_language(spark, prose):
    rows = [(prose(f"{v}{i}", 30, v), v[:2]) for v in ("aeioulmn", "bdgpqvwy") for i in range(20)]
    known = language_id.learn_prototypes(spark.createDataFrame(rows, "text string, lang string"))
    texts = spark.createDataFrame([(t,) for t in ("A.", "Жизнь", "é", "x" * 200_000, "д" * 60, "7 b")], "text string")
    found = texts.select("text", language_id.predict_language(F.col("text"), known).alias("p"))
    found = found.withColumn("unlike", language_id.is_unlike_all(F.col("text"), F.col("p.score"), len(known))).collect()
    assert all(r.p.lang in ("ae", "bd") and 0 <= r.p.score <= 1 for r in found)
    unlike = {r.text: r.unlike for r in found}
    assert not unlike["A."] and not unlike["Жизнь"] and unlike["д" * 60]


def test_a_language_whose_label_lies_on_one_repeated_text(spark, prose):
    rows = [(prose(0, 30, "bdgpqvwy"), "bb")] * 3_000 + [(prose(i, 30, "aeioulmn"), "aa") for i in range(50)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    known = language_id.learn_prototypes(docs, max_documents=10)
    assert set(known) == {"aa", "bb"}


def test_profile_is_the_bundle_of_bound_letters():
    build = language_id.Profiler(64)
    letter = lambda c: build._letter_vector(ord(c))
    expected = sum(letter(a) * np.roll(letter(b), 1) * np.roll(letter(c), 2) for a, b, c in (" ab", "ab ", "b c", " c "))
    assert np.allclose(build.profile("Ab, c"), expected)


def test_quality_on_held_out_labels(spark, prose):
    # Good texts are plain; bad ones are made up of shouted or repeated words.
    rows, labels = [], []
    for i in range(400):
        text, bad = prose(i, 40), i % 4 == 0
        if bad:
            text = " ".join(w.upper() + "!!" for w in text.split()) if i % 8 else " ".join([text.split()[0]] * 40)
        rows.append((i, text, "s", "en"))
        if i < 200:
            labels.append((i, 0 if bad else 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    model = quality.fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    found = docs.where("doc_id >= 200").select("doc_id", quality.quality_score(docs, model).alias("p")).collect()
    assert np.mean([(r.p < 0.5) == (r.doc_id % 4 == 0) for r in found]) > 0.97


def test_sums_over_all_unlabelled_documents_equal_those_in_memory(spark):
    rng = np.random.default_rng(0)
    views = {"content": rng.normal(size=(500, 5)).astype(np.float16), "metadata": rng.normal(size=(500, 3)).astype(np.float16)}
    weights = {v: rng.normal(size=x.shape[1]) for v, x in views.items()}
    table = spark.createDataFrame([tuple(views[v][i].tobytes() for v in quality.VIEWS) for i in range(500)],
                                  "content binary, metadata binary").repartition(40)
    found = quality._sum_on_spark(table, weights, 0.8)
    whole = quality.label_for_other({v: x.astype(np.float32) for v, x in views.items()}, weights, 0.8)
    assert all(np.allclose(found[k], whole[k]) and whole[k][0] > 0 for k in whole)


def test_unlabelled_documents_teach_the_other_view():
    # Made-up views: the metadata tells the label; the content does so by a second sign that no labelled document has.
    rng = np.random.default_rng(1)
    truth = rng.integers(0, 2, 4_000)
    side = 2.0 * truth - 1
    metadata = np.stack([np.ones(4_000), 4 * side], axis=1)
    content = np.stack([np.ones(4_000), np.zeros(4_000), side], axis=1)
    labelled = slice(0, 80)
    content[labelled, 2], content[labelled, 1] = 0, side[labelled]
    sums = lambda weights: quality.label_for_other({"content": content[80:], "metadata": metadata[80:]}, weights, 0.9)
    model = quality.co_train(content[labelled], metadata[labelled], truth[labelled].astype(float), sums)
    assert model.content[2] > 0.5
    none = {k: np.zeros_like(v) for k, v in sums({"content": np.zeros(3), "metadata": np.zeros(2)}).items()}
    alone = quality.co_train(content[labelled], metadata[labelled], truth[labelled].astype(float), lambda weights: none)
    assert abs(alone.content[2]) < 1e-9


def test_quality_of_odd_rows(spark, odd_docs):
    no_labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    assert quality.fit_quality(odd_docs, no_labels) is None
    scores = {r.doc_id: r.p for r in odd_docs.select("doc_id", quality.quality_score(odd_docs, None).alias("p")).collect()}
    assert scores[3] == scores[4] == scores[5] == 0 and scores[1] == 1
    labels = spark.createDataFrame([(1, 1), (6, 0), (7, 1), (8, 0), (9, 0), (2, 1), (4, 0), (5, 0)], "doc_id long, quality int")
    model = quality.fit_quality(odd_docs, labels)
    assert all(0 <= r.p <= 1 for r in odd_docs.select(quality.quality_score(odd_docs, model).alias("p")).collect())


def test_fingerprints_add_up_in_any_order(spark):
    df = spark.createDataFrame([("a b\nc d e\nx", "c d e\na b", "x", "a b\nc e d\nx")], "t string, u string, v string, w string")
    f = {c: multiset_hash.fingerprint(F.col(c)) for c in "tuvw"}
    text = multiset_hash.as_text
    r = df.select((text(multiset_hash.combine(f["u"], f["v"])) == text(f["t"])).alias("added"),
                  (text(multiset_hash.remove(f["t"], f["v"])) == text(f["u"])).alias("removed"),
                  (text(f["t"]) == text(f["w"])).alias("reordered_words")).first()
    assert r.added and r.removed and not r.reordered_words


def test_likeness_follows_shared_text(spark, prose, odd_docs):
    base, other = prose(1, 300), prose(2, 300)
    df = spark.createDataFrame([(base, base[:len(base) * 2 // 3] + other[:len(base) // 3], other)], "a string, b string, c string")
    f = {c: multiset_hash.fingerprint(F.col(c)) for c in "abc"}
    r = df.select(multiset_hash.likeness(f["a"], f["b"]).alias("near"), multiset_hash.likeness(f["a"], f["c"]).alias("far"),
                  multiset_hash.likeness(f["a"], f["a"]).alias("same")).first()
    assert 0.4 < r.near < 0.9 and r.far < 0.45 and r.same == 1
    odd = odd_docs.select("text", multiset_hash.as_text(multiset_hash.fingerprint(F.col("text"))).alias("f")).collect()
    by_text = {}
    for row in odd:
        by_text.setdefault(row.text or "", set()).add(row.f)
    assert all(len(v) == 1 for v in by_text.values()) and len({min(v) for v in by_text.values()}) == len(by_text)


def test_likeness_of_a_line_repeated_many_times(spark, prose):
    line, other = "a b\n" * 10_000, prose(5, 300)
    df = spark.createDataFrame([(line, line[:len(line) * 2 // 3] + other)], "a string, b string")
    f = {c: multiset_hash.fingerprint(F.col(c)) for c in "ab"}
    assert df.select(multiset_hash.likeness(f["a"], f["b"])).first()[0] > 0.95


@pytest.mark.parametrize("tiers", [(64, 32, 16), (2048, 1024, 512, 256)])
def test_packing_holds_every_token_once(spark, odd_docs, tiers):
    rows = packing.pack_documents(odd_docs, tiers=tiers, step_tokens=128, buffer_tokens=200).collect()
    encode = encoder(default_tokenizer_path()).encode
    expected = sorted(encode(r.text) + b"\x01\0\0\0" for r in odd_docs.collect())
    documents, sequences = {}, {}
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        documents.setdefault((r.doc_id, r.doc_tokens), []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    joined = {k: b"".join(bytes(r.ids) for r in sorted(v, key=lambda r: r.start)) for k, v in documents.items() if k[0] != 2}
    assert sorted(joined.values()) == sorted(encode(r.text) + b"\x01\0\0\0" for r in odd_docs.collect() if r.doc_id != 2)
    assert sum(r.length for r in rows) == sum(len(e) // 4 for e in expected)
    short = 0
    for pieces in sequences.values():
        pieces.sort(key=lambda r: r.offset)
        assert [p.offset for p in pieces] == [sum(q.length for q in pieces[:i]) for i in range(len(pieces))]
        short += sum(p.length for p in pieces) < pieces[0].window
    assert short <= odd_docs.rdd.getNumPartitions()
    assert packing.pack_documents(odd_docs.limit(0)).count() == 0
