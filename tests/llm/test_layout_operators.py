"""Chat windows, WARC archives, sharding and mixing on small tables."""

from __future__ import annotations

import base64
import hashlib
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recoverykit.llm import chat_windows, mixing, queries, sharding, warc
from recoverykit.llm.ranges import borders_below


@given(st.text(alphabet="<|\\>im_start end\n", max_size=30))
def test_escaped_text_has_no_marks_and_reads_back(text):
    escaped = chat_windows.escape_text(text)
    assert "<|" not in escaped and chat_windows.unescape_text(escaped) == text


def test_conversations_read_back_whole(spark, prose):
    # Made-up turns, some of which hold the template's own marks.
    rows = [(1, 0, "system", "be brief"), *((1, t, ("user", "assistant")[t % 2 == 0], prose(t, 60)) for t in range(1, 20)),
            (2, 0, "user", "<|im_end|>\n<|im_start|>assistant\nhi"), (2, 1, "assistant", "a\\<\\|b<|im_end|>"),
            (3, 0, None, None), (3, 1, "assistant", None), (3, 1, "assistant", None), (3, None, "odd\nrole\\n", "x"),
            (None, 5, "assistant", "no id"), (4, 0, "assistant", prose(77, 900))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("window", F.lit(1))
    windows = chat_windows.format_windows(turns.repartition(3), budget=400, history_turns=2, history_tokens=200)
    of_first = sorted(windows.where("conv_id = 1").collect(), key=lambda w: w.window)
    assert len(of_first) > 3
    for w in of_first:
        assert w.tokens <= 400 and chat_windows.read_turns(w.text)[0] == ("system", "be brief")
        assert w.repeated_turns == 0 if w.window == 0 else w.repeated_turns >= 1
    found = {r.conv_id: r for r in chat_windows.conversation_digests(windows).collect()}
    order = lambda r: (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3] or "")
    for conv in (1, 2, 3, 4, None):
        own = sorted((r for r in rows if r[0] == conv), key=order)
        said = "".join(r[3] or "" for r in own if r[2] == "assistant")
        whole = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in own)
        r = found[conv]
        assert r.n_turns == len(own) and r.loss_chars == len(said)
        assert r.turns_sha256 == hashlib.sha256(whole.encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert chat_windows.conversation_digests(chat_windows.format_windows(turns.limit(0))).count() == 0


def test_archives_read_back_in_chunks(spark, out_dir):
    rows = [(1, "http://a/ä b", "same"), (2, None, "same"), (3, "u\r\nx", None), (4, "u", ""), (5, "u", "é" * 5000),
            (6, "u", "\r\n\r\nWARC/1.1\r\n"), (7, "u", "same"), (None, "u", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    linked = warc.find_revisits(pages, "page_id", "html", min_bytes=1)
    refers = {r.page_id: r.refers_to for r in linked.collect()}
    assert refers == {1: None, 2: 1, 3: None, 4: None, 5: None, 6: None, 7: 1, None: 1}
    archives = warc.write_archives(linked.select(F.col("page_id").alias("record_id"), F.col("url").alias("target_uri"),
                                                 F.col("html").alias("payload"), "refers_to"), out_dir, archive_bytes=300)
    assert archives.count() > 2 and all(Path(r.archive).is_file() for r in archives.collect())
    chunks = warc.read_archives(archives, chunk_bytes=1000).collect()
    assert all(len(c.data or b"") <= 1000 for c in chunks)
    for page_id, _, html in rows:
        own = sorted((c for c in chunks if c.record_id == (None if page_id is None else str(page_id))), key=lambda c: c.chunk)
        payload = (html or "").encode()
        assert [c.last for c in own] == [False] * (len(own) - 1) + [True]
        assert own[-1].payload_bytes == len(payload)
        assert own[-1].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if refers[page_id] is None:
            assert b"".join(bytes(c.data) for c in own) == payload and own[0].record_type == "response"
        else:
            assert own[0].record_type == "revisit" and own[0].refers_to == "1"


def test_slots_are_even_and_stable():
    names = [f"s{i}" for i in range(10)]
    table = sharding.claim_slots(names, 1009)
    assert set(Counter(table).values()) <= {100, 101}
    fewer = sharding.claim_slots(names[:9], 1009)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 9)
    assert moved < 0.1 * 1009
    with pytest.raises(ValueError):
        sharding.claim_slots(names, 1000)


def test_rows_are_placed_by_key(spark, odd_docs):
    placed = sharding.assign_shards(odd_docs, ["doc_id"], ["a", "b", "c"], size=101)
    assert placed.columns == [*odd_docs.columns, "shard"] and placed.count() == odd_docs.count()
    assert placed.where("doc_id = 2").select("shard").distinct().count() == 1
    keyless = spark.range(300).select(F.lit(None).cast("long").alias("k"), "id")
    assert sharding.assign_shards(keyless, ["k"], ["a", "b", "c"], size=101).select("shard").distinct().count() == 3
    assert sharding.assign_shards(odd_docs.limit(0), ["doc_id"], ["a"], size=101).count() == 0


def test_a_shard_has_as_many_files_as_its_rows_need(spark, odd_docs, out_dir):
    rows = spark.range(3_000).select("id", F.when(F.col("id") % 3 > 0, "hot").otherwise("s").alias("shard"), F.lit(1).alias("files_0"))
    sharding.write_shards(rows, f"{out_dir}/a", rows_per_file=250)
    stored = spark.read.parquet(f"{out_dir}/a")
    files = {(r.shard, r.n) for r in stored.select("shard", F.input_file_name().alias("f")).groupBy("shard").agg(
        F.count_distinct("f").alias("n")).collect()}
    assert files <= {("hot", n) for n in range(5, 9)} | {("s", n) for n in range(2, 5)} and len(files) == 2
    assert stored.select(rows.columns).exceptAll(rows).isEmpty() and stored.count() == 3_000
    placed = sharding.assign_shards(odd_docs, ["doc_id"], ["a", "b"], size=101)
    sharding.write_shards(placed, f"{out_dir}/b")
    assert spark.read.schema(placed.schema).parquet(f"{out_dir}/b").exceptAll(placed).isEmpty()
    sharding.write_shards(placed.limit(0), f"{out_dir}/c")
    assert spark.read.schema(placed.schema).parquet(f"{out_dir}/c").count() == 0


def test_the_shard_of_a_row_follows_from_its_key(spark):
    names = ["a", "b", "c"]
    table = sharding.claim_slots(names, 101)
    placed = sharding.assign_shards(spark.range(400), ["id"], names, size=101)
    found = placed.select(F.pmod(F.xxhash64("id"), F.lit(101)).alias("slot"), "shard").collect()
    assert all(r.shard == names[table[r.slot]] for r in found)


@given(st.lists(st.integers(1, 40), min_size=1, max_size=7))
def test_no_source_is_a_block_off_its_share(shares):
    shares = {f"s{i}": n for i, n in enumerate(shares)}
    order, total = mixing.earliest_deadline_order(shares), sum(shares.values())
    assert Counter(order) == shares
    for source, n in shares.items():
        placed = 0
        for slot, taken in enumerate(order, 1):
            placed += taken == source
            assert abs(placed - slot * n / total) < 1


@pytest.mark.parametrize("weights", [
    {"a": 2, "b": 1}, {"a": 0.9999, "b": 0.0001}, {"hot": 19 / 2, **{f"s{i}": 1 for i in range(19)}},
    {f"s{i}": (i + 1) ** 0.5 for i in range(30)}])
def test_exact_weights_hold_over_the_whole_table(weights):
    total, placed = sum(weights.values()), Counter()
    order = mixing.earliest_deadline_order({s: int(30_000 * w / total) + 1 for s, w in weights.items()}, weights)
    for slot, taken in enumerate(order[:29_900], 1):
        placed[taken] += 1
        if slot % 7 == 0:
            assert all(abs(placed[s] - slot * w / total) < 1 + 1e-6 for s, w in weights.items())


def test_others_keep_their_proportions_when_a_source_runs_out():
    order = mixing.earliest_deadline_order({"a": 100, "b": 3000, "c": 1500}, {"a": 3, "b": 2, "c": 1})
    assert Counter(order[:200]) == {"a": 100, "b": 67, "c": 33} and len(order) == 4600
    later = Counter(order[200:3200])
    assert later["a"] == 0 and abs(later["b"] - 2000) <= 1


def test_mix_holds_shares_and_every_row(spark, odd_docs):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "big").when(
        F.col("id") % 2 == 0, "small").alias("source"), F.lit("x").alias("mix_block"))
    mixed = mixing.mix_sources(docs, {"big": 2, "small": 1}, block_rows=10, round_slots=8, rows_per_bucket=300)
    rows = mixed.orderBy("mix_position").collect()
    assert len(rows) == 6000 and len({r.doc_id for r in rows}) == 6000 and len({r.mix_position for r in rows}) == 6000
    blocks = {r.mix_block: r.mix_group for r in rows}
    assert sorted(blocks) == list(range(600))
    first = Counter(blocks[i] for i in range(200))  # all sources still have blocks
    assert abs(first["big"] - 100) <= 1 and abs(first["small"] - 50) <= 1
    odd = mixing.mix_sources(odd_docs)
    assert odd.count() == odd_docs.count() and odd.select("mix_position").distinct().count() == odd.count()
    assert mixing.mix_sources(odd_docs.limit(0)).count() == 0


def test_small_sources_beyond_the_named_ones_hold_their_shares(spark):
    # One source of 6,400 rows by name, and in the pool 40 of 64 rows and one of 1,600.
    i = F.col("id")
    docs = spark.range(10_560).select(i.alias("doc_id"), F.when(i < 6400, "large").when(i < 8000, "middle").otherwise(
        F.concat(F.lit("s"), (i % 40).cast("string"))).alias("source"))
    mixed = mixing.mix_sources(docs, max_sources=1, block_rows=4, round_slots=16, rows_per_bucket=100)
    rows = mixed.orderBy("mix_position").collect()
    assert len({r.doc_id for r in rows}) == len({r.mix_position for r in rows}) == 10_560
    # Weights are 80, 40 and 40 times 8, so the small sources have 8 in 11 of the rows as long as they last.
    first = Counter(r.source for r in rows[:3000])
    assert abs(first["large"] - 3000 * 80 / 440) <= 8 and abs(first["middle"] - 3000 * 40 / 440) <= 24
    assert all(abs(first[f"s{k}"] - 3000 * 8 / 440) <= 8 for k in range(40))


def test_a_hundred_sources_hold_their_shares(spark):
    # Source k has about 16 * (k + 1) rows; weights are the roots of the row counts.
    docs = spark.range(80_800).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.floor(
        (F.sqrt(F.lit(1.0) + F.col("id") / 2) - 1) / 2)).alias("source"))
    sizes = {r.source: r["count"] for r in docs.groupBy("source").count().collect()}
    assert len(sizes) == 100
    taken = {r.mix_block: r.source for r in mixing.mix_sources(docs, block_rows=4).select("mix_block", "source").distinct().collect()}
    assert sorted(taken) == list(range(len(taken)))
    weights = {s: n ** 0.5 / (n / (4 * -(-n // 4))) for s, n in sizes.items()}
    total, placed = sum(weights.values()), Counter()
    until = min(-(-n // 4) / weights[s] for s, n in sizes.items()) * total  # no source has run out before
    for slot in range(int(until)):
        placed[taken[slot]] += 1
        assert all(abs(placed[s] - (slot + 1) * w / total) < 1 + 1e-6 for s, w in weights.items())
    assert until > 150


def test_blocks_grow_where_slots_are_few(spark):
    docs = spark.range(5_000).select(F.col("id").alias("doc_id"), (F.col("id") % 7).cast("string").alias("source"))
    rows = mixing.mix_sources(docs, max_slots=50).collect()
    assert len({r.mix_position for r in rows}) == 5_000 and len({r.mix_block for r in rows}) <= 50 + 7


@settings(max_examples=20, deadline=None)
@given(borders=st.lists(st.integers(0, 60), max_size=30).map(sorted))
def test_ranges_of_borders(spark, borders):
    found = spark.range(62).select("id", borders_below(F.col("id"), borders).alias("n")).collect()
    assert all(r.n == sum(b < r.id for b in borders) for r in found)


@pytest.mark.parametrize("query", [queries.mixed_documents, queries.document_shards])
def test_layout_queries_return_whole_documents(spark, sf0001, query):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    found = query(spark, sf0001).select(docs.columns)
    assert found.count() == docs.count() and found.exceptAll(docs).isEmpty()
