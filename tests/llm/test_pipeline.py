"""The corpus pipeline on a small generated corpus."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, kept = docs.columns, {docs.count()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf0001)
        assert out.columns == columns, name
        docs = spark.createDataFrame(out.collect(), docs.schema)
        kept.add(docs.count())
    assert min(kept) > 100
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_odd_rows_pass_through_every_stage(spark, odd_docs, sf0001):
    docs = odd_docs.withColumnRenamed("score", "mix_block")
    for name, stage in corpus_pipeline.STAGES:
        for table in (docs, docs.limit(0)):
            assert stage(spark, table, sf0001).count() >= 0, name


def test_sequences_follow_the_stored_order(spark, sf0001, prose, out_dir):
    # Later files are larger, so they are read first.
    rows = [(i, prose(i, 20 + i)) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs.repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id").write.parquet(f"{out_dir}/mixed")
    stored = spark.read.parquet(f"{out_dir}/mixed")
    packed = corpus_pipeline.pack_sequences(spark, stored, sf0001).collect()
    longest = {}
    for r in packed:
        longest[r.sequence_id] = max(longest.get(r.sequence_id, (0, 0)), (r.length, r.doc_id))
    led_by = [longest[s][1] for s in sorted(longest)]
    assert len(led_by) > 10 and led_by == sorted(led_by)


def test_only_texts_in_known_languages_stay(spark, sf0001, prose):
    rows = [(i, prose(i, 60), "en") for i in range(40)] + [(100 + i, prose(i, 60, "бвгджзийклмн"), None) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, sf0001).collect()}
    assert set(range(40)) <= kept and len(kept) <= 42  # one random text in a hundred may pass
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, sf0001).count() == 80
