"""The operators applied to whole tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoverykit.llm.language_id import learn_prototypes, predict_language
from recoverykit.llm.lattice_dedup import near_duplicate_vectors
from recoverykit.llm.main_text import extract_main_text, fit_page_model
from recoverykit.llm.mixing import mix_sources
from recoverykit.llm.ngram_join import similar_documents
from recoverykit.llm.packing import pack_documents
from recoverykit.llm.quality import fit_quality, quality_score
from recoverykit.llm.sharding import assign_shards, write_shards
from recoverykit.llm.warc import find_revisits, read_archives, write_archives
from recoverykit.session import scratch_path

SHARDS = [f"shard-{i:03d}" for i in range(64)]
MIN_QUALITY = 0.5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labels of three in four."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    learned_from = docs.where(F.col("doc_id").isNotNull() & ~held_out)
    found = docs.select("doc_id", held_out.alias("held_out"),
                        predict_language(F.col("text"), learn_prototypes(learned_from)).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def similar_document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of similar documents and its number of links."""
    return similar_documents(_table(spark, folder, "documents")).select("doc_id", "class_id", "n_links")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = _table(spark, folder, "documents")
    model = fit_quality(docs, _table(spark, folder, "labels"))
    return (docs.select("doc_id", quality_score(docs, model).alias("score"))
            .withColumn("kept", F.col("score") >= MIN_QUALITY))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, each with its place in a mix that lifts small sources."""
    return mix_sources(_table(spark, folder, "documents"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in packed sequences."""
    packed = pack_documents(_table(spark, folder, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "window", "step_group")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to WARC archives and reports each record as read back from them."""
    pages = find_revisits(_table(spark, folder, "pages"), "page_id", "html")
    archives = write_archives(
        pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("target_uri"),
                     F.col("html").alias("payload"), "refers_to"), scratch_path(spark, "warc"))
    return read_archives(archives, with_data=False).where("last").select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents to their shards and returns them as read back from there."""
    placed, path = assign_shards(_table(spark, folder, "documents"), ["doc_id"], SHARDS), scratch_path(spark, "shards")
    write_shards(placed, path)
    return spark.read.schema(placed.schema).parquet(path)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of near-duplicate embeddings."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    text = extract_main_text(F.col("html"), fit_page_model())
    return (_table(spark, folder, "pages").select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
