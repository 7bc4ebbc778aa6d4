"""From raw documents to packed training sequences, in five stored stages.

Each stage works on all documents that the one before kept:

1. quality: documents that the co-trained classifier scores below 0.5 go;
2. language: documents without a recognisable language go;
3. near duplicates: one document of each class of similar texts stays;
4. mixing: documents are put in an order that holds the sources' target shares;
5. packing: documents become token sequences of fixed length, in that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoverykit.llm.language_id import UNKNOWN, is_unlike_all, learn_prototypes, predict_language
from recoverykit.llm.mixing import mix_sources
from recoverykit.llm.ngram_join import keep_first_similar
from recoverykit.llm.packing import pack_documents
from recoverykit.llm.quality import fit_quality, quality_score
from recoverykit.llm.queries import MIN_QUALITY
from recoverykit.session import scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality_score(docs, model) >= MIN_QUALITY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a letter go, and those of some length that are unlike all known languages.

    Without any labelled text no language can be recognised, and all documents stay.
    """
    prototypes = learn_prototypes(docs)
    if not prototypes:
        return docs
    found = docs.select(F.struct("*").alias("doc"), predict_language(F.col("text"), prototypes).alias("language"))
    unlike = is_unlike_all(F.col("doc.text"), F.col("language.score"), len(prototypes))
    return found.where((F.col("language.lang") != UNKNOWN) & ~unlike).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_first_similar(docs)


def mix_in_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The files, read one after another, hold the documents in the order of the mix."""
    return (mix_sources(docs).repartitionByRange("mix_position").sortWithinPartitions("mix_position")
            .select(*docs.columns))


def in_stored_order(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` with partitions, and rows within them, in the order of the files they were written to.

    Spark reads large files first, whatever their order.  Rows that do not come from files stay as they are.
    """
    if not docs.inputFiles():
        return docs
    at = docs.metadataColumn("_metadata")
    # The number is compared as such: names have more digits from part 100,000 on.
    part = F.regexp_extract(at["file_name"], r"^part-(\d+)", 1).try_cast("long")
    order = ["__part", "__file", "__row"]
    placed = docs.select("doc_id", "text", part.alias("__part"), at["file_name"].alias("__file"), at["row_index"].alias("__row"))
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``sequence_id`` follows the order of the mix."""
    return pack_documents(in_stored_order(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_in_order),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents; every stage is stored in the shared folder."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
