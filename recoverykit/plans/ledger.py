"""The distribution centre's recovery ledger: current row per write-off and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoverykit.functions import rules
from recoverykit.functions.parsing import normalize_reference, parse_date, parse_money, strip_outer
from recoverykit.operators.dedupe import first_per_key, rank_within_key
from recoverykit.sources.tables import Sources

LEDGER_KEY_COLUMNS = ["writeoff_id", "src_row", "case_no", "doc_type", "erp_ref", "ledger_status"]


def current_ledger_rows(ledger: DataFrame, columns=LEDGER_KEY_COLUMNS) -> DataFrame:
    """The first row (smallest ``src_row``) of each write-off; null ids form one write-off."""
    return first_per_key(ledger.select(*columns), ["writeoff_id"], ["src_row"])


def typed_ledger(ledger: DataFrame) -> DataFrame:
    """All ledger rows, typed: hyphen-free reference, parsed cost and receipt date."""
    return (ledger
            .withColumn("erp_ref", normalize_reference("erp_ref"))
            .withColumn("cost_total", parse_money("cost_total"))
            .withColumn("received_on", parse_date("received_on")))


def current_ledger_typed(ledger: DataFrame) -> DataFrame:
    """One typed row per write-off, the first in sheet order, with the row count."""
    cols = ["writeoff_id", "src_row", "case_no", "doc_type", "erp_ref", "ledger_status",
            "cost_total", "received_on"]
    first = first_per_key(ledger.select(*cols), ["writeoff_id"], ["src_row"],
                          extra_aggs=[F.count(F.lit(1)).alias("n_rows")])
    return typed_ledger(first).select(*cols, "n_rows")


def ingest_recovery_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current typed ledger row per write-off, with how many rows it had."""
    return current_ledger_typed(Sources(spark, tables_dir).recovery_ledger)


def ledger_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows of write-offs with several rows, and which one the reconciliation keeps."""
    ledger = Sources(spark, tables_dir).recovery_ledger.where(F.col("writeoff_id").isNotNull())
    ranked = rank_within_key(ledger.select(*LEDGER_KEY_COLUMNS), ["writeoff_id"], ["src_row"],
                             name="position", count_name="copies", min_count=2)
    return (ranked
            .select("src_row", "writeoff_id", "case_no", "doc_type", "erp_ref", "ledger_status",
                    F.col("copies").cast("bigint"),
                    F.col("position").cast("bigint")))


def doc_type_canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored document type with its canonical form and row count."""
    ledger = Sources(spark, tables_dir).recovery_ledger
    return (ledger.groupBy("doc_type").agg(F.count(F.lit(1)).alias("rows"))
            .select("doc_type", rules.canonical_doc_type(strip_outer("doc_type")).alias("canonical"),
                    "rows"))
