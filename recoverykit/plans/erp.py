"""ERP line items: the two export layouts, first item per reference, item checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoverykit.functions.parsing import (
    date_is_valid, is_missing, money_is_valid, normalize_reference, parse_date, parse_money,
)
from recoverykit.operators.columns import conform_schema, rename_columns
from recoverykit.operators.dedupe import first_per_key, rank_within_key
from recoverykit.plans.params import DEFAULT_PARAMS, CutoffParams
from recoverykit.sources.tables import Sources

# The conformed 22-column item layout shared by customer and supplier exports.
ITEM_LAYOUT = [
    "party_no", "clearing_status", "posted_on", "doc_no", "entry_type", "amount",
    "clearing_doc", "created_by", "discount_base", "tax_base", "erp_carrier", "ref_key1",
    "cleared_on", "tax_code", "billed_revenue", "party_name", "account_no", "city", "erp_ref",
    "invoice_ref", "payment_ref", "item_text",
]
CUSTOMER_NAMES = {"customer_no": "party_no", "debtor_name": "party_name"}
SUPPLIER_NAMES = {"supplier_no": "party_no", "supplier_name": "party_name"}
ORDER = ["src_file", "src_row"]


def conform_items(receivable: DataFrame, payable: DataFrame, extra=()) -> DataFrame:
    """Both layouts renamed and conformed to one layout, appended with every item kept."""
    cols = ORDER + ITEM_LAYOUT + list(extra)
    types = {"src_row": "bigint", "entered_at": "timestamp_ntz"}
    a = conform_schema(rename_columns(receivable, CUSTOMER_NAMES), cols, types)
    b = conform_schema(rename_columns(payable, SUPPLIER_NAMES), cols, types)
    return a.unionByName(b)


def all_items(src: Sources, columns=None) -> DataFrame:
    """Every item of both exports, optionally pruned to ``columns`` before the union."""
    items = conform_items(src.receivable_items, src.payable_items, extra=["entered_at"])
    return items if columns is None else items.select(*columns)


def first_items(items: DataFrame) -> DataFrame:
    """The first item (smallest src_file, src_row) per hyphen-free reference, typed.

    Later items for a reference are discarded, not summed.  A null reference
    is one group of its own; joins on ``ref`` never match it.
    """
    keyed = items.withColumn("ref", normalize_reference("erp_ref")).drop("erp_ref")
    first = first_per_key(keyed, ["ref"], ORDER)
    if "posted_on" in first.columns:
        first = first.withColumn("posted_on", parse_date("posted_on"))
    if "amount" in first.columns:
        first = first.withColumn("amount", parse_money("amount"))
    return first


MATCH_COLUMNS = ["src_file", "src_row", "erp_ref", "posted_on", "amount", "entry_type",
                 "clearing_doc", "created_by", "erp_carrier"]


def first_items_for_matching(src: Sources) -> DataFrame:
    return first_items(all_items(src, MATCH_COLUMNS))


def conform_posting_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer and supplier exports in one 22-column layout, every item kept as stored."""
    src = Sources(spark, tables_dir)
    return conform_items(src.receivable_items, src.payable_items)


def ingest_erp_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First item per normalised reference over both export layouts, typed."""
    cols = ["src_file", "src_row", "erp_ref", "party_no", "party_name", "posted_on", "amount",
            "entry_type", "clearing_doc", "created_by", "erp_carrier", "entered_at"]
    first = first_items(all_items(Sources(spark, tables_dir), cols))
    return first.select("ref", *[c for c in cols if c != "erp_ref"])


def unparseable_items(items: DataFrame) -> DataFrame:
    """Items whose stored amount or posting date is present but does not parse."""
    bad_amount = ~is_missing("amount") & ~money_is_valid("amount")
    bad_date = ~is_missing("posted_on") & ~date_is_valid("posted_on")
    return items.where(bad_amount | bad_date)


def posting_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items whose normalised reference is shared by several items, and which one is kept."""
    items = (all_items(Sources(spark, tables_dir), ["src_file", "src_row", "erp_ref", "amount"])
             .withColumn("ref", normalize_reference("erp_ref"))
             .where(F.col("ref").isNotNull()))
    ranked = rank_within_key(items, ["ref"], ORDER, name="position", count_name="copies",
                             min_count=2)
    return (ranked
            .select("src_file", "src_row", "ref", parse_money("amount").alias("amount"),
                    F.col("copies").cast("bigint"), F.col("position").cast("bigint")))


def late_items(items: DataFrame, params: CutoffParams = DEFAULT_PARAMS) -> DataFrame:
    """Items keyed in more than ``late_keying_days`` calendar days after their posting date."""
    typed = items.withColumn("posted_on", parse_date("posted_on"))
    lag = F.datediff(F.to_date("entered_at"), F.col("posted_on"))
    return (typed.where(F.col("posted_on").isNotNull() & (lag > params.late_keying_days))
            .select("src_file", "src_row", "erp_ref", "posted_on", "entered_at",
                    lag.cast("int").alias("days_late")))


def late_keyed_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ERP items keyed in well after their posting date."""
    cols = ["src_file", "src_row", "erp_ref", "posted_on", "entered_at"]
    return late_items(all_items(Sources(spark, tables_dir), cols))


def unmatched_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First items whose reference no ledger row points to: the ERP-side exceptions."""
    src = Sources(spark, tables_dir)
    first = first_items(all_items(src, ["src_file", "src_row", "erp_ref", "posted_on", "amount"]))
    ledger_refs = (src.recovery_ledger
                   .select(normalize_reference("erp_ref").alias("ref"))
                   .where(F.col("ref").isNotNull()).distinct())
    return (first.where(F.col("ref").isNotNull())
            .join(ledger_refs, "ref", "left_anti")
            .select("ref", "src_file", "src_row", "posted_on", "amount"))


def reference_format_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References stored in several forms that only match once hyphens are removed."""
    src = Sources(spark, tables_dir)
    refs = (src.recovery_ledger.select("erp_ref", F.lit(1).alias("in_ledger"))
            .unionByName(all_items(src, ["erp_ref"]).withColumn("in_ledger", F.lit(0)))
            .where(F.col("erp_ref").isNotNull())
            .withColumn("ref", normalize_reference("erp_ref")))
    # Reduce to distinct stored forms first, so a heavily repeated reference is
    # collapsed map-side before the per-reference count of forms.
    forms = (refs.groupBy("ref", "erp_ref")
             .agg(F.sum("in_ledger").alias("ledger_rows"),
                  F.sum(1 - F.col("in_ledger")).alias("item_rows")))
    return (forms.groupBy("ref")
            .agg(F.count(F.lit(1)).alias("forms"),
                 F.sum("ledger_rows").cast("bigint").alias("ledger_rows"),
                 F.sum("item_rows").cast("bigint").alias("item_rows"))
            .where(F.col("forms") >= 2))
