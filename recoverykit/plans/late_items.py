"""Brings ERP items keyed in after a published run into its reports.

A late item matters only if it comes before the item used so far for its
reference, in load order, or if there was none.  The first item of every
reference is therefore kept in a keyed table.  Late items are compared with it,
and the stored reports get the new values by reference; neither the write-off
extract nor the ledger is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoverykit.functions import rules
from recoverykit.functions.parsing import MONEY_TYPE, total
from recoverykit.operators.skew import splittable_join
from recoverykit.plans.audit import audit_rows, headers_from_lines, recovery_matrix
from recoverykit.plans.cutoff import AUDIT, DETAIL, DOCUMENT_REPORT, MATRIX, WRITEOFF_REPORT
from recoverykit.plans.erp import MATCH_COLUMNS, ORDER, all_items, first_items
from recoverykit.plans.params import DEFAULT_PARAMS, CutoffParams
from recoverykit.plans.reconcile import ITEM_ATTRS, document_summary
from recoverykit.sinks.datasets import write_dataset
from recoverykit.sinks.keyed_table import KeyedTable
from recoverykit.sinks.publication import Version, published, read_published
from recoverykit.sources.tables import Sources

_ITEM_COLUMNS = ["ref", *ORDER, "posted_on", "amount", *ITEM_ATTRS]
_CHANGED = "__changed"


def used_items(spark: SparkSession, root: str) -> KeyedTable:
    """The first item of every reference that the reports under ``root`` know."""
    return KeyedTable(spark, f"{root}/used_items", "ref", ORDER, _ITEM_COLUMNS)


def posted_items(src: Sources) -> DataFrame:
    """The first item of every reference in the ERP exports, typed."""
    return first_items(all_items(src, MATCH_COLUMNS)).where("ref IS NOT NULL").select(*_ITEM_COLUMNS)


def earlier_than_used(items: DataFrame, used: DataFrame) -> DataFrame:
    """The items that take the place of the one used for their reference, or are its first."""
    known = used.select("ref", F.struct(*ORDER).alias("known"))
    return items.join(known, "ref", "left").where(
        F.col("known").isNull() | (F.struct(*ORDER) < F.col("known"))).drop("known")


def with_items(report: DataFrame, items: DataFrame) -> DataFrame:
    """``report`` with the values of ``items`` in rows of their references, and those rows marked."""
    new = items.select(F.col("ref").alias("erp_ref"), F.struct("posted_on", "amount", *ITEM_ATTRS).alias("item"))
    joined = splittable_join(report, new, "erp_ref", "left")
    values = {c: F.col(f"item.{c}") for c in ("posted_on", *ITEM_ATTRS)}
    values |= {"amount": F.coalesce("item.amount", F.lit(0)).cast(MONEY_TYPE),
               "found": F.when(F.col("item.amount").isNotNull(), rules.FOUND).otherwise(rules.NOT_FOUND)}
    changed = F.col("item").isNotNull()
    return joined.select(*[F.when(changed, values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c)
                           for c in report.columns], changed.alias(_CHANGED))


def changed_writeoffs(detail: DataFrame, items: DataFrame) -> DataFrame:
    """Write-offs whose match, amount or posting date ``items`` change, with the values before and after."""
    names = ("found", "amount", "posted_on")
    before = detail.select("*", *[F.col(c).alias(f"old_{c}") for c in names])
    pairs = with_items(before, items).where(_CHANGED)
    # All rows of a write-off share these values.
    found = pairs.groupBy("writeoff_id").agg(
        F.max("erp_ref").alias("erp_ref"), *[F.max(f"old_{c}").alias(f"old_{c}") for c in names],
        *[F.max(c).alias(f"new_{c}") for c in names], total("cost").alias("cost"))
    same = [F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in names]
    return found.where(~(same[0] & same[1] & same[2])).select(
        "writeoff_id", "erp_ref", *[f"{age}_{c}" for c in names for age in ("old", "new")], "cost")


def update_reports(spark: SparkSession, root: str, run: str, late: DataFrame, case_lines: DataFrame,
                   params: CutoffParams = DEFAULT_PARAMS) -> DataFrame:
    """Publishes the reports under ``root`` anew with ``late`` items (as from :func:`posted_items`).

    Returns the write-offs that changed.  Items may come in any order and
    grouping, and applying them again changes nothing.  If a run stops between
    publishing and noting the items as used, the next one only repeats it.
    """
    version, used = Version(spark, root, run), used_items(spark, root)
    items = spark.read.parquet(write_dataset(earlier_than_used(late, used.read()), f"{version.folder}/late_items"))
    listed = {r.dataset: r for r in published(spark, root).collect()}
    before = read_published(spark, root, DETAIL)
    detail = version.write(DETAIL, with_items(before, items).drop(_CHANGED))
    report = version.write(WRITEOFF_REPORT, with_items(read_published(spark, root, WRITEOFF_REPORT), items).drop(_CHANGED))
    version.write(DOCUMENT_REPORT, document_summary(report))
    if AUDIT in listed:
        audit = version.write(AUDIT, audit_rows(report, headers_from_lines(case_lines), params))
        version.write(MATRIX, recovery_matrix(audit))
    by_match = {"yf4_ncd": rules.EXTRACT_ONLY, "nf4_ycd": rules.LEDGER_ONLY}
    if sets := {name: detail.where(F.col("match") == match) for name, match in by_match.items() if name in listed}:
        version.write_sets(sets, "exceptions")
    for name, row in listed.items():
        if name not in version.written:  # items don't bear on it
            version.keep(row)
    version.publish()
    used.merge(items)
    return changed_writeoffs(before, items)
