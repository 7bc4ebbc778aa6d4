"""The cut-off job: one entry point that reconciles a cut-off and publishes its reports.

The eligible lines and the ledger rows with their ERP items are stored once for
all reports.  The per-line detail and the write-off report are written from
them; the document report, the audit table, the month matrix and the exception
sets start from stored copies, too.  All of them are published together at the end, so a stopped
run leaves readers with the earlier one.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recoverykit.functions import rules
from recoverykit.functions.parsing import TOTAL_TYPE, total
from recoverykit.plans.audit import audit_rows, headers_from_lines, recovery_matrix
from recoverykit.plans.closures import closure_gap_sets
from recoverykit.plans.eligibility import select_eligible
from recoverykit.plans.erp import all_items, first_items
from recoverykit.plans.ledger import current_ledger_typed
from recoverykit.plans.params import DEFAULT_PARAMS, CutoffParams
from recoverykit.plans.reconcile import (
    DETAIL_COLUMNS, LINE_KEYS, WRITEOFF_SUMMARY_KEYS, detail_rows, document_summary, group_matches, keyed_lookup,
)
from recoverykit.session import scratch_path
from recoverykit.sinks.datasets import write_dataset
from recoverykit.sinks.publication import Version, Written, cutoff_folder, published, run_stamp
from recoverykit.sources.tables import Sources

DETAIL = "F4 Detalle"
WRITEOFF_REPORT = "F4"
DOCUMENT_REPORT = "DC"
AUDIT = "recobro"
MATRIX = "mes_x_mes"
BUNDLE = (DETAIL, WRITEOFF_REPORT, DOCUMENT_REPORT)
EXCEPTION_SETS = ("yf4_ncf11", "nf4_ycf11", "yf4_ncd", "nf4_ycd")


@dataclass(frozen=True)
class CutoffRun:
    """``root``: the cut-off's folder; ``folder``: this run's own; ``written``: its datasets by name."""

    root: str
    folder: str
    written: dict[str, Written]


def write_bundle(version: Version, src: Sources, params: CutoffParams = DEFAULT_PARAMS) -> DataFrame:
    """Writes the detail, the write-off report and, from the latter, the document report.

    Returns the eligible lines as stored for them beside the reports.
    """
    def store(name: str, rows: DataFrame) -> DataFrame:
        return version.spark.read.schema(rows.schema).parquet(write_dataset(rows, f"{version.folder}/{name}"))

    lines = store("eligible_lines", select_eligible(src.writeoff_lines, params))
    lookup = store("ledger_lookup", keyed_lookup(src))
    version.write(DETAIL, detail_rows(lines, lookup).select(*DETAIL_COLUMNS))
    groups = group_matches(lines, lookup.where("__in_ledger"), LINE_KEYS)
    report = version.write(WRITEOFF_REPORT, groups.select(*WRITEOFF_SUMMARY_KEYS, "cost"))
    version.write(DOCUMENT_REPORT, document_summary(report))
    return lines


def exception_frames(detail: DataFrame, lines: DataFrame, closures: DataFrame) -> dict[str, DataFrame]:
    """The four exception sets, from the stored detail, the eligible lines and the closures."""
    no_closure, no_line = closure_gap_sets(lines, closures)
    return {
        "yf4_ncf11": no_closure.select("writeoff_id", "upc", "reserved_on", "cost", "carrier",
                                       "loc_label"),
        "nf4_ycf11": no_line,
        "yf4_ncd": detail.where(F.col("match") == rules.EXTRACT_ONLY),
        "nf4_ycd": detail.where(F.col("match") == rules.LEDGER_ONLY),
    }


def write_cutoff(version: Version, src: Sources, params: CutoffParams = DEFAULT_PARAMS) -> CutoffRun:
    """Writes all reports of a cut-off into ``version`` and publishes it."""
    lines = write_bundle(version, src, params)
    audit = version.write(AUDIT, audit_rows(version.read(WRITEOFF_REPORT), headers_from_lines(src.case_lines), params))
    version.write(MATRIX, recovery_matrix(audit))
    version.write_sets(exception_frames(version.read(DETAIL), lines, src.case_closures), "exceptions")
    version.publish()
    return CutoffRun(version.root, version.folder, version.written)


def run_cutoff(spark: SparkSession, tables_dir: str, out_root: str,
               run_date: dt.date | None = None,
               params: CutoffParams = DEFAULT_PARAMS) -> CutoffRun:
    """Reconciles one cut-off and publishes its reports, audit table, month matrix and non-empty exception sets.

    A rerun replaces all of them for readers, who find either run whole.
    """
    version = Version(spark, cutoff_folder(out_root, params.cutoff), run_stamp(run_date or params.cutoff))
    return write_cutoff(version, Sources(spark, tables_dir), params)


def write_cutoff_bundle(spark: SparkSession, tables_dir: str,
                        params: CutoffParams = DEFAULT_PARAMS) -> DataFrame:
    """Publishes the detail, write-off and document reports of a cut-off and lists them."""
    version = Version(spark, cutoff_folder(scratch_path(spark, "cutoff"), params.cutoff), run_stamp(params.cutoff))
    write_bundle(version, Sources(spark, tables_dir), params)
    version.publish()
    return published(spark, version.root).select("dataset", "rows", "cost")


def exception_sets(spark: SparkSession, tables_dir: str,
                   params: CutoffParams = DEFAULT_PARAMS) -> DataFrame:
    """Sizes of the non-empty exception sets of a cut-off, each of which is written."""
    run = run_cutoff(spark, tables_dir, scratch_path(spark, "cutoff"), params=params)
    sets = published(spark, run.root).where(F.col("dataset").isin(*EXCEPTION_SETS))
    return sets.select(F.col("dataset").alias("set_name"), "rows", "cost")


def source_totals(src: Sources, params: CutoffParams = DEFAULT_PARAMS) -> DataFrame:
    """``measure, value`` of a cut-off's inputs, each table read once."""
    rows = F.count(F.lit(1))
    headers = headers_from_lines(src.case_lines, keep_incomplete=True)
    sums = [
        select_eligible(src.writeoff_lines, params).agg(rows.alias("eligible_lines"), total("cost").alias("eligible_cost")),
        current_ledger_typed(src.recovery_ledger).agg(rows.alias("ledger_writeoffs")),
        first_items(all_items(src, ["src_file", "src_row", "erp_ref"])).agg(rows.alias("erp_references")),
        headers.agg(F.coalesce(F.sum("n_lines"), F.lit(0)).alias("case_lines"), F.count_if("complete").alias("case_headers")),
    ]
    parts = [s.select(F.inline(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast(TOTAL_TYPE).alias("value"))
                                         for c in s.columns]))) for s in sums]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


REPORT_MEASURES = {DETAIL: "detail", WRITEOFF_REPORT: "writeoff_summary", DOCUMENT_REPORT: "document_summary", AUDIT: "audit"}


def control_totals(spark: SparkSession, tables_dir: str,
                   params: CutoffParams = DEFAULT_PARAMS) -> DataFrame:
    """Row counts and cost totals at each step, so conservation of cost can be checked.

    Those of the reports were measured while the run wrote them.
    """
    run = run_cutoff(spark, tables_dir, scratch_path(spark, "cutoff"), params=params)
    name = F.create_map(*[F.lit(x) for pair in REPORT_MEASURES.items() for x in pair])[F.col("dataset")]
    measured = published(spark, run.root).select(name.alias("name"), "rows", "cost").where(F.col("name").isNotNull())
    measured = measured.select(F.inline(F.array(*[
        F.struct(F.concat("name", F.lit(f"_{c}")).alias("measure"), F.col(c).cast(TOTAL_TYPE).alias("value")) for c in ("rows", "cost")])))
    return source_totals(Sources(spark, tables_dir), params).unionByName(measured)
