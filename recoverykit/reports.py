"""Catalogue of the named reports, each a function of (spark, tables_dir)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from recoverykit.plans import (
    audit, closures, clusters, cutoff, eligibility, erp, followup, ingest, ledger, product_line, quality,
    reconcile, returns,
)
from recoverykit.streaming import jobs as streams

Report = Callable[[SparkSession, str], DataFrame]

_MODULES = (eligibility, closures, ledger, erp, reconcile, audit, product_line, returns, quality,
            clusters, ingest, cutoff, followup, streams)

REPORT_NAMES = (
    "eligible_writeoffs", "carrier_from_destination", "eligibility_funnel", "preview_eligible_lines",
    "top_writeoffs_by_cost", "writeoffs_without_carrier", "monthly_eligible_cost",
    "location_cost_summary", "closure_flags", "closure_gaps", "ingest_recovery_ledger",
    "ledger_duplicates", "doc_type_canonical", "conform_posting_layouts", "ingest_erp_items",
    "posting_duplicates", "late_keyed_items", "unmatched_postings", "reference_format_variants",
    "reconcile_recoveries", "writeoff_recovery_summary", "document_recovery_summary",
    "carrier_recovery_summary", "shared_postings", "recovery_lag_by_carrier",
    "recovery_lag_quantiles", "recovery_state_by_status", "detail_with_sentinels",
    "writeoff_match_status", "ledger_only_writeoffs", "case_headers", "duplicate_case_headers",
    "audit_recoveries", "cost_by_comment", "unclassified_statuses", "pending_documents",
    "stale_pending_documents", "document_balance", "posted_amount_by_month",
    "month_by_month_counts", "recovery_month_matrix",
    "recovery_matrix_formatted", "waiting_month_matrix", "aged_unrecovered", "early_postings",
    "case_vs_writeoff_cost", "product_line_recovery", "unsupported_return_lines",
    "unsupported_returns_by_location", "unsupported_return_cost", "location_class",
    "approx_products_by_location", "empty_column_report", "parse_failures",
    "duplicate_writeoff_lines", "approx_distinct_writeoffs_by_month", "recovery_clusters",
    "settlement_groups", "ingest_writeoff_extract", "snapshot_writeoff_table",
    "write_cutoff_bundle", "exception_sets", "control_totals", "stream_writeoff_extract",
    "stream_erp_items_first", "stream_keyed_amount_by_day", "stream_posting_lookup",
    "recovery_rate_by_carrier", "unrecovered_aging", "closed_but_unposted", "repairable_references",
    "recovery_by_past_cutoff", "release_quarantined_lines",
    "recovered_per_writeoff", "suggest_postings",
)


def report(name: str) -> Report:
    """The report function of that name."""
    for module in _MODULES:
        fn = getattr(module, name, None)
        if fn is not None and name in REPORT_NAMES:
            return fn
    raise KeyError(f"unknown report {name!r}")
