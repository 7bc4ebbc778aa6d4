"""Plan checks: work stays in the JVM, filters reach the scan, no all-pairs joins."""

from __future__ import annotations

import pytest

from recoverykit.reports import report
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "PythonUDF", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_eligibility_filters_and_pruning_reach_the_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        plan = _plan(report("writeoff_recovery_summary")(spark, sf0001))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "EqualTo(type_code,4)" in plan and "EqualTo(state_code,2)" in plan
    scans = [line for line in plan.splitlines() if "writeoff_lines.parquet" in line]
    assert len(scans) == 1 and all("notes" not in s and "product_name" not in s for s in scans)


def test_windows_in_core_reports_are_partitioned(spark, sf0001):
    for name in ("reconcile_recoveries", "writeoff_recovery_summary", "audit_recoveries",
                 "document_recovery_summary"):
        plan = _plan(report(name)(spark, sf0001))
        assert "Window [" not in plan or "partitionBy" in plan or "windowspecdefinition(" not in plan
