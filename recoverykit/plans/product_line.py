"""Recovery report per product line: states and a labelled month matrix.

The product line of a write-off line is its stored product category
(``category_desc``).  For every product line the report gives the cost per
recovery state of the ledger status, largest first, and a reservation-month
by posting-month matrix in which cases awaiting action go to a waiting
column; both matrix axes are labelled with their totals in millions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recoverykit.functions import rules
from recoverykit.functions.parsing import TOTAL_TYPE, millions, strip_outer
from recoverykit.plans.audit import audit_rows, headers_from_lines, waiting_months
from recoverykit.plans.params import DEFAULT_PARAMS, CutoffParams
from recoverykit.plans.reconcile import writeoff_summary
from recoverykit.sources.tables import Sources

PRODUCT_LINE = "category_desc"
REPORT_SCHEMA = ["product_line", "section", "row_label", "column_label", "cost", "rank"]


def product_line_audit(src: Sources, params: CutoffParams = DEFAULT_PARAMS) -> DataFrame:
    groups = writeoff_summary(src, params, line_keys=(PRODUCT_LINE,))
    audit = audit_rows(groups, headers_from_lines(src.case_lines), params, extra=(PRODUCT_LINE,))
    return audit.withColumnRenamed(PRODUCT_LINE, "product_line").where(
        F.col("product_line").isNotNull())


def state_section(audit: DataFrame) -> DataFrame:
    """Cost per recovery state within each product line, ranked largest first."""
    per_state = (audit.select("product_line", "cost",
                              rules.recovery_state(strip_outer("ledger_status")).alias("state"))
                 .where(F.col("state").isNotNull())
                 .groupBy("product_line", "state").agg(F.sum("cost").cast(TOTAL_TYPE).alias("cost")))
    rank = F.row_number().over(Window.partitionBy("product_line").orderBy(F.desc("cost"), "state"))
    return per_state.select("product_line", F.lit("state").alias("section"),
                            F.col("state").alias("row_label"),
                            F.lit(None).cast("string").alias("column_label"), "cost",
                            rank.cast("bigint").alias("rank"))


def matrix_section(audit: DataFrame) -> DataFrame:
    """Waiting-bucket month matrix per product line, both axes labelled with totals."""
    months = waiting_months(audit)
    cells = (months.cube("product_line", "reserved_month", "posted_month")
             .agg(F.sum("cost").cast(TOTAL_TYPE).alias("cost"),
                  F.grouping("product_line").alias("gp"), F.grouping("reserved_month").alias("gr"),
                  F.grouping("posted_month").alias("gc"))
             .where(F.col("gp") == 0))
    total = F.lit(rules.TOTAL_LABEL)
    row = F.when(F.col("gr") == 1, total).otherwise(F.col("reserved_month"))
    col = F.when(F.col("gc") == 1, total).otherwise(F.col("posted_month"))
    cells = cells.select("product_line", row.alias("r"), col.alias("c"), "cost")
    # Axis totals: the row's own margin cell and the column's own margin cell.
    row_total = F.max(F.when(F.col("c") == rules.TOTAL_LABEL, F.col("cost"))).over(
        Window.partitionBy("product_line", "r"))
    col_total = F.max(F.when(F.col("r") == rules.TOTAL_LABEL, F.col("cost"))).over(
        Window.partitionBy("product_line", "c"))

    def label(axis, axis_total):
        return F.when(F.col(axis) == rules.TOTAL_LABEL, total).otherwise(
            F.concat(F.col(axis), F.lit(" $"), millions(axis_total), F.lit("M")))

    return cells.select("product_line", F.lit("matrix").alias("section"),
                        label("r", row_total).alias("row_label"),
                        label("c", col_total).alias("column_label"), "cost",
                        F.lit(None).cast("bigint").alias("rank"))


def product_line_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product line: cost per recovery state, and the labelled waiting month matrix."""
    audit = product_line_audit(Sources(spark, tables_dir))
    return state_section(audit).unionByName(matrix_section(audit))
