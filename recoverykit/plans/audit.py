"""Audit of the write-off report: case headers, comment rules and month matrices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recoverykit.functions import rules
from recoverykit.functions.parsing import (
    TOTAL_TYPE, millions, money_label_millions, month_name, month_year, parse_date, parse_money,
    strip_outer, total,
)
from recoverykit.operators.pivot import cells_with_margins
from recoverykit.operators.ranking import rank_small
from recoverykit.operators.skew import splittable_join
from recoverykit.plans.eligibility import select_eligible
from recoverykit.plans.ledger import current_ledger_rows
from recoverykit.plans.params import DEFAULT_PARAMS, CutoffParams
from recoverykit.plans.reconcile import writeoff_summary
from recoverykit.sources.tables import Sources

HEADER_KEYS = ["case_no", "created_on", "case_owner", "case_state", "service", "case_group"]

AUDIT_COLUMNS = ["loc_label", "reserved_on", "writeoff_id", "case_no", "carrier", "doc_type",
                 "erp_ref", "ledger_status", "posted_on", "entry_type", "found", "amount", "cost",
                 "case_created_on", "case_owner", "case_state", "case_cost", "comment", "early"]


def headers_from_lines(case_lines: DataFrame, keep_incomplete: bool = False) -> DataFrame:
    """Case lines summed into headers; lines with a null in any header key are left out.

    A case whose lines disagree on owner or state gives several headers.
    ``keep_incomplete`` keeps the lines left out, in groups that are not ``complete``.
    """
    typed = (case_lines.withColumn("created_on", parse_date("created_on"))
             .withColumn("cost", parse_money("cost")))
    typed = typed if keep_incomplete else typed.dropna(subset=HEADER_KEYS)
    headers = typed.groupBy(*HEADER_KEYS).agg(total("cost").alias("case_cost"), F.count(F.lit(1)).alias("n_lines"))
    if not keep_incomplete:
        return headers
    return headers.withColumn("complete", F.array_size(F.array_compact(F.array(
        *[F.col(k).cast("string") for k in HEADER_KEYS]))) == len(HEADER_KEYS))


def case_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-file lines summed into the case headers the audit joins to."""
    return headers_from_lines(Sources(spark, tables_dir).case_lines)


def header_load_counts(case_lines: DataFrame) -> DataFrame:
    """Case lines read and headers produced, for the load log (one small action)."""
    counts = headers_from_lines(case_lines, keep_incomplete=True).agg(
        F.coalesce(F.sum("n_lines"), F.lit(0)).alias("lines"), F.count_if("complete").alias("headers"))
    return counts.select(F.inline(F.array(F.struct(F.lit("case_lines").alias("measure"), F.col("lines").alias("n")),
                                          F.struct(F.lit("case_headers").alias("measure"), F.col("headers").alias("n")))))


def duplicate_case_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case numbers with more than one header, each of which multiplies audited cost."""
    headers = case_headers(spark, tables_dir)
    counts = headers.groupBy("case_no").agg(F.count(F.lit(1)).alias("headers")).where("headers > 1")
    return headers.join(counts, "case_no", "inner")


def comment_expression(params: CutoffParams = DEFAULT_PARAMS):
    """The audit comment and early-posting flag, rules applied in order.

    Expects the stripped, canonical ``doc_type``, stripped ``ledger_status``,
    ``found``, ``reserved_on``, ``posted_on`` and ``case_created_on``.
    """
    doc, found = F.col("doc_type"), F.col("found") == rules.FOUND
    printed = F.when(doc == rules.REXO, F.lit("REXO")).otherwise(doc)
    feminine = doc.isin("FELE", "NC")
    masculine = doc.isin(rules.REXO, "CXC")
    reserved, posted = F.col("reserved_on"), F.col("posted_on")
    no_case = F.col("case_created_on").isNull() & F.col("ledger_status").isNull()
    base = rules.last_match_wins([
        (feminine & found, F.concat(printed, F.lit(" encontrada en SAP"))),
        (feminine & ~found, F.concat(printed, F.lit(" no encontrada en SAP"))),
        (masculine & found, F.concat(printed, F.lit(" encontrado en SAP"))),
        (masculine & ~found, F.concat(printed, F.lit(" no encontrado en SAP"))),
        (no_case & (reserved <= F.lit(params.cutoff)), F.lit(rules.NOT_IN_LEDGER)),
        (no_case & (reserved > F.lit(params.cutoff)), F.lit(rules.AFTER_CUTOFF)),
    ])
    aged = (reserved <= F.lit(params.aged_before)) & ~found
    early = posted < F.date_sub(reserved, params.early_days)
    with_age = F.when(aged, F.concat(base, F.lit(rules.AGED_SUFFIX))).otherwise(base)
    with_early = F.when(early, F.concat(with_age, F.lit(rules.EARLY_SUFFIX))).otherwise(with_age)
    comment = (F.when(F.col("ledger_status") == rules.PENDING_STATUS, F.lit(rules.PENDING_COMMENT))
               .otherwise(with_early))
    flag = F.when(early, F.lit(rules.EARLY_FLAG))
    return comment, flag


def audit_rows(writeoff_groups: DataFrame, headers: DataFrame,
               params: CutoffParams = DEFAULT_PARAMS, extra: tuple[str, ...] = ()) -> DataFrame:
    """Every write-off report row with its case header(s) and an audit comment.

    k headers for a case give k rows, so repeated headers multiply cost; the
    join is on equal non-null case numbers.
    """
    stripped = (writeoff_groups
                .withColumn("doc_type", rules.canonical_doc_type(strip_outer("doc_type")))
                .withColumn("ledger_status", strip_outer("ledger_status")))
    h = headers.select("case_no", F.col("created_on").alias("case_created_on"), "case_owner",
                       "case_state", "case_cost")
    # Rows without a case number never match and are spread over several tasks.
    joined = splittable_join(stripped, h, "case_no", "left",
                         spread_by=["writeoff_id", "erp_ref", "loc_label", "reserved_on"])
    comment, flag = comment_expression(params)
    return joined.select(*[c for c in AUDIT_COLUMNS if c not in ("comment", "early")],
                         comment.alias("comment"), flag.alias("early"), *extra)


def audit_from_sources(src: Sources, params: CutoffParams = DEFAULT_PARAMS) -> DataFrame:
    return audit_rows(writeoff_summary(src, params), headers_from_lines(src.case_lines), params)


def audit_recoveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every write-off summary row with an audit comment from type, ERP match, case and dates."""
    return audit_from_sources(Sources(spark, tables_dir))


def cost_by_comment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit comments ranked by the cost they cover, largest first."""
    audit = audit_recoveries(spark, tables_dir).where(F.col("comment").isNotNull())
    per_comment = audit.groupBy("comment").agg(total("cost").alias("cost"),
                                               F.count(F.lit(1)).alias("rows"))
    return rank_small(per_comment, [F.desc("cost"), F.asc("comment")])


def unclassified_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger statuses of audit rows no comment rule covered, with their cost."""
    audit = audit_recoveries(spark, tables_dir).where(F.col("comment").isNull())
    return audit.groupBy("ledger_status").agg(F.count(F.lit(1)).alias("rows"),
                                              total("cost").alias("cost"))


def pending_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write-offs whose accounting document the ledger still marks as pending."""
    audit = audit_recoveries(spark, tables_dir).where(F.col("comment") == rules.PENDING_COMMENT)
    return audit.groupBy("writeoff_id", "doc_type", "erp_ref").agg(
        F.count(F.lit(1)).alias("rows"), total("cost").alias("cost"))


def stale_pending_documents(spark: SparkSession, tables_dir: str,
                            params: CutoffParams = DEFAULT_PARAMS) -> DataFrame:
    """Pending accounting documents left open too long, for escalation.

    Same grouping as the pending report, with the oldest reservation and the
    days from it to the cut-off; only documents pending for more than
    ``stale_pending_days`` days are kept.
    """
    audit = audit_recoveries(spark, tables_dir).where(F.col("comment") == rules.PENDING_COMMENT)
    days = F.datediff(F.lit(params.cutoff), F.col("reserved_on")).cast("int")
    return (audit.groupBy("writeoff_id", "doc_type", "erp_ref")
            .agg(F.min("reserved_on").alias("reserved_on"), F.count(F.lit(1)).alias("rows"),
                 total("cost").alias("cost"))
            .withColumn("days_pending", days)
            .where(F.col("days_pending") > params.stale_pending_days))


def document_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reference and posted amount: entries, cost charged and the balance left."""
    audit = audit_recoveries(spark, tables_dir).where(F.col("erp_ref").isNotNull())
    return (audit.groupBy("erp_ref", "amount")
            .agg(F.count("entry_type").alias("entries"), total("cost").alias("cost"))
            .withColumn("saldo", (F.col("amount") - F.col("cost")).cast(TOTAL_TYPE)))


def posted_amount_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ERP amount posted per month, a posting shared by several write-offs counted once."""
    audit = audit_recoveries(spark, tables_dir).where(
        F.col("erp_ref").isNotNull() & F.col("posted_on").isNotNull())
    distinct_postings = audit.select("erp_ref", "amount",
                                     month_year("posted_on").alias("posted_month")).distinct()
    return distinct_postings.groupBy("posted_month").agg(
        F.sum("amount").cast(TOTAL_TYPE).alias("amount"), F.count(F.lit(1)).alias("refs"))


def recovery_months(audit: DataFrame) -> DataFrame:
    """Reservation month and recovery month of each audit row; pending rows bucketed."""
    recovered = F.col("comment").isin(*rules.RECOVERED_COMMENTS)
    posted_month = F.when(F.coalesce(recovered, F.lit(False)), month_year("posted_on")) \
        .otherwise(F.lit(rules.PENDING_MONTH))
    return (audit.withColumn("reserved_month", month_name("reserved_on"))
            .withColumn("posted_month", posted_month)
            .where(F.col("reserved_month").isNotNull() & F.col("posted_month").isNotNull()))


def month_by_month(audit: DataFrame) -> DataFrame:
    return (recovery_months(audit).groupBy("posted_month", "reserved_month")
            .agg(F.count("entry_type").alias("entries"), total("cost").alias("cost")))


def month_by_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ERP entries and cost per posting month and reservation month, before pivoting."""
    return month_by_month(audit_recoveries(spark, tables_dir))


def recovery_matrix(audit: DataFrame) -> DataFrame:
    """Reservation month x recovery month cost with margins and labelled rows."""
    cells = cells_with_margins(recovery_months(audit), "reserved_month", "posted_month", "cost")
    # The row total is the row's own margin cell; the window spans one matrix row.
    row_total = F.max(F.when(F.col("posted_month") == rules.TOTAL_LABEL, F.col("cost"))) \
        .over(Window.partitionBy("reserved_month"))
    return cells.withColumn(
        "row_label",
        F.when(F.col("reserved_month") == rules.TOTAL_LABEL, F.lit(rules.TOTAL_LABEL))
        .otherwise(F.concat(F.col("reserved_month"), F.lit(" $"), millions(row_total), F.lit("M"))))


MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def recovery_matrix_wide(audit: DataFrame) -> DataFrame:
    """The recovery matrix as a wide table for the report.

    Rows are reservation months in calendar order, then the total row; the
    columns are posting months in calendar order, then the pending bucket and
    the total.  The posting months are read from the cells (a bounded list,
    one per month of history) so the pivot needs no extra pass.
    """
    cells = recovery_matrix(audit)
    labels = cells.select("posted_month", F.try_to_date(F.concat(F.lit("01-"), "posted_month"), "dd-MMM-yy")
                          .alias("d")).distinct().collect()
    dated = sorted((r.d, r.posted_month) for r in labels if r.d is not None)
    columns = [m for _, m in dated] + [rules.PENDING_MONTH, rules.TOTAL_LABEL]
    rows = [*MONTHS, rules.TOTAL_LABEL]
    position = F.lit(len(rows))
    for i, r in reversed(list(enumerate(rows))):
        position = F.when(F.col("reserved_month") == r, F.lit(i)).otherwise(position)
    wide = (cells.groupBy("reserved_month", "row_label").pivot("posted_month", columns)
            .agg(F.first("cost")))
    return wide.orderBy(position).select("row_label", *columns)


def write_recovery_matrix(spark: SparkSession, tables_dir: str, path: str) -> str:
    """Writes the wide recovery matrix as one ordered CSV file with a header."""
    wide = recovery_matrix_wide(audit_recoveries(spark, tables_dir))
    wide.coalesce(1).write.mode("overwrite").option("header", True).csv(path)
    return path


def recovery_month_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reservation month, cost recovered in each posting month and still pending, with totals."""
    return recovery_matrix(audit_recoveries(spark, tables_dir)).select(
        "reserved_month", "posted_month", "cost", "row_label")


def recovery_matrix_formatted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recovery matrix cells as '$ 1,234M' labels."""
    return recovery_matrix(audit_recoveries(spark, tables_dir)).select(
        "reserved_month", "posted_month", money_label_millions("cost").alias("cell"))


def waiting_months(audit: DataFrame) -> DataFrame:
    """Reservation month and posting month, rows awaiting action in the waiting column."""
    waiting = F.col("posted_on").isNull() | F.coalesce(
        F.col("comment").isin(*rules.WAITING_COMMENTS), F.lit(False))
    return (audit.where(F.col("reserved_on").isNotNull())
            .withColumn("reserved_month", month_name("reserved_on"))
            .withColumn("posted_month", F.when(waiting, F.lit(rules.WAITING_MONTH))
                        .otherwise(month_name("posted_on"))))


def waiting_month_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audited cost by reservation and posting month, waiting cases in their own column."""
    audit = audit_recoveries(spark, tables_dir)
    return cells_with_margins(waiting_months(audit), "reserved_month", "posted_month", "cost")


def aged_unrecovered(spark: SparkSession, tables_dir: str,
                     params: CutoffParams = DEFAULT_PARAMS) -> DataFrame:
    """Write-offs reserved long before the cut-off whose document is still not in the ERP."""
    groups = writeoff_summary(Sources(spark, tables_dir), params).where(
        (F.col("found") == rules.NOT_FOUND) & (F.col("reserved_on") <= F.lit(params.aged_before)))
    return (groups.groupBy("writeoff_id")
            .agg(F.min("reserved_on").alias("reserved_on"), total("cost").alias("cost"))
            .withColumn("days_open", F.datediff(F.lit(params.cutoff), F.col("reserved_on")).cast("int")))


def early_postings(spark: SparkSession, tables_dir: str,
                   params: CutoffParams = DEFAULT_PARAMS) -> DataFrame:
    """Write-offs whose ERP posting predates the reservation by more than the allowed days."""
    groups = writeoff_summary(Sources(spark, tables_dir), params).where(
        F.col("posted_on") < F.date_sub("reserved_on", params.early_days))
    keys = ["writeoff_id", "erp_ref", "reserved_on", "posted_on"]
    return (groups.groupBy(*keys).agg(total("cost").alias("cost"))
            .select(*keys, F.datediff("reserved_on", "posted_on").cast("int").alias("days_early"),
                    "cost"))


def case_vs_writeoff_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per case, case-file cost against the eligible write-off cost the ledger links to it."""
    src = Sources(spark, tables_dir)
    per_writeoff = (select_eligible(src.writeoff_lines).groupBy("writeoff_id")
                    .agg(F.sum(F.coalesce(F.col("cost"), F.lit(0))).alias("cost")))
    ledger = current_ledger_rows(src.recovery_ledger).where(F.col("case_no").isNotNull()) \
        .select("writeoff_id", "case_no")
    linked = (per_writeoff.join(ledger, "writeoff_id", "inner").groupBy("case_no")
              .agg(F.count(F.lit(1)).alias("writeoffs"), total("cost").alias("writeoff_cost")))
    case_cost = (src.case_lines.where(F.col("case_no").isNotNull())
                 .groupBy("case_no").agg(total(parse_money("cost")).alias("case_cost")))
    joined = linked.join(case_cost, "case_no", "left")
    cc = F.coalesce(F.col("case_cost"), F.lit(0)).cast(TOTAL_TYPE)
    return joined.select("case_no", "writeoffs", "writeoff_cost", cc.alias("case_cost"),
                         (cc - F.col("writeoff_cost")).cast(TOTAL_TYPE).alias("gap"))
