"""Matching eligible write-off lines to the recovery ledger and the ERP.

Plan shape, chosen for very large extracts:

* The ledger is reduced to its first row per write-off and joined to the
  first ERP item of its reference *before* any line is touched, so the ERP
  join runs on ledger-sized data.
* Per-line detail then needs a single join of the lines on ``writeoff_id``
  against that keyed side (closure flags folded in).  Write-offs holding a
  large share of the lines are split over several tasks, the keyed side
  having one row per key; adaptive skew handling covers the rest.
* Summaries never shuffle lines: lines are first reduced per write-off and
  line attributes (map-side partial aggregation), and only those partial
  sums meet the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recoverykit.functions import rules
from recoverykit.functions.parsing import MONEY_TYPE, TOTAL_TYPE, normalize_reference, strip_outer, total
from recoverykit.operators.columns import fill_nulls_by_type
from recoverykit.operators.ranking import rank_small
from recoverykit.operators.skew import splittable_join
from recoverykit.plans.closures import closed_writeoff_ids
from recoverykit.plans.eligibility import select_eligible
from recoverykit.plans.erp import first_items_for_matching
from recoverykit.plans.ledger import current_ledger_rows
from recoverykit.plans.params import DEFAULT_PARAMS, CutoffParams
from recoverykit.sources.tables import Sources

DETAIL_COLUMNS = ["writeoff_id", "upc", "reserved_on", "cost", "carrier", "closure_flag", "match",
                  "case_no", "doc_type", "ledger_status", "erp_ref", "posted_on", "amount", "found"]
ITEM_ATTRS = ["clearing_doc", "created_by", "erp_carrier", "entry_type"]
WRITEOFF_SUMMARY_KEYS = ["loc_label", "reserved_on", "writeoff_id", "case_no", "carrier",
                         "doc_type", "erp_ref", "ledger_status", "posted_on", "clearing_doc",
                         "created_by", "erp_carrier", "entry_type", "found", "amount"]
LINE_KEYS = ("loc_label", "reserved_on", "carrier")  # those of the write-off report that are a line's own
DOCUMENT_SUMMARY_KEYS = ["doc_type", "erp_ref", "ledger_status", "posted_on", "clearing_doc",
                         "created_by", "erp_carrier", "entry_type", "found", "amount"]


def recovery_lookup(src: Sources) -> DataFrame:
    """Per ledger write-off (null one id): its first ledger row and the ERP item it points to."""
    ledger = current_ledger_rows(src.recovery_ledger).withColumn(
        "erp_ref", normalize_reference("erp_ref"))
    items = first_items_for_matching(src).select(
        F.col("ref").alias("erp_ref"), "posted_on", "amount", *ITEM_ATTRS)
    # The many ledger rows without a reference are spread over several tasks.
    joined = splittable_join(ledger, items, "erp_ref", "left", spread_by=["writeoff_id"])
    return joined.select(
        "writeoff_id", "case_no", "doc_type", "ledger_status", "erp_ref",
        "posted_on", "amount", *ITEM_ATTRS, F.lit(True).alias("__in_ledger"))


def keyed_lookup(src: Sources) -> DataFrame:
    """:func:`recovery_lookup` plus the third-party closure flag, one row per write-off.

    Folding the closures in before the lines arrive leaves the lines a single
    join, which adaptive execution can split when one write-off is hot.
    """
    closed = closed_writeoff_ids(src.case_closures).withColumn("__closed", F.lit(True))
    return recovery_lookup(src).join(closed, "writeoff_id", "full")


def _found(amount_col) -> F.Column:
    return F.when(amount_col.isNotNull(), rules.FOUND).otherwise(rules.NOT_FOUND)


def _match_columns():
    return [
        "case_no", "doc_type", "ledger_status", "erp_ref", "posted_on",
        F.coalesce(F.col("amount"), F.lit(0)).cast(MONEY_TYPE).alias("amount"),
        _found(F.col("amount")).alias("found"), *ITEM_ATTRS,
    ]


def ledger_only_rows(lookup: DataFrame, eligible_ids: DataFrame) -> DataFrame:
    """Ledger write-offs no eligible line has (null id included), with null line columns."""
    rest = lookup.join(eligible_ids, "writeoff_id", "left_anti")
    return rest.select(
        "writeoff_id",
        F.lit(None).cast("string").alias("upc"),
        F.lit(None).cast("date").alias("reserved_on"),
        F.lit(0).cast(MONEY_TYPE).alias("cost"),
        F.lit(None).cast("string").alias("carrier"),
        F.lit(None).cast("string").alias("closure_flag"),
        F.lit(rules.LEDGER_ONLY).alias("match"),
        *_match_columns(),
        F.lit(None).cast("string").alias("loc_label"),
        F.lit(None).cast("string").alias("loc_id"),
        F.lit(None).cast("string").alias("destination"),
    )


def detail_rows(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Eligible ``lines`` matched to ``lookup`` (as from :func:`keyed_lookup`), plus ledger-only rows."""
    # Lines never carry a null id, so a plain equality join keeps the keyed
    # side's hash partitioning; the ledger's null id stays a ledger-only row.
    # Write-offs with very many lines are split over several tasks at runtime.
    matched = splittable_join(lines, lookup, "writeoff_id", "left")
    line_rows = matched.select(
        "writeoff_id", "upc", "reserved_on",
        F.coalesce(F.col("cost"), F.lit(0)).cast(MONEY_TYPE).alias("cost"),
        "carrier",
        F.when(F.col("__closed"), rules.CLOSED_FLAG).otherwise(rules.OPEN_FLAG).alias("closure_flag"),
        F.when(F.col("case_no").isNotNull(), rules.BOTH).otherwise(rules.EXTRACT_ONLY).alias("match"),
        *_match_columns(), "loc_label", "loc_id", "destination",
    )
    eligible_ids = lines.select("writeoff_id").distinct()
    ledger_side = lookup.where(F.col("__in_ledger"))
    return line_rows.unionByName(ledger_only_rows(ledger_side, eligible_ids))


def reconcile_detail(src: Sources, params: CutoffParams = DEFAULT_PARAMS) -> DataFrame:
    """Per-line reconciliation detail plus ledger-only rows, with internal columns.

    Internal columns (loc_label, loc_id, destination and the ERP item
    attributes) feed the summaries; :data:`DETAIL_COLUMNS` is the report.
    """
    return detail_rows(select_eligible(src.writeoff_lines, params), keyed_lookup(src))


def reconcile_recoveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-line reconciliation detail of a cut-off, plus one row per ledger-only write-off."""
    return reconcile_detail(Sources(spark, tables_dir)).select(*DETAIL_COLUMNS)


def group_matches(lines: DataFrame, lookup: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """:func:`detail_rows` counted (``lines``) and summed (``cost``) per write-off and line columns ``by``.

    ``lookup`` is as from :func:`recovery_lookup`.  Lines are reduced before they meet the ledger, and one full join of the
    reduced sides gives matched, extract-only and ledger-only rows from one
    scan of the extract.  A ledger-only write-off counts as one line of no cost.
    """
    lines = (lines.groupBy("writeoff_id", *by)
             .agg(F.count(F.lit(1)).alias("lines"), F.sum(F.coalesce(F.col("cost"), F.lit(0))).alias("cost")))
    match = (F.when(F.col("lines").isNull(), rules.LEDGER_ONLY).when(F.col("case_no").isNotNull(), rules.BOTH)
             .otherwise(rules.EXTRACT_ONLY))
    # Line ids are never null, so the ledger's null id stays a ledger-only row.
    return lines.join(lookup, "writeoff_id", "full").select(
        "writeoff_id", *by, F.coalesce("lines", F.lit(1)).alias("lines"),
        F.coalesce("cost", F.lit(0)).cast(TOTAL_TYPE).alias("cost"), match.alias("match"), *_match_columns())


def matched_groups(src: Sources, params: CutoffParams = DEFAULT_PARAMS, by: tuple[str, ...] = (),
                   extra: tuple[str, ...] = ()) -> DataFrame:
    """:func:`reconcile_detail` counted and summed per write-off and line columns ``by``, see :func:`group_matches`."""
    return group_matches(select_eligible(src.writeoff_lines, params, extra=extra), recovery_lookup(src), by)


def writeoff_summary(src: Sources, params: CutoffParams = DEFAULT_PARAMS,
                     line_keys: tuple[str, ...] = ()) -> DataFrame:
    """Cost per write-off, location, case and accounting document.

    Equivalent to grouping :func:`reconcile_detail` by
    :data:`WRITEOFF_SUMMARY_KEYS`: every key column that is not a line's own is
    a function of the write-off, so the matched groups are already the rows.
    ``line_keys`` adds further stored line columns as grouping keys.
    """
    groups = matched_groups(src, params, (*LINE_KEYS, *line_keys), extra=line_keys)
    return groups.select(*WRITEOFF_SUMMARY_KEYS, *line_keys, "cost")


def writeoff_recovery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cut-off's write-off report: cost per write-off, location, case and document."""
    return writeoff_summary(Sources(spark, tables_dir))


def document_summary(writeoff_groups: DataFrame) -> DataFrame:
    """Regroups the write-off report by accounting document; amount is a key, never summed."""
    return (writeoff_groups.groupBy(*DOCUMENT_SUMMARY_KEYS)
            .agg(F.sum("cost").cast(TOTAL_TYPE).alias("cost")))


def document_recovery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cut-off's document report: cost per accounting document and whether it is posted."""
    return document_summary(writeoff_summary(Sources(spark, tables_dir)))


def carrier_recovery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charged-back cost per carrier by ledger match and ERP posting status."""
    groups = matched_groups(Sources(spark, tables_dir), by=("carrier",)).where(F.col("match") != rules.LEDGER_ONLY)
    # A write-off has one group per carrier and match, so groups count write-offs.
    return (groups.groupBy("carrier", "match", "found")
            .agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("writeoffs"), total("cost").alias("cost")))


def shared_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References claimed by several write-offs, with posted amount and charged cost."""
    groups = writeoff_summary(Sources(spark, tables_dir)).where(F.col("erp_ref").isNotNull())
    return (groups.groupBy("erp_ref")
            .agg(F.countDistinct("writeoff_id").alias("writeoffs"),
                 total("cost").alias("cost"),
                 F.max("amount").alias("amount"),
                 F.max("found").alias("found"))
            .where(F.col("writeoffs") >= 2))


def _lag_counts(src: Sources) -> DataFrame:
    """Recovered lines per carrier and days from reservation to posting, a small table."""
    groups = matched_groups(src, by=("carrier", "reserved_on")).where(
        (F.col("found") == rules.FOUND) & F.col("reserved_on").isNotNull() & F.col("posted_on").isNotNull())
    return (groups.groupBy("carrier", F.datediff("posted_on", "reserved_on").alias("lag"))
            .agg(F.sum("lines").alias("lines")))


def recovery_lag_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from reservation to the recovering ERP posting, per carrier."""
    days = F.sum(F.col("lag") * F.col("lines")).cast("double")
    return (_lag_counts(Sources(spark, tables_dir)).groupBy("carrier")
            .agg(F.sum("lines").alias("rows"),
                 F.min("lag").cast("int").alias("min_lag"),
                 F.max("lag").cast("int").alias("max_lag"),
                 (days / F.sum("lines")).alias("avg_lag")))


def recovery_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th-percentile lag per carrier: the smallest lag that covers that share of lines."""
    counts = _lag_counts(Sources(spark, tables_dir))
    carrier = Window.partitionBy("carrier")
    running = counts.select("carrier", "lag", F.sum("lines").over(carrier).alias("rows"),
                            F.sum("lines").over(carrier.orderBy("lag")).alias("covered"))

    def quantile(tenths: int):
        return F.min(F.when(F.col("covered") * 10 >= F.col("rows") * tenths, F.col("lag"))).cast("int")

    return running.groupBy("carrier", "rows").agg(quantile(5).alias("p50"), quantile(9).alias("p90"))


def recovery_state_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail cost per recovery state of the ledger status, largest first."""
    groups = matched_groups(Sources(spark, tables_dir))
    states = (groups.select(rules.recovery_state(strip_outer("ledger_status")).alias("state"), "lines", "cost")
              .where(F.col("state").isNotNull())
              .groupBy("state").agg(F.sum("lines").alias("rows"), total("cost").alias("cost")))
    return rank_small(states, [F.desc("cost"), F.asc("state")])


def detail_with_sentinels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail in the legacy layout: text 'nan', dates 2000-01-01, money 0 for missing."""
    return fill_nulls_by_type(reconcile_recoveries(spark, tables_dir))


def match_status(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per write-off: in extract and ledger, extract only, or ledger only.

    Both sides are reduced to one row per write-off before the full join, so
    the outer join is between unique keys.
    """
    per_writeoff = (lines.groupBy("writeoff_id")
                    .agg(F.count(F.lit(1)).alias("lines"),
                         F.sum(F.coalesce(F.col("cost"), F.lit(0))).alias("cost")))
    current = current_ledger_rows(ledger).select("writeoff_id", "case_no")
    # Line ids are never null, so the ledger's null id stays a ledger-only row.
    joined = per_writeoff.join(current, "writeoff_id", "full")
    in_extract = F.col("lines").isNotNull()
    return joined.select(
        "writeoff_id",
        F.when(~in_extract, rules.LEDGER_ONLY)
        .when(F.col("case_no").isNotNull(), rules.BOTH)
        .otherwise(rules.EXTRACT_ONLY).alias("match"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("cost"), F.lit(0)).cast(TOTAL_TYPE).alias("cost"),
        "case_no")


def writeoff_match_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each write-off as present in extract and ledger, extract only or ledger only."""
    src = Sources(spark, tables_dir)
    return match_status(select_eligible(src.writeoff_lines), src.recovery_ledger)


def ledger_only_writeoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger write-offs with no eligible line: absent from the extract, or ineligible."""
    src = Sources(spark, tables_dir)
    current = current_ledger_rows(src.recovery_ledger)
    eligible_ids = select_eligible(src.writeoff_lines).select("writeoff_id").distinct()
    rest = current.join(eligible_ids, "writeoff_id", "left_anti")
    extract_counts = (src.writeoff_lines.groupBy("writeoff_id")
                      .agg(F.count(F.lit(1)).alias("extract_lines")))
    joined = rest.join(extract_counts, rest["writeoff_id"] == extract_counts["writeoff_id"], "left")
    n = F.coalesce(F.col("extract_lines"), F.lit(0)).cast("bigint")
    return joined.select(rest["writeoff_id"], "case_no", "doc_type", "erp_ref", "ledger_status",
                         n.alias("extract_lines"),
                         F.when(n == 0, "absent").otherwise("ineligible").alias("reason"))


def _line_groups(src: Sources, params: CutoffParams = DEFAULT_PARAMS) -> DataFrame:
    """Write-off report rows of eligible lines (ledger-only rows carry no reservation)."""
    return writeoff_summary(src, params).where(F.col("reserved_on").isNotNull())


def recovery_rate_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per carrier: cost charged back, cost whose document is posted in the ERP, and the rate."""
    groups = _line_groups(Sources(spark, tables_dir))
    recovered = F.when(F.col("found") == rules.FOUND, F.col("cost"))
    out = groups.groupBy("carrier").agg(
        F.countDistinct("writeoff_id").alias("writeoffs"),
        total("cost").alias("charged_cost"),
        total(recovered).alias("recovered_cost"))
    return out.select(
        "carrier", "writeoffs", "charged_cost", "recovered_cost",
        (F.col("charged_cost") - F.col("recovered_cost")).cast(TOTAL_TYPE).alias("unrecovered_cost"),
        F.when(F.col("charged_cost") != 0, F.col("recovered_cost").cast("double")
               / F.col("charged_cost").cast("double")).alias("recovery_rate"))


AGE_BUCKETS = ((30, "0-30"), (60, "31-60"), (90, "61-90"), (180, "91-180"))


def unrecovered_aging(spark: SparkSession, tables_dir: str,
                      params: CutoffParams = DEFAULT_PARAMS) -> DataFrame:
    """Cost not yet posted in the ERP per carrier and age at the cut-off (days since reservation)."""
    groups = _line_groups(Sources(spark, tables_dir), params).where(F.col("found") == rules.NOT_FOUND)
    age = F.datediff(F.lit(params.cutoff), F.col("reserved_on"))
    bucket = F.when(age < 0, F.lit("after cut-off"))
    for limit, label in AGE_BUCKETS:
        bucket = bucket.when(age <= limit, F.lit(label))
    bucket = bucket.otherwise(F.lit(">180"))
    return (groups.groupBy("carrier", bucket.alias("age_bucket"))
            .agg(F.countDistinct("writeoff_id").alias("writeoffs"), total("cost").alias("cost")))
