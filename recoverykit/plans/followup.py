"""Follow-up on money not yet recovered: claims to reopen, references to correct, postings to share
out or to propose, and progress over time."""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recoverykit.functions import rules
from recoverykit.functions.parsing import TOTAL_TYPE, normalize_reference, parse_date, parse_money, total
from recoverykit.operators.dedupe import first_per_key
from recoverykit.operators.skew import splittable_join
from recoverykit.plans.closures import third_party_closures
from recoverykit.plans.eligibility import select_eligible
from recoverykit.plans.erp import ORDER, all_items
from recoverykit.plans.ledger import current_ledger_rows
from recoverykit.plans.params import DEFAULT_PARAMS, CutoffParams
from recoverykit.plans.reconcile import matched_groups, recovery_lookup
from recoverykit.sources.tables import Sources


def closed_but_unposted(spark: SparkSession, tables_dir: str,
                        params: CutoffParams = DEFAULT_PARAMS) -> DataFrame:
    """Write-offs closed as charged to third parties without an ERP posting: claims to reopen."""
    src = Sources(spark, tables_dir)
    lines = (select_eligible(src.writeoff_lines, params).groupBy("writeoff_id", "carrier")
             .agg(F.count(F.lit(1)).alias("lines"), total("cost").alias("cost")))
    closed = (third_party_closures(src.case_closures).groupBy("writeoff_id")
              .agg(F.min(parse_date("closed_on")).alias("closed_on")))
    unposted = closed.join(recovery_lookup(src), "writeoff_id", "left").where(F.col("amount").isNull())
    return lines.join(unposted, "writeoff_id").select(
        "writeoff_id", "carrier", "doc_type", "erp_ref", "ledger_status", "lines", "cost", "closed_on",
        F.datediff(F.lit(params.cutoff), F.col("closed_on")).alias("days_closed"))


def _core(ref: str) -> F.Column:
    """A reference's letters and digits in lower case, without leading zeros."""
    return F.regexp_replace(F.lower(F.regexp_replace(ref, "[^A-Za-z0-9]", "")), "^0+", "")


def repairable_references(spark: SparkSession, tables_dir: str,
                          params: CutoffParams = DEFAULT_PARAMS) -> DataFrame:
    """References without an ERP item that differ from one only in punctuation, case or leading zeros."""
    src = Sources(spark, tables_dir)
    items = all_items(src, [*ORDER, "erp_ref", "amount"]).select(
        *ORDER, normalize_reference("erp_ref").alias("item_ref"), "amount").where(F.col("item_ref").isNotNull())
    posted = first_per_key(items, ["item_ref"], ORDER, [F.count(F.lit(1)).alias("items")]).select(
        "item_ref", _core("item_ref").alias("core"), "items", parse_money("amount").alias("amount"))
    lines = select_eligible(src.writeoff_lines, params).groupBy("writeoff_id").agg(total("cost").alias("cost"))
    ledger = current_ledger_rows(src.recovery_ledger, ["writeoff_id", "src_row", "erp_ref"])
    charged = (lines.join(ledger.select("writeoff_id", normalize_reference("erp_ref").alias("erp_ref")), "writeoff_id")
               .where(F.col("erp_ref").isNotNull()).groupBy("erp_ref")
               .agg(F.count(F.lit(1)).alias("writeoffs"), total("cost").alias("cost")))
    missing = (charged.join(posted.select(F.col("item_ref").alias("erp_ref")), "erp_ref", "left_anti")
               .withColumn("core", _core("erp_ref")).where("core != ''"))
    return missing.join(posted, "core").select("erp_ref", "item_ref", "writeoffs", "cost", "items", "amount")


def month_end_cutoffs(params: CutoffParams = DEFAULT_PARAMS) -> list[dt.date]:
    """The month-ends from ``since`` until the cut-off, then the cut-off itself."""
    found, day = [], params.since
    while (end := day.replace(day=calendar.monthrange(day.year, day.month)[1])) < params.cutoff:
        found.append(end)
        day = end + dt.timedelta(days=1)
    return [*found, params.cutoff]


def progress_by_cutoff(src: Sources, cutoffs: Sequence[dt.date],
                       params: CutoffParams = DEFAULT_PARAMS) -> DataFrame:
    """Recovery per carrier as each of the ascending ``cutoffs`` would have shown it.

    All cut-offs come from one pass: a line or item counts from the first
    cut-off at which it is known, and a reference carries one flag per cut-off
    that says whether its first item known by then has an amount.
    """
    def known_from(day):
        return sum((F.lit(c) < day).cast("int") for c in cutoffs)

    n = len(cutoffs)
    items = all_items(src, [*ORDER, "erp_ref", "amount", "entered_at"]).select(
        normalize_reference("erp_ref").alias("erp_ref"), *ORDER, parse_money("amount").alias("amount"),
        known_from(F.to_date("entered_at")).alias("known")).where((F.col("known") < n) & F.col("erp_ref").isNotNull())
    first = [F.min(F.when(F.col("known") <= i, F.struct(*ORDER, "amount"))).alias(f"first_{i}") for i in range(n)]
    refs = items.groupBy("erp_ref").agg(*first).select(
        "erp_ref", F.array(*[F.col(f"first_{i}.amount").isNotNull() for i in range(n)]).alias("posted"))
    ledger = current_ledger_rows(src.recovery_ledger, ["writeoff_id", "src_row", "erp_ref"]).withColumn(
        "erp_ref", normalize_reference("erp_ref"))
    lookup = splittable_join(ledger, refs, "erp_ref", "left", spread_by=["writeoff_id"]).select("writeoff_id", "posted")

    sums = [F.sum("lines").alias("lines"), total("cost").alias("cost")]
    lines = (select_eligible(src.writeoff_lines, params).withColumn("known", known_from(F.col("reserved_on")))
             .where(F.col("known") < n).groupBy("writeoff_id", "carrier", "known")
             .agg(F.count(F.lit(1)).alias("lines"), total("cost").alias("cost")))
    # Few rows are left once write-offs are summed by what is known about them.
    states = lines.join(lookup, "writeoff_id", "left").groupBy("carrier", "known", "posted").agg(*sums)
    at = states.withColumn("at", F.explode(F.sequence(F.col("known"), F.lit(n - 1))))
    is_posted = F.coalesce(F.get("posted", F.col("at")), F.lit(False))
    return (at.groupBy(F.get(F.array(*map(F.lit, cutoffs)), F.col("at")).alias("cutoff"), "carrier")
            .agg(*sums, total(F.when(is_posted, F.col("cost"))).alias("posted_cost"))
            .withColumn("pending_cost", (F.col("cost") - F.col("posted_cost")).cast(TOTAL_TYPE)))


def recovery_by_past_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each carrier's recovery at every month-end of the period and at the cut-off."""
    return progress_by_cutoff(Sources(spark, tables_dir), month_end_cutoffs())


def share_postings(writeoffs: DataFrame) -> DataFrame:
    """Adds ``recovered`` and ``open_cost``: each posting's amount spent on its write-offs, oldest first.

    ``writeoffs`` has ``writeoff_id, erp_ref, reserved_on, cost, amount``.  What
    older write-offs of a reference took is first summed per day, so that the
    rows of one reference are put in order a day at a time.
    """
    wanted = F.when(F.col("erp_ref").isNotNull() & (F.col("cost") > 0), F.col("cost")).otherwise(0).cast(TOTAL_TYPE)
    claims = writeoffs.withColumn("wanted", wanted)
    days = claims.where("wanted > 0").groupBy("erp_ref", "reserved_on").agg(total("wanted").alias("day"))
    by_day = Window.partitionBy("erp_ref").orderBy("reserved_on")
    days = days.select("erp_ref", "reserved_on", (F.sum("day").over(by_day) - F.col("day")).alias("older"))
    within_day = Window.partitionBy("erp_ref", "reserved_on").orderBy("writeoff_id")
    paying = claims.where("wanted > 0").join(days, ["erp_ref", "reserved_on"])
    left = F.greatest("amount", F.lit(0)) - F.col("older") - (F.sum("wanted").over(within_day) - F.col("wanted"))
    paid = paying.withColumn("recovered", F.greatest(F.least("wanted", left), F.lit(0)).cast(TOTAL_TYPE))
    columns = [*writeoffs.columns, "recovered"]
    rest = claims.where("wanted <= 0").withColumn("recovered", F.lit(0).cast(TOTAL_TYPE))
    return (paid.select(*columns).unionByName(rest.select(*columns))
            .withColumn("open_cost", (F.col("cost") - F.col("recovered")).cast(TOTAL_TYPE)))


def recovered_per_writeoff(spark: SparkSession, tables_dir: str, params: CutoffParams = DEFAULT_PARAMS) -> DataFrame:
    """How much of each write-off's cost came back, when postings are shared by several write-offs."""
    groups = matched_groups(Sources(spark, tables_dir), params, ("reserved_on",)).where(F.col("match") != rules.LEDGER_ONLY)
    writeoffs = groups.groupBy("writeoff_id").agg(
        F.max("erp_ref").alias("erp_ref"), F.min("reserved_on").alias("reserved_on"), total("cost").alias("cost"),
        F.max("amount").alias("amount"))
    return share_postings(writeoffs)


# A claim is compared with items in its own and the neighbouring cells of a grid of amounts and dates.
_AMOUNT_STEP, _DAY_STEP = 0.02, 32


def propose_postings(claims: DataFrame, items: DataFrame, tolerance: float = 0.01, days_before: int = 30,
                     days_after: int = 60) -> DataFrame:
    """Pairs of claims and items of one carrier with a close amount and date, the closest amount first.

    ``claims`` has ``writeoff_id, carrier, cost, reserved_on``, ``items`` has
    ``carrier, src_file, src_row, amount, posted_on``.  The amount may differ by
    ``tolerance`` of the cost.  ``choice`` numbers a claim's items.
    """
    def amount_cell(amount):
        return F.floor(F.log(amount.cast("double")) / _AMOUNT_STEP)

    def day_cell(day):
        return F.floor(F.datediff(day, F.lit(dt.date(1970, 1, 1))) / _DAY_STEP)

    cost, reserved = F.col("cost").cast("double"), F.col("reserved_on")
    # Cells reach a little further than the tolerance, as logarithms are rounded.
    claimed = (claims.where("cost > 0")
               .withColumn("amount_cell", F.explode(F.sequence(amount_cell(cost * (1 - tolerance - 1e-6)),
                                                               amount_cell(cost * (1 + tolerance + 1e-6)))))
               .withColumn("day_cell", F.explode(F.sequence(day_cell(F.date_sub(reserved, days_before)),
                                                            day_cell(F.date_add(reserved, days_after))))))
    offered = items.where("amount > 0 AND posted_on IS NOT NULL").select(
        "*", amount_cell(F.col("amount")).alias("amount_cell"), day_cell(F.col("posted_on")).alias("day_cell"))
    gap = F.col("amount") - F.col("cost")
    near = (F.abs(gap) <= F.col("cost") * F.lit(str(tolerance)).cast("decimal(10,6)")) & F.col("posted_on").between(
        F.date_sub("reserved_on", days_before), F.date_add("reserved_on", days_after))
    pairs = claimed.join(offered, ["carrier", "amount_cell", "day_cell"]).where(near).withColumn("gap", gap.cast(TOTAL_TYPE))
    order = Window.partitionBy("writeoff_id", "carrier").orderBy(F.abs("gap"), "posted_on", "src_file", "src_row")
    return pairs.select("writeoff_id", "carrier", "src_file", "src_row", "cost", "amount", "gap", "reserved_on", "posted_on",
                        F.row_number().over(order).cast("long").alias("choice"))


def suggest_postings(spark: SparkSession, tables_dir: str, params: CutoffParams = DEFAULT_PARAMS) -> DataFrame:
    """For write-offs not found in the ERP, items that no ledger row points to and that may be their posting."""
    src = Sources(spark, tables_dir)
    claims = (matched_groups(src, params, ("reserved_on", "carrier"))
              .where((F.col("match") != rules.LEDGER_ONLY) & (F.col("found") == rules.NOT_FOUND) & F.col("carrier").isNotNull())
              .groupBy("writeoff_id", "carrier").agg(total("cost").alias("cost"), F.min("reserved_on").alias("reserved_on")))
    items = all_items(src, [*ORDER, "erp_ref", "amount", "posted_on", "erp_carrier"]).select(
        *ORDER, normalize_reference("erp_ref").alias("ref"), parse_money("amount").alias("amount"),
        parse_date("posted_on").alias("posted_on"), rules.carrier_of("erp_carrier").alias("carrier"))
    claimed = src.recovery_ledger.select(normalize_reference("erp_ref").alias("ref")).where("ref IS NOT NULL").distinct()
    free = splittable_join(items.where("carrier IS NOT NULL AND amount > 0"), claimed, "ref", "left_anti").drop("ref")
    return propose_postings(claims, free)
