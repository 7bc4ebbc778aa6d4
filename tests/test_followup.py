"""Shared postings, proposed postings and late items against plain Python and full runs."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from recoverykit.plans.cutoff import BUNDLE, write_cutoff
from recoverykit.plans.eligibility import select_eligible
from recoverykit.plans.followup import propose_postings, recovered_per_writeoff, share_postings, suggest_postings
from recoverykit.plans.late_items import posted_items, update_reports, used_items
from recoverykit.sinks.publication import Version, published, read_published
from recoverykit.sources.tables import PAYABLE_ITEMS, RECEIVABLE_ITEMS, Sources


def test_a_posting_is_spent_on_the_oldest_writeoffs_first(spark):
    day = lambda n: dt.date(2022, 1, n)
    rows = [("A", "R", day(2), "60", "100"), ("B", "R", day(1), "50", "100"), ("C", "R", day(2), "30", "100"),
            ("D", "R", day(1), "-5", "100"), ("E", "S", day(1), "10", "-4"), ("F", None, day(1), "10", "0"), ("G", "R", day(3), "1", "100")]
    table = spark.createDataFrame([(i, r, d, Decimal(c), Decimal(a)) for i, r, d, c, a in rows],
                                  "writeoff_id string, erp_ref string, reserved_on date, cost decimal(38,2), amount decimal(18,2)")
    found = {r.writeoff_id: (int(r.recovered), int(r.open_cost)) for r in share_postings(table).collect()}
    assert found == {"B": (50, 0), "A": (50, 10), "C": (0, 30), "D": (0, -5), "E": (0, 10), "F": (0, 10), "G": (0, 1)}


def test_recovered_cost_equals_plain_python(spark, odd):
    rows = recovered_per_writeoff(spark, odd).collect()
    by_ref, expected = defaultdict(list), {}
    for r in rows:
        by_ref[r.erp_ref].append(r)
    for ref, group in by_ref.items():
        left = max(group[0].amount, 0) if ref is not None else 0
        for r in sorted(group, key=lambda r: (r.reserved_on, r.writeoff_id.encode())):
            expected[r.writeoff_id] = min(max(r.cost, 0), left)
            left -= expected[r.writeoff_id]
    assert {r.writeoff_id: r.recovered for r in rows} == expected
    eligible = select_eligible(Sources(spark, odd).writeoff_lines).agg(F.sum("cost")).first()[0]
    assert sum(r.cost for r in rows) == eligible


def test_proposals_equal_a_comparison_of_all_pairs(spark):
    claims = [(f"W{i}", "xy"[i % 2], Decimal(c), dt.date(2022, 3, 1) + dt.timedelta(days=7 * i))
              for i, c in enumerate(["100", "100.01", "0.01", "99.5", "-3", "0", "123456.78", "98"] * 6)]
    items = [("xy"[i % 2], "f", i, a and Decimal(a), dt.date(2022, 1, 15) + dt.timedelta(days=3 * i))
             for i, a in enumerate(["99", "101", "100", "0.01", "122222.22", "99.01", None] * 20)]
    found = propose_postings(
        spark.createDataFrame(claims, "writeoff_id string, carrier string, cost decimal(38,2), reserved_on date"),
        spark.createDataFrame([(c, f, i, a, d if i % 9 else None) for c, f, i, a, d in items],
                              "carrier string, src_file string, src_row long, amount decimal(18,2), posted_on date")).collect()
    expected = []
    for writeoff, carrier, cost, reserved in claims:
        near = sorted((abs(a - cost), d, f, i) for c, f, i, a, d in items
                      if c == carrier and a is not None and i % 9 and cost > 0 and abs(a - cost) * 100 <= cost
                      and -30 <= (d - reserved).days <= 60)
        expected += [(writeoff, i, choice) for choice, (_, _, _, i) in enumerate(near, 1)]
    assert len(expected) > 50 and sorted((r.writeoff_id, r.src_row, r.choice) for r in found) == sorted(expected)


def test_proposed_items_are_unclaimed(spark, sf001):
    src, found = Sources(spark, sf001), suggest_postings(spark, sf001)
    claimed = {r.erp_ref.replace("-", "") for r in src.recovery_ledger.where("erp_ref IS NOT NULL").collect()}
    items = src.receivable_items.select("src_file", "src_row", "erp_ref").unionByName(
        src.payable_items.select("src_file", "src_row", "erp_ref"))
    refs = found.join(items, ["src_file", "src_row"]).select("erp_ref").collect()
    assert refs and not any(r.erp_ref is not None and r.erp_ref.replace("-", "") in claimed for r in refs)


def test_late_items_in_any_order_give_the_reports_of_a_full_run(spark, odd, out_dir):
    src, root = Sources(spark, odd), f"{out_dir}/late"
    known = src.known_by(dt.date(2022, 6, 30))
    write_cutoff(Version(spark, root, "1"), known)
    used_items(spark, root).merge(posted_items(known))

    def batch(part):
        late = F.to_date("entered_at") > F.lit(dt.date(2022, 6, 30))
        chosen = {n: src.table(n).where(late & (F.col("src_row") % 2 == part)) for n in (RECEIVABLE_ITEMS, PAYABLE_ITEMS)}
        return posted_items(Sources(spark, odd, chosen))

    changes = [update_reports(spark, root, str(2 + i), batch(part), src.case_lines).count() for i, part in enumerate((1, 0, 1))]
    assert changes[0] > 0 and changes[1] > 0 and changes[2] == 0
    full = f"{out_dir}/full"
    write_cutoff(Version(spark, full, "1"), src)
    names = {r.dataset: (r.rows, r.cost) for r in published(spark, full).collect()}
    assert set(BUNDLE) < set(names) and {r.dataset: (r.rows, r.cost) for r in published(spark, root).collect()} == names
    for name in names:
        updated, expected = read_published(spark, root, name), read_published(spark, full, name)
        assert updated.exceptAll(expected).isEmpty() and expected.exceptAll(updated).isEmpty(), name
