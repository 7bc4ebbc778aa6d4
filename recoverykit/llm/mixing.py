"""Interleaving of sources so that every stretch of the output holds target shares.

Documents of a source are dealt into blocks.  The schedule is a proportionate
fair one (Baruah, Cohen, Plaxton and Varvel, "Proportionate progress",
Algorithmica 1996): with share ``w`` of the slots, a source's block ``k`` may
not come before slot ``k / w`` and must be placed by slot ``(k + 1) / w``; of
the blocks that may come, the one with the earliest deadline is next.  At any
point each source is then less than one block off its target.

Shares follow the exact weights over the whole table.  When a source runs out,
the others keep their proportions.  The schedule is worked out from the weights
and the row count of each source, one slot a block, and placing the documents
is a join with it.  Every document appears once.

The driver holds the schedule, so it has a bounded number of slots: blocks of a
table with more rows are larger.  It names tens of thousands of sources.  Should
there be more, the smallest share the slots of one group, where their blocks
are ordered by deadline on Spark; any number of sources may be in it.
"""

from __future__ import annotations

import heapq
import math
from array import array
from bisect import bisect_right
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recoverykit.llm.ranges import borders_below

REST = ""  # the pooled group of all sources without a target of their own
BROADCAST_BLOCKS = 1 << 23  # 64 MB of slots


def earliest_deadline_order(blocks: Mapping[str, int], weights: Mapping[str, float] | None = None) -> list[str]:
    """Which source takes each slot, until all blocks are placed; without ``weights``, all sources end together."""
    weights = weights or blocks
    # A source with weight w has had w * t blocks by time t.  Slots pass at a steady pace between two sources' ends.
    ends = sorted((n / weights[s], weights[s]) for s, n in blocks.items())
    times = [0.0, *(end for end, _ in ends)]
    paces = [*accumulate((w for _, w in reversed(ends)))][::-1] + [0.0]
    slots = [0.0, *accumulate((b - a) * pace for a, b, pace in zip(times, times[1:], paces))]

    def slot_at(time: float) -> float:
        i = bisect_right(times, time) - 1
        return slots[i] + (time - times[i]) * paces[i]

    def window(source: str, k: int) -> tuple[int, int, str, int]:
        """First slot and deadline of a source's block ``k``; sums may be off by a rounding error."""
        first, last = slot_at(k / weights[source]), slot_at((k + 1) / weights[source])
        return int(first + 1e-6), -int(-(last - 1e-6) // 1), source, k

    waiting = [window(s, 0) for s, n in blocks.items() if n]
    heapq.heapify(waiting)
    order, may_come = [], []
    while waiting or may_come:
        while waiting and (waiting[0][0] <= len(order) or not may_come):
            heapq.heappush(may_come, heapq.heappop(waiting)[1:])
        _, source, k = heapq.heappop(may_come)
        order.append(source)
        if k + 1 < blocks[source]:
            heapq.heappush(waiting, window(source, k + 1))
    return order


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, smoothing: float = 0.5,
                source_column: str = "source", block_rows: int = 32, round_slots: int = 1000,
                max_sources: int = 50_000, rows_per_bucket: int = 20_000, max_slots: int = 1 << 24) -> DataFrame:
    """``docs`` plus ``mix_group``, ``mix_block`` (its slot in the schedule) and ``mix_position``.

    ``weights`` names target weights by source.  Without it, every source
    weighs its row count to the power of ``smoothing``, which lifts small
    sources.  All sources but the ``max_sources`` largest (with ``weights``:
    but the named ones) and null are pooled as one group.  It weighs the sum of
    its sources' weights (with ``weights``: the smallest weight given), and its
    sources share its slots by row count to the power of ``smoothing``.
    ``mix_position`` orders the rows; a source's own documents come in random
    but repeatable order.  The schedule is stored in rows of ``round_slots``
    slots of a source.  A block holds ``block_rows`` rows, or more if the table
    would need more than ``max_slots`` blocks.  Columns of these names in the
    input are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("mix_group", "mix_block", "mix_position")
    source = F.col(f"`{source_column}`").cast("string")
    key = F.coalesce(F.concat(F.lit("="), source), F.lit(""))  # tells null from an empty name
    per_source = docs.groupBy(key.alias("__source")).count()
    name = F.when(F.col("__source") != "", F.substring("__source", 2, 1 << 30))
    block_rows = max(block_rows, -(-(per_source.agg(F.sum("count")).first()[0] or 0) // max_slots))
    if weights is None:
        named = [r.source for r in per_source.select(name.alias("source"), "count").where(F.col("source").isNotNull())
                 .orderBy(F.desc("count"), "source").limit(max_sources).collect()]
    else:
        named = sorted(weights)
    is_named = F.broadcast(spark.createDataFrame([(f"={s}", s) for s in named], "__source string, mix_group string"))
    blocks, weight = F.ceil(F.col("count") / block_rows), F.pow("count", F.lit(float(smoothing)))
    per_source = per_source.join(is_named, "__source", "left").select(
        "__source", "count", F.coalesce("mix_group", F.lit(REST)).alias("mix_group"), blocks.alias("__blocks"), weight.alias("__weight"))
    keyed = (docs.withColumn("__source", key)
             .withColumn("__order", F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns))))

    # At most one row a named source and one for the rest.  Sources with a part-filled block need more blocks for their weight.
    filled = F.col("count") / (F.col("__blocks") * block_rows)
    groups = {r.mix_group: r for r in per_source.groupBy("mix_group").agg(
        F.sum("__blocks").alias("blocks"), F.max("count").alias("largest"),
        F.sum(F.col("__weight") / filled).alias("weight")).collect()}
    if not groups:
        return (keyed.withColumn("mix_group", F.lit(REST)).withColumn("mix_block", F.lit(0).cast("long")).withColumn("mix_position", F.lit(0).cast("long"))
                .drop("__order", "__source"))
    wanted = ({s: r.weight for s, r in groups.items()} if weights is None
              else {s: weights.get(s, min(weights.values(), default=1)) for s in groups})
    taken: dict[str, array] = {s: array("q") for s in groups}
    for slot, owner in enumerate(earliest_deadline_order({s: r.blocks for s, r in groups.items()}, wanted)):
        taken[owner].append(slot)
    stored = spark.createDataFrame(
        [(owner, i // round_slots, slots[i:i + round_slots].tolist())
         for owner, slots in taken.items() for i in range(0, len(slots), round_slots)],
        "mix_group string, __round long, __slots array<bigint>")
    schedule = stored.where(F.col("mix_group") != REST).select(
        F.concat(F.lit("="), "mix_group").alias("__source"), "__round", "__slots", "mix_group")
    if REST in groups:
        schedule = schedule.unionByName(_pool_schedule(
            per_source.where(F.col("mix_group") == REST), stored.where(F.col("mix_group") == REST), groups[REST].blocks,
            round_slots, rows_per_bucket).withColumn("mix_group", F.lit(REST)))
    if sum(map(len, taken.values())) <= BROADCAST_BLOCKS:
        schedule = F.broadcast(schedule)

    # A row's number within its source: rows are bucketed by their hash, so no source sits in one task.
    bits = max(6, math.ceil(math.log2(max(r.largest for r in groups.values()) / rows_per_bucket)))
    keyed = keyed.withColumn("__bucket", F.shiftright("__order", 64 - bits))
    before = Window.partitionBy("__source").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (keyed.groupBy("__source", "__bucket").count()
               .withColumn("__before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count"))
    within = Window.partitionBy("__source", "__bucket").orderBy("__order")
    number = F.col("__before") + F.row_number().over(within) - 1
    numbered = keyed.join(offsets, ["__source", "__bucket"]).withColumn("__number", number)

    block = F.floor(F.col("__number") / block_rows).cast("long")
    return (numbered.withColumn("__round", F.floor(block / round_slots)).join(schedule, ["__source", "__round"])
            .withColumn("mix_block", F.col("__slots")[F.pmod(block, F.lit(round_slots)).cast("int")])
            .withColumn("mix_position", F.col("mix_block") * block_rows + F.pmod(F.col("__number"), F.lit(block_rows)))
            .select(*docs.columns, "mix_group", "mix_block", "mix_position"))


def _pool_schedule(sources: DataFrame, slots: DataFrame, blocks: int, round_slots: int, rows_per_bucket: int) -> DataFrame:
    """Deals the pool's slots to its sources' blocks by deadline: ``__source, __round, __slots``."""
    # Sources start at different phases, or those of equal weight would come all at once.
    phase = F.pmod(F.xxhash64("__source"), F.lit(1 << 20)) / (1 << 20)
    pace = F.col("__weight") * F.col("__blocks") / F.col("count")  # blocks by time, in step with rows
    due = (sources.select("__source", pace.alias("__pace"), F.explode(F.sequence(F.lit(0), F.col("__blocks") - 1)).alias("__k"))
           .select("__source", "__k", ((F.col("__k") + phase) / F.col("__pace")).alias("__due")))
    # Ranges of deadlines are numbered apart, so no task holds the whole pool.
    ranges = min(10_000, -(-blocks // rows_per_bucket))
    cuts = due.agg(F.percentile_approx("__due", [i / ranges for i in range(1, ranges)] or [0.5], 100_000)).first()[0]
    due = due.withColumn("__range", borders_below(F.col("__due"), sorted(set(cuts))))
    sizes = {r["__range"]: r["count"] for r in due.groupBy("__range").count().collect()}
    before = [0, *accumulate(sizes.get(r, 0) for r in range(max(sizes)))]
    offset = F.element_at(F.lit(before), F.col("__range") + 1)
    turn = offset + F.row_number().over(Window.partitionBy("__range").orderBy("__due", "__source", "__k")) - 1
    dealt = slots.select(F.col("__round").alias("__turns"), "__slots")
    placed = (due.withColumn("__turn", turn.cast("long")).withColumn("__turns", F.floor(F.col("__turn") / round_slots))
              .join(dealt, "__turns")
              .select("__source", "__k", F.col("__slots")[F.pmod("__turn", F.lit(round_slots)).cast("int")].alias("__slot")))
    return (placed.groupBy("__source", F.floor(F.col("__k") / round_slots).alias("__round"))
            .agg(F.sort_array(F.collect_list(F.struct("__k", "__slot")))["__slot"].alias("__slots")))
