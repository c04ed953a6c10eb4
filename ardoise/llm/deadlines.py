"""Earliest deadline first for any number of jobs, without going through the slots one by one.

Jobs are ranked by deadline. The more urgent half never waits for the other, so it takes every slot
at which one of its jobs is waiting, and leaves the rest. Those are the slots at which its releases
less the slots so far reach a new low. Halving both halves in turn, each over its own slots, tells
every slot the rank of its job, one bit at a time.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ardoise.operators.core.blocks import assign_blocks_by_sampling, row_number, scan
from ardoise.sources.scratch import materialize

# A task sorts the jobs of at most 2 to this power of slots at once.
_TASK_BITS = 16


def earliest_deadline_first(jobs: DataFrame, count: int, tie: str) -> DataFrame:
    """Add the slot (``offset``) of each job, given its ``release`` and ``deadline``.

    The ``count`` jobs must be able to fill as many slots from 0 without a gap. Among jobs with one
    deadline, the column ``tie`` must be unique, and its least value goes first.
    """
    queue = materialize(jobs.withColumn("queue", F.lit(0)))
    order = ["deadline", tie]
    placed = scan(
        assign_blocks_by_sampling(queue, ["queue"], order),
        ["queue"],
        order,
        place=row_number(),
    )
    rank = (F.col("place") - 1).cast("long").alias("rank")
    ranked = materialize(placed.select(*jobs.columns, rank))
    releases = ranked.selectExpr("release AS time", "rank", "1L AS step")
    slots = jobs.sparkSession.range(count).selectExpr(
        "id AS time", "0L AS rank", "-1L AS step"
    )

    bits = (count - 1).bit_length()
    for bit in reversed(range(_TASK_BITS, bits)):
        slots = materialize(_resolve_rank_bit_chunked(slots, releases, bit))
    events = slots.unionByName(releases).withColumn(
        "task", F.shiftright("rank", _TASK_BITS)
    )
    events = events.repartition("task")
    for bit in reversed(range(min(bits, _TASK_BITS))):
        events = _resolve_rank_bit(events, bit)
    served = events.where("step < 0").selectExpr("rank", "time AS offset")
    return ranked.join(served, "rank").drop("rank")


def _resolve_rank_bit(events: DataFrame, bit: int) -> DataFrame:
    """Settle one bit of each slot's rank. The releases among the events stay as they are."""
    group = _event_order_window("task", "group")
    step = F.when(_is_urgent(bit), F.col("step")).otherwise(0)
    return (
        events.withColumn("group", F.shiftright("rank", bit + 1))
        .withColumn("balance", F.sum(step).over(_cumulative_window(group, 0)))
        .withColumn(
            "low",
            F.least(F.min("balance").over(_cumulative_window(group, -1)), F.lit(0)),
        )
        .select("task", "time", _update_rank_bit(bit), "step")
    )


def _resolve_rank_bit_chunked(
    slots: DataFrame, releases: DataFrame, bit: int
) -> DataFrame:
    """``_halve`` for groups too large for a task: only summaries of their stretches meet."""
    group = F.shiftright("rank", bit + 1).alias("group")
    urgent = (
        releases.where(_is_urgent(bit))
        .groupBy(group, "time")
        .agg(F.sum("step").alias("step"))
    )
    stretch = _event_order_window("group", "stretch")
    events = (
        slots.select("*", group)
        .unionByName(urgent, allowMissingColumns=True)
        .withColumn("stretch", F.shiftright("time", _TASK_BITS))
        .withColumn("balance", F.sum("step").over(_cumulative_window(stretch, 0)))
        .withColumn("low", F.min("balance").over(_cumulative_window(stretch, -1)))
    )
    earlier = _cumulative_window(Window.partitionBy("group").orderBy("stretch"), -1)
    earlier_low = F.least(
        F.min(F.col("start") + F.col("least")).over(earlier), F.lit(0)
    )
    carried = (
        events.groupBy("group", "stretch")
        .agg(F.sum("step").alias("change"), F.min("balance").alias("least"))
        .withColumn("start", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
        .select("group", "stretch", (earlier_low - F.col("start")).alias("earlier_low"))
    )
    return (
        events.where("step < 0")
        .join(carried, ["group", "stretch"])
        .withColumn("low", F.least("low", "earlier_low"))
        .select("time", _update_rank_bit(bit), "step")
    )


def _is_urgent(bit: int) -> Column:
    return F.getbit("rank", F.lit(bit)) == 0


def _update_rank_bit(bit: int) -> Column:
    left_over = F.col("balance") < F.col("low")
    return (F.col("rank") + F.shiftleft(left_over.cast("long"), bit)).alias("rank")


def _event_order_window(*keys: str) -> WindowSpec:
    """A job that is released at a slot comes before that slot."""
    return Window.partitionBy(*keys).orderBy("time", F.desc("step"))


def _cumulative_window(window: WindowSpec, last: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, last)
