"""Where the time of KPI spans goes: per day, and per reason of supplied blocked windows.

Both meet a process's spans (at most one per KPI) with its blocked periods by an equi-join on the process, so the result
has at most as many rows as there are blocked periods and KPIs, also for a process that holds a large share of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workclock.functions.time import DAY_US, epoch_us, floor_div
from workclock.operators.calendar import WorkingClock
from workclock.operators.intervals import disjoint_pieces


def _span_bounds(spans: DataFrame) -> DataFrame:
    return (spans.select("process_id", "kpi", epoch_us("a").alias("a_us"), epoch_us("b").alias("b_us"))
            .where("a_us < b_us"))


def _inside_spans(spans: DataFrame, pieces: DataFrame) -> DataFrame:
    """The parts of ``pieces`` (process_id, lo_us, hi_us, ...) inside each span of their process, with its ``kpi``."""
    return (pieces.join(_span_bounds(spans), "process_id").where("lo_us < b_us AND a_us < hi_us")
            .withColumn("lo_us", F.greatest("lo_us", "a_us")).withColumn("hi_us", F.least("hi_us", "b_us"))
            .drop("a_us", "b_us"))


def daily_time(intervals: DataFrame, clock: WorkingClock, key: str) -> DataFrame:
    """Per ``key`` and day, the intervals that touch it: (key, day, intervals, elapsed_us, valid_us).

    An interval isn't copied to each of its days.  It counts as whole days from its first to its last, less what is
    missing at both ends, so the data is reduced to one row per key and day at once, and only those are summed up in order.
    """
    first, last = floor_div("lo_us", DAY_US), floor_div(F.col("hi_us") - 1, DAY_US)
    edges = intervals.withColumn("_edge", F.explode(F.array(
        F.struct(first.alias("day"), F.lit(1).alias("step"), (first * DAY_US).alias("from"), F.col("lo_us").alias("to")),
        F.struct(last.alias("day"), F.lit(0).alias("step"), F.col("hi_us").alias("from"), ((last + 1) * DAY_US).alias("to")),
        F.struct((last + 1).alias("day"), F.lit(-1).alias("step"), F.lit(0).cast("long").alias("from"), F.lit(0).cast("long").alias("to")))))
    edges = clock.attach_many(edges.select(key, "_edge.*"), [("from", "_wfrom"), ("to", "_wto")])
    days = edges.groupBy(key, "day").agg(F.sum("step").alias("step"), F.sum(F.col("to") - F.col("from")).alias("gap"),
                                         F.sum(F.col("_wto") - F.col("_wfrom")).alias("valid_gap"))
    in_order = Window.partitionBy(key).orderBy("day")
    days = (days.withColumn("intervals", F.sum("step").over(in_order))
            .withColumn("next", F.lead("day").over(in_order)).where("intervals > 0")
            .withColumn("_day", F.explode(F.sequence("day", F.col("next") - 1))))
    here = lambda c: F.when(F.col("_day") == F.col("day"), F.col(c)).otherwise(0)
    days = days.select(key, F.col("_day").alias("day"), "intervals", here("gap").alias("gap"), here("valid_gap").alias("valid_gap"),
                       (F.col("_day") * DAY_US).alias("_from"), ((F.col("_day") + 1) * DAY_US).alias("_to"))
    days = clock.attach_many(days, [("_from", "_wfrom"), ("_to", "_wto")])
    return days.select(key, "day", "intervals", (F.col("intervals") * DAY_US - F.col("gap")).alias("elapsed_us"),
                       (F.col("intervals") * (F.col("_wto") - F.col("_wfrom")) - F.col("valid_gap")).alias("valid_us"))


def kpi_breakdown_daily(spans: DataFrame, blocks: DataFrame, clock: WorkingClock) -> DataFrame:
    """Per day and KPI, the running spans and their valid, blocked and closed time.

    ``blocks`` (process_id, bs_us, be_us) are disjoint per process.  Blocked time is counted within valid time alone.
    """
    running = daily_time(_span_bounds(spans).select("kpi", F.col("a_us").alias("lo_us"), F.col("b_us").alias("hi_us")), clock, "kpi")
    pieces = blocks.select("process_id", F.col("bs_us").alias("lo_us"), F.col("be_us").alias("hi_us"))
    blocked = daily_time(_inside_spans(spans, pieces), clock, "kpi").select("kpi", "day", F.col("valid_us").alias("blocked"))
    lost = F.coalesce("blocked", F.lit(0))
    return running.join(blocked, ["kpi", "day"], "left").select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("day_id"), "kpi", F.col("intervals").alias("spans"),
        (F.col("valid_us") - lost).alias("valid_us"), lost.alias("blocked_us"), (F.col("elapsed_us") - F.col("valid_us")).alias("closed_us"))


def _covered_once(pieces: DataFrame) -> DataFrame:
    """The parts of ``pieces`` (process_id, cause, lo_us, hi_us) that one cause alone covers.

    The pieces of a cause are disjoint and lie within one day each, so a window holds one day of a process.  Adding up the
    causes' numbers as they start and end leaves, where one is open, its own.
    """
    turns = pieces.withColumn("_day", floor_div("lo_us", DAY_US)).select("process_id", "_day", F.explode(F.array(
        F.struct(F.col("lo_us").alias("at"), F.lit(1).alias("step"), F.col("cause").cast("decimal(20,0)").alias("open")),
        F.struct(F.col("hi_us").alias("at"), F.lit(-1).alias("step"), (-F.col("cause").cast("decimal(20,0)")).alias("open")))).alias("_turn"))
    turns = turns.groupBy("process_id", "_day", "_turn.at").agg(F.sum("_turn.step").alias("step"), F.sum("_turn.open").alias("open"))
    in_order = Window.partitionBy("process_id", "_day").orderBy("at")
    return (turns.select("process_id", F.sum("step").over(in_order).alias("depth"), F.sum("open").over(in_order).alias("open"),
                         F.col("at").alias("lo_us"), F.lead("at").over(in_order).alias("hi_us"))
            .where("depth = 1").select("process_id", F.col("open").cast("long").alias("cause"), "lo_us", "hi_us"))


def kpi_time_lost_by_reason(spans: DataFrame, windows: DataFrame, blocks: DataFrame, clock: WorkingClock) -> DataFrame:
    """Per KPI and reason, the valid time of spans under supplied windows, and the part that nothing else explains.

    ``windows`` are supplied blocked windows; rows lacking a process or an end, or ending before they start, are left out.
    ``blocks`` (process_id, bs_us, be_us) are the blocked periods of the processes' own logs.
    """
    # Causes go by a 64-bit hash; a missing reason is one of its own, as is the log.
    named = windows.select("process_id", F.lower("reason").alias("reason"), epoch_us("block_start").alias("lo_us"),
                           epoch_us("block_end").alias("hi_us")).withColumn("cause", F.xxhash64(F.lit("window"), "reason"))
    own = blocks.select("process_id", F.xxhash64(F.lit("log")).alias("cause"), F.col("bs_us").alias("lo_us"), F.col("be_us").alias("hi_us"))
    usable = named.where("process_id IS NOT NULL AND lo_us < hi_us")
    causes = usable.select("process_id", "cause", "lo_us", "hi_us").unionByName(own)
    pieces = disjoint_pieces(causes.withColumn("_of", F.struct("process_id", "cause")), "_of", "lo_us", "hi_us").select(
        "_of.process_id", "_of.cause", "lo_us", "hi_us")
    both = pieces.withColumn("sole", F.lit(False)).unionByName(_covered_once(pieces).withColumn("sole", F.lit(True)))
    inside = clock.attach_many(_inside_spans(spans, both), [("lo_us", "_wlo"), ("hi_us", "_whi")])
    valid = F.col("_whi") - F.col("_wlo")
    per_span = inside.groupBy("process_id", "kpi", "cause").agg(
        F.sum(F.when(~F.col("sole"), valid).otherwise(0)).alias("lost_us"), F.sum(F.when(F.col("sole"), valid).otherwise(0)).alias("sole_us"))
    lost = per_span.where("lost_us > 0").groupBy("kpi", "cause").agg(
        F.count("*").alias("spans"), F.sum("lost_us").alias("lost_us"), F.sum("sole_us").alias("sole_us"))
    reasons = usable.select("cause", "reason").distinct()
    return lost.join(reasons, "cause").select("kpi", "reason", "spans", "lost_us", "sole_us")
