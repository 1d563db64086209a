"""Silences: the time from one event of a process to its next, and when it amounts to a stall.

A process stalls when a silence holds the allowed working time: valid time in which the process isn't blocked.  No event
interrupts a silence, so a blocked period covers all of it or nothing.  What a day of a process adds is a small summary, so
a process with many events is spread over its days, and a late event changes one summary alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workclock.functions.time import from_epoch_us
from workclock.operators.calendar import WorkingClock, inverse_clock
from workclock.operators.milestones import Rule, rule_match
from workclock.operators.ordered import SPLIT_US, bucket_window, dealt_by_bucket, process_window, timed_events
from workclock.operators.runs import BLOCK_STATUS


def silence_summaries(log: DataFrame, clock: WorkingClock, last: Rule, allowed_us: int, block_status: str = BLOCK_STATUS,
                      split_us: int = SPLIT_US) -> DataFrame:
    """One row per (process_id, bucket): its edges, its long silences, and when it first reached the ``last`` milestone.

    ``long`` holds the bucket's silences of at least ``allowed_us`` of valid time, of which there are never more than fit
    into a bucket.
    """
    events = dealt_by_bucket(clock.attach(timed_events(log, split_us), "t_us", "w")).withColumn(
        "held", F.coalesce(F.col("process_status") == F.lit(block_status), F.lit(False)))
    w = bucket_window()
    before = F.lag(F.struct("t_us", "w", "held")).over(w)
    silence = F.struct(F.col("before.t_us").alias("since"), F.col("before.w").alias("w"), F.col("t_us").alias("next"),
                       (F.col("held") & F.col("before.held")).alias("held"))
    is_long = F.col("w") - F.col("before.w") >= F.lit(allowed_us)
    ends = F.struct("t_us", "w", "held")
    return (events.withColumn("before", before).withColumn("first", F.col("before").isNull())
            .withColumn("last", F.lead(F.lit(1)).over(w).isNull()).groupBy("process_id", "bucket").agg(
                F.max(F.when(F.col("first"), ends)).alias("first"), F.max(F.when(F.col("last"), ends)).alias("last"),
                F.max(F.when(~F.col("held"), F.col("t_us"))).alias("free_us"),
                F.min(F.when(rule_match(last), F.col("t_us"))).alias("done_us"),
                F.collect_list(F.when(is_long, silence)).alias("long")))


def stalls(summaries: DataFrame, clock: WorkingClock, allowed_us: int) -> DataFrame:
    """(process_id, silent_since, stalled_at, resumed_at) of silences that hold ``allowed_us`` of working time.

    The last silence of each process is still open.  Its ``stalled_at`` may lie ahead: the process stalls then, unless an
    event comes first.  Silences from the last milestone on don't count.
    """
    w, whole = process_window(), Window.partitionBy("process_id")
    following = F.lead("first").over(w)
    edge = F.struct(F.col("last.t_us").alias("since"), F.col("last.w").alias("w"), F.col("following.t_us").alias("next"),
                    F.coalesce(F.col("last.held") & F.col("following.held"), F.lit(False)).alias("held"))
    long_edge = F.coalesce(F.col("following.w") - F.col("last.w") >= F.lit(allowed_us), F.lit(True))
    found = (summaries.withColumn("following", following).withColumn("free_us", F.max("free_us").over(whole))
             .withColumn("done_us", F.min("done_us").over(whole))
             .withColumn("s", F.explode(F.concat("long", F.array_compact(F.array(F.when(long_edge, edge)))))))
    # A run of blocked events blocks its time only if an event of another status follows.
    blocked = F.col("s.held") & F.coalesce(F.col("free_us") >= F.col("s.next"), F.lit(False))
    counts = ~blocked & F.coalesce(F.col("s.since") < F.col("done_us"), F.lit(True))
    due = inverse_clock(found.where(counts).withColumn("reading", F.col("s.w") + F.lit(allowed_us)), clock, "reading", "due_us")
    return due.where("due_us is not null").select(
        "process_id", from_epoch_us(F.col("s.since")).alias("silent_since"), from_epoch_us(F.col("due_us")).alias("stalled_at"),
        from_epoch_us(F.col("s.next")).alias("resumed_at"))
