"""Propose valid hours and holidays from when a log has events, for places that keep no calendar.

Only one step sees the log: it counts the processes active in each hour, so neither repeated rows nor a very busy process
tilt the picture.  All else works on hours, of which even a century has less than a million.

Counts are compared by their square roots, whose spread doesn't depend on their level.  The typical level of each hour of the
week is the median over all weeks, which single holidays don't move.  The 168 levels are cut into a busy and a quiet group so
that the groups differ most, and a day is a holiday if its usually busy hours were nearer to the quiet level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workclock.functions.time import HOUR_US, epoch_us, floor_div

#: Quiet hours must have at most this share of the busy hours' events; otherwise the log shows no closing time.
QUIET_SHARE = 0.5


def _sureness(distance: Column, spread: Column, seen: Column) -> Column:
    """How likely a median of ``seen`` values lies on its side of a bound ``distance`` away: the normal distribution, by its
    logistic approximation (at most 0.01 off)."""
    return 1 / (1 + F.exp(-1.702 * F.abs(distance) * F.sqrt(seen) / (1.2533 * spread)))


def hourly_activity(log: DataFrame) -> DataFrame:
    """(hour_no, weekday, hour, day_id, level) of every whole hour between the log's first and last event."""
    hour = floor_div(epoch_us("event_datetime"), HOUR_US).alias("hour_no")
    counts = (log.where("process_id is not null and event_datetime is not null").select("process_id", hour).distinct()
              .groupBy("hour_no").agg(F.count("*").alias("n")))
    ends = counts.agg(F.min("hour_no").alias("first"), F.max("hour_no").alias("last")).where("last - first > 1")
    hours = ends.select(F.explode(F.sequence(F.col("first") + 1, F.col("last") - 1)).alias("hour_no"))
    day = floor_div("hour_no", 24).cast("int")
    return hours.join(counts, "hour_no", "left").select(
        "hour_no", (F.pmod(day + 3, F.lit(7)) + 1).alias("weekday"), F.pmod("hour_no", F.lit(24)).cast("int").alias("hour"),
        F.date_from_unix_date(day).alias("day_id"), (2 * F.sqrt(F.coalesce("n", F.lit(0)) + 0.375)).alias("level"))


def inferred_calendar(log: DataFrame, quiet_share: float = QUIET_SHARE) -> DataFrame:
    """Likely valid hours per weekday (Monday is 1), and dates that break the pattern.

    A row without ``day_id`` is a range of valid hours of its weekday.  One with it is a date on which the weekday's hours
    were not worked, and has no hours.  ``confidence`` goes from 0.5, a guess, to 1; a range has that of its least sure hour.
    If no part of the week is clearly quieter, every weekday is valid from 0 to 24.
    """
    hours = hourly_activity(log)
    of_week = Window.partitionBy("weekday", "hour")
    typical = hours.withColumn("usual", F.percentile("level", F.lit(0.5)).over(of_week))
    spread = typical.agg(F.greatest(F.lit(1.0), 1.4826 * F.percentile(F.abs(F.col("level") - F.col("usual")), F.lit(0.5))).alias("spread"))
    week = typical.groupBy("weekday", "hour").agg(F.first("usual").alias("usual"), F.count("*").alias("seen"))
    # Windows without a partition run over the 168 hours of a week.
    below = Window.orderBy("usual", "weekday", "hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    above = Window.orderBy("usual", "weekday", "hour").rowsBetween(1, Window.unboundedFollowing)
    gap = F.col("busy") - F.col("quiet")
    cut = (week.select(F.avg("usual").over(below).alias("quiet"), F.avg("usual").over(above).alias("busy"),
                       F.count("*").over(below).alias("n"), F.count("*").over(above).alias("m"))
           .agg(F.max_by(F.struct("quiet", "busy"), F.when(F.col("m") > 0, F.col("n") * F.col("m") * gap * gap)).alias("c"))
           .select("c.quiet", "c.busy"))
    least_gap = F.col("busy") * (1 - quiet_share**0.5)
    levels = cut.crossJoin(spread).select(  # one row each
        "spread", F.coalesce(gap >= least_gap, F.lit(False)).alias("closes"), ((F.col("busy") + F.col("quiet")) / 2).alias("bound"),
        F.coalesce(gap - least_gap, F.lit(0.0)).alias("beyond"))
    week = week.crossJoin(levels).withColumn("valid", ~F.col("closes") | (F.col("usual") > F.col("bound"))).withColumn(
        "confidence", _sureness(F.when(F.col("closes"), F.col("usual") - F.col("bound")).otherwise(F.col("beyond")), F.col("spread"), F.col("seen")))

    run = F.col("hour") - F.row_number().over(Window.partitionBy("weekday").orderBy("hour"))
    ranges = (week.where("valid").withColumn("run", run).groupBy("weekday", "run").agg(
        F.min("hour").alias("start_hour"), (F.max("hour") + 1).alias("end_hour"), F.min("confidence").alias("confidence"))
        .select("weekday", F.lit(None).cast("date").alias("day_id"), "start_hour", "end_hour", "confidence"))
    worked = typical.join(week.where("valid and closes").select("weekday", "hour", "bound", "spread"), ["weekday", "hour"])
    holidays = (worked.groupBy("weekday", "day_id").agg(F.percentile(F.col("level") - F.col("bound"), F.lit(0.5)).alias("over"),
                                                        F.first("spread").alias("spread"), F.count("*").alias("seen"))
                .where("over < 0").select("weekday", "day_id", F.lit(None).cast("int").alias("start_hour"), F.lit(None).cast("int").alias("end_hour"),
                                          _sureness(F.col("over"), F.col("spread"), F.col("seen")).alias("confidence")))
    return ranges.unionByName(holidays)
