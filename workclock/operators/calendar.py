"""Calendar operators and the working-time clock.

The calendar holds valid (working) hours: zero or more rows per day, each a
half-open range of whole hours.  Because every bound is a whole hour, valid
time is fully described by the set of valid (day, hour) cells; overlapping and
repeated rows simply name the same cell twice.  Everything here is derived from
that cell set:

* merged ranges per day (``calendar_normalize``),
* per-row timestamp bounds (``calendar_ranges``, ``calendar_range_durations``),
* the day index of valid minutes (``working_day_index``),
* the working-time clock ``W(t)`` (:class:`WorkingClock`): valid microseconds
  from the start of the calendar up to ``t``.  Valid time in any span [a, b) is
  then ``W(b) - W(a)``, with no range join at all.

The calendar is small and fixed (one row per day and range), so its derived
tables are bounded by the calendar's date span, not by the event data.  The
clock's hour index is broadcast behind an explicit row-count check.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workclock.functions.time import DAY_US, HOUR_US, floor_div, from_epoch_us
from workclock.schemas import CALENDAR
from workclock.sources.calendar import calendar_scan

# Largest hour index that is broadcast (24 rows a day: about 570 years).
BROADCAST_MAX_HOURS = 5_000_000


def valid_hours(calendar: DataFrame) -> DataFrame:
    """Distinct valid cells ``(day_id, hour, hour_no)``; ``hour_no`` counts hours since 1970."""
    rows = calendar_scan(calendar)
    return (rows.select("day_id", F.explode(F.sequence("start_hour", F.col("end_hour") - 1)).alias("hour"))
            .distinct()
            .withColumn("hour_no", F.unix_date("day_id").cast("long") * 24 + F.col("hour")))


def calendar_normalize(calendar: DataFrame) -> DataFrame:
    """Disjoint valid ranges per day: overlapping or touching rows merge.

    Gaps and islands over the day's valid hours; a window partition is one day
    (at most 24 cells), so no group grows with the data.
    """
    cells = valid_hours(calendar)
    w = Window.partitionBy("day_id").orderBy("hour")
    island = F.col("hour") - F.row_number().over(w)
    return (cells.withColumn("island", island)
            .groupBy("day_id", "island")
            .agg(F.min("hour").alias("start_hour"), (F.max("hour") + 1).alias("end_hour"))
            .select("day_id", F.col("start_hour").cast("int"), F.col("end_hour").cast("int")))


def _hour_bound(hour_col: str) -> F.Column:
    """Midnight of ``day_id`` plus a whole number of hours, as TIMESTAMP_NTZ."""
    base = F.unix_date("day_id").cast("long") * DAY_US
    return from_epoch_us(base + F.col(hour_col).cast("long") * HOUR_US)


def calendar_ranges(calendar: DataFrame) -> DataFrame:
    """Each valid calendar row as timestamp bounds ``[rs, re)``; hour 24 is the next midnight."""
    rows = calendar_scan(calendar)
    return rows.select("day_id", _hour_bound("start_hour").alias("rs"), _hour_bound("end_hour").alias("re"))


def calendar_range_durations(calendar: DataFrame) -> DataFrame:
    """``calendar_ranges`` plus ``range_us``, each range's length in microseconds."""
    rows = calendar_scan(calendar)
    return rows.select("day_id", _hour_bound("start_hour").alias("rs"), _hour_bound("end_hour").alias("re"),
                       ((F.col("end_hour") - F.col("start_hour")).cast("long") * HOUR_US).alias("range_us"))


def merged_ranges(calendar: DataFrame) -> DataFrame:
    """Merged valid ranges as ``(day_id, rs, re, rs_us, re_us)``."""
    norm = calendar_normalize(calendar)
    base = F.unix_date("day_id").cast("long") * DAY_US
    return norm.select(
        "day_id", _hour_bound("start_hour").alias("rs"), _hour_bound("end_hour").alias("re"),
        (base + F.col("start_hour").cast("long") * HOUR_US).alias("rs_us"),
        (base + F.col("end_hour").cast("long") * HOUR_US).alias("re_us"))


def corrected(calendar: DataFrame, corrections: dict[dt.date, list[tuple[int, int]]]) -> DataFrame:
    """The calendar with all rows of each listed date replaced by its new hour ranges; none means closed."""
    rows = [(day, start, end) for day, ranges in corrections.items() for start, end in ranges]
    new = calendar.sparkSession.createDataFrame(rows, CALENDAR)
    listed = F.col("day_id").isin(list(corrections)) if corrections else F.lit(False)
    return calendar.where(~listed).select(new.columns).unionByName(new)


def _day_span(calendar: DataFrame) -> DataFrame:
    """One row per date from the first to the last valid calendar day."""
    rows = calendar_scan(calendar)
    bounds = rows.agg(F.min("day_id").alias("lo"), F.max("day_id").alias("hi"))
    return bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("day_id"))


def working_day_index(calendar: DataFrame) -> DataFrame:
    """Valid minutes per day and valid minutes before it, closed days included.

    The running sum is a window over the calendar's own dates (one row a day),
    which is bounded by the calendar, not by the event data.
    """
    per_day = valid_hours(calendar).groupBy("day_id").agg((F.count("*") * 60).cast("int").alias("valid_minutes"))
    days = _day_span(calendar).join(per_day, "day_id", "left").fillna(0, ["valid_minutes"])
    w = Window.orderBy("day_id").rowsBetween(Window.unboundedPreceding, -1)
    return days.select(
        "day_id", "valid_minutes",
        F.coalesce(F.sum("valid_minutes").over(w), F.lit(0)).cast("long").alias("minutes_before"))


@dataclass
class WorkingClock:
    """The working-time clock ``W(t)`` of one calendar.

    ``index`` has one row per hour from the calendar's first to its last day:
    ``hour_no`` (hours since 1970), ``valid`` (1 if the hour is valid time) and
    ``cum_us`` (valid microseconds before that hour).  For an instant ``t`` (epoch
    microseconds) with clamped hour ``h``::

        W(t) = cum_us[h] + valid[h] * clamp(t - h * HOUR, 0, HOUR)

    which is 0 before the calendar and its total after it.  Days without valid
    time simply add nothing.
    """

    index: DataFrame | None
    first_hour: int | None
    last_hour: int | None
    broadcastable: bool

    @classmethod
    def build(cls, calendar: DataFrame, broadcast_max_hours: int = BROADCAST_MAX_HOURS) -> "WorkingClock":
        cells = valid_hours(calendar)
        # Two scalars: the calendar's first and last day.
        bounds = calendar_scan(calendar).agg(
            F.unix_date(F.min("day_id")).alias("lo"), F.unix_date(F.max("day_id")).alias("hi")).first()
        if bounds is None or bounds["lo"] is None:
            return cls(None, None, None, True)
        first_hour, last_hour = bounds["lo"] * 24, bounds["hi"] * 24 + 23
        spark = calendar.sparkSession
        hours = spark.range(first_hour, last_hour + 1).withColumnRenamed("id", "hour_no")
        flags = cells.select("hour_no").withColumn("valid", F.lit(1))
        w = Window.orderBy("hour_no").rowsBetween(Window.unboundedPreceding, -1)
        index = (hours.join(flags, "hour_no", "left").fillna(0, ["valid"])
                 .select("hour_no", "valid",
                         (F.coalesce(F.sum("valid").over(w), F.lit(0)) * F.lit(HOUR_US)).cast("long").alias("cum_us")))
        n_hours = last_hour - first_hour + 1
        return cls(index, first_hour, last_hour, n_hours <= broadcast_max_hours)

    def attach(self, df: DataFrame, t_us: str, out: str) -> DataFrame:
        """Add column ``out`` = W(``t_us``); NULL where ``t_us`` is NULL."""
        t = F.col(t_us)
        if self.index is None:
            return df.withColumn(out, F.when(t.isNotNull(), F.lit(0).cast("long")))
        key, cum, valid = f"_{out}_h", f"_{out}_cum", f"_{out}_valid"
        hour = floor_div(t, HOUR_US)
        clamped = F.least(F.greatest(hour, F.lit(self.first_hour)), F.lit(self.last_hour))
        idx = self.index.select(F.col("hour_no").alias(key), F.col("cum_us").alias(cum), F.col("valid").alias(valid))
        if self.broadcastable:
            idx = F.broadcast(idx)
        joined = df.withColumn(key, clamped).join(idx, key, "left")
        into_hour = F.least(F.greatest(t - F.col(key) * F.lit(HOUR_US), F.lit(0)), F.lit(HOUR_US))
        reading = F.when(t.isNotNull(), F.col(cum) + F.col(valid) * into_hour)
        return joined.withColumn(out, reading.cast("long")).drop(key, cum, valid)

    def attach_many(self, df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
        for t_us, out in pairs:
            df = self.attach(df, t_us, out)
        return df


def inverse_clock(df: DataFrame, clock: WorkingClock, reading: str, out: str) -> DataFrame:
    """Earliest instant at which the clock reaches ``reading`` (> 0); NULL past the calendar."""
    if clock.index is None:
        return df.withColumn(out, F.lit(None).cast("long"))
    k = "_inv_k"
    idx = (clock.index.filter(F.col("valid") == 1)
           .select((F.col("cum_us") / F.lit(HOUR_US)).cast("long").alias(k), F.col("hour_no").alias("_inv_h"),
                   F.col("cum_us").alias("_inv_cum")))
    if clock.broadcastable:
        idx = F.broadcast(idx)
    keyed = df.withColumn(k, floor_div(F.col(reading) - F.lit(1), HOUR_US))
    j = keyed.join(idx, k, "left")
    t = F.col("_inv_h") * F.lit(HOUR_US) + (F.col(reading) - F.col("_inv_cum"))
    return j.withColumn(out, t).drop(k, "_inv_h", "_inv_cum")
