"""Breakdown of a KPI span into head, tail, interior and same-range parts.

For a span [a, b) (a <= b) over the merged valid ranges of the calendar:

* the *head* is [a, re) when ``a`` lies in a range [rs, re) that does not hold ``b``;
* the *tail* is [rs, b) when ``b`` lies in a range [rs, re) that does not hold ``a``;
* *interior* ranges are whole ranges with ``a < rs`` and ``re <= b``;
* *same range*: both ends lie in one range.

Lengths are in microseconds; blocked parts are clock-space overlaps with the
process's blocked periods (see :mod:`workclock.operators.net_time`).  Interior
valid time is itself a clock difference, ``W(b') - W(a')`` with ``a'`` the end of
the head range (or ``a``) and ``b'`` the start of the tail range (or ``b``).
The listing operators (range and block joins) show the individual rows behind
those sums, for explaining a KPI.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workclock.functions.time import epoch_us, from_epoch_us, round_minutes
from workclock.operators.calendar import WorkingClock
from workclock.operators.intervals import overlap_pairs
from workclock.operators.net_time import blocked_clock

SPAN_KEY = ["process_id", "kpi"]


def _ranges_b(ranges: DataFrame, clock: WorkingClock) -> DataFrame:
    small = ranges.select("day_id", "rs_us", "re_us")
    return F.broadcast(small) if clock.broadcastable else small


def range_lookup(points: DataFrame, ranges: DataFrame, clock: WorkingClock, at_us: str, prefix: str) -> DataFrame:
    """Add ``<prefix>rs_us``/``<prefix>re_us``: the merged range holding ``at_us`` (NULL if none).

    An equi-join on the day plus a residual ``rs <= t < re``; the merged ranges
    are bounded by the calendar and broadcast behind the clock's size check.
    """
    r = _ranges_b(ranges, clock).select(F.col("day_id").alias(f"{prefix}day"),
                                         F.col("rs_us").alias(f"{prefix}rs_us"),
                                         F.col("re_us").alias(f"{prefix}re_us"))
    day = from_epoch_us(F.col(at_us)).cast("date")
    cond = ((day == F.col(f"{prefix}day")) & (F.col(f"{prefix}rs_us") <= F.col(at_us))
            & (F.col(at_us) < F.col(f"{prefix}re_us")))
    return points.join(r, cond, "left").drop(f"{prefix}day")


def span_edges(spans: DataFrame, ranges: DataFrame, clock: WorkingClock) -> DataFrame:
    """Spans with ``a_us``, ``b_us`` and the ranges holding each end, plus part lengths.

    Adds head_us, tail_us, same (bool) and the interior bounds ``ia_us``/``ib_us``.
    """
    s = spans.withColumn("a_us", epoch_us("a")).withColumn("b_us", epoch_us("b"))
    s = range_lookup(s, ranges, clock, "a_us", "a_")
    s = range_lookup(s, ranges, clock, "b_us", "b_")
    same = F.coalesce(F.col("a_rs_us") == F.col("b_rs_us"), F.lit(False))
    head = F.when(F.col("a_re_us").isNotNull() & ~same, F.col("a_re_us") - F.col("a_us")).otherwise(F.lit(0))
    tail = F.when(F.col("b_rs_us").isNotNull() & ~same, F.col("b_us") - F.col("b_rs_us")).otherwise(F.lit(0))
    return (s.withColumn("same", same)
            .withColumn("head_us", head.cast("long"))
            .withColumn("tail_us", tail.cast("long"))
            .withColumn("ia_us", F.coalesce("a_re_us", "a_us"))
            .withColumn("ib_us", F.coalesce("b_rs_us", "b_us")))


def span_breakdown(spans: DataFrame, ranges: DataFrame, clock: WorkingClock, blocks: DataFrame) -> DataFrame:
    """One row per span with every part of its working time.

    Columns: process_id, kpi, a, b, sign, gross_us, head_us, head_blocked_us,
    tail_us, tail_blocked_us, interior_us, same_us, minutes.
    """
    e = span_edges(spans, ranges, clock)
    e = clock.attach_many(e, [("a_us", "wa"), ("b_us", "wb"), ("ia_us", "wia"), ("ib_us", "wib")])
    # Neighbouring parts share their bounds, so four readings of the blocked time before a point give all parts.
    ends = F.posexplode(F.array("a_us", "ia_us", "ib_us", "b_us")).alias("_end", "_at")
    before = blocked_clock(e.select(*SPAN_KEY, ends), SPAN_KEY + ["_end"], "_at", blocks, clock)
    before = before.groupBy(*SPAN_KEY).agg(*[
        F.max(F.when(F.col("_end") == i, F.col("blocked_before"))).alias(name) for i, name in enumerate(("_a", "_ia", "_ib", "_b"))])
    j = e.join(before, SPAN_KEY, "left")
    z = F.lit(0).cast("long")

    def blocked(keep, lo, hi):
        return F.when(keep, F.coalesce(F.col(hi) - F.col(lo), z)).otherwise(z)

    head_bl = blocked(F.col("head_us") > 0, "_a", "_ia")
    tail_bl = blocked(F.col("tail_us") > 0, "_ib", "_b")
    interior_bl = blocked(F.col("ib_us") > F.col("ia_us"), "_ia", "_ib")
    interior = F.when(~F.col("same"), F.greatest(z, F.col("wib") - F.col("wia")) - interior_bl).otherwise(z)
    same_us = F.when(F.col("same"), F.col("b_us") - F.col("a_us") - blocked(F.col("same"), "_a", "_b")).otherwise(z)
    out = j.select(*SPAN_KEY, "a", "b", F.col("sign").cast("int").alias("sign"),
                   (F.col("wb") - F.col("wa")).alias("gross_us"),
                   "head_us", head_bl.alias("head_blocked_us"),
                   "tail_us", tail_bl.alias("tail_blocked_us"),
                   interior.cast("long").alias("interior_us"), same_us.cast("long").alias("same_us"))
    net = (F.col("head_us") - F.col("head_blocked_us") + F.col("tail_us") - F.col("tail_blocked_us")
           + F.col("interior_us") + F.col("same_us"))
    return out.withColumn("minutes", (F.col("sign") * round_minutes(net)).cast("int"))


def interior_ranges(spans: DataFrame, ranges: DataFrame, clock: WorkingClock) -> DataFrame:
    """Whole merged ranges strictly inside each span: a < rs and re <= b.

    Each span is expanded to the days it covers and equi-joined on the day with
    the broadcast merged ranges.
    """
    s = (spans.withColumn("a_us", epoch_us("a")).withColumn("b_us", epoch_us("b"))
         .withColumn("day_id", F.explode(F.sequence(F.col("a").cast("date"), F.col("b").cast("date")))))
    return (s.join(_ranges_b(ranges, clock), "day_id")
            .filter((F.col("a_us") < F.col("rs_us")) & (F.col("re_us") <= F.col("b_us")))
            .drop("day_id"))


def with_left_rows(left: DataFrame, matches: DataFrame, key: list[str]) -> DataFrame:
    """``matches`` plus one row with NULL match columns for each left row without any."""
    missing = left.join(matches.select(*key).distinct(), key, "left_anti")
    return matches.unionByName(missing, allowMissingColumns=True)


def block_overlaps(left: DataFrame, blocks: DataFrame, lo: str, hi: str) -> DataFrame:
    """Rows of ``left`` (with ``process_id`` and bounds ``lo``/``hi``) paired with overlapping blocks."""
    b = blocks.select("process_id", "bs_us", "be_us")
    return overlap_pairs(left, b, ["process_id"], lo, hi, "bs_us", "be_us")
