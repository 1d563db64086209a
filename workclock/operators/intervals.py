"""Interval operators keyed by process: overlap joins and unions of intervals.

Intervals are half-open ``[lo, hi)`` in epoch microseconds.

``overlap_pairs`` is an interval join without a nested loop: both sides are
cut into day bins, joined on ``(key, bin)``, and each overlapping pair is kept
only in the first bin the two share, so it is counted once.  Only intervals
that meet the same day of the same process are ever compared, so a process
with many intervals costs the density of its days, not the square of its size.

``merge_intervals`` unions the intervals of each key with the bucketed
ordered scan (see :mod:`workclock.operators.ordered`): islands inside a
(key, bucket), then a per-bucket carry of the largest end seen so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workclock.functions.time import DAY_US, floor_div
from workclock.operators.ordered import SPLIT_US


def _binned(df: DataFrame, lo: str, hi: str, bin_us: int, first: str) -> DataFrame:
    first_bin = floor_div(lo, bin_us)
    last_bin = floor_div(F.col(hi) - F.lit(1), bin_us)
    return (df.filter(F.col(hi) > F.col(lo))
            .withColumn(first, first_bin)
            .withColumn("_bin", F.explode(F.sequence(first_bin, last_bin))))


def overlap_pairs(left: DataFrame, right: DataFrame, key: list[str], l_lo: str, l_hi: str,
                  r_lo: str, r_hi: str, bin_us: int = DAY_US) -> DataFrame:
    """Pairs of ``left`` and ``right`` rows with equal ``key`` whose intervals overlap.

    Touching intervals do not overlap.  Column names of the two sides must be
    distinct apart from ``key``.
    """
    lb = _binned(left, l_lo, l_hi, bin_us, "_lfirst")
    rb = _binned(right, r_lo, r_hi, bin_us, "_rfirst")
    cond = ((F.col(l_lo) < F.col(r_hi)) & (F.col(r_lo) < F.col(l_hi))
            & (F.col("_bin") == F.greatest("_lfirst", "_rfirst")))
    return lb.join(rb, key + ["_bin"]).filter(cond).drop("_bin", "_lfirst", "_rfirst")


def merge_intervals(df: DataFrame, key: str, lo: str, hi: str, split_us: int = SPLIT_US) -> DataFrame:
    """Union of each key's intervals: (key, lo, hi, members).

    Intervals that overlap or touch merge; ``members`` counts input rows merged.
    Rows with a NULL key or bound, or ``hi <= lo``, are ignored.
    """
    rows = (df.filter(F.col(key).isNotNull() & F.col(lo).isNotNull() & F.col(hi).isNotNull()
                      & (F.col(hi) > F.col(lo)))
            .select(F.col(key).alias("_k"), F.col(lo).alias("_lo"), F.col(hi).alias("_hi"))
            .withColumn("_b", floor_div("_lo", split_us)))
    w1 = Window.partitionBy("_k", "_b").orderBy("_lo", "_hi")
    local_max = F.max("_hi").over(w1.rowsBetween(Window.unboundedPreceding, -1))
    marked = rows.withColumn("_local_prev", local_max)
    w2 = Window.partitionBy("_k").orderBy("_b")
    per_bucket = marked.groupBy("_k", "_b").agg(F.max("_hi").alias("_bmax"))
    carry = per_bucket.select("_k", "_b", F.max("_bmax").over(w2.rowsBetween(Window.unboundedPreceding, -1))
                              .alias("_carry"))
    prev = F.greatest(F.col("_local_prev"), F.col("_carry"))
    flagged = (marked.join(carry, ["_k", "_b"])
               .withColumn("_new", (prev.isNull() | (F.col("_lo") > prev)).cast("int")))
    local_starts = F.sum("_new").over(w1.rowsBetween(Window.unboundedPreceding, 0))
    counted = flagged.withColumn("_local_island", local_starts)
    starts = counted.groupBy("_k", "_b").agg(F.sum("_new").alias("_n"))
    offsets = starts.select("_k", "_b", F.coalesce(F.sum("_n").over(w2.rowsBetween(Window.unboundedPreceding, -1)),
                                                   F.lit(0)).alias("_off"))
    islands = (counted.join(offsets, ["_k", "_b"])
               .withColumn("_island", F.col("_off") + F.col("_local_island")))
    return (islands.groupBy("_k", "_island")
            .agg(F.min("_lo").alias(lo), F.max("_hi").alias(hi), F.count("*").cast("int").alias("members"))
            .select(F.col("_k").alias(key), lo, hi, "members"))


def disjoint_pieces(df: DataFrame, key: str, lo: str, hi: str, bin_us: int = DAY_US) -> DataFrame:
    """Disjoint pieces covering the union of each key's intervals: (key, lo, hi).

    Intervals are cut at bin edges and merged inside each (key, bin), so a
    window partition holds one bin of one key, and no state crosses bins.
    Pieces touching at a bin edge are not joined: the pieces cover exactly the
    union, which is what any measure of blocked time needs.  Use
    ``merge_intervals`` for maximal intervals.
    """
    rows = (df.filter(F.col(key).isNotNull() & F.col(lo).isNotNull() & F.col(hi).isNotNull()
                      & (F.col(hi) > F.col(lo)))
            .select(F.col(key).alias("_k"), F.col(lo).alias("_lo"), F.col(hi).alias("_hi")))
    b = F.explode(F.sequence(floor_div("_lo", bin_us), floor_div(F.col("_hi") - F.lit(1), bin_us)))
    cut = rows.withColumn("_bin", b)
    start = F.col("_bin") * F.lit(bin_us)
    cut = cut.select("_k", "_bin", F.greatest("_lo", start).alias("_lo"),
                     F.least("_hi", start + F.lit(bin_us)).alias("_hi"))
    w = Window.partitionBy("_k", "_bin").orderBy("_lo", "_hi")
    prev = F.max("_hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = cut.withColumn("_new", (prev.isNull() | (F.col("_lo") > prev)).cast("int"))
    islands = flagged.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (islands.groupBy("_k", "_bin", "_island")
            .agg(F.min("_lo").alias(lo), F.max("_hi").alias(hi))
            .select(F.col("_k").alias(key), lo, hi))
