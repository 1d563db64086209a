"""Net working time of arbitrary spans, given blocked periods from anywhere.

Valid time in [x, y) is ``W(y) - W(x)`` on the working clock.  The blocked
part is ``B(y) - B(x)``, where ``B(t)`` is the process's blocked valid time
before ``t``: a running total over its disjoint blocked periods, read at each
span end by an as-of lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workclock.functions.time import epoch_us, floor_div, round_minutes
from workclock.operators.calendar import WorkingClock
from workclock.operators.intervals import disjoint_pieces
from workclock.operators.ordered import SPLIT_US, dealt_by_bucket


def blocked_clock(points: DataFrame, key: list[str], t_us: str, blocks: DataFrame, clock: WorkingClock,
                  split_us: int = SPLIT_US) -> DataFrame:
    """``key + [blocked_before]``: B(t), the process's blocked valid time before ``t_us``.

    ``points`` must be unique on ``key`` (which includes ``process_id``);
    ``blocks`` (process_id, bs_us, be_us) must be disjoint per process.  With
    ``k`` the last block starting at or before ``t``::

        B(t) = (blocked clock time of the blocks before k) + clamp(W(t) - W(bs_k), 0, W(be_k) - W(bs_k))

    and 0 when there is none.  Blocks and points are ordered together inside
    each (process, bucket): a running sum over the bucket's blocks and "last
    block so far" come from one window; a level-2 window over one row per
    bucket carries the blocked total and the last block of earlier buckets.  No
    point is ever paired with a block.
    """
    blk = clock.attach_many(blocks.select("process_id", "bs_us", "be_us"), [("bs_us", "_wbs"), ("be_us", "_wbe")])
    pts = clock.attach(points.select(*key, F.col(t_us).alias("_t")).filter(F.col("_t").isNotNull()), "_t", "_wt")
    key_struct = F.struct(*[F.col(c) for c in key])
    key_type = pts.select(key_struct.alias("k")).schema["k"].dataType
    b_rows = blk.select("process_id", F.col("bs_us").alias("_t"), F.lit(0).alias("_kind"),
                        (F.col("_wbe") - F.col("_wbs")).alias("_len"), F.col("_wbs"),
                        F.lit(None).cast(key_type).alias("_key"), F.lit(None).cast("long").alias("_wt"))
    p_rows = pts.select("process_id", "_t", F.lit(1).alias("_kind"), F.lit(None).cast("long").alias("_len"),
                        F.lit(None).cast("long").alias("_wbs"), key_struct.alias("_key"), "_wt")
    rows = dealt_by_bucket(b_rows.unionByName(p_rows).withColumn("_b", floor_div("_t", split_us)), "_b")
    w1 = Window.partitionBy("process_id", "_b").orderBy("_t", "_kind")
    before = F.coalesce(F.sum("_len").over(w1.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    last_block = F.struct(before.alias("cum"), F.col("_wbs").alias("wbs"), F.col("_len").alias("len"))
    marked = rows.withColumn("_info", F.when(F.col("_kind") == 0, last_block))
    local = marked.withColumn("_last", F.last("_info", ignorenulls=True).over(
        w1.rowsBetween(Window.unboundedPreceding, 0)))
    per_bucket = (local.groupBy("process_id", "_b")
                  .agg(F.coalesce(F.sum("_len"), F.lit(0)).alias("_total"),
                       F.max_by(F.struct(F.col("_wbs").alias("wbs"), F.col("_len").alias("len")),
                                F.when(F.col("_kind") == 0, F.col("_t"))).alias("_bucket_last")))
    w2 = Window.partitionBy("process_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        "process_id", "_b",
        F.coalesce(F.sum("_total").over(w2), F.lit(0)).alias("_carry_total"),
        F.last("_bucket_last", ignorenulls=True).over(w2).alias("_carry_last"))
    found = local.filter(F.col("_kind") == 1).join(carry, ["process_id", "_b"], "left")
    here, earlier = F.col("_last"), F.col("_carry_last")
    total = F.coalesce(F.col("_carry_total"), F.lit(0))

    def part(k):
        return F.least(F.greatest(F.col("_wt") - k["wbs"], F.lit(0)), k["len"])

    value = (F.when(here.isNotNull(), total + here["cum"] + part(here))
             .when(earlier.isNotNull(), total - earlier["len"] + part(earlier))
             .otherwise(F.lit(0)))
    return found.select(*[F.col("_key")[c].alias(c) for c in key], value.cast("long").alias("blocked_before"))


def blocked_valid_us(regions: DataFrame, blocks: DataFrame, clock: WorkingClock,
                     region_key: list[str], lo: str = "lo_us", hi: str = "hi_us") -> DataFrame:
    """Blocked valid time per region: ``region_key + [blocked_us]``.

    ``regions`` is unique on ``region_key`` (which includes ``process_id``) and has
    bounds ``lo``/``hi`` in epoch microseconds; ``blocks`` has ``process_id, bs_us,
    be_us`` and must be disjoint per process.  The result is ``B(hi) - B(lo)``
    (see ``blocked_clock``): no region is ever paired with a block, so a process
    with many regions and many blocks costs a sort, not a product.
    """
    ends = F.array(F.struct(F.lit(-1).alias("sign"), F.col(lo).alias("t")),
                   F.struct(F.lit(1).alias("sign"), F.col(hi).alias("t")))
    pts = (regions.select(*region_key, F.explode(ends).alias("_e"))
           .select(*region_key, F.col("_e.sign").alias("_sign"), F.col("_e.t").alias("_t")))
    b = blocked_clock(pts, region_key + ["_sign"], "_t", blocks, clock)
    return b.groupBy(*region_key).agg(F.sum(F.col("_sign") * F.col("blocked_before")).cast("long").alias("blocked_us"))


def merged_supplied_blocks(windows: DataFrame) -> DataFrame:
    """Supplied blocked windows as disjoint pieces per process: (process_id, bs_us, be_us)."""
    raw = windows.select("process_id", epoch_us("block_start").alias("bs_us"), epoch_us("block_end").alias("be_us"))
    return disjoint_pieces(raw, "process_id", "bs_us", "be_us")


def net_working_time(spans: DataFrame, clock: WorkingClock, blocks: DataFrame | None,
                     key: list[str], start: str = "span_start", end: str = "span_end") -> DataFrame:
    """Per span: ``key + [gross_us, blocked_us, minutes]``.

    ``gross_us`` is the valid time between the two ends, ``blocked_us`` the part
    of it covered by ``blocks`` (disjoint per process; NULL process -> none),
    ``minutes`` the rest rounded once, negative when ``start`` is after ``end``.
    All NULL when an end is NULL.
    """
    carried = key if "process_id" in key else key + ["process_id"]
    s = spans.select(*carried, epoch_us(start).alias("_s"), epoch_us(end).alias("_e"))
    s = (s.withColumn("lo_us", F.least("_s", "_e")).withColumn("hi_us", F.greatest("_s", "_e"))
         .withColumn("_sign", F.when(F.col("_s") > F.col("_e"), F.lit(-1)).otherwise(F.lit(1))))
    s = clock.attach_many(s, [("lo_us", "_wlo"), ("hi_us", "_whi")])
    both = F.col("_s").isNotNull() & F.col("_e").isNotNull()
    if blocks is not None:
        bl = blocked_valid_us(s.filter(both & F.col("process_id").isNotNull()), blocks, clock, carried)
        bl = bl.drop("process_id") if "process_id" not in key else bl
        s = s.join(bl, key, "left")
    else:
        s = s.withColumn("blocked_us", F.lit(None).cast("long"))
    gross = F.col("_whi") - F.col("_wlo")
    blocked = F.coalesce(F.col("blocked_us"), F.lit(0).cast("long"))
    return s.select(
        *key,
        F.when(both, gross).cast("long").alias("gross_us"),
        F.when(both, blocked).cast("long").alias("blocked_us"),
        F.when(both, F.col("_sign") * round_minutes(gross - blocked)).cast("int").alias("minutes"))
