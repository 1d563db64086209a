"""Ordered per-process scans that never put a whole process in one task.

Runs of statuses, blocked periods and the net working clock all need each
process's events in order.  A plain ``Window.partitionBy("process_id")`` would
sort a hot process (one process may hold a large share of the log) in a single
task.  Instead every event is given a time bucket, ``floor(t / split_us)``:

1. **Level 1** works inside each ``(process_id, bucket)`` window partition, so a
   task holds at most one process-bucket of events.
2. **Level 2** orders one small summary row per ``(process_id, bucket)`` to carry
   state across bucket edges.  Its size per process is bounded by the length of
   the process's life divided by ``split_us``, not by its number of events.

Per-bucket summaries are aggregated from the level-1 window's output, which is
already partitioned by (process_id, bucket), so the aggregate reuses the
window's exchange instead of recomputing everything upstream for a second
shuffle.

Events are ordered by time, then ``process_status``, then ``content``, ascending
with NULL first.  Rows with equal values of all three are interchangeable for
every result computed here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workclock.functions.time import DAY_US, epoch_us, floor_div

# Width of a time bucket.  A process-bucket is the largest unit of ordered work placed in one task.  Most processes have
# few events, each in an hour of its own, so narrower buckets would make almost as many summary rows as there are events.
SPLIT_US = DAY_US

LOT = "_lot"

EVENT_ORDER = ["t_us", "process_status", "content"]


def bucketed_events(log: DataFrame, split_us: int = SPLIT_US) -> DataFrame:
    """Events with a process, with ``t_us`` and ``bucket`` added; both are NULL without a time."""
    return (log.filter(F.col("process_id").isNotNull())
            .withColumn("t_us", epoch_us("event_datetime"))
            .withColumn("bucket", floor_div("t_us", split_us)))


def timed_events(log: DataFrame, split_us: int = SPLIT_US) -> DataFrame:
    """``bucketed_events`` with a time."""
    return bucketed_events(log.filter(F.col("event_datetime").isNotNull()), split_us)


def dealt_by_bucket(df: DataFrame, bucket: str = "bucket") -> DataFrame:
    """``df`` dealt out by (process_id, bucket).

    Rows that come from a join or window on ``process_id`` lie together by process.  Spark takes that for good enough
    for a window on (process_id, bucket), which would order a hot process in one task.
    """
    return df.repartition("process_id", bucket)


def with_lot(df: DataFrame, bucket: str = "bucket") -> DataFrame:
    """``df`` with a hash of (process_id, bucket) as ``LOT``.

    A window partitioned by it before these two has the same groups, but sorts faster: Spark compares the first eight bytes
    of the first column at once, and process ids often have these in common.
    """
    return df.withColumn(LOT, F.xxhash64("process_id", bucket))


def bucket_window(*version: str) -> Window:
    """Level-1 window; ``version`` columns keep several states of one bucket apart."""
    return Window.partitionBy("process_id", "bucket", *version).orderBy(*EVENT_ORDER)


def process_window(*version: str) -> Window:
    """Level-2 window over per-bucket summary rows of one process."""
    return Window.partitionBy("process_id", *version).orderBy("bucket")


def prefix_within_process(df: DataFrame, order_cols: list[str], value: F.Column, out: str,
                          time_col: str, split_us: int = SPLIT_US, inclusive: bool = True) -> DataFrame:
    """Running sum of ``value`` per ``process_id`` in ``order_cols`` order, without a per-process task.

    Rows are bucketed by ``time_col`` (epoch microseconds, non-decreasing along
    ``order_cols``).  Each row gets the running sum inside its bucket plus the
    total of the process's earlier buckets (a level-2 window over one row per
    bucket).  ``inclusive=False`` excludes the row itself.
    """
    b, v = "_px_bucket", "_px_value"
    df = dealt_by_bucket(df.withColumn(b, floor_div(time_col, split_us)), b).withColumn(v, value)
    frame_end = 0 if inclusive else -1
    local = F.sum(v).over(Window.partitionBy("process_id", b).orderBy(*order_cols)
                          .rowsBetween(Window.unboundedPreceding, frame_end))
    summed = df.withColumn("_px_local", F.coalesce(local, F.lit(0)))
    totals = summed.groupBy("process_id", b).agg(F.sum(v).alias("_px_total"))
    before = F.sum("_px_total").over(Window.partitionBy("process_id").orderBy(b)
                                     .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("process_id", b, F.coalesce(before, F.lit(0)).alias("_px_offset"))
    return (summed.join(offsets, ["process_id", b])
            .withColumn(out, F.col("_px_offset") + F.col("_px_local"))
            .drop(b, v, "_px_local", "_px_offset"))


def rank_within_process(df: DataFrame, order_cols: list[str], out: str, split_us: int = SPLIT_US) -> DataFrame:
    """Number rows 1, 2, ... per ``process_id`` in ``order_cols`` order; the first of these is a time (epoch microseconds).

    Each bucket's number of rows is its last rank.  If ``df`` has no other columns, ranks and numbers of rows come from the
    same shuffled rows, and what is behind ``df`` runs once.
    """
    b = "_px_bucket"
    lot = [LOT, "process_id", b]
    rank = F.row_number().over(Window.partitionBy(*lot).orderBy(*order_cols))
    # Dropping these rows here lets both sides of the join read the same shuffled rows.
    df = df.withColumn(b, floor_div(order_cols[0], split_us)).where(F.col("process_id").isNotNull() & F.col(b).isNotNull())
    ranked = with_lot(df, b).repartition(*lot).withColumn("_px_rank", rank)
    before = F.sum("_px_rows").over(Window.partitionBy("process_id").orderBy(b).rowsBetween(Window.unboundedPreceding, -1))
    offsets = (ranked.groupBy(*lot).agg(F.max("_px_rank").alias("_px_rows"))
               .select(*lot, F.coalesce(before, F.lit(0)).alias("_px_offset")))
    return (ranked.join(offsets, lot).withColumn(out, (F.col("_px_offset") + F.col("_px_rank")).cast("int"))
            .drop(LOT, b, "_px_rank", "_px_offset"))
