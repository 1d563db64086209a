"""Runs of equal status and the blocked periods they define.

A *run* is a maximal sequence of consecutive events (in event order) with equal
``process_status`` (NULL equals NULL).  A *blocked period* comes from a run of
status exactly ``BLOCK`` that has a later event after it: it lasts from the
run's first to its last event, and is kept only if that is positive.  So a run
of one event, a run of repeated identical rows, and a run still open at the end
of the log give no period, and a NULL status between two ``BLOCK`` events
splits them.

Runs are built with the two-level scan of :mod:`workclock.operators.ordered`:
pieces of runs inside each process-bucket, then a level-2 window over the
first and last piece of each bucket that joins pieces continuing across a
bucket edge.  All pieces go through that step together, the complete ones in
window partitions of their own, so the log is ordered once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workclock.functions.time import epoch_us, from_epoch_us
from workclock.operators.ordered import LOT, SPLIT_US, bucket_window, dealt_by_bucket, rank_within_process, timed_events, with_lot

BLOCK_STATUS = "BLOCK"


def run_pieces(log: DataFrame, split_us: int = SPLIT_US) -> DataFrame:
    """Runs cut at bucket edges: one row per run piece inside a process-bucket.

    ``is_first``/``is_last`` mark the bucket's first and last pieces, the only
    ones that can continue a run across a bucket edge; ``next_us`` is the time
    of the event after the piece inside the bucket (NULL at the bucket's end).
    """
    ev = dealt_by_bucket(timed_events(log, split_us))
    w = bucket_window()
    status = F.col("process_status")
    prev_status, next_status = F.lag(status).over(w), F.lead(status).over(w)
    first_row = F.row_number().over(w) == 1
    has_next = F.lead(F.lit(1)).over(w).isNotNull()
    starts = first_row | ~status.eqNullSafe(prev_status)
    piece_last = ~has_next | ~status.eqNullSafe(next_status)
    marked = (ev.withColumn("_new", starts.cast("int"))
              .withColumn("_piece_last", piece_last)
              .withColumn("_bucket_last", ~has_next)
              .withColumn("_next_t", F.lead("t_us").over(w))
              .withColumn("local_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    return (marked.groupBy("process_id", "bucket", "local_run", "process_status")
            .agg(F.min("t_us").alias("first_us"),
                 F.max("t_us").alias("last_us"),
                 F.count("*").alias("events"),
                 F.max(F.when(F.col("_piece_last"), F.col("_next_t"))).alias("next_us"),
                 F.max("_bucket_last").alias("is_last"))
            .withColumn("is_first", F.col("local_run") == 1))


def runs_us(log: DataFrame, split_us: int = SPLIT_US) -> DataFrame:
    """Runs per process with epoch-microsecond bounds.

    Columns: process_id, process_status, start_us (first event), last_us (last
    event), end_us (first event after the run, NULL for the last run), events.

    Pieces inside a bucket are complete runs; the first and last piece of each
    bucket are stitched to their neighbours by a level-2 window over at most
    two rows per bucket, so no per-process task is needed.
    """
    return joined_pieces(run_pieces(log, split_us))


def pieces_of_status(pieces: DataFrame, status: str) -> DataFrame:
    """The pieces that ``joined_pieces`` needs for all runs of one status: its own, and those at bucket edges."""
    return pieces.filter(F.col("is_first") | F.col("is_last") | (F.col("process_status") == F.lit(status)))


def _stitched(pieces: DataFrame, w: Window) -> DataFrame:
    """Pieces with the number of their run in the window ``w``, and the time of the event after that run at its last piece."""
    cont = (F.col("is_first") & F.lag(F.lit(1)).over(w).isNotNull()
            & F.col("process_status").eqNullSafe(F.lag("process_status").over(w))).cast("int")
    goes_on = F.coalesce(F.lead("_cont").over(w) == 1, F.lit(False))
    return (pieces.withColumn("_cont", cont)
            .withColumn("_following", F.lead("first_us").over(w))
            .withColumn("_edge_run", F.sum(1 - F.col("_cont")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_next", F.coalesce("next_us", F.when(F.col("is_last") & ~goes_on, F.col("_following")))))


def _merged(stitched: DataFrame, key: list[str], *more: F.Column) -> DataFrame:
    return (stitched.groupBy("process_id", *key, "_edge_run", "process_status")
            .agg(F.min("first_us").alias("start_us"),
                 F.max("last_us").alias("last_us"),
                 F.max("_next").alias("end_us"),
                 F.sum("events").cast("int").alias("events"), *more)
            .drop(*key, "_edge_run"))


def joined_pieces(pieces: DataFrame) -> DataFrame:
    """``runs_us`` from the pieces of all buckets."""
    complete_in = F.when(~F.col("is_first") & ~F.col("is_last"), F.col("bucket"))
    w2 = Window.partitionBy("process_id", "_complete_in").orderBy("bucket", "local_run")
    return _merged(_stitched(pieces.withColumn("_complete_in", complete_in), w2), ["_complete_in"])


def status_runs_us(log: DataFrame, split_us: int = SPLIT_US) -> DataFrame:
    """``runs_us`` numbered 1, 2, ... per process in event order (``run_no``).

    The level-2 window counts the runs that start in earlier buckets.  Only the
    inner pieces then need that count, by a join with one row per bucket.
    """
    pieces = run_pieces(log, split_us)
    w2 = Window.partitionBy("process_id").orderBy("bucket", "local_run")
    stitched = _stitched(pieces.filter(F.col("is_first") | F.col("is_last")), w2)
    # Runs starting in a bucket = its pieces less one if the first continues the previous bucket.
    bucket_cont = F.when(F.col("is_first"), F.col("_cont")).otherwise(F.lag("_cont").over(w2))
    starts_here = F.when(F.col("is_last"), F.col("local_run") - bucket_cont).otherwise(F.lit(0))
    stitched = (stitched.withColumn("_bucket_cont", bucket_cont)
                .withColumn("_starts", starts_here)
                .withColumn("_before", F.coalesce(F.sum("_starts").over(
                    w2.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    run_no = (F.col("_before") + F.col("local_run") - F.col("_bucket_cont")).cast("int")
    merged = _merged(stitched, [], F.min(run_no).alias("run_no"))
    offsets = stitched.filter(F.col("is_first")).select("process_id", "bucket", "_before", "_bucket_cont")
    inner = (pieces.filter(~F.col("is_first") & ~F.col("is_last")).join(offsets, ["process_id", "bucket"])
             .withColumn("run_no", run_no).withColumn("events", F.col("events").cast("int"))
             .withColumnsRenamed({"first_us": "start_us", "next_us": "end_us"}))
    return inner.select(*merged.columns).unionByName(merged)


def status_runs(log: DataFrame, split_us: int = SPLIT_US) -> DataFrame:
    """Runs of equal status per process with their times as timestamps."""
    runs = status_runs_us(log, split_us)
    return runs.select(
        "process_id", "run_no", "process_status",
        from_epoch_us(F.col("start_us")).alias("run_start"),
        from_epoch_us(F.col("end_us")).alias("run_end"),
        "events")


def blocked_intervals_us(log: DataFrame, block_status: str = BLOCK_STATUS,
                         split_us: int = SPLIT_US) -> DataFrame:
    """Blocked periods as (process_id, bs_us, be_us)."""
    return (_block_runs(log, block_status, split_us).where("followed and last_us > start_us")
            .select("process_id", F.col("start_us").alias("bs_us"), F.col("last_us").alias("be_us")))


def blocked_runs_us(runs: DataFrame, block_status: str = BLOCK_STATUS) -> DataFrame:
    """The blocked periods among all runs, as (process_id, bs_us, be_us)."""
    return (runs.filter((F.col("process_status") == F.lit(block_status))
                        & F.col("end_us").isNotNull() & (F.col("last_us") > F.col("start_us")))
            .select("process_id", F.col("start_us").alias("bs_us"), F.col("last_us").alias("be_us")))


def blocked_intervals(log: DataFrame, block_status: str = BLOCK_STATUS, split_us: int = SPLIT_US) -> DataFrame:
    """Blocked periods ``[block_start, block_end)`` with ``block_us``."""
    return block_times(blocked_intervals_us(log, block_status, split_us))


def block_times(blocks: DataFrame) -> DataFrame:
    """Blocked periods (process_id, bs_us, be_us) with their times as timestamps and their length."""
    return blocks.select("process_id",
                         from_epoch_us(F.col("bs_us")).alias("block_start"),
                         from_epoch_us(F.col("be_us")).alias("block_end"),
                         (F.col("be_us") - F.col("bs_us")).alias("block_us"))


def _block_runs(log: DataFrame, block_status: str, split_us: int) -> DataFrame:
    """Runs of one status as (process_id, start_us, last_us, followed); ``followed`` tells whether any event comes after.

    Events of equal time are ordered by status, so all that is needed of a status is on which side of the blocked one it
    stands.  Each bucket keeps its pieces of blocked runs and, if that isn't blocked, its first event.  These rows suffice
    to join pieces across bucket edges, as in ``joined_pieces``.
    """
    status = F.col("process_status")
    side = F.coalesce(F.when(status == F.lit(block_status), 1).when(status > F.lit(block_status), 2), F.lit(0)).cast("byte")
    ev = with_lot(dealt_by_bucket(timed_events(log, split_us).select("process_id", "bucket", "t_us", side.alias("side"))), "bucket")
    w = Window.partitionBy(LOT, "process_id", "bucket").orderBy("t_us", "side")
    blocked = F.col("side") == 1
    marked = (ev.withColumn("_prev", F.lag("side").over(w)).withColumn("_next", F.lead("side").over(w))
              .withColumn("_opens", blocked & ~F.col("_prev").eqNullSafe(F.lit(1)))
              .withColumn("_closes", blocked & ~F.col("_next").eqNullSafe(F.lit(1)))
              .withColumn("_first", F.col("_prev").isNull())
              .where("_opens or _closes or _first"))
    # What is left of a piece are its first and last event, or the only one.
    opened = lambda column: F.when(F.col("_closes") & ~F.col("_opens"), F.lag(column).over(w)).otherwise(F.col(column))
    pieces = (marked.select("process_id", "bucket", "side", "_closes", opened("t_us").alias("first_us"), F.col("t_us").alias("last_us"),
                            opened("_first").alias("is_first"), F.col("_next").isNull().alias("is_last"))
              .where(F.col("_closes") | ~blocked))
    complete_in = F.when(~F.col("is_first") & ~F.col("is_last"), F.col("bucket"))
    pieces = with_lot(pieces.withColumn("_complete_in", complete_in).withColumn("_enters", blocked & F.col("is_first"))
                      .withColumn("_leaves", blocked & F.col("is_last")), "_complete_in")
    w2 = Window.partitionBy(LOT, "process_id", "_complete_in").orderBy("first_us", "side")
    joined = (pieces.withColumn("_goes_on", F.col("_leaves") & F.coalesce(F.lead("_enters").over(w2), F.lit(False)))
              .withColumn("_cont", F.col("_enters") & F.coalesce(F.lag("_leaves").over(w2), F.lit(False)))
              .withColumn("followed", ~F.col("is_last") | F.lead(F.lit(1)).over(w2).isNotNull())
              .where(blocked & ~(F.col("_cont") & F.col("_goes_on"))))
    start = F.when(F.col("_cont"), F.lag("first_us").over(w2)).otherwise(F.col("first_us"))
    return joined.withColumn("start_us", start).where(~F.col("_goes_on")).select("process_id", "start_us", "last_us", "followed")


def block_starts(log: DataFrame, block_status: str = BLOCK_STATUS, split_us: int = SPLIT_US) -> DataFrame:
    """First event of every blocked run (a run opening the log counts)."""
    return _block_runs(log, block_status, split_us).select(
        "process_id", from_epoch_us(F.col("start_us")).alias("bs"))


def block_ends(log: DataFrame, block_status: str = BLOCK_STATUS, split_us: int = SPLIT_US) -> DataFrame:
    """Last event of every blocked run that has a later event after it."""
    return (_block_runs(log, block_status, split_us).where("followed")
            .select("process_id", from_epoch_us(F.col("last_us")).alias("be")))


def _numbered_block_runs(log: DataFrame, block_status: str, split_us: int) -> DataFrame:
    """Blocked runs (process_id, bs, be) with their number ``block_no`` per process; ``be`` is NULL if no event follows.

    Runs of one process neither overlap nor share a time, and only its last can lack an end.  So the n-th start and the n-th
    end are those of the n-th run.
    """
    be = F.when(F.col("followed"), F.col("last_us"))
    runs = _block_runs(log, block_status, split_us).select("process_id", F.col("start_us").alias("bs_us"), be.alias("be_us"))
    return rank_within_process(runs, ["bs_us", "be_us"], "block_no", split_us).select(
        "process_id", "block_no", from_epoch_us(F.col("bs_us")).alias("bs"), from_epoch_us(F.col("be_us")).alias("be"))


def block_ordinals(log: DataFrame, block_status: str = BLOCK_STATUS, split_us: int = SPLIT_US) -> DataFrame:
    """Block starts and ends numbered 1, 2, ... per process and kind."""
    boundaries = F.array(*[F.struct(F.lit(kind).alias("boundary"), F.col(at).alias("at")) for kind, at in (("start", "bs"), ("end", "be"))])
    return (_numbered_block_runs(log, block_status, split_us).select("process_id", "block_no", F.inline(boundaries))
            .where("at is not null").select("process_id", "boundary", "at", "block_no"))


def block_pairing(log: DataFrame, block_status: str = BLOCK_STATUS, split_us: int = SPLIT_US) -> DataFrame:
    """The n-th block start paired with the n-th block end (NULL if none)."""
    return _numbered_block_runs(log, block_status, split_us)


def positive_block_filter(pairs: DataFrame) -> DataFrame:
    """Pairs with ``be > bs``, with their start day and length."""
    return (pairs.filter(F.col("be").isNotNull() & (F.col("be") > F.col("bs")))
            .select("process_id", "block_no", "bs", "be",
                    F.col("bs").cast("date").alias("day_id"),
                    (epoch_us("be") - epoch_us("bs")).alias("block_us")))
