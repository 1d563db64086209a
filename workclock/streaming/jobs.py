"""Streaming jobs: the event log arrives as files, late rows included.

Each job is a ``readStream`` of the log folder with a ``foreachBatch`` sink and
a checkpoint, run until the available files are consumed.  Every micro-batch
writes into its own ``batch=<id>`` folder with overwrite, so a batch replayed
after a stop replaces its own output and nothing is counted twice.

Jobs whose result depends on a process's whole history (blocked periods, KPIs)
store the events by day, and keep a summary of each process's day.  A batch reads
the stored events of the days it touches, summarises the touched processes' days
anew, and puts those processes together from their summaries.  The current result
is, per process, the rows of the latest batch that touched it.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workclock import schemas
from workclock.functions.time import MINUTE_US, epoch_us, from_epoch_us, hour_start
from workclock.operators import milestones as ms
from workclock.operators import runs
from workclock.operators.calendar import WorkingClock
from workclock.operators.ordered import dealt_by_bucket
from workclock.operators.silences import silence_summaries, stalls
from workclock.plans import kpis, loads
from workclock.session import is_folder, new_output_dir
from workclock.sources.event_log import KPI_LOG_COLUMNS, with_quarantine_reason
from workclock.sources.tables import read_table, table_path

BLOCKS_SCHEMA = T.StructType([
    T.StructField("process_id", T.StringType()),
    T.StructField("block_start", T.TimestampNTZType()),
    T.StructField("block_end", T.TimestampNTZType()),
    T.StructField("block_us", T.LongType()),
])


def read_log_stream(spark: SparkSession, tables_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The event log as a stream, with the declared six-column schema.

    A log stored as a folder is read part file by part file.  One stored as a single file is found by its name in its
    folder, since a stream can't start from a file.  A batch takes all files waiting unless ``files_per_trigger`` is given.
    """
    reader = spark.readStream.schema(schemas.EVENT_LOG)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = table_path(tables_dir, "process_tracking")
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(tables_dir)


def run_batches(stream: DataFrame, out_dir: str, handle) -> None:
    """Run ``handle(batch_df, batch_id)`` over the stream until the available input is consumed."""
    query = (stream.writeStream.foreachBatch(handle)
             .option("checkpointLocation", os.path.join(out_dir, "_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _batch_path(out_dir: str, name: str, batch_id: int) -> str:
    return os.path.join(out_dir, name, f"batch={batch_id}")


def _store_events(batch: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """Write the batch's quarantined rows, and its accepted ones by day; return the accepted ones with their ``day``."""
    tagged = with_quarantine_reason(batch)
    tagged.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
        _batch_path(out_dir, "quarantine", batch_id))
    accepted = tagged.filter(F.col("reason").isNull()).drop("reason").withColumn("day", F.col("event_datetime").cast("date"))
    # Few files per day, but several where a day is large.
    accepted.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(_batch_path(out_dir, "events", batch_id))
    return accepted


def _with_batch(schema: T.StructType) -> T.StructType:
    """``schema`` plus the ``batch`` partition column (a new object; schemas are shared)."""
    return T.StructType(list(schema.fields) + [T.StructField("batch", T.LongType())])


def stored_events(spark: SparkSession, out_dir: str) -> DataFrame:
    """The accepted events of all batches, with their ``day``."""
    schema = T.StructType(list(_with_batch(schemas.EVENT_LOG).fields) + [T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(os.path.join(out_dir, "events")).drop("batch")


def latest_per_process(spark: SparkSession, out_dir: str, name: str, schema, of: DataFrame | None = None,
                       before: int | None = None) -> DataFrame:
    """Rows of ``name`` from the latest batch that touched each process.

    ``of`` (process_id) limits the processes, ``before`` the batches.
    """
    touched = spark.read.schema("process_id string, batch long").parquet(os.path.join(out_dir, "touched"))
    if of is not None:
        touched = touched.join(of, "process_id", "left_semi")
    if before is not None:
        touched = touched.where(F.col("batch") < before)
    latest = touched.groupBy("process_id").agg(F.max("batch").alias("batch"))
    rows = spark.read.schema(_with_batch(schema)).parquet(os.path.join(out_dir, name))
    return rows.join(latest, ["process_id", "batch"]).drop("batch")


def _touched_days(accepted: DataFrame, out_dir: str) -> DataFrame:
    """All events stored so far of the days of processes that a batch touches.

    The days, which the time span of the log bounds, are listed so that the scan opens no others.
    """
    touched = accepted.select("process_id", "day").distinct()
    days = [r.day for r in touched.select("day").distinct().collect()]
    stored = stored_events(accepted.sparkSession, out_dir)
    return stored.where(F.col("day").isin(days) if days else F.lit(False)).join(touched, ["process_id", "day"], "left_semi")


def _summaries_of_touched(batch: DataFrame, summaries: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """Store the batch's summaries (process_id, bucket, ...); return the latest of each bucket of the processes it touches."""
    path = os.path.join(out_dir, "summaries")
    summaries.write.mode("overwrite").parquet(_batch_path(out_dir, "summaries", batch_id))
    touched = batch.filter(F.col("process_id").isNotNull()).select("process_id").distinct()
    # A stopped batch is replayed, so no later one can be stored yet.
    stored = batch.sparkSession.read.schema(_with_batch(summaries.schema)).parquet(path)
    of_bucket = Window.partitionBy("process_id", "bucket")
    return (dealt_by_bucket(stored.join(touched, "process_id", "left_semi"))
            .withColumn("_latest", F.max("batch").over(of_bucket)).where("batch = _latest").drop("batch", "_latest"))


def streaming_event_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Clean, typed, de-duplicated events from the stream; bad rows quarantined.

    Rows with equal process, time, content and status are one event; the copy
    with the greatest insert_date, then update_date, is kept.
    """
    out_dir = out_dir or new_output_dir(spark, "streaming_event_ingest")
    run_batches(read_log_stream(spark, tables_dir, files_per_trigger), out_dir, lambda b, i: _store_events(b, out_dir, i))
    ev = stored_events(spark, out_dir)
    keep = F.struct("insert_date", "update_date")
    return (ev.groupBy(*KPI_LOG_COLUMNS).agg(F.max_by(keep, keep).alias("k"))
            .select(*KPI_LOG_COLUMNS, "k.update_date", "k.insert_date"))


def streaming_block_intervals(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              files_per_trigger: int | None = None) -> DataFrame:
    """Blocked periods of every process, kept current as events stream in."""
    out_dir = out_dir or new_output_dir(spark, "streaming_block_intervals")

    def handle(batch, batch_id):
        accepted = _store_events(batch, out_dir, batch_id)
        pieces = runs.pieces_of_status(runs.run_pieces(_touched_days(accepted, out_dir)), runs.BLOCK_STATUS)
        pieces = _summaries_of_touched(accepted, pieces, out_dir, batch_id)
        blocks = runs.block_times(runs.blocked_runs_us(runs.joined_pieces(pieces)))
        blocks.write.mode("overwrite").parquet(_batch_path(out_dir, "blocks", batch_id))
        accepted.select("process_id").distinct().write.mode("overwrite").parquet(_batch_path(out_dir, "touched", batch_id))

    run_batches(read_log_stream(spark, tables_dir, files_per_trigger), out_dir, handle)
    return latest_per_process(spark, out_dir, "blocks", BLOCKS_SCHEMA)


def streaming_kpi_updates(spark: SparkSession, tables_dir: str, load_date: dt.date | None = None,
                          out_dir: str | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """Per-process KPIs kept current as events stream in; late rows recompute their process.

    Each batch merges the processes it touches into the fact table ``out_dir/facts`` (see ``loads.upsert_run``).
    """
    out_dir = out_dir or new_output_dir(spark, "streaming_kpi_updates")
    rules = ms.load_rules(read_table(spark, tables_dir, "milestone_rules"))
    pairs = ms.load_pairs(read_table(spark, tables_dir, "kpi_pairs"))
    kpis.check_rules(rules, pairs)
    clock = WorkingClock.build(read_table(spark, tables_dir, "valid_ranges"))
    insert_date = F.lit(load_date or dt.date.today()).cast("date")
    facts = os.path.join(out_dir, "facts")

    def handle(batch, batch_id):
        accepted = _store_events(batch, out_dir, batch_id)
        # A process without any event time has a row, too.
        untimed = batch.where("event_datetime IS NULL").select(*KPI_LOG_COLUMNS)
        events = _touched_days(accepted, out_dir).select(*KPI_LOG_COLUMNS).unionByName(untimed)
        buckets = _summaries_of_touched(batch, kpis.bucket_summaries(events, clock, rules), out_dir, batch_id)
        loads.upsert_run(kpis.fact_rows(kpis.joined_summaries(buckets, rules), rules, pairs, insert_date), facts, batch_id)

    run_batches(read_log_stream(spark, tables_dir, files_per_trigger), out_dir, handle)
    return loads.current_facts(spark, facts)


STALLS_SCHEMA = T.StructType([
    T.StructField("process_id", T.StringType()),
    T.StructField("silent_since", T.TimestampNTZType()),
    T.StructField("stalled_at", T.TimestampNTZType()),
    T.StructField("resumed_at", T.TimestampNTZType()),
])


def stall_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """What ``stalled_processes`` has reported so far, batch by batch; ``withdrawn`` takes an earlier report back."""
    schema = T.StructType([*STALLS_SCHEMA.fields, T.StructField("withdrawn", T.BooleanType())])
    return spark.read.schema(_with_batch(schema)).parquet(os.path.join(out_dir, "reports"))


def stalled_processes(spark: SparkSession, tables_dir: str, minutes: int = 480, out_dir: str | None = None,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Processes that had no event for so many working minutes, reported while the log streams in.

    The clock is the latest event time seen in the whole log.  The last silence of each process is stored under the day on
    which it becomes a stall, like a timer.  So a batch reports a stall once the clock has passed it, whether or not the
    process has another event, and opens only the timers of the days that the clock has moved over.  Late events change what
    was reported: each batch writes new, corrected and withdrawn reports (``stall_reports``).  The result is what stands.
    """
    if minutes <= 0:
        raise ValueError("a stall takes more than 0 minutes")
    out_dir = out_dir or new_output_dir(spark, "stalled_processes")
    clock = WorkingClock.build(read_table(spark, tables_dir, "valid_ranges"))
    last, allowed_us = ms.load_rules(read_table(spark, tables_dir, "milestone_rules"))[-1], minutes * MINUTE_US
    columns = STALLS_SCHEMA.fieldNames()

    def handle(batch, batch_id):
        accepted = _store_events(batch, out_dir, batch_id)
        batch.agg(F.max(epoch_us("event_datetime")).alias("now_us")).write.mode("overwrite").parquet(_batch_path(out_dir, "clock", batch_id))
        times = spark.read.schema("now_us long, batch long").parquet(os.path.join(out_dir, "clock")).where(F.col("batch") <= batch_id)
        row = times.agg(F.max(F.when(F.col("batch") < batch_id, F.col("now_us"))), F.max("now_us")).first()
        before, now = (from_epoch_us(F.lit(us).cast("long")) for us in row)

        touched = accepted.select("process_id").distinct()
        touched.write.mode("overwrite").parquet(_batch_path(out_dir, "touched", batch_id))
        summaries = silence_summaries(_touched_days(accepted, out_dir), clock, last, allowed_us)
        found = stalls(_summaries_of_touched(accepted, summaries, out_dir, batch_id), clock, allowed_us)
        found.write.mode("overwrite").parquet(_batch_path(out_dir, "stalls", batch_id))
        found = spark.read.schema(STALLS_SCHEMA).parquet(_batch_path(out_dir, "stalls", batch_id))
        (found.where("resumed_at is null").withColumn("due", F.col("stalled_at").cast("date")).repartition("due")
         .write.mode("overwrite").partitionBy("due").parquet(_batch_path(out_dir, "timers", batch_id)))

        # Reports on processes of this batch: what stood before it against what stands now.
        old = latest_per_process(spark, out_dir, "stalls", STALLS_SCHEMA, touched, batch_id).where(F.col("stalled_at") <= before)
        new = found.where(F.col("stalled_at") <= now)
        changed = (new.withColumn("in_new", F.lit(True)).join(
            old.withColumnsRenamed({"stalled_at": "old_stalled", "resumed_at": "old_resumed"}), ["process_id", "silent_since"], "full")
            .where(F.col("in_new").isNull() | F.col("old_stalled").isNull() | ~F.col("resumed_at").eqNullSafe(F.col("old_resumed")))
            .select(*columns, F.col("in_new").isNull().alias("withdrawn")))
        # Reports on all others: timers that have run out since, unless a later batch has replaced them.
        timers = T.StructType([*_with_batch(STALLS_SCHEMA).fields, T.StructField("due", T.DateType())])
        due = (spark.read.schema(timers).parquet(os.path.join(out_dir, "timers"))
               .where((F.col("batch") < batch_id) & (F.col("due") >= before.cast("date")) & (F.col("due") <= now.cast("date"))
                      & (F.col("stalled_at") > before) & (F.col("stalled_at") <= now)).join(touched, "process_id", "left_anti"))
        standing = latest_per_process(spark, out_dir, "stalls", STALLS_SCHEMA, due.select("process_id"), batch_id)
        ran_out = standing.where(F.col("resumed_at").isNull() & (F.col("stalled_at") > before) & (F.col("stalled_at") <= now))
        changed.unionByName(ran_out.withColumn("withdrawn", F.lit(False))).write.mode("overwrite").parquet(
            _batch_path(out_dir, "reports", batch_id))

    run_batches(read_log_stream(spark, tables_dir, files_per_trigger), out_dir, handle)
    standing = F.max_by(F.struct("stalled_at", "resumed_at", "withdrawn"), "batch").alias("r")
    return (stall_reports(spark, out_dir).groupBy("process_id", "silent_since").agg(standing).where("not r.withdrawn")
            .select("process_id", "silent_since", "r.stalled_at", "r.resumed_at"))


def streaming_hourly_event_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                  block_status: str = runs.BLOCK_STATUS, files_per_trigger: int | None = None) -> DataFrame:
    """Hourly event volume by event time; late rows land in their own hour.

    Each batch stores partial counts per (hour, process); the report adds them
    up, so distinct processes per hour stay exact across batches.
    """
    out_dir = out_dir or new_output_dir(spark, "streaming_hourly_event_counts")

    def handle(batch, batch_id):
        timed = batch.filter(F.col("event_datetime").isNotNull())
        part = timed.groupBy(hour_start("event_datetime").alias("event_hour"),
                             "process_id").agg(
            F.count("*").alias("events"),
            F.count(F.when(F.col("process_status") == F.lit(block_status), 1)).alias("blocked_events"))
        part.write.mode("overwrite").parquet(_batch_path(out_dir, "partials", batch_id))

    run_batches(read_log_stream(spark, tables_dir, files_per_trigger), out_dir, handle)
    parts = spark.read.parquet(os.path.join(out_dir, "partials"))
    return parts.groupBy("event_hour").agg(
        F.sum("events").cast("long").alias("events"), F.sum("blocked_events").cast("long").alias("blocked_events"),
        F.countDistinct("process_id").alias("processes"))
