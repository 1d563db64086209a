"""Jobs over a folder of tables: each reads its inputs and returns a DataFrame.

Every function takes ``(spark, tables_dir, ...)`` where ``tables_dir`` holds one
Parquet table per name (``process_tracking.parquet``, ``valid_ranges.parquet``,
...).  Parameters after the folder have defaults, so each job also runs as-is.
Jobs that write (fact loads, quarantine, bucketed tables) write under the
cluster's shared folder (``spark.checkpoint.dir``) and return what they wrote,
read back.
"""

from __future__ import annotations

import datetime as dt
import logging
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workclock import schemas
from workclock.functions.time import epoch_us, from_epoch_us
from workclock.operators import breakdown as bd
from workclock.operators import calendar as cal
from workclock.operators import milestones as ms
from workclock.operators import runs
from workclock.operators.calendar import WorkingClock
from workclock.operators.intervals import disjoint_pieces, merge_intervals, overlap_pairs
from workclock.operators.net_time import merged_supplied_blocks, net_working_time
from workclock.plans import backfill, breaches, conformance, inferred_calendar as inferred, kpis, loads, periods, reports, time_use
from workclock.session import new_output_dir, path_exists, stored_bytes
from workclock.sources import calendar as cal_src
from workclock.sources import event_log as ev_src
from workclock.sources.tables import read_table, table_path

log_ = logging.getLogger(__name__)

DEFAULT_ALLOWANCE_MINUTES = 480
DEFAULT_THRESHOLD_MINUTES = 480
DEFAULT_SUPPLIED_ALLOWANCE_MINUTES = 2400
BUCKET_FILE_BYTES, BUCKET_FILE_ROWS = 256 << 20, 1_000_000
#: Stored bytes of the log that a task of the backfill takes; its bucket summaries of all load dates take some 60 times as much.
BACKFILL_TASK_BYTES = 8 << 20
DEFAULT_DRIVER_SUPPORT = 0.05
DEFAULT_CORRECTIONS = {dt.date(2025, 5, 2): [], dt.date(2025, 6, 14): [(9, 17)]}


# ---------------------------------------------------------------- inputs

def _raw_log(spark, d):
    return read_table(spark, d, "process_tracking")


def _log(spark, d):
    return ev_src.event_log_scan(_raw_log(spark, d))


def _calendar(spark, d):
    return read_table(spark, d, "valid_ranges")


def _config(spark, d):
    return ms.load_rules(read_table(spark, d, "milestone_rules")), ms.load_pairs(read_table(spark, d, "kpi_pairs"))


def _facts(spark, d):
    return read_table(spark, d, "process_kpi_facts")


def _today() -> dt.date:
    return dt.date.today()


def _log_midpoint(log: DataFrame) -> dt.datetime:
    """Default reporting instant: the middle of the log's event-time range, floored to the microsecond."""
    row = log.agg(F.min("event_datetime").alias("lo"), F.max("event_datetime").alias("hi")).first()
    if row["lo"] is None:
        return dt.datetime(1970, 1, 1)
    half = ((row["hi"] - row["lo"]) // dt.timedelta(microseconds=1)) // 2
    return row["lo"] + dt.timedelta(microseconds=half)


def _kpi_rows(spark, d, load_date=None, log=None):
    rules, pairs = _config(spark, d)
    log = _log(spark, d) if log is None else log
    return kpis.process_kpis(log, _calendar(spark, d), rules, pairs, load_date or _today())


def _spans(spark, d):
    rules, pairs = _config(spark, d)
    return ms.spans(ms.milestone_pivot(_log(spark, d), rules), rules, pairs)


def _ranges_clock(spark, d):
    calendar = _calendar(spark, d)
    return cal.merged_ranges(calendar), WorkingClock.build(calendar)


# ---------------------------------------------------------------- sources

def event_log_scan(spark: SparkSession, tables_dir: str, column_map: dict[str, str] | None = None) -> DataFrame:
    """The event log's four KPI columns, typed as declared."""
    return ev_src.event_log_scan(spark.read.parquet(f"{tables_dir}/process_tracking.parquet"), column_map)


def calendar_scan(spark: SparkSession, tables_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Valid calendar rows; rejected rows are written with their reason and logged."""
    calendar = _calendar(spark, tables_dir)
    rejects_dir = rejects_dir or new_output_dir(spark, "calendar_rejects")
    cal_src.calendar_rejects(calendar).write.mode("overwrite").parquet(rejects_dir)
    log_.warning("calendar rows rejected: %d (see %s)", spark.read.parquet(rejects_dir).count(), rejects_dir)
    return cal_src.calendar_scan(calendar)


def event_log_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the raw log into a clean log and a quarantine table; return both, tagged."""
    out_dir = out_dir or new_output_dir(spark, "event_log_quarantine")
    accepted, rejected = ev_src.split_quarantine(_raw_log(spark, tables_dir))
    accepted.write.mode("overwrite").parquet(f"{out_dir}/clean")
    rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    clean = spark.read.schema(schemas.EVENT_LOG).parquet(f"{out_dir}/clean").withColumn(
        "reason", F.lit(None).cast("string"))
    quarantined = spark.read.parquet(f"{out_dir}/quarantine")
    return clean.unionByName(quarantined.select(*clean.columns))


def event_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows of the log removed."""
    return ev_src.event_dedup(_raw_log(spark, tables_dir))


def key_bucketed_write(spark: SparkSession, tables_dir: str, buckets: int = 8, file_bytes: int = BUCKET_FILE_BYTES,
                       file_rows: int = BUCKET_FILE_ROWS, table_name: str | None = None, path: str | None = None) -> DataFrame:
    """Store the log bucketed and sorted by process_id, then read the table back.

    Rows are first dealt out by bucket and, within it, by event time into parts of about ``file_bytes`` or ``file_rows``,
    whichever is less, each written as one file by one task.  So the number of both follows the size of the log, and a hot
    process is written by several.  Rows count since a task sorts them unpacked, and a log may be stored in few bytes a row.
    """
    log = _raw_log(spark, tables_dir)
    size = stored_bytes(spark, table_path(tables_dir, "process_tracking"))
    files_per_bucket = max(1, -(-size // (buckets * file_bytes)), -(-log.count() // (buckets * file_rows)))
    path = path or new_output_dir(spark, "bucketed_log")
    table_name = table_name or "process_tracking_by_process_" + path.rstrip("/").rsplit("/", 1)[-1]
    bucket = F.pmod(F.hash("process_id"), F.lit(buckets))
    part = F.pmod(F.hash("event_datetime"), F.lit(files_per_bucket))
    (log.repartitionById(buckets * files_per_bucket, (bucket * files_per_bucket + part).cast("int"))
     .write.format("parquet").bucketBy(buckets, "process_id").sortBy("process_id").option("path", path).mode("overwrite").saveAsTable(table_name))
    return spark.table(table_name)


# ---------------------------------------------------------------- calendar

def calendar_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cal.calendar_normalize(_calendar(spark, tables_dir))


def calendar_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cal.calendar_ranges(_calendar(spark, tables_dir))


def calendar_range_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cal.calendar_range_durations(_calendar(spark, tables_dir))


def working_day_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cal.working_day_index(_calendar(spark, tables_dir))


def calendar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.calendar_gaps(_log(spark, tables_dir), _calendar(spark, tables_dir))


def inferred_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid hours and holidays that the log's activity suggests, with how sure each is."""
    return inferred.inferred_calendar(_log(spark, tables_dir))


# ---------------------------------------------------------------- runs and blocks

def status_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.status_runs(_log(spark, tables_dir))


def blocked_intervals(spark: SparkSession, tables_dir: str, block_status: str = runs.BLOCK_STATUS) -> DataFrame:
    return runs.blocked_intervals(_log(spark, tables_dir), block_status)


def block_starts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.block_starts(_log(spark, tables_dir))


def block_ends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.block_ends(_log(spark, tables_dir))


def block_ordinals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.block_ordinals(_log(spark, tables_dir))


def block_pairing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.block_pairing(_log(spark, tables_dir))


def positive_block_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.positive_block_filter(runs.block_pairing(_log(spark, tables_dir)))


def block_window_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Supplied blocked windows merged into disjoint periods per process."""
    w = read_table(spark, tables_dir, "block_windows")
    raw = w.select("process_id", epoch_us("block_start").alias("bs_us"), epoch_us("block_end").alias("be_us"))
    merged = merge_intervals(raw, "process_id", "bs_us", "be_us")
    return merged.select("process_id", from_epoch_us(F.col("bs_us")).alias("block_start"),
                         from_epoch_us(F.col("be_us")).alias("block_end"), F.col("members").alias("windows"))


# ---------------------------------------------------------------- milestones

def milestone_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules, _ = _config(spark, tables_dir)
    return ms.milestone_pivot(_log(spark, tables_dir), rules)


def milestone_clock_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules, _ = _config(spark, tables_dir)
    return ms.milestone_clock_keys(ms.milestone_pivot(_log(spark, tables_dir), rules), rules)


def _milestone_points(spark, d):
    rules, _ = _config(spark, d)
    pts = ms.milestones_long(ms.milestone_pivot(_log(spark, d), rules), rules)
    ranges, clock = _ranges_clock(spark, d)
    return bd.range_lookup(pts.withColumn("at_us", epoch_us("at")), ranges, clock, "at_us", "")


def milestone_range_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _milestone_points(spark, tables_dir)
    return p.select("process_id", "milestone", "at", from_epoch_us(F.col("rs_us")).alias("rs"),
                    from_epoch_us(F.col("re_us")).alias("re"))


def milestones_outside_valid_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = _milestone_points(spark, tables_dir)
    return p.filter(F.col("rs_us").isNull()).select("process_id", "milestone", "at")


# ---------------------------------------------------------------- KPIs

def process_kpis(spark: SparkSession, tables_dir: str, load_date: dt.date | None = None) -> DataFrame:
    """Net working minutes between milestone pairs, one row per process."""
    return _kpi_rows(spark, tables_dir, load_date)


def kpi_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules, pairs = _config(spark, tables_dir)
    return kpis.kpi_minutes(_log(spark, tables_dir), _calendar(spark, tables_dir), rules, pairs)


def _all_blocks(spark, d, log):
    """Blocked runs of the log and supplied windows together, as disjoint pieces per process."""
    supplied = read_table(spark, d, "block_windows").select(
        "process_id", epoch_us("block_start").alias("bs_us"), epoch_us("block_end").alias("be_us"))
    own = runs.blocked_intervals_us(log).select("process_id", "bs_us", "be_us")
    return disjoint_pieces(own.unionByName(supplied), "process_id", "bs_us", "be_us")


def kpi_with_supplied_blocks(spark: SparkSession, tables_dir: str, load_date: dt.date | None = None) -> DataFrame:
    """KPIs net of the log's blocked runs and of the supplied blocked windows."""
    rules, pairs = _config(spark, tables_dir)
    log = _log(spark, tables_dir)
    clock = WorkingClock.build(_calendar(spark, tables_dir))
    blocks = _all_blocks(spark, tables_dir, log)
    pivot = ms.milestone_pivot(log, rules)
    nt = net_working_time(ms.spans(pivot, rules, pairs), clock, blocks, ["process_id", "kpi"], "start_at", "end_at")
    mins = nt.groupBy("process_id").pivot("kpi", [p.name for p in pairs]).agg(F.first("minutes"))
    cols = ["process_id"] + [r.column for r in rules]
    return (pivot.select(*cols).join(mins, "process_id", "left")
            .select(*cols, *[F.col(p.name).cast("int") for p in pairs],
                    F.lit(load_date or _today()).cast("date").alias("insert_date")))


def net_working_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working time of the span requests net of the supplied blocked windows."""
    req = read_table(spark, tables_dir, "span_requests")
    clock = WorkingClock.build(_calendar(spark, tables_dir))
    blocks = merged_supplied_blocks(read_table(spark, tables_dir, "block_windows"))
    return net_working_time(req, clock, blocks, ["request_id", "process_id"])


def span_request_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working minutes of the span requests net of each process's own blocked runs."""
    req = read_table(spark, tables_dir, "span_requests")
    clock = WorkingClock.build(_calendar(spark, tables_dir))
    blocks = runs.blocked_intervals_us(_log(spark, tables_dir))
    nt = net_working_time(req, clock, blocks, ["request_id", "process_id"])
    return req.select("request_id", "process_id", "span_name").join(
        nt.select("request_id", "minutes"), "request_id")


# ---------------------------------------------------------------- breakdown

def _breakdown_inputs(spark, d):
    ranges, clock = _ranges_clock(spark, d)
    return _spans(spark, d), ranges, clock, runs.blocked_intervals_us(_log(spark, d))


def kpi_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    sp, ranges, clock, blocks = _breakdown_inputs(spark, tables_dir)
    return bd.span_breakdown(sp, ranges, clock, blocks)


def kpi_breakdown_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, blocked and closed time of all running KPI spans, per day and KPI."""
    log = _log(spark, tables_dir)
    return time_use.kpi_breakdown_daily(_spans(spark, tables_dir), runs.blocked_intervals_us(log),
                                        WorkingClock.build(_calendar(spark, tables_dir)))


def kpi_time_lost_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Working time that each reason for supplied blocked windows costs the KPI spans."""
    log = _log(spark, tables_dir)
    return time_use.kpi_time_lost_by_reason(_spans(spark, tables_dir), read_table(spark, tables_dir, "block_windows"),
                                            runs.blocked_intervals_us(log), WorkingClock.build(_calendar(spark, tables_dir)))


def _part(spark, d, cols):
    return kpi_breakdown(spark, d).select(*bd.SPAN_KEY, *cols)


def head_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _part(spark, tables_dir, ["a", "b", "head_us"])


def tail_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _part(spark, tables_dir, ["a", "b", "tail_us"])


def head_blocked_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _part(spark, tables_dir, ["head_blocked_us"])


def tail_blocked_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _part(spark, tables_dir, ["tail_blocked_us"])


def same_range_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _part(spark, tables_dir, ["same_us"])


def interior_net_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _part(spark, tables_dir, ["interior_us"])


def kpi_assembly_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Milestone rows with each KPI's interior net time as a column."""
    rules, pairs = _config(spark, tables_dir)
    pivot = ms.milestone_pivot(_log(spark, tables_dir), rules)
    inner = kpi_breakdown(spark, tables_dir).groupBy("process_id").pivot(
        "kpi", [p.name for p in pairs]).agg(F.first("interior_us"))
    cols = ["process_id"] + [r.column for r in rules]
    return (pivot.select(*cols).join(inner, "process_id", "left")
            .select(*cols, *[F.col(p.name).cast("long").alias(f"{p.name}_interior_us") for p in pairs]))


def interior_range_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    sp, ranges, clock, _ = _breakdown_inputs(spark, tables_dir)
    inner = bd.interior_ranges(sp, ranges, clock)
    return inner.select("process_id", "kpi", "a", "b", from_epoch_us(F.col("rs_us")).alias("rs"),
                        from_epoch_us(F.col("re_us")).alias("re"))


def _edge_block_join(spark, d, head: bool):
    sp, ranges, clock, blocks = _breakdown_inputs(spark, d)
    e = bd.span_edges(sp, ranges, clock)
    # A span has a head (tail) when its end lies in a range not holding the other end, even if empty.
    if head:
        left = e.filter(F.col("a_re_us").isNotNull() & ~F.col("same")).select(
            *bd.SPAN_KEY, F.col("a_us").alias("lo_us"), F.col("a_re_us").alias("hi_us"))
    else:
        left = e.filter(F.col("b_rs_us").isNotNull() & ~F.col("same")).select(
            *bd.SPAN_KEY, F.col("b_rs_us").alias("lo_us"), F.col("b_us").alias("hi_us"))
    pairs = bd.block_overlaps(left, blocks, "lo_us", "hi_us")
    rows = bd.with_left_rows(left, pairs, bd.SPAN_KEY)
    lo, hi = ("a", "re") if head else ("rs", "b")
    return rows.select(*bd.SPAN_KEY, from_epoch_us(F.col("lo_us")).alias(lo), from_epoch_us(F.col("hi_us")).alias(hi),
                       from_epoch_us(F.col("bs_us")).alias("block_start"),
                       from_epoch_us(F.col("be_us")).alias("block_end"))


def head_block_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _edge_block_join(spark, tables_dir, True)


def tail_block_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _edge_block_join(spark, tables_dir, False)


def span_block_overlap_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    sp, _, _, blocks = _breakdown_inputs(spark, tables_dir)
    left = sp.select(*bd.SPAN_KEY, "a", "b", epoch_us("a").alias("lo_us"), epoch_us("b").alias("hi_us"))
    pairs = bd.block_overlaps(left, blocks, "lo_us", "hi_us")
    rows = bd.with_left_rows(left, pairs, bd.SPAN_KEY)
    return rows.select(*bd.SPAN_KEY, "a", "b", from_epoch_us(F.col("bs_us")).alias("block_start"),
                       from_epoch_us(F.col("be_us")).alias("block_end"))


def _interior(spark, d):
    sp, ranges, clock, blocks = _breakdown_inputs(spark, d)
    return bd.interior_ranges(sp, ranges, clock).select(*bd.SPAN_KEY, "rs_us", "re_us"), blocks


def unblocked_range_anti_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    inner, blocks = _interior(spark, tables_dir)
    pairs = bd.block_overlaps(inner, blocks, "rs_us", "re_us")
    covered = pairs.filter((F.col("bs_us") <= F.col("rs_us")) & (F.col("be_us") >= F.col("re_us")))
    kept = inner.join(covered.select(*bd.SPAN_KEY, "rs_us").distinct(), bd.SPAN_KEY + ["rs_us"], "left_anti")
    return kept.select(*bd.SPAN_KEY, from_epoch_us(F.col("rs_us")).alias("rs"), from_epoch_us(F.col("re_us")).alias("re"))


def _point_in_range_join(spark, d, point: str):
    inner, blocks = _interior(spark, d)
    left = inner.withColumn("_lo", F.col("rs_us") + F.lit(1))
    pts = blocks.select("process_id", "bs_us", "be_us", F.col(point).alias("_p"), (F.col(point) + F.lit(1)).alias("_p1"))
    pairs = overlap_pairs(left, pts, ["process_id"], "_lo", "re_us", "_p", "_p1")
    rows = bd.with_left_rows(inner, pairs.drop("_lo", "_p", "_p1"), bd.SPAN_KEY + ["rs_us"])
    return rows.select(*bd.SPAN_KEY, from_epoch_us(F.col("rs_us")).alias("rs"), from_epoch_us(F.col("re_us")).alias("re"),
                       from_epoch_us(F.col("bs_us")).alias("block_start"),
                       from_epoch_us(F.col("be_us")).alias("block_end"))


def block_start_in_range_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _point_in_range_join(spark, tables_dir, "bs_us")


def block_end_in_range_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _point_in_range_join(spark, tables_dir, "be_us")


# ---------------------------------------------------------------- fact table

def kpi_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _facts(spark, tables_dir).distinct()


def kpi_fact_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.kpi_fact_latest(_facts(spark, tables_dir))


def _seeded_fact_table(spark, d, target):
    """A writable fact table at ``target``: the given one, or a copy of the folder's earlier loads."""
    if target is not None:
        return target
    target = new_output_dir(spark, "process_kpi_facts")
    loads.append_facts(_facts(spark, d), target)
    return target


def kpi_fact_append(spark: SparkSession, tables_dir: str, load_date: dt.date | None = None,
                    target: str | None = None) -> DataFrame:
    """Append this run's KPI rows to the fact table; return the table after the append."""
    target = _seeded_fact_table(spark, tables_dir, target)
    loads.append_facts(_kpi_rows(spark, tables_dir, load_date), target)
    return loads.read_facts(spark, target)


def process_kpi_load(spark: SparkSession, tables_dir: str, load_date: dt.date | None = None,
                     target: str | None = None) -> DataFrame:
    """The whole batch job: compute, append, and return the rows this run appended.

    Calendar rows that cannot define valid time are reported, and log rows with
    a NULL process_id are written to a set-aside table beside the fact table.
    The run's rows are computed once, kept in a folder of the run, and appended
    from there, so a second run on one table returns its own rows alone.
    """
    load_date = load_date or _today()
    calendar_scan(spark, tables_dir)
    target = target or new_output_dir(spark, "process_kpi_facts")
    # Log rows without a process cannot reach the fact table; they are set aside beside it.
    (_raw_log(spark, tables_dir).filter(F.col("process_id").isNull())
     .write.mode("overwrite").parquet(f"{target.rstrip('/')}_set_aside/load_date={load_date}"))
    run = new_output_dir(spark, "process_kpi_load")
    loads.append_facts(_kpi_rows(spark, tables_dir, load_date), run)
    loads.append_facts(loads.read_facts(spark, run), target)
    return loads.read_facts(spark, run)


def kpi_load_replace_date(spark: SparkSession, tables_dir: str, load_date: dt.date | None = None,
                          target: str | None = None) -> DataFrame:
    """Replace the load date's rows with this run's; return the table."""
    target = _seeded_fact_table(spark, tables_dir, target)
    load_date = load_date or _today()
    loads.replace_dates(_kpi_rows(spark, tables_dir, load_date), target, [load_date])
    return loads.read_facts(spark, target)


def kpi_fact_upsert(spark: SparkSession, tables_dir: str, load_date: dt.date | None = None,
                    target: str | None = None) -> DataFrame:
    """Merge this run's rows into the fact table by process; return the table."""
    target = _seeded_fact_table(spark, tables_dir, target)
    loads.publish(loads.upserted(loads.read_facts(spark, target), _kpi_rows(spark, tables_dir, load_date)), target)
    return loads.read_facts(spark, target)


def incremental_kpi_refresh(spark: SparkSession, tables_dir: str, watermark: dt.datetime | None = None,
                            load_date: dt.date | None = None, state_dir: str | None = None) -> DataFrame:
    """KPIs of processes with log rows inserted after the watermark, over their whole history.

    The watermark is read from ``state_dir`` when not given (none stored: every
    process with an insert_date is touched).  The run fixes its new watermark,
    the largest insert_date in the log, before it starts; it upserts the
    refreshed rows into the fact table ``state_dir/facts`` (see
    ``loads.upsert_run``) and only then stores the new watermark, so a stop
    before the end replays the same run and leaves one copy.
    """
    state_dir = state_dir or new_output_dir(spark, "incremental_kpi_refresh")
    mark_path = f"{state_dir}/watermark"
    if watermark is None and path_exists(spark, mark_path):
        # Every run adds its watermark, so one that stopped while writing leaves the earlier ones.
        watermark = spark.read.schema("watermark timestamp_ntz").parquet(mark_path).agg(F.max("watermark")).first()[0]
    log = _raw_log(spark, tables_dir)
    new_mark = log.agg(F.max("insert_date")).first()[0]
    if new_mark is None or (watermark is not None and new_mark <= watermark):
        return spark.createDataFrame([], schemas.KPI_FACTS)
    arrived = F.col("insert_date") <= F.lit(new_mark).cast("timestamp_ntz")
    after = F.col("insert_date") > F.lit(watermark).cast("timestamp_ntz") if watermark else F.lit(True)
    fresh = log.filter(F.col("insert_date").isNotNull() & arrived & after)
    touched = fresh.filter(F.col("process_id").isNotNull()).select("process_id").distinct()
    history = log.join(touched, "process_id", "left_semi").select(*ev_src.KPI_LOG_COLUMNS)
    rows = _kpi_rows(spark, tables_dir, load_date, log=history)
    run = (new_mark - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    loads.upsert_run(rows, f"{state_dir}/facts", run)
    spark.createDataFrame([(new_mark,)], "watermark timestamp_ntz").write.mode("append").parquet(mark_path)
    return loads.read_run(spark, f"{state_dir}/facts", run)


def _stored_changes(spark, before, after, pairs, out_dir):
    """Store ``after``, and the KPI values in which it differs from ``before``, in the new folder ``out_dir``; return both."""
    loads.append_facts(after, f"{out_dir}/recomputed")
    after = loads.read_facts(spark, f"{out_dir}/recomputed")
    reports.changed_kpis(before, after, [p.name for p in pairs]).write.parquet(f"{out_dir}/changes")
    return after, spark.read.schema("process_id string, kpi string, minutes_before int, minutes_after int").parquet(f"{out_dir}/changes")


def kpi_calendar_restatement(spark: SparkSession, tables_dir: str,
                             corrections: dict[dt.date, list[tuple[int, int]]] | None = None,
                             load_date: dt.date | None = None, target: str | None = None,
                             out_dir: str | None = None) -> DataFrame:
    """KPI values that a corrected calendar changes, with the minutes before and after.

    ``corrections`` has each corrected date's new hour ranges, none for a closed day.  Only processes with a span over a
    corrected date are computed anew.  The corrected calendar and the changes are stored in ``out_dir``, a new folder; the
    changed processes' rows are merged into the fact table, where a rerun leaves the same rows.
    """
    corrections = DEFAULT_CORRECTIONS if corrections is None else corrections
    out_dir = out_dir or new_output_dir(spark, "kpi_calendar_restatement")
    rules, pairs = _config(spark, tables_dir)
    calendar, log = _calendar(spark, tables_dir), _log(spark, tables_dir)
    cal.corrected(calendar, corrections).write.parquet(table_path(out_dir, "valid_ranges"))
    new_calendar = _calendar(spark, out_dir)
    meets = [(F.col("a").cast("date") <= F.lit(day)) & (F.col("b").cast("date") >= F.lit(day)) for day in corrections]
    touched = _spans(spark, tables_dir).where(reduce(or_, meets, F.lit(False))).select("process_id").distinct()
    history = log.join(touched, "process_id", "left_semi")
    load_date = load_date or _today()
    before, after = [kpis.process_kpis(history, c, rules, pairs, load_date) for c in (calendar, new_calendar)]
    after, changes = _stored_changes(spark, before, after, pairs, out_dir)
    target = _seeded_fact_table(spark, tables_dir, target)
    restated = after.join(changes.select("process_id").distinct(), "process_id", "left_semi")
    loads.publish(loads.upserted(loads.read_facts(spark, target), restated), target)
    return changes


def kpi_spelling_restatement(spark: SparkSession, tables_dir: str, load_date: dt.date | None = None,
                             target: str | None = None, out_dir: str | None = None) -> DataFrame:
    """KPI values that misspelt log rows had kept wrong, with the minutes before and after.

    Spellings that differ only in case or outer white space are mended (``mended_spellings``), and only processes with such
    rows are computed anew.  ``minutes_before`` is NULL for a process that the log holds only under misspelt ids.  The mended
    log and the changes are stored in ``out_dir``, a new folder.  The changed processes' rows are merged into the fact table.
    Facts under misspelt ids leave it, and their processes get a row under the right id if the log has them.  A rerun leaves
    the same rows.
    """
    out_dir = out_dir or new_output_dir(spark, "kpi_spelling_restatement")
    rules, pairs = _config(spark, tables_dir)
    ev_src.mended_spellings(_raw_log(spark, tables_dir)).write.parquet(table_path(out_dir, "process_tracking"))
    target = _seeded_fact_table(spark, tables_dir, target)
    right_id = ev_src.without_outer_space("process_id")
    facts = loads.read_facts(spark, target).withColumn("misspelt", ~F.col("process_id").eqNullSafe(right_id))
    renamed = facts.where("misspelt").select(right_id.alias("process_id"))
    mended = spark.read.parquet(table_path(out_dir, "process_tracking")).where("mended").select("process_id")
    touched = mended.union(renamed).distinct()
    clock, load_date = WorkingClock.build(_calendar(spark, tables_dir)), load_date or _today()
    before, after = [kpis.process_kpis(_log(spark, folder).join(touched, "process_id", "left_semi"), None, rules, pairs, load_date,
                                       clock=clock) for folder in (tables_dir, out_dir)]
    after, changes = _stored_changes(spark, before, after, pairs, out_dir)
    restated = after.join(changes.select("process_id").union(renamed).distinct(), "process_id", "left_semi")
    loads.publish(loads.upserted(facts.where("not misspelt").drop("misspelt"), restated), target)
    return changes


def kpi_backfill_by_load_date(spark: SparkSession, tables_dir: str, dates: list[dt.date] | None = None,
                              target: str | None = None) -> DataFrame:
    """KPIs as the log stood at each past load date, each date its own partition.

    By default the dates are the fact table's earlier load dates.
    """
    if dates is None:
        dates = sorted(r[0] for r in _facts(spark, tables_dir).select("insert_date").distinct()
                       .filter(F.col("insert_date").isNotNull()).collect())
    target = target or new_output_dir(spark, "kpi_backfill")
    if not dates:
        return spark.createDataFrame([], schemas.KPI_FACTS)
    clock = WorkingClock.build(_calendar(spark, tables_dir))
    tasks = max(spark.sparkContext.defaultParallelism, -(-stored_bytes(spark, table_path(tables_dir, "process_tracking")) // BACKFILL_TASK_BYTES))
    rows = backfill.kpis_by_load_date(_raw_log(spark, tables_dir), clock, *_config(spark, tables_dir), dates, tasks)
    loads.replace_dates(rows, target, dates)
    return loads.read_facts(spark, target)


# ---------------------------------------------------------------- reports

def current_status_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.current_status_snapshot(_log(spark, tables_dir))


def status_as_of(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    log = _log(spark, tables_dir)
    return reports.status_as_of(log, as_of or _log_midpoint(log))


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.status_transitions(_log(spark, tables_dir))


def status_dwell_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.status_dwell_time(_log(spark, tables_dir), WorkingClock.build(_calendar(spark, tables_dir)))


def status_dwell_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.status_dwell_percentiles(status_dwell_time(spark, tables_dir))


def process_variant_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules, _ = _config(spark, tables_dir)
    return reports.process_variant_counts(ms.milestone_pivot(_log(spark, tables_dir), rules), rules)


def process_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Milestones that each process skipped, repeated or took out of order."""
    rules, _ = _config(spark, tables_dir)
    return conformance.process_conformance(_log(spark, tables_dir), rules)


def milestone_order_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules, pairs = _config(spark, tables_dir)
    return reports.milestone_order_anomalies(ms.milestone_pivot(_log(spark, tables_dir), rules), rules, pairs)


def repeated_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules, _ = _config(spark, tables_dir)
    return reports.repeated_milestones(_log(spark, tables_dir), rules)


def milestone_throughput_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules, _ = _config(spark, tables_dir)
    return reports.milestone_throughput_daily(ms.milestone_pivot(_log(spark, tables_dir), rules), rules)


def work_in_progress_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules, _ = _config(spark, tables_dir)
    return reports.work_in_progress_daily(ms.milestone_pivot(_log(spark, tables_dir), rules))


def daily_blocked_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_blocked_minutes(_log(spark, tables_dir), WorkingClock.build(_calendar(spark, tables_dir)))


def concurrent_blocked_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.concurrent_blocked_peak(_log(spark, tables_dir))


def top_processes_by_events(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.top_processes_by_events(_log(spark, tables_dir), k)


def process_id_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.process_id_issues(_log(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str, lateness: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    return reports.late_arrival_report(_raw_log(spark, tables_dir), int(lateness / dt.timedelta(microseconds=1)))


def arrival_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.arrival_lag_quantiles(_raw_log(spark, tables_dir))


def approx_distinct_processes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_processes_daily(_log(spark, tables_dir))


def active_processes_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct active processes for every range of days."""
    return periods.active_processes_any_period(_log(spark, tables_dir))


def process_lifecycle_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    rules, _ = _config(spark, tables_dir)
    return reports.process_lifecycle_summary(_log(spark, tables_dir), rules)


def blocked_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.blocked_share(_log(spark, tables_dir), WorkingClock.build(_calendar(spark, tables_dir)))


def sla_breach_report(spark: SparkSession, tables_dir: str, thresholds: dict[str, int] | None = None) -> DataFrame:
    _, pairs = _config(spark, tables_dir)
    thresholds = thresholds or {p.name: DEFAULT_THRESHOLD_MINUTES for p in pairs}
    return reports.sla_breach_report(_kpi_rows(spark, tables_dir), thresholds)


def sla_compliance_weekly(spark: SparkSession, tables_dir: str, allowances: dict[str, int] | None = None) -> DataFrame:
    """Kept, broken and open working-time allowances per starting week; ``allowances`` has minutes per KPI."""
    rules, pairs = _config(spark, tables_dir)
    allowances = {p.name: DEFAULT_ALLOWANCE_MINUTES for p in pairs} | (allowances or {})
    return reports.sla_compliance_weekly(_log(spark, tables_dir), WorkingClock.build(_calendar(spark, tables_dir)), rules,
                                         pairs, allowances)


def breach_drivers(spark: SparkSession, tables_dir: str, allowances: dict[str, int] | None = None,
                   support: float = DEFAULT_DRIVER_SUPPORT) -> DataFrame:
    """Combinations of statuses and supplied block reasons that go with breached allowances (minutes per KPI)."""
    rules, pairs = _config(spark, tables_dir)
    log, allowances = _log(spark, tables_dir), {p.name: DEFAULT_ALLOWANCE_MINUTES for p in pairs} | (allowances or {})
    running = reports.running_minutes(log, WorkingClock.build(_calendar(spark, tables_dir)), rules, pairs)
    allowed = reduce(lambda rest, item: F.when(F.col("kpi") == item[0], item[1]).otherwise(rest), allowances.items(), F.lit(None))
    lo, hi = F.least("start_at", "until"), F.greatest("start_at", "until")
    judged = running.withColumn("breached", F.col("minutes") > allowed).where("breached or end_at is not null")
    folder = new_output_dir(spark, "breach_outcomes")
    judged.select("process_id", "kpi", lo.alias("lo"), hi.alias("hi"), "breached").write.parquet(folder)
    outcomes = spark.read.schema("process_id string, kpi string, lo timestamp_ntz, hi timestamp_ntz, breached boolean").parquet(folder)
    drivers = breaches.span_drivers(outcomes.drop("breached"), log, read_table(spark, tables_dir, "block_windows"))
    return breaches.breach_drivers(outcomes, drivers, support)


def kpi_span_reopen_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often processes return to a status they had left between a KPI's milestones, and the working time that costs."""
    return breaches.kpi_span_reopen_rate(_spans(spark, tables_dir), runs.status_runs_us(_log(spark, tables_dir)),
                                         WorkingClock.build(_calendar(spark, tables_dir)))


def kpi_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of processes still on their way to each KPI's end milestone, by working minutes since its start."""
    rules, pairs = _config(spark, tables_dir)
    return reports.kpi_survival(reports.running_minutes(
        _log(spark, tables_dir), WorkingClock.build(_calendar(spark, tables_dir)), rules, pairs))


def kpi_fact_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write and return the history of each process's facts; contradictory loads are written beside it and logged."""
    out_dir = out_dir or new_output_dir(spark, "kpi_fact_history")
    versions, contradictions = reports.kpi_fact_history(_facts(spark, tables_dir))
    contradictions.write.parquet(f"{out_dir}/contradictions")
    log_.warning("loads with contradictory rows: %d (see %s)", spark.read.schema(contradictions.schema).parquet(
        f"{out_dir}/contradictions").count(), out_dir)
    versions.write.parquet(f"{out_dir}/history")
    return spark.read.schema(versions.schema).parquet(f"{out_dir}/history")


def kpi_weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, pairs = _config(spark, tables_dir)
    return reports.kpi_weekly_trend(_kpi_rows(spark, tables_dir), [p.name for p in pairs])


def kpi_change_points(spark: SparkSession, tables_dir: str, penalty: float = periods.CUT_PENALTY) -> DataFrame:
    """Weeks over which each KPI kept its level, and the shifts between them."""
    return periods.kpi_change_points(kpi_weekly_trend(spark, tables_dir), penalty)


def kpi_sketch_rollup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store one summary per KPI and week, then answer every range of weeks from these alone."""
    out_dir = out_dir or new_output_dir(spark, "kpi_sketches")
    _, pairs = _config(spark, tables_dir)
    sketches = periods.weekly_kpi_sketches(_kpi_rows(spark, tables_dir), [p.name for p in pairs])
    sketches.write.mode("overwrite").parquet(out_dir)
    return periods.kpi_sketch_rollup(spark.read.schema(sketches.schema).parquet(out_dir))


def kpi_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, pairs = _config(spark, tables_dir)
    return reports.kpi_percentiles(_kpi_rows(spark, tables_dir), [p.name for p in pairs])


def kpi_load_diff(spark: SparkSession, tables_dir: str, d1: dt.date | None = None, d2: dt.date | None = None) -> DataFrame:
    """KPI values changed between two loads.

    A date not given is the latest load date, for ``d1`` the latest before ``d2``.
    """
    facts = _facts(spark, tables_dir)
    _, pairs = _config(spark, tables_dir)
    latest = lambda before: facts.where(before).agg(F.max("insert_date")).first()[0]
    d2 = d2 or latest(F.lit(True)) or _today()
    d1 = d1 or latest(F.col("insert_date") < F.lit(d2)) or d2
    return reports.kpi_load_diff(facts, [p.name for p in pairs], d1, d2)


def kpi_recompute_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, pairs = _config(spark, tables_dir)
    return reports.kpi_recompute_reconcile(_facts(spark, tables_dir), _kpi_rows(spark, tables_dir),
                                           [p.name for p in pairs])


def open_process_aging(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    log = _log(spark, tables_dir)
    rules, _ = _config(spark, tables_dir)
    return reports.open_process_aging(log, WorkingClock.build(_calendar(spark, tables_dir)), rules,
                                      as_of or _log_midpoint(log))


def sla_due_dates(spark: SparkSession, tables_dir: str, allowance_minutes: int = DEFAULT_ALLOWANCE_MINUTES) -> DataFrame:
    rules, _ = _config(spark, tables_dir)
    return reports.sla_due_dates(_log(spark, tables_dir), WorkingClock.build(_calendar(spark, tables_dir)),
                                 rules, allowance_minutes)


def sla_due_dates_with_supplied_blocks(spark: SparkSession, tables_dir: str,
                                       allowance_minutes: int = DEFAULT_SUPPLIED_ALLOWANCE_MINUTES) -> DataFrame:
    """As ``sla_due_dates``, with the supplied blocked windows blocking a process too."""
    log = _log(spark, tables_dir)
    rules, _ = _config(spark, tables_dir)
    return reports.sla_due_dates(log, WorkingClock.build(_calendar(spark, tables_dir)), rules, allowance_minutes,
                                 blocks=_all_blocks(spark, tables_dir, log))


def remaining_time_forecast(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Working minutes left until the last milestone for processes open at ``as_of``.

    By default ``as_of`` is the latest event time in the log: the forecast for
    every process still open at the end of the log.
    """
    log = _log(spark, tables_dir)
    rules, _ = _config(spark, tables_dir)
    if as_of is None:
        as_of = log.agg(F.max("event_datetime")).first()[0] or dt.datetime(1970, 1, 1)
    return reports.remaining_time_forecast(log, WorkingClock.build(_calendar(spark, tables_dir)), rules, as_of)
