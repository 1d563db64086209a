"""Operational reports over the event log, the calendar clock and the KPI facts.

Each report is a DataFrame-to-DataFrame function.  Per-process ordering uses
the bucketed scans of :mod:`workclock.operators.ordered`; everything else is a
grouped aggregation that Spark combines on the map side before shuffling.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workclock.functions.time import DAY_US, HOUR_US, epoch_us, floor_div, from_epoch_us, round_minutes, week_monday
from workclock.operators.calendar import WorkingClock, inverse_clock, valid_hours
from workclock.operators.milestones import KpiPair, Rule, milestone_pivot, milestones_long, rule_match, spans
from workclock.operators.net_time import blocked_valid_us, net_working_time
from workclock.operators.ordered import (
    EVENT_ORDER, SPLIT_US, bucket_window, dealt_by_bucket, prefix_within_process, process_window, timed_events,
)
from workclock.operators.runs import blocked_intervals_us, runs_us
from workclock.plans.kpis import milestone_net_clock, net_reading
from workclock.schemas import KPI_FACTS
from workclock.session import stored


def _last_event_struct() -> tuple[F.Column, F.Column]:
    """(value, ordering) structs selecting the last event in event order."""
    value = F.struct(F.col("event_datetime").alias("at"), F.col("content").alias("content"),
                     F.col("process_status").alias("process_status"))
    order = F.struct(*[F.col(c) for c in ["event_datetime", "process_status", "content"]])
    return value, order


def current_status_snapshot(log: DataFrame) -> DataFrame:
    """Last event (in event order) of every process with a timed event."""
    value, order = _last_event_struct()
    timed = log.filter(F.col("process_id").isNotNull() & F.col("event_datetime").isNotNull())
    return (timed.groupBy("process_id")
            .agg(F.max_by(value, order).alias("last"), F.count("*").alias("events"))
            .select("process_id", F.col("last.at").alias("last_event_at"), "last.content",
                    "last.process_status", "events"))


def status_as_of(log: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Status of every process at ``as_of``: its last event at or before it."""
    value, order = _last_event_struct()
    timed = log.filter(F.col("process_id").isNotNull() & (F.col("event_datetime") <= F.lit(as_of).cast("timestamp_ntz")))
    return (timed.groupBy("process_id").agg(F.max_by(value, order).alias("last"))
            .select("process_id", "last.process_status", F.col("last.at").alias("since")))


def status_transitions(log: DataFrame, split_us: int = SPLIT_US) -> DataFrame:
    """Counts of consecutive status pairs over all processes.

    Pairs inside a process-bucket come from ``lag``; the pair across each bucket
    edge comes from the level-2 window over per-bucket first/last statuses.
    """
    ev = dealt_by_bucket(timed_events(log, split_us))
    w = bucket_window()
    inner = (ev.withColumn("from_status", F.lag("process_status").over(w))
             .withColumn("_has_prev", F.lag(F.lit(1)).over(w).isNotNull()))
    value = F.struct(F.col("process_status").alias("s"))
    order = F.struct(*[F.col(c) for c in EVENT_ORDER])
    per_bucket = inner.groupBy("process_id", "bucket").agg(
        F.min_by(value, order).alias("first"), F.max_by(value, order).alias("last"))
    w2 = process_window()
    edges = (per_bucket.withColumn("_prev", F.lag("last").over(w2))
             .filter(F.col("_prev").isNotNull())
             .select("process_id", F.col("_prev.s").alias("from_status"), F.col("first.s").alias("to_status")))
    pairs = (inner.filter(F.col("_has_prev"))
             .select("process_id", "from_status", F.col("process_status").alias("to_status"))
             .unionByName(edges))
    return pairs.groupBy("from_status", "to_status").agg(
        F.count("*").alias("transitions"), F.countDistinct("process_id").alias("processes"))


def status_dwell_time(log: DataFrame, clock: WorkingClock, split_us: int = SPLIT_US) -> DataFrame:
    """Valid working time per process and status, over runs that have an end."""
    runs = runs_us(log, split_us).filter(F.col("end_us").isNotNull())
    runs = clock.attach_many(runs, [("start_us", "w0"), ("end_us", "w1")])
    return (runs.groupBy("process_id", "process_status")
            .agg(F.count("*").cast("int").alias("runs"), F.sum(F.col("w1") - F.col("w0")).cast("long").alias("valid_us")))


def status_dwell_percentiles(dwell: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles per status of ``status_dwell_time``; ranks are off by at most a share of 1 / accuracy."""
    p = F.percentile_approx("valid_us", [0.5, 0.9, 0.99], accuracy)
    return (dwell.groupBy("process_status").agg(F.count("*").alias("processes"), p.alias("p"))
            .select("process_status", "processes", *[F.col("p")[i].alias(n) for i, n in enumerate(("p50_us", "p90_us", "p99_us"))]))


def running_minutes(log: DataFrame, clock: WorkingClock, rules: list[Rule], pairs: list[KpiPair],
                    split_us: int = SPLIT_US) -> DataFrame:
    """(process_id, kpi, start_at, end_at, until, minutes) of every started KPI span.

    A span without its end milestone is measured up to the latest event of the log.
    """
    now = log.agg(epoch_us(F.max("event_datetime")).alias("now_us"))
    of = {r.milestone: r.column for r in rules}
    each = F.array(*[F.struct(F.lit(p.name).alias("kpi"), *[F.col(f"{of[milestone]}_{what}").alias(f"{end}_{what}") for end, milestone in (
        ("start", p.start), ("end", p.end)) for what in ("us", "n")]) for p in pairs])
    started = (milestone_net_clock(log, clock, rules, split_us=split_us, settled=True)
               .select("process_id", "settled", F.inline(each)).where("start_us is not null").crossJoin(now)  # one row
               .withColumn("until_us", F.coalesce("end_us", "now_us")))
    read = clock.attach_many(started, [("start_us", "_w_start"), ("until_us", "_w_until")])
    return read.select("process_id", "kpi", from_epoch_us("start_us").alias("start_at"), from_epoch_us("end_us").alias("end_at"),
                       from_epoch_us("until_us").alias("until"),
                       round_minutes(net_reading("end_n", "_w_until") - net_reading("start_n", "_w_start")).alias("minutes"))


def sla_compliance_weekly(log: DataFrame, clock: WorkingClock, rules: list[Rule], pairs: list[KpiPair],
                          allowances: dict[str, int], split_us: int = SPLIT_US) -> DataFrame:
    """Processes that met, broke or may still meet their allowance, per KPI and week of the start milestone.

    An unfinished process is measured up to the latest event of the log.
    """
    allowed = F.element_at(F.create_map(*[F.lit(x) for item in allowances.items() for x in item]), F.col("kpi"))
    over, done = F.col("minutes") > allowed, F.col("end_at").isNotNull()
    count = lambda which: F.count(F.when(which, 1))
    return (running_minutes(log, clock, rules, pairs, split_us)
            .groupBy(week_monday("start_at").alias("week_start"), "kpi")
            .agg(F.count("*").alias("started"), count(done & ~over).alias("met"), count(over).alias("breached"),
                 count(~done & ~over).alias("pending"))
            .withColumn("met_share", F.try_divide("met", F.col("met") + F.col("breached"))))


def kpi_survival(running: DataFrame) -> DataFrame:
    """The Kaplan-Meier estimate per KPI: which share of processes is still open after so many working minutes.

    ``running`` comes from ``running_minutes``.  Processes without their end milestone count as open for as long as they
    were observed; negative durations count as zero.  Windows run over distinct minutes, which the calendar bounds.
    """
    minutes = F.greatest("minutes", F.lit(0))
    counts = running.groupBy("kpi", minutes.alias("minutes")).agg(F.count("*").alias("ended"), F.count("end_at").alias("finished"))
    # From the longest down, as a running sum; a frame that ends with the partition is summed anew for every row.
    longer = Window.partitionBy("kpi").orderBy(F.desc("minutes")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = Window.partitionBy("kpi").orderBy("minutes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (counts.withColumn("at_risk", F.sum("ended").over(longer)).where("finished > 0")
            .select("kpi", "minutes", "at_risk", "finished",
                    F.product(1 - F.col("finished") / F.col("at_risk")).over(so_far).alias("open_share")))


def process_variant_counts(pivot: DataFrame, rules: list[Rule]) -> DataFrame:
    """Number of processes per order of reached milestones, e.g. ``T0>T1>T2``."""
    items = F.array(*[F.struct(F.col(r.column).alias("at"), F.lit(r.milestone).alias("name")) for r in rules])
    reached = F.filter(items, lambda x: x["at"].isNotNull())
    order = F.concat_ws(">", F.transform(F.array_sort(reached), lambda x: x["name"]))
    return pivot.select(order.alias("milestone_order")).groupBy("milestone_order").agg(F.count("*").alias("processes"))


def milestone_order_anomalies(pivot: DataFrame, rules: list[Rule], pairs: list[KpiPair]) -> DataFrame:
    """KPI spans whose start milestone is strictly later than their end milestone."""
    s = spans(pivot, rules, pairs)
    return s.filter(F.col("sign") < 0).select("process_id", "kpi", "start_at", "end_at")


def milestone_name(rules: list[Rule]) -> F.Column:
    expr = F.lit(None).cast("string")
    for r in reversed(rules):
        expr = F.when(rule_match(r), F.lit(r.milestone)).otherwise(expr)
    return expr


def repeated_milestones(log: DataFrame, rules: list[Rule]) -> DataFrame:
    """Milestones matched at two or more distinct times by one process."""
    m = (log.filter(F.col("process_id").isNotNull() & F.col("event_datetime").isNotNull())
         .withColumn("milestone", milestone_name(rules)).filter(F.col("milestone").isNotNull()))
    return (m.groupBy("process_id", "milestone")
            .agg(F.countDistinct("event_datetime").alias("matches"),
                 F.min("event_datetime").alias("first_at"), F.max("event_datetime").alias("last_at"))
            .filter(F.col("matches") >= 2))


def milestone_throughput_daily(pivot: DataFrame, rules: list[Rule]) -> DataFrame:
    """Processes reaching each milestone (first time) per day."""
    return (milestones_long(pivot, rules).groupBy(F.col("at").cast("date").alias("day_id"), "milestone")
            .agg(F.count("*").alias("processes")))


def work_in_progress_daily(pivot: DataFrame) -> DataFrame:
    """Processes open at the end of each day between the first and last T0 date.

    A process is open at the end of day D when t0 is before the next midnight
    and t5 is NULL or not before it, so it is open from date(t0) to the day
    before date(t5): +1 at date(t0) and -1 at date(t5), and never open when
    t5 falls on or before t0's day.  A running sum over the days (one row a day)
    turns the changes into counts.
    """
    started = pivot.filter(F.col("t0").isNotNull())
    d0, d5 = F.col("t0").cast("date"), F.col("t5").cast("date")
    ever_open = started.filter(F.col("t5").isNull() | (d5 > d0))
    deltas = (ever_open.select(d0.alias("day_id"), F.lit(1).alias("d"))
              .unionByName(ever_open.filter(F.col("t5").isNotNull())
                           .select(d5.alias("day_id"), F.lit(-1).alias("d"))))
    per_day = deltas.groupBy("day_id").agg(F.sum("d").alias("d"))
    bounds = started.agg(F.min(d0).alias("lo"), F.max(d0).alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day_id"))
    w = Window.orderBy("day_id").rowsBetween(Window.unboundedPreceding, 0)
    return (days.join(per_day, "day_id", "left")
            .select("day_id", F.sum(F.coalesce("d", F.lit(0))).over(w).cast("long").alias("open_processes")))


def _block_day_pieces(blocks: DataFrame) -> DataFrame:
    """Blocked periods cut at midnights: (process_id, day_us, lo_us, hi_us)."""
    first = floor_div("bs_us", DAY_US)
    last = floor_div(F.col("be_us") - 1, DAY_US)
    d = blocks.withColumn("_day", F.explode(F.sequence(first, last)))
    day_us = F.col("_day") * F.lit(DAY_US)
    return d.select("process_id", day_us.alias("day_us"),
                    F.greatest("bs_us", day_us).alias("lo_us"),
                    F.least("be_us", day_us + F.lit(DAY_US)).alias("hi_us"))


def daily_blocked_minutes(log: DataFrame, clock: WorkingClock, split_us: int = SPLIT_US) -> DataFrame:
    """Valid time lost to blocks per day, and how many processes lost some."""
    pieces = clock.attach_many(_block_day_pieces(blocked_intervals_us(log, split_us=split_us)),
                               [("lo_us", "w0"), ("hi_us", "w1")])
    per = pieces.withColumn("v", F.col("w1") - F.col("w0")).filter(F.col("v") > 0)
    return (per.groupBy("day_us")
            .agg(F.sum("v").cast("long").alias("blocked_us"), F.countDistinct("process_id").alias("processes"))
            .select(from_epoch_us(F.col("day_us")).cast("date").alias("day_id"), "blocked_us", "processes"))


def concurrent_blocked_peak(log: DataFrame, split_us: int = SPLIT_US) -> DataFrame:
    """Per day, the most processes blocked at one instant and the earliest such instant.

    Blocked periods of one process never overlap, so concurrency is a count of
    open periods: +1 at a start and -1 at an end, summed per instant (ends and
    starts at the same instant cancel: intervals are half-open).  The running
    count is a two-level scan per (day, bucket) with a carry from earlier
    buckets of the day, so no day is held by one task.
    """
    pieces = _block_day_pieces(blocked_intervals_us(log, split_us=split_us))
    ends = F.array(F.struct(F.col("lo_us").alias("t"), F.lit(1).alias("d")),
                   F.struct(F.col("hi_us").alias("t"), F.lit(-1).alias("d")))
    deltas = pieces.select("day_us", F.explode(ends).alias("e")).select("day_us", "e.t", "e.d")
    per_t = (deltas.groupBy("day_us", "t").agg(F.sum("d").alias("d"))
             .withColumn("_b", floor_div("t", split_us)))
    w1 = Window.partitionBy("day_us", "_b").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    local = per_t.withColumn("_run", F.sum("d").over(w1))
    totals = local.groupBy("day_us", "_b").agg(F.sum("d").alias("_tot"))
    w2 = Window.partitionBy("day_us").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select("day_us", "_b", F.coalesce(F.sum("_tot").over(w2), F.lit(0)).alias("_carry"))
    level = (local.join(carry, ["day_us", "_b"])
             .withColumn("n", F.col("_carry") + F.col("_run"))
             .filter(F.col("t") < F.col("day_us") + F.lit(DAY_US)))
    best = level.groupBy("day_us").agg(
        F.max("n").alias("peak"),
        F.min_by("t", F.struct(-F.col("n"), F.col("t"))).alias("peak_us"))
    return best.select(from_epoch_us(F.col("day_us")).cast("date").alias("day_id"),
                       F.col("peak").cast("long").alias("peak"), from_epoch_us(F.col("peak_us")).alias("peak_at"))


def top_processes_by_events(log: DataFrame, k: int = 10) -> DataFrame:
    """The k processes with the most log rows; a top-k report is limited by design."""
    counts = log.filter(F.col("process_id").isNotNull()).groupBy("process_id").agg(F.count("*").alias("events"))
    top = counts.orderBy(F.desc("events"), F.asc("process_id")).limit(k)
    w = Window.orderBy(F.desc("events"), F.asc("process_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank_no"), "process_id", "events")


def process_id_issues(log: DataFrame, max_len: int = 10) -> DataFrame:
    """Ids longer than the fact table's id width or with outer white space."""
    pid = F.col("process_id")
    stripped = F.regexp_replace(pid, r"^\s+|\s+$", "")
    counts = log.filter(pid.isNotNull()).groupBy("process_id").agg(F.count("*").alias("log_rows"))
    return (counts.select("process_id", F.char_length(pid).cast("int").alias("id_length"),
                          (pid != stripped).alias("outer_space"), "log_rows")
            .filter((F.col("id_length") > max_len) | F.col("outer_space")))


def calendar_gaps(log: DataFrame, calendar: DataFrame) -> DataFrame:
    """Days with events but no valid time, with their event counts."""
    days = log.filter(F.col("event_datetime").isNotNull()).groupBy(
        F.col("event_datetime").cast("date").alias("day_id")).agg(F.count("*").alias("events"))
    valid_days = valid_hours(calendar).select("day_id").distinct()
    return days.join(valid_days, "day_id", "left_anti")


def late_arrival_report(log: DataFrame, lateness_us: int = HOUR_US) -> DataFrame:
    """Rows, late rows (arrival lag above the threshold) and largest lag per event day."""
    lag = epoch_us("insert_date") - epoch_us("event_datetime")
    rows = log.filter(F.col("event_datetime").isNotNull() & F.col("insert_date").isNotNull()).withColumn("_lag", lag)
    return rows.groupBy(F.col("event_datetime").cast("date").alias("day_id")).agg(
        F.count("*").alias("log_rows"),
        F.count(F.when(F.col("_lag") > F.lit(lateness_us), 1)).alias("late_rows"),
        F.max("_lag").cast("long").alias("max_lag_us"))


def arrival_lag_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate arrival-lag quantiles (seconds) per event day."""
    lag_us = epoch_us("insert_date") - epoch_us("event_datetime")
    rows = (log.filter(F.col("event_datetime").isNotNull() & F.col("insert_date").isNotNull())
            .withColumn("_lag_s", floor_div(lag_us, 1_000_000)))
    q = F.percentile_approx("_lag_s", [0.5, 0.95, 0.99], accuracy)
    return (rows.groupBy(F.col("event_datetime").cast("date").alias("day_id"))
            .agg(F.count("*").alias("log_rows"), q.alias("q"))
            .select("day_id", "log_rows", F.col("q")[0].cast("long").alias("p50_s"),
                    F.col("q")[1].cast("long").alias("p95_s"), F.col("q")[2].cast("long").alias("p99_s")))


def approx_distinct_processes_daily(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and an approximate count of distinct processes per event day (HyperLogLog++)."""
    rows = log.filter(F.col("process_id").isNotNull() & F.col("event_datetime").isNotNull())
    return rows.groupBy(F.col("event_datetime").cast("date").alias("day_id")).agg(
        F.count("*").alias("log_rows"), F.approx_count_distinct("process_id", rsd).alias("processes_approx"))


def process_lifecycle_summary(log: DataFrame, rules: list[Rule], split_us: int = SPLIT_US) -> DataFrame:
    """One profile row per process: span, volume, blocks and milestones reached."""
    ids = log.filter(F.col("process_id").isNotNull())
    base = ids.groupBy("process_id").agg(
        F.min("event_datetime").alias("first_at"), F.max("event_datetime").alias("last_at"),
        F.count("*").alias("events"),
        *[F.min(F.when(rule_match(r), F.col("event_datetime"))).alias(r.column) for r in rules])
    reached = sum((F.col(r.column).isNotNull().cast("int") for r in rules), F.lit(0))
    blocks = (blocked_intervals_us(log, split_us=split_us).groupBy("process_id")
              .agg(F.count("*").cast("int").alias("blocks"), F.sum(F.col("be_us") - F.col("bs_us")).alias("blocked_us")))
    return (base.join(blocks, "process_id", "left")
            .select("process_id", "first_at", "last_at", "events",
                    F.coalesce("blocks", F.lit(0)).cast("int").alias("blocks"),
                    F.coalesce("blocked_us", F.lit(0)).cast("long").alias("blocked_us"),
                    reached.cast("int").alias("milestones")))


def blocked_share(log: DataFrame, clock: WorkingClock, split_us: int = SPLIT_US) -> DataFrame:
    """Share of each process's valid time between first and last event spent blocked."""
    timed = log.filter(F.col("process_id").isNotNull() & F.col("event_datetime").isNotNull())
    life = timed.groupBy("process_id").agg(F.min("event_datetime").alias("first_at"),
                                           F.max("event_datetime").alias("last_at"))
    life = (life.withColumn("lo_us", epoch_us("first_at")).withColumn("hi_us", epoch_us("last_at")))
    life = clock.attach_many(life, [("lo_us", "w0"), ("hi_us", "w1")])
    bl = blocked_valid_us(life, blocked_intervals_us(log, split_us=split_us), clock, ["process_id"])
    j = life.join(bl, "process_id", "left")
    valid = (F.col("w1") - F.col("w0")).cast("long")
    blocked = F.coalesce("blocked_us", F.lit(0)).cast("long")
    return j.select("process_id", "first_at", "last_at", valid.alias("valid_us"), blocked.alias("blocked_us"),
                    F.when(valid > 0, blocked / valid).alias("share"))


def kpi_long(facts: DataFrame, kpi_columns: list[str], value: str = "minutes") -> DataFrame:
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("kpi"), F.col(c).cast("int").alias(value))
                                  for c in kpi_columns]))
    keep = [c for c in facts.columns if c not in kpi_columns]
    return facts.select(*keep, stacked.alias("_k")).select(*keep, "_k.kpi", f"_k.{value}")


def sla_breach_report(kpis: DataFrame, thresholds: dict[str, int]) -> DataFrame:
    """Process KPIs above their threshold, with the excess minutes."""
    long = kpi_long(kpis.select("process_id", *thresholds), list(thresholds))
    limit = F.lit(None).cast("int")
    for name, minutes in thresholds.items():
        limit = F.when(F.col("kpi") == F.lit(name), F.lit(minutes)).otherwise(limit)
    return (long.withColumn("_limit", limit)
            .filter(F.col("minutes").isNotNull() & (F.col("minutes") > F.col("_limit")))
            .select("process_id", "kpi", "minutes", (F.col("minutes") - F.col("_limit")).cast("int").alias("excess")))


def kpi_weekly_trend(kpis: DataFrame, kpi_columns: list[str]) -> DataFrame:
    """KPI statistics by the Monday of the week each process started."""
    long = kpi_long(kpis.select("process_id", "t0", *kpi_columns), kpi_columns)
    rows = long.filter(F.col("t0").isNotNull() & F.col("minutes").isNotNull())
    return rows.groupBy(week_monday("t0").alias("week_start"), "kpi").agg(
        F.count("*").alias("processes"), F.avg("minutes").alias("avg_minutes"),
        F.min("minutes").alias("min_minutes"), F.max("minutes").alias("max_minutes"))


def kpi_percentiles(kpis: DataFrame, kpi_columns: list[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of each KPI (rank error about 1/accuracy)."""
    long = kpi_long(kpis.select("process_id", *kpi_columns), kpi_columns).filter(F.col("minutes").isNotNull())
    q = F.percentile_approx("minutes", [0.5, 0.9, 0.99], accuracy)
    got = long.groupBy("kpi").agg(F.count("*").alias("processes"), q.alias("q"))
    names = kpis.sparkSession.createDataFrame([(c,) for c in kpi_columns], "kpi string")
    return (names.join(got, "kpi", "left")
            .select("kpi", F.coalesce("processes", F.lit(0)).cast("long").alias("processes"),
                    F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
                    F.col("q")[2].cast("int").alias("p99")))


def latest_fact_rows(facts: DataFrame) -> DataFrame:
    """All fact rows carrying their process's latest insert_date (NULL oldest), repeats removed."""
    latest = facts.groupBy("process_id").agg(F.max("insert_date").alias("_latest"))
    j = facts.join(latest, "process_id")
    return j.filter(F.col("insert_date").eqNullSafe(F.col("_latest"))).drop("_latest").distinct()


def kpi_fact_latest(facts: DataFrame) -> DataFrame:
    """One current row per process: a row with its latest insert_date (NULL oldest)."""
    cols = KPI_FACTS.fieldNames()
    order = F.struct(F.col("insert_date").isNotNull(), F.col("insert_date"))
    return (facts.groupBy("process_id").agg(F.max_by(F.struct(*cols), order).alias("r"))
            .select(*[F.col(f"r.{c}").alias(c) for c in cols]))


def kpi_fact_history(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The versions of each process's values with the dates between which they held, and contradictory loads.

    Rows of one process and date that differ in values contradict each other; the greatest counts, compared column by
    column with NULL lowest.  A process has one row per load date in the window, however many rows were appended.
    """
    values = F.struct(*[c for c in KPI_FACTS.fieldNames() if c not in ("process_id", "insert_date")])
    loads = facts.groupBy("process_id", "insert_date").agg(F.max(values).alias("v"), F.min(values).alias("least"))
    in_time = Window.partitionBy("process_id").orderBy(F.col("insert_date").asc_nulls_first())
    changed = (F.row_number().over(in_time) == 1) | ~F.col("v").eqNullSafe(F.lag("v").over(in_time))
    versions = (loads.withColumn("changed", changed).filter("changed")
                .select("process_id", F.col("insert_date").alias("valid_from"),
                        F.lead("insert_date").over(in_time).alias("valid_to"), "v.*"))
    return versions, loads.filter(~F.col("v").eqNullSafe(F.col("least"))).select("process_id", "insert_date")


def kpi_load_diff(facts: DataFrame, kpi_columns: list[str], d1: dt.date, d2: dt.date) -> DataFrame:
    """KPI values that differ between the loads of two dates, per process."""
    def values(d):
        rows = facts.filter(F.col("insert_date") == F.lit(d))
        return kpi_long(rows.select("process_id", *kpi_columns), kpi_columns, "v").distinct()
    before = values(d1).withColumnRenamed("v", "value_before")
    after = values(d2).withColumnRenamed("v", "value_after")
    return (before.join(after, ["process_id", "kpi"])
            .filter(~F.col("value_before").eqNullSafe(F.col("value_after")))
            .select("process_id", "kpi", "value_before", "value_after"))


def changed_kpis(before: DataFrame, after: DataFrame, kpi_columns: list[str]) -> DataFrame:
    """KPI values of ``after`` that differ from ``before``, where a process that is missing has none."""
    was = kpi_long(before.select("process_id", *kpi_columns), kpi_columns, "minutes_before")
    now = kpi_long(after.select("process_id", *kpi_columns), kpi_columns, "minutes_after")
    return was.join(now, ["process_id", "kpi"], "right").where("NOT minutes_before <=> minutes_after")


def kpi_recompute_reconcile(facts: DataFrame, fresh: DataFrame, kpi_columns: list[str]) -> DataFrame:
    """Stored latest KPI values that disagree with a fresh computation."""
    stored = kpi_long(latest_fact_rows(facts).select("process_id", *kpi_columns), kpi_columns, "stored").distinct()
    now = kpi_long(fresh.select("process_id", *kpi_columns), kpi_columns, "fresh")
    return (stored.join(now, ["process_id", "kpi"], "left")
            .filter(~F.col("stored").eqNullSafe(F.col("fresh")))
            .select("process_id", "kpi", "stored", "fresh"))


def open_process_aging(log: DataFrame, clock: WorkingClock, rules: list[Rule], as_of: dt.datetime,
                       split_us: int = SPLIT_US) -> DataFrame:
    """Processes started (T0) but not finished (no T5) at ``as_of``, with working minutes open.

    Only events up to ``as_of`` count, for milestones, last status and blocks.
    """
    cut = log.filter(F.col("event_datetime") <= F.lit(as_of).cast("timestamp_ntz"))
    piv = milestone_pivot(cut, rules)
    first, last = rules[0].column, rules[-1].column
    value, order = _last_event_struct()
    status = (cut.filter(F.col("process_id").isNotNull()).groupBy("process_id")
              .agg(F.max_by(value, order).alias("_l")).select("process_id", F.col("_l.process_status").alias("last_status")))
    open_ = (piv.filter(F.col(first).isNotNull() & F.col(last).isNull())
             .select("process_id", F.col(first).alias("t0"), F.lit(as_of).cast("timestamp_ntz").alias("_as_of")))
    blocks = blocked_intervals_us(cut, split_us=split_us)
    age = net_working_time(open_, clock, blocks, ["process_id"], "t0", "_as_of")
    return (open_.join(status, "process_id", "left").join(age, "process_id")
            .select("process_id", "t0", "last_status", F.col("minutes").alias("age_minutes")))


def sla_due_dates(log: DataFrame, clock: WorkingClock, rules: list[Rule], allowance_minutes: int,
                  split_us: int = SPLIT_US, blocks: DataFrame | None = None) -> DataFrame:
    """When each process's working-time allowance from T0 runs out.

    ``blocks`` (process_id, bs_us, be_us), disjoint per process, are those found in the log unless given.  A running
    total over all blocks of a process is taken before T0 is joined, so no window follows the join and a hot process
    stays spread out.  The net clock at a block's start is the working clock less the blocked time before it; the first
    block that starts with the allowance used up, N past the net clock at T0, tells how much blocked time the due
    reading has to skip.  The instant is the earliest time at which the working clock reaches it.
    """
    allowance = int(allowance_minutes) * 60_000_000
    piv = milestone_pivot(log, rules)
    t0 = rules[0].column
    starts = (piv.filter(F.col(t0).isNotNull()).select("process_id", F.col(t0).alias("t0"))
              .withColumn("t0_us", epoch_us("t0")))
    starts = clock.attach(starts, "t0_us", "w0")
    blocks = blocked_intervals_us(log, split_us=split_us) if blocks is None else blocks
    blocks = clock.attach_many(blocks.select("process_id", "bs_us", "be_us"), [("bs_us", "wbs"), ("be_us", "wbe")])
    blocks = prefix_within_process(blocks, ["bs_us"], F.col("wbe") - F.col("wbs"), "_before", "bs_us", split_us,
                                   inclusive=False)
    after = (blocks.join(starts.select("process_id", "t0_us", "w0"), "process_id")
             .filter(F.col("be_us") > F.col("t0_us"))
             .withColumn("_before", F.col("_before") + F.greatest(F.lit(0), F.col("w0") - F.col("wbs"))))
    total = after.groupBy("process_id").agg(F.min("_before").alias("_at_t0"),
                                            F.max(F.col("_before") + F.col("wbe") - F.greatest("wbs", "w0")).alias("_all"))
    used = F.greatest("wbs", "w0") - F.col("w0") - (F.col("_before") - F.col("_at_t0"))
    first_late = (after.join(total, "process_id").filter(used >= F.lit(allowance)).groupBy("process_id")
                  .agg(F.min("_before").alias("_late")))
    due = (starts.join(total, "process_id", "left").join(first_late, "process_id", "left")
           .withColumn("_c", F.col("w0") + F.lit(allowance)
                       + F.coalesce(F.coalesce("_late", "_all") - F.col("_at_t0"), F.lit(0))))
    return inverse_clock(due, clock, "_c", "due_us").select(
        "process_id", "t0", from_epoch_us(F.col("due_us")).alias("due_at"))


def remaining_time_forecast(log: DataFrame, clock: WorkingClock, rules: list[Rule], as_of: dt.datetime,
                            split_us: int = SPLIT_US, accuracy: int = 10_000) -> DataFrame:
    """Forecast the working minutes left until the last milestone for open processes.

    Learning: for every completed process (first and last milestone reached)
    and every milestone it reached before the last one, the net working
    minutes from that milestone to the last one; the model is the median of
    those per milestone (``percentile_approx``, a grouped aggregate).

    Forecast: an open process (first milestone reached, last not, up to
    ``as_of``) is at the stage of its latest milestone; its forecast is the
    stage's median less the net working minutes already spent since reaching
    it, never below zero.  Stages with no completed example give NULL.
    """
    first, last = rules[0], rules[-1]
    now = F.lit(as_of).cast("timestamp_ntz")
    net = milestone_net_clock(log.filter(F.col("event_datetime") <= now), clock, rules, split_us=split_us, settled=True)
    done_us = F.col(f"{last.column}_us")
    # One row per process; both the model and the forecast read it.
    net = stored(net.where(F.col(f"{first.column}_us").isNotNull()).select(
        "process_id", "settled", done_us.alias("done_us"), F.coalesce(done_us, epoch_us(now)).alias("until_us"),
        F.col(f"{last.column}_n").alias("until_n"), F.array(*[
            F.struct(F.col(f"{r.column}_us").alias("at_us"), F.lit(r.milestone).alias("milestone"), F.col(f"{r.column}_n").alias("n"))
            for r in rules]).alias("reached")), "milestone_clocks")

    def timed(spans: DataFrame) -> DataFrame:
        read = clock.attach_many(spans, [("at_us", "_w_at"), ("until_us", "_w_until")])
        return read.withColumn("minutes", round_minutes(net_reading("until_n", "_w_until") - net_reading("n", "_w_at")))

    examples = (net.select("settled", "until_us", "until_n", "done_us", F.inline("reached"))
                .where((F.col("at_us") <= F.col("done_us")) & (F.col("milestone") != F.lit(last.milestone))))
    model = timed(examples).groupBy("milestone").agg(F.count("*").alias("trained_on"),
                                                     F.percentile_approx("minutes", 0.5, accuracy).alias("median_minutes"))
    stages = net.where("done_us is null").withColumn("stage", F.array_max("reached")).select(
        "process_id", "settled", "until_us", "until_n", "stage.*")
    return (timed(stages).withColumnsRenamed({"milestone": "stage", "minutes": "elapsed_minutes"})
            .join(F.broadcast(model), F.col("stage") == F.col("milestone"), "left")  # a row per milestone
            .select("process_id", "stage", from_epoch_us("at_us").alias("stage_at"), "elapsed_minutes",
                    F.greatest(F.lit(0), F.col("median_minutes") - F.col("elapsed_minutes")).cast("int")
                    .alias("forecast_remaining_minutes"),
                    F.coalesce("trained_on", F.lit(0)).cast("long").alias("trained_on")))
