"""Laws that tie the operators together, checked on the sf0.01 tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from workclock import jobs
from workclock.functions.time import epoch_us
from workclock.operators import milestones as ms
from workclock.operators import runs
from workclock.operators.calendar import WorkingClock
from workclock.operators.intervals import merge_intervals
from workclock.operators.net_time import net_working_time
from workclock.plans import kpis, reports
from workclock.sources.event_log import event_log_scan
from workclock.sources.tables import read_table

from table_data import as_multiset, data_dir

TEN_MINUTES = 600_000_000
LOAD = dt.date(2025, 9, 1)


@pytest.fixture(scope="module")
def inputs(spark):
    d = data_dir("sf0.01")
    log = event_log_scan(read_table(spark, d, "process_tracking"))
    calendar = read_table(spark, d, "valid_ranges")
    rules = ms.load_rules(read_table(spark, d, "milestone_rules"))
    pairs = ms.load_pairs(read_table(spark, d, "kpi_pairs"))
    return d, log, calendar, rules, pairs


def same_rows(a, b):
    return as_multiset(a.collect()) == as_multiset(b.collect())


def test_kpis_do_not_depend_on_bucket_size(inputs):
    _, log, calendar, rules, pairs = inputs
    default = kpis.process_kpis(log, calendar, rules, pairs, LOAD)
    tiny = kpis.process_kpis(log, calendar, rules, pairs, LOAD, split_us=TEN_MINUTES)
    assert same_rows(default, tiny)


def test_runs_do_not_depend_on_bucket_size(inputs):
    _, log, _, _, _ = inputs
    assert same_rows(runs.status_runs(log), runs.status_runs(log, split_us=TEN_MINUTES))
    assert same_rows(runs.block_ordinals(log), runs.block_ordinals(log, split_us=TEN_MINUTES))
    assert same_rows(reports.status_transitions(log), reports.status_transitions(log, split_us=TEN_MINUTES))


def test_interval_union_does_not_depend_on_bucket_size(spark, inputs):
    d = inputs[0]
    w = read_table(spark, d, "block_windows").select(
        "process_id", epoch_us("block_start").alias("lo"), epoch_us("block_end").alias("hi"))
    assert same_rows(merge_intervals(w, "process_id", "lo", "hi"),
                     merge_intervals(w, "process_id", "lo", "hi", split_us=TEN_MINUTES))


def test_one_pass_clock_equals_interval_join(inputs):
    """The one-pass KPI plan equals spans minus blocked periods via the overlap join."""
    _, log, calendar, rules, pairs = inputs
    clock = WorkingClock.build(calendar)
    sp = ms.spans(ms.milestone_pivot(log, rules), rules, pairs).withColumn(
        "key", F.concat_ws("|", "process_id", "kpi"))
    via_join = net_working_time(sp, clock, runs.blocked_intervals_us(log), ["key", "process_id"],
                                "start_at", "end_at").select("key", "minutes")
    one_pass = (kpis.kpi_minutes(log, calendar, rules, pairs).filter(F.col("minutes").isNotNull())
                .select(F.concat_ws("|", "process_id", "kpi").alias("key"), "minutes"))
    assert same_rows(via_join, one_pass)


def test_breakdown_adds_up_to_kpi_minutes(spark, inputs):
    d, log, calendar, rules, pairs = inputs
    bd = jobs.kpi_breakdown(spark, d).select("process_id", "kpi", "minutes")
    km = kpis.kpi_minutes(log, calendar, rules, pairs).filter(F.col("minutes").isNotNull())
    assert same_rows(bd, km)
    bad = jobs.kpi_breakdown(spark, d).filter(
        F.col("gross_us") < F.col("head_us") - F.col("head_blocked_us") + F.col("tail_us")
        - F.col("tail_blocked_us") + F.col("interior_us") + F.col("same_us"))
    assert bad.count() == 0


def test_supplied_blocks_only_shrink_kpis(spark, inputs):
    d = inputs[0]
    with_windows = jobs.kpi_with_supplied_blocks(spark, d, LOAD)
    plain = jobs.process_kpis(spark, d, LOAD)
    j = with_windows.alias("w").join(plain.alias("p"), "process_id")
    for k in ["kpi_t1_t0", "kpi_t2_t0", "kpi_t3_t0", "kpi_t5_t4"]:
        assert j.filter(F.abs(F.col(f"w.{k}")) > F.abs(F.col(f"p.{k}"))).count() == 0
        assert j.filter(F.col(f"w.{k}").isNull() != F.col(f"p.{k}").isNull()).count() == 0


def test_kpis_ignore_repeats_and_row_order(spark, inputs):
    _, log, calendar, rules, pairs = inputs
    doubled = log.unionByName(log).repartition(7)
    assert same_rows(kpis.process_kpis(log, calendar, rules, pairs, LOAD),
                     kpis.process_kpis(doubled, calendar, rules, pairs, LOAD))


def test_kpis_ignore_repeated_calendar_rows(spark, inputs):
    _, log, calendar, rules, pairs = inputs
    assert same_rows(kpis.process_kpis(log, calendar, rules, pairs, LOAD),
                     kpis.process_kpis(log, calendar.unionByName(calendar), rules, pairs, LOAD))


def test_session_time_zone_changes_nothing(spark, inputs):
    """Wall-clock arithmetic never consults the session zone, even across a DST change."""
    _, log, calendar, rules, pairs = inputs
    before = kpis.process_kpis(log, calendar, rules, pairs, LOAD).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = kpis.process_kpis(log, calendar, rules, pairs, LOAD).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert as_multiset(before) == as_multiset(after)


def test_epoch_inside_a_daylight_saving_gap(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.sql("SELECT TIMESTAMP_NTZ'2025-03-09 02:30:00.5' AS t").select(epoch_us("t").alias("us")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row["us"] == 1741487400500000


def test_forecast_knows_nothing_after_its_instant(spark, inputs):
    _, log, calendar, rules, _ = inputs
    clock, as_of = WorkingClock.build(calendar), dt.datetime(2025, 6, 1)
    cut = log.where(F.col("event_datetime") <= F.lit(as_of).cast("timestamp_ntz"))
    found = reports.remaining_time_forecast(log, clock, rules, as_of)
    assert same_rows(found, reports.remaining_time_forecast(cut, clock, rules, as_of))
    assert found.count() > 0
