"""Work and memory must grow no faster than the log."""

import datetime as dt

from pyspark.sql import functions as F

from workclock import jobs, schemas
from workclock.operators import runs
from workclock.operators.calendar import WorkingClock
from workclock.plans import backfill, reports
from workclock.streaming import jobs as stream_jobs

from table_data import data_dir


def plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def windows_run(df):
    """How many windows the finished query computed; shuffled rows that it used again don't count."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Window ")


def stored_log(spark, folder, statuses):
    """A made-up log of one process with an event a minute."""
    start = dt.datetime(2025, 3, 3, 8)
    rows = [("p", start + dt.timedelta(minutes=i), "c", status, None, start) for i, status in enumerate(statuses)]
    spark.createDataFrame(rows, schemas.EVENT_LOG).write.parquet(f"{folder}/process_tracking.parquet")
    return str(folder)


def test_running_spans_are_timed_in_one_pass(spark, capsys):
    log, clock = jobs._log(spark, data_dir("sf0.001")), WorkingClock.build(jobs._calendar(spark, data_dir("sf0.001")))
    found = plan(reports.running_minutes(log, clock, *jobs._config(spark, data_dir("sf0.001"))), capsys)
    assert sum("FileScan" in line and "process_id" in line for line in found.splitlines()) == 1


def test_the_forecast_reads_a_row_per_process(spark, capsys):
    assert "event_datetime" not in plan(jobs.remaining_time_forecast(spark, data_dir("sf0.001")), capsys)


def test_blocked_runs_order_the_log_once(spark, capsys):
    log = jobs._log(spark, data_dir("sf0.001"))
    assert plan(runs.blocked_intervals_us(log), capsys).count("FileScan") == 1


def test_blocked_runs_are_found_without_grouping_or_contents(spark, capsys):
    found = plan(runs.blocked_intervals_us(jobs._log(spark, data_dir("sf0.001"))), capsys)
    assert "Aggregate" not in found and "content" not in found


def test_numbers_of_blocks_come_from_the_same_runs(spark, capsys):
    log = jobs._log(spark, data_dir("sf0.001"))
    assert plan(runs.block_ordinals(log), capsys).count("FileScan") == 2  # ranks, and rows of earlier buckets


def test_pairs_of_blocks_come_from_the_same_runs(spark, capsys):
    log = jobs._log(spark, data_dir("sf0.001"))
    assert plan(runs.positive_block_filter(runs.block_pairing(log)), capsys).count("FileScan") == 2


def test_numbering_blocks_finds_them_once(spark):
    log = jobs._log(spark, data_dir("sf0.001"))
    # Ranks within days, for both sides of a join, and numbers of earlier days.
    assert windows_run(runs.block_pairing(log)) <= windows_run(runs.blocked_intervals_us(log)) + 3


def test_blocks_are_numbered_across_days(spark, tmp_path):
    d = stored_log(spark, tmp_path, (["BLOCK"] * 900 + ["A"] * 2) * 4 + ["BLOCK"])
    found = {(r.boundary, r.block_no): r["at"] for r in jobs.block_ordinals(spark, d).collect()}
    at = lambda minute: dt.datetime(2025, 3, 3, 8) + dt.timedelta(minutes=minute)
    assert found == ({("start", i + 1): at(902 * i) for i in range(5)} | {("end", i + 1): at(902 * i + 899) for i in range(4)})
    assert [(r.block_no, r.bs, r.be) for r in jobs.block_pairing(spark, d).where("block_no > 3").orderBy("block_no").collect()] == [
        (4, at(2706), at(3605)), (5, at(3608), None)]


def test_survival_sums_run_on(spark, capsys):
    running = spark.createDataFrame([("k", 5, None), ("k", 7, 1), ("k", 9, 1)], "kpi string, minutes int, end_at int")
    found = reports.kpi_survival(running)
    assert "unboundedfollowing" not in plan(found, capsys).lower()
    assert sorted((r.minutes, r.at_risk) for r in found.collect()) == [(7, 2), (9, 1)]


def test_stream_of_blocks_stores_no_runs_of_other_statuses(spark, tmp_path):
    d = stored_log(spark, tmp_path, ["A", "B"] * 50 + ["BLOCK", "BLOCK", "A", "B"])
    found = stream_jobs.streaming_block_intervals(spark, d, str(tmp_path / "out")).collect()
    assert [r.block_us for r in found] == [60_000_000]
    assert spark.read.parquet(str(tmp_path / "out" / "summaries")).count() == 3


def test_files_of_the_bucketed_log_hold_few_rows_however_small_they_are(spark, tmp_path):
    d = stored_log(spark, tmp_path, ["A"] * 2000)
    jobs.key_bucketed_write(spark, d, buckets=2, file_rows=100, path=str(tmp_path / "bucketed"))
    sizes = spark.read.parquet(str(tmp_path / "bucketed")).groupBy(F.input_file_name()).count()
    assert sizes.agg(F.max("count")).first()[0] < 300


def test_backfill_is_dealt_out_to_the_tasks_asked_for(spark, capsys):
    d = data_dir("sf0.001")
    clock = WorkingClock.build(jobs._calendar(spark, d))
    rows = backfill.kpis_by_load_date(jobs._raw_log(spark, d), clock, *jobs._config(spark, d), [dt.date(2030, 1, 1)], 37)
    assert plan(rows, capsys).count(", 37), REPARTITION_BY_NUM") == 2
