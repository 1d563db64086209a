"""Fact-table sinks and streaming jobs, on the sf0.001 tables."""

import datetime as dt
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from workclock import jobs
from workclock.plans import loads
from workclock.schemas import KPI_FACTS
from workclock.streaming import jobs as sjobs

from table_data import as_multiset, data_dir

LOAD = dt.date(2025, 9, 1)


def fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="workclock-sink-"), name)


def test_append_twice_adds_rows_twice(spark):
    d = data_dir("sf0.001")
    target = fresh("facts")
    once = jobs.kpi_fact_append(spark, d, LOAD, target=None)
    rows = jobs.process_kpis(spark, d, LOAD)
    loads.append_facts(rows, target)
    loads.append_facts(rows, target)
    back = loads.read_facts(spark, target)
    assert back.count() == 2 * rows.count()
    assert once.count() == jobs._facts(spark, d).count() + rows.count()


def test_replace_date_is_idempotent(spark):
    d = data_dir("sf0.001")
    target = fresh("facts")
    first = jobs.kpi_load_replace_date(spark, d, LOAD, target=None)
    loads.append_facts(jobs._facts(spark, d), target)
    jobs.kpi_load_replace_date(spark, d, LOAD, target=target)
    again = jobs.kpi_load_replace_date(spark, d, LOAD, target=target)
    assert as_multiset(again.collect()) == as_multiset(first.collect())


def test_sink_rejects_null_process_id(spark):
    rows = jobs.process_kpis(spark, data_dir("sf0.001"), LOAD).withColumn("process_id", F.lit(None).cast("string"))
    with pytest.raises(Exception):
        loads.append_facts(rows.limit(1), fresh("facts"))


def test_upsert_keeps_one_row_per_process(spark):
    out = jobs.kpi_fact_upsert(spark, data_dir("sf0.001"), LOAD)
    assert out.count() == out.select("process_id").distinct().count()
    assert out.filter(F.col("insert_date") == F.lit(LOAD)).count() == jobs.process_kpis(
        spark, data_dir("sf0.001"), LOAD).count()


def test_backfill_equals_recompute_on_the_cut_log(spark):
    d, target = data_dir("sf0.001"), fresh("facts")
    days = [dt.date(2025, 1, 6), dt.date(2025, 4, 7), dt.date(2025, 6, 2), dt.date(2025, 6, 9), dt.date(2025, 9, 29)]
    back = jobs.kpi_backfill_by_load_date(spark, d, days, target=target).collect()
    for day in days:
        cut = jobs._raw_log(spark, d).filter(F.col("insert_date") < F.lit(day).cast("timestamp_ntz"))
        direct = jobs._kpi_rows(spark, d, day, log=cut.select("process_id", "event_datetime", "content", "process_status"))
        assert as_multiset(r for r in back if r.insert_date == day) == as_multiset(direct.collect())
    again = jobs.kpi_backfill_by_load_date(spark, d, days[2:3], target=target).collect()
    assert as_multiset(again) == as_multiset(back)


def test_streaming_kpis_equal_batch(spark):
    d = data_dir("sf0.001")
    streamed = sjobs.streaming_kpi_updates(spark, d, LOAD, out_dir=fresh("stream"))
    assert as_multiset(streamed.collect()) == as_multiset(jobs.process_kpis(spark, d, LOAD).collect())


def test_streaming_blocks_equal_batch(spark):
    d = data_dir("sf0.001")
    streamed = sjobs.streaming_block_intervals(spark, d, out_dir=fresh("stream"))
    assert as_multiset(streamed.collect()) == as_multiset(jobs.blocked_intervals(spark, d).collect())


def test_streaming_restart_does_not_double_count(spark):
    d = data_dir("sf0.001")
    out = fresh("stream")
    first = sjobs.streaming_hourly_event_counts(spark, d, out_dir=out).collect()
    second = sjobs.streaming_hourly_event_counts(spark, d, out_dir=out).collect()
    assert as_multiset(first) == as_multiset(second)
    assert sum(r["events"] for r in first) == jobs._raw_log(spark, d).filter(
        F.col("event_datetime").isNotNull()).count()


def test_incremental_refresh_resumes_from_its_watermark(spark):
    d = data_dir("sf0.001")
    state = fresh("state")
    first = jobs.incremental_kpi_refresh(spark, d, load_date=LOAD, state_dir=state)
    assert as_multiset(first.collect()) == as_multiset(
        jobs._kpi_rows(spark, d, LOAD, log=jobs._log(spark, d).join(
            jobs._raw_log(spark, d).filter(F.col("insert_date").isNotNull()).select("process_id").distinct(),
            "process_id", "left_semi")).collect())
    again = jobs.incremental_kpi_refresh(spark, d, load_date=LOAD, state_dir=state)
    assert again.count() == 0
    current = loads.current_facts(spark, os.path.join(state, "facts"))
    assert current.count() == current.select("process_id").distinct().count() == first.count()
    # A stop while the watermark is written leaves an unfinished file folder; the earlier watermark still holds.
    os.makedirs(os.path.join(state, "watermark", "_temporary", "0"))
    os.remove(os.path.join(state, "watermark", "_SUCCESS"))
    assert jobs.incremental_kpi_refresh(spark, d, load_date=LOAD, state_dir=state).count() == 0


def test_a_second_load_returns_its_own_rows(spark):
    d, target = data_dir("sf0.001"), fresh("facts")
    rows = as_multiset(jobs.process_kpis(spark, d, LOAD).collect())
    for _ in range(2):
        assert as_multiset(jobs.process_kpi_load(spark, d, LOAD, target=target).collect()) == rows
    assert as_multiset(loads.read_facts(spark, target).collect()) == {r: 2 * n for r, n in rows.items()}


def test_readers_switch_to_whole_versions_only(spark):
    target, later = fresh("facts"), dt.date(2025, 9, 8)
    row = lambda pid, day: (pid, *[None] * 10, day)
    facts = lambda *rows: spark.createDataFrame([row(*r) for r in rows], KPI_FACTS)
    now = lambda: sorted((r.process_id, r.insert_date) for r in loads.read_facts(spark, target).collect())
    loads.append_facts(facts(("a", LOAD), ("b", later)), target)
    loads.replace_dates(facts(("c", LOAD)), target, [LOAD])
    assert now() == [("b", later), ("c", LOAD)]
    # A load that stopped before its version was complete.
    facts(("x", LOAD)).write.parquet(f"{target}.versions/00000002")
    os.remove(f"{target}.versions/00000002/_SUCCESS")
    assert now() == [("b", later), ("c", LOAD)]
    loads.replace_dates(facts(), target, [LOAD])
    assert now() == [("b", later)]
    loads.append_facts(facts(("d", later)), target)
    assert now() == [("b", later), ("d", later)]


def test_replacing_a_date_leaves_other_files_alone(spark, monkeypatch):
    target, days = fresh("facts"), [dt.date(2025, 9, n) for n in range(1, 8)]
    facts = lambda *rows: spark.createDataFrame([(pid, *[None] * 10, day) for pid, day in rows], KPI_FACTS)
    files = lambda: {p: p.stat().st_mtime_ns for p in Path(target).parent.rglob("*.parquet")}
    now = lambda: sorted((r.process_id, r.insert_date or dt.date.min) for r in loads.read_facts(spark, target).collect())
    loads.append_facts(facts(*[(f"a{i}", day) for i, day in enumerate(days)], ("none", None)), target)
    want = {day: [f"a{i}"] for i, day in enumerate(days)} | {dt.date.min: ["none"]}
    monkeypatch.setattr(loads, "MAX_VERSIONS", 4)
    for i, day in enumerate([days[2], days[2], days[0], days[5], days[2], days[1]]):
        before = files()
        loads.replace_dates(facts((f"b{i}", day)), target, [day])
        want[day] = [f"b{i}"]
        if i == 2:
            loads.append_facts(facts(("more", day)), target)
            want[day] += ["more"]
        assert now() == sorted((pid, day) for day, pids in want.items() for pid in pids)
        new = set(files()) - set(before)
        assert files().items() >= before.items() and (i == 3 or len([p for p in new if f"insert_date={day}" in str(p) or "_dates" in str(p)]) == len(new))


def test_upsert_changes_the_given_table(spark):
    d, target = data_dir("sf0.001"), fresh("facts")
    loads.append_facts(jobs._facts(spark, d), target)
    first = as_multiset(jobs.kpi_fact_upsert(spark, d, LOAD, target=target).select("process_id", "insert_date").collect())
    assert as_multiset(loads.read_facts(spark, target).select("process_id", "insert_date").collect()) == first
    assert set(first.values()) == {1} and sum(k[1] == LOAD for k in first) > 300


def test_load_diff_keeps_a_single_given_date(spark):
    facts = [("a", day, value) for day, value in ((LOAD, 1), (dt.date(2025, 9, 8), 2), (dt.date(2025, 9, 15), 3))]
    folder = tempfile.mkdtemp(prefix="workclock-diff-")
    rows = [(pid, *[None] * 6, value, 0, 0, 0, day) for pid, day, value in facts]
    spark.createDataFrame(rows, KPI_FACTS).write.parquet(f"{folder}/process_kpi_facts.parquet")
    for table in ("kpi_pairs", "milestone_rules"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    diff = lambda **dates: [tuple(r)[2:] for r in jobs.kpi_load_diff(spark, folder, **dates).collect()]
    assert diff() == [(2, 3)]
    assert diff(d1=LOAD) == [(1, 3)]
    assert diff(d2=facts[1][1]) == [(1, 2)]


def test_streams_read_a_growing_log_of_many_files(spark):
    d, folder = data_dir("sf0.001"), tempfile.mkdtemp(prefix="workclock-log-")
    for table in ("valid_ranges", "milestone_rules", "kpi_pairs"):
        spark.read.parquet(f"{d}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    log = jobs._raw_log(spark, d)
    part = F.pmod(F.xxhash64("process_id", "event_datetime", "content"), F.lit(5))
    outs = {job: fresh(job.__name__) for job in (sjobs.streaming_event_ingest, sjobs.streaming_block_intervals,
                                                 sjobs.streaming_kpi_updates, sjobs.streaming_hourly_event_counts)}
    # The stream stops after some files and goes on when more have arrived.
    for some in (part < 3, part >= 3):
        log.where(some).repartition(2).write.mode("append").parquet(f"{folder}/process_tracking.parquet")
        found = {job.__name__: job(spark, folder, out_dir=out, files_per_trigger=1) for job, out in outs.items()}
    same = lambda name, batch: as_multiset(found[name].drop("insert_date").collect()) == as_multiset(
        batch.drop("insert_date").collect())
    assert same("streaming_block_intervals", jobs.blocked_intervals(spark, folder))
    assert same("streaming_kpi_updates", jobs.process_kpis(spark, folder))
    timed = log.where("process_id is not null and event_datetime is not null")
    assert found["streaming_event_ingest"].count() == timed.select(
        "process_id", "event_datetime", "content", "process_status").distinct().count()
    assert found["streaming_hourly_event_counts"].agg(F.sum("events")).first()[0] == log.where(
        "event_datetime is not null").count()
