"""Exact checks for queries without a SQL statement: round trips and definitions recomputed directly."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from workclock import jobs
from workclock.plans import reports

from table_data import as_multiset, data_dir

LOAD = dt.date(2030, 1, 7)


def test_bucketed_write_round_trip(spark):
    d = data_dir("sf0.001")
    name = "events_by_process_test"
    out = jobs.key_bucketed_write(spark, d, buckets=4, table_name=name,
                                  path=os.path.join(tempfile.mkdtemp(prefix="workclock-bucketed-"), "t"))
    assert as_multiset(out.collect()) == as_multiset(jobs._raw_log(spark, d).collect())
    described = {r[0].strip(): r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    assert described.get("Num Buckets") == "4"
    assert "process_id" in described.get("Bucket Columns", "")


def test_bucketed_files_follow_the_size_of_the_log(spark):
    d = data_dir("sf0.001")
    size = os.path.getsize(f"{d}/process_tracking.parquet")
    files = {}
    for share in (1, 20):
        path = os.path.join(tempfile.mkdtemp(prefix="workclock-bucketed-"), "t")
        jobs.key_bucketed_write(spark, d, buckets=2, file_bytes=size // share, path=path)
        files[share] = len([f for f in os.listdir(path) if f.endswith(".parquet")])
    assert files[1] <= 2 and 10 <= files[20] <= 22


def test_latest_fact_is_a_row_of_the_latest_date(spark):
    d = data_dir("sf0.01")
    facts = jobs._facts(spark, d)
    latest = jobs.kpi_fact_latest(spark, d)
    assert latest.count() == latest.select("process_id").distinct().count() == \
        facts.select("process_id").distinct().count()
    assert latest.exceptAll(facts.distinct()).count() == 0
    newest = facts.groupBy("process_id").agg(F.max("insert_date").alias("m"))
    wrong = latest.join(newest, "process_id").filter(~F.col("insert_date").eqNullSafe(F.col("m")))
    assert wrong.count() == 0


def test_reconcile_against_own_fresh_load_is_empty(spark):
    d = data_dir("sf0.01")
    fresh = jobs.process_kpis(spark, d, LOAD)
    assert reports.kpi_recompute_reconcile(fresh, fresh, ["kpi_t1_t0", "kpi_t2_t0", "kpi_t3_t0", "kpi_t5_t4"]) \
        .count() == 0
    assert jobs.kpi_recompute_reconcile(spark, d).count() > 0


def test_sla_breaches_are_the_kpis_over_their_threshold(spark):
    d = data_dir("sf0.01")
    k = jobs.process_kpis(spark, d).toPandas()
    expected = set()
    for name in ["kpi_t1_t0", "kpi_t2_t0", "kpi_t3_t0", "kpi_t5_t4"]:
        for pid, v in zip(k["process_id"], k[name]):
            if v == v and v is not None and v > 480:
                expected.add((pid, name, int(v), int(v) - 480))
    got = {tuple(r) for r in jobs.sla_breach_report(spark, d).collect()}
    assert got == expected


def test_weekly_trend_matches_direct_grouping(spark):
    d = data_dir("sf0.01")
    k = jobs.process_kpis(spark, d).toPandas()
    got = {(r["week_start"], r["kpi"]): r for r in jobs.kpi_weekly_trend(spark, d).collect()}
    for name in ["kpi_t1_t0", "kpi_t5_t4"]:
        rows = k[k["t0"].notna() & k[name].notna()]
        for week, g in rows.groupby(rows["t0"].dt.to_period("W-SUN").dt.start_time.dt.date):
            r = got[(week, name)]
            assert r["processes"] == len(g)
            assert r["min_minutes"] == g[name].min() and r["max_minutes"] == g[name].max()
            assert abs(r["avg_minutes"] - g[name].mean()) < 1e-6


def test_calendar_rejects_are_reported(spark):
    d = data_dir("sf0.01")
    out = os.path.join(tempfile.mkdtemp(prefix="workclock-rejects-"), "r")
    kept = jobs.calendar_scan(spark, d, rejects_dir=out)
    rejected = spark.read.parquet(out)
    assert kept.count() + rejected.count() == jobs._calendar(spark, d).count()
    assert rejected.filter(F.col("reason").isNull()).count() == 0
