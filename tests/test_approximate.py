"""Approximate reports stay within their stated error, checked against exact ranks and counts."""

import bisect

from pyspark.sql import functions as F

from workclock import jobs

from table_data import data_dir


def within_rank(sorted_values, value, p, tolerance=0.01):
    """``value`` has a rank within ``tolerance * n`` of the exact rank of quantile ``p``."""
    n = len(sorted_values)
    lo_rank = bisect.bisect_left(sorted_values, value)
    hi_rank = bisect.bisect_right(sorted_values, value)
    return lo_rank <= (p + tolerance) * n and hi_rank >= (p - tolerance) * n


def test_kpi_percentiles_within_one_percent(spark):
    d = data_dir("sf0.01")
    exact = jobs.process_kpis(spark, d).toPandas()
    for row in jobs.kpi_percentiles(spark, d).collect():
        values = sorted(int(v) for v in exact[row["kpi"]].dropna())
        assert row["processes"] == len(values)
        for p, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            assert within_rank(values, got, p), (row["kpi"], p, got)


def test_arrival_lag_quantiles_within_one_percent(spark):
    d = data_dir("sf0.01")
    raw = jobs._raw_log(spark, d).filter(F.col("event_datetime").isNotNull() & F.col("insert_date").isNotNull())
    lags = (raw.select(F.col("event_datetime").cast("date").alias("day_id"),
                       F.floor((F.unix_micros(F.col("insert_date").cast("timestamp"))
                                - F.unix_micros(F.col("event_datetime").cast("timestamp"))) / 1_000_000).alias("lag"))
            .toPandas())
    groups = {k: sorted(int(x) for x in g["lag"]) for k, g in lags.groupby("day_id")}
    for row in jobs.arrival_lag_quantiles(spark, d).collect():
        values = groups[row["day_id"]]
        assert row["log_rows"] == len(values)
        for p, got in ((0.5, row["p50_s"]), (0.95, row["p95_s"]), (0.99, row["p99_s"])):
            assert within_rank(values, got, p), (row["day_id"], p)


def test_distinct_processes_within_five_percent(spark):
    d = data_dir("sf0.01")
    log = jobs._log(spark, d).filter(F.col("process_id").isNotNull() & F.col("event_datetime").isNotNull())
    exact = {r[0]: r[1] for r in log.groupBy(F.col("event_datetime").cast("date")).agg(
        F.countDistinct("process_id")).collect()}
    for row in jobs.approx_distinct_processes_daily(spark, d).collect():
        assert abs(row["processes_approx"] - exact[row["day_id"]]) <= 0.05 * exact[row["day_id"]]
