"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

EVENT_LOG = T.StructType([
    T.StructField("process_id", T.StringType()),
    T.StructField("event_datetime", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
    T.StructField("process_status", T.StringType()),
    T.StructField("update_date", T.TimestampNTZType()),
    T.StructField("insert_date", T.TimestampNTZType()),
])

CALENDAR = T.StructType([
    T.StructField("day_id", T.DateType()),
    T.StructField("valid_range_start_id", T.IntegerType()),
    T.StructField("valid_range_end", T.IntegerType()),
])

MILESTONE_RULES = T.StructType([
    T.StructField("milestone", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("process_status", T.StringType()),
])

KPI_PAIRS = T.StructType([
    T.StructField("kpi_name", T.StringType()),
    T.StructField("start_milestone", T.StringType()),
    T.StructField("end_milestone", T.StringType()),
])

BLOCK_WINDOWS = T.StructType([
    T.StructField("window_id", T.LongType()),
    T.StructField("process_id", T.StringType()),
    T.StructField("block_start", T.TimestampNTZType()),
    T.StructField("block_end", T.TimestampNTZType()),
    T.StructField("reason", T.StringType()),
])

SPAN_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("process_id", T.StringType()),
    T.StructField("span_name", T.StringType()),
    T.StructField("span_start", T.TimestampNTZType()),
    T.StructField("span_end", T.TimestampNTZType()),
])

MILESTONE_COLUMNS = ["t0", "t1", "t2", "t3", "t4", "t5"]
KPI_COLUMNS = ["kpi_t1_t0", "kpi_t2_t0", "kpi_t3_t0", "kpi_t5_t4"]

KPI_FACTS = T.StructType(
    [T.StructField("process_id", T.StringType())]
    + [T.StructField(c, T.TimestampNTZType()) for c in MILESTONE_COLUMNS]
    + [T.StructField(c, T.IntegerType()) for c in KPI_COLUMNS]
    + [T.StructField("insert_date", T.DateType())]
)

TABLES = {
    "process_tracking": EVENT_LOG,
    "valid_ranges": CALENDAR,
    "milestone_rules": MILESTONE_RULES,
    "kpi_pairs": KPI_PAIRS,
    "block_windows": BLOCK_WINDOWS,
    "span_requests": SPAN_REQUESTS,
    "process_kpi_facts": KPI_FACTS,
}
