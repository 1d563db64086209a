"""The valid-hours calendar: rows that define valid time, and the rest reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _reason() -> F.Column:
    s, e, d = F.col("valid_range_start_id"), F.col("valid_range_end"), F.col("day_id")
    return (F.when(d.isNull() | s.isNull() | e.isNull(), F.lit("null_column"))
            .when(s < 0, F.lit("start_below_0"))
            .when(e > 24, F.lit("end_above_24"))
            .when(s >= e, F.lit("start_not_before_end")))


def calendar_rejects(calendar: DataFrame) -> DataFrame:
    """Calendar rows that cannot define valid time, with the reason."""
    return (calendar.withColumn("reason", _reason())
            .filter(F.col("reason").isNotNull()))


def calendar_scan(calendar: DataFrame) -> DataFrame:
    """Rows with 0 <= start < end <= 24 as (day_id, start_hour, end_hour); repeats kept."""
    return (calendar.filter(_reason().isNull())
            .select("day_id",
                    F.col("valid_range_start_id").alias("start_hour"),
                    F.col("valid_range_end").alias("end_hour")))
