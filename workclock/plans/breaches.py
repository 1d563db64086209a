"""What goes with broken allowances and with time lost to rework."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workclock.functions.time import epoch_us
from workclock.operators.calendar import WorkingClock
from workclock.operators.runs import BLOCK_STATUS
from workclock.session import new_output_dir


def span_drivers(spans: DataFrame, log: DataFrame, windows: DataFrame) -> DataFrame:
    """(process_id, kpi, drivers): what happened within each span (process_id, kpi, lo, hi), as a sorted set.

    ``status:`` stands before the status of each event strictly inside, ``reason:`` before the lower-case reason of each
    supplied window that shares time with the span.  NULLs give none.
    """
    at = F.col("event_datetime")
    events = (log.where("process_id is not null and process_status is not null and event_datetime is not null")
              .select("process_id", at.alias("since"), at.alias("until"), F.concat(F.lit("status:"), "process_status").alias("driver")))
    held = (windows.select("process_id", F.col("block_start").alias("since"), F.col("block_end").alias("until"),
                           F.concat(F.lit("reason:"), F.lower("reason")).alias("driver"))
            .where("process_id is not null and driver is not null and since < until"))
    # A process has few spans, so looking them up by hash saves sorting the log.
    inside = (events.unionByName(held).join(spans.where("lo < hi").hint("shuffle_hash"), "process_id")
              .where("since < hi and until > lo").select("process_id", "kpi", "driver").distinct())
    return inside.groupBy("process_id", "kpi").agg(F.sort_array(F.collect_list("driver")).alias("drivers"))


def breach_drivers(outcomes: DataFrame, drivers: DataFrame, support: float) -> DataFrame:
    """Sets of drivers that at least a share ``support`` of each KPI's breached processes have in full.

    ``outcomes`` has ``process_id``, ``kpi`` and whether it ``breached``.  Processes are first counted by their whole sets,
    of which there are few.  Then sets grow by one driver at a time, each only from sets that had the support, as no set has
    more than any of its subsets.
    """
    spark = outcomes.sparkSession
    folder = new_output_dir(spark, "breach_drivers")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    count = [F.count("*").alias("processes"), F.count(F.when(F.col("breached"), 1)).alias("breached")]
    totals = outcomes.groupBy("kpi").agg(*count).select(
        "kpi", (F.col("breached") / F.col("processes")).alias("rate"), F.greatest(F.lit(1.0), F.col("breached") * support - 1e-9).alias("least"))
    totals = stored(totals, "totals")
    patterns = outcomes.join(drivers, ["process_id", "kpi"]).groupBy("kpi", "drivers").agg(*count).withColumnRenamed("drivers", "all")
    grown = stored(patterns, "patterns").withColumn("drivers", F.array().cast("array<string>"))
    size = 0
    while True:
        last = F.element_at("drivers", -1) if size else F.lit(None).cast("string")
        more = F.explode(F.filter("all", lambda d: F.coalesce(d > last, F.lit(True)))).alias("driver")
        size += 1
        grown = grown.select("kpi", "all", "processes", "breached", "drivers", more).select(
            "kpi", "all", "processes", "breached", F.concat("drivers", F.array("driver")).alias("drivers"))
        sets = grown.groupBy("kpi", "drivers").agg(F.sum("processes").alias("processes"), F.sum("breached").alias("breached"))
        sets = stored(sets.join(totals, "kpi").where(F.col("breached") >= F.col("least")), f"sets/size={size}")
        if sets.isEmpty():
            break
        grown = stored(grown.join(sets.select("kpi", "drivers"), ["kpi", "drivers"], "left_semi"), f"grown/size={size}")
    rate = F.col("breached") / F.col("processes")
    return spark.read.schema(sets.schema).parquet(f"{folder}/sets").select(
        "kpi", "drivers", "processes", "breached", rate.alias("breach_rate"), (rate / F.col("rate")).alias("lift"))


def kpi_span_reopen_rate(spans: DataFrame, runs: DataFrame, clock: WorkingClock, block_status: str = BLOCK_STATUS) -> DataFrame:
    """Per KPI and status, how often processes return to it within a span, and the working time they spend there again.

    ``spans`` has (process_id, kpi, a, b); ``runs`` has each process's numbered runs of equal status.  A return is a run of a
    status that the process had before, even before the span.  Only a blocked run holds blocked time, from its first to its
    last event, so no blocked periods have to be looked up.
    """
    first = runs.groupBy("process_id", "process_status").agg(F.min("run_no").alias("first_no")).select(
        F.col("process_id").alias("pid"), F.col("process_status").alias("status"), "first_no")
    returns = runs.join(first, (F.col("process_id") == F.col("pid")) & F.col("process_status").eqNullSafe(F.col("status"))
                        & (F.col("run_no") > F.col("first_no"))).drop("pid", "status", "first_no")
    bounds = spans.select("process_id", "kpi", epoch_us("a").alias("a_us"), epoch_us("b").alias("b_us"))
    inside = returns.join(bounds, "process_id").where("a_us <= start_us and start_us < b_us").withColumn("until_us", F.least("end_us", "b_us"))
    blocked = F.coalesce((F.col("process_status") == F.lit(block_status)) & F.col("end_us").isNotNull(), F.lit(False))
    free_from = F.when(blocked, F.least("last_us", "until_us")).otherwise(F.col("start_us"))
    timed = clock.attach_many(inside.withColumn("free_us", free_from), [("free_us", "w_from"), ("until_us", "w_until")])
    found = (timed.groupBy("kpi", "process_status", "process_id").agg(F.count("*").alias("returns"), F.sum(F.col("w_until") - F.col("w_from")).alias("us"))
             .groupBy("kpi", "process_status").agg(F.count("*").alias("reopened"), F.sum("returns").alias("returns"), F.sum("us").alias("returned_us")))
    return found.join(spans.groupBy("kpi").agg(F.count("*").alias("spans")), "kpi").select(
        "kpi", "process_status", "spans", "reopened", (F.col("reopened") / F.col("spans")).alias("reopen_rate"), "returns", "returned_us")
