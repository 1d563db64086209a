"""KPIs as the log stood at each of several past load dates, in one pass.

The log isn't replayed per date.  A (process, time bucket) has a new version for each date before which rows of it
arrived, mostly one or two; only those are scanned anew.  A process is put together again at the dates at which one of its
buckets changed, and keeps its result until the next of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workclock.operators.calendar import WorkingClock
from workclock.operators.milestones import KpiPair, Rule
from workclock.operators.ordered import bucketed_events
from workclock.plans.kpis import check_rules, fact_rows, joined_summaries, marked, summarised


def _from_until(dates: F.Column, start: F.Column, end: F.Column) -> F.Column:
    """One row per date of ``dates`` from ``start`` up to before ``end``, or to the last if that is NULL."""
    return F.explode(F.filter(dates, lambda d: (d >= start) & (end.isNull() | (d < end))))


def kpis_by_load_date(log: DataFrame, clock: WorkingClock, rules: list[Rule], pairs: list[KpiPair],
                      dates: list[dt.date], tasks: int) -> DataFrame:
    """KPI fact rows per load date D and process, from the rows inserted before D.

    Rows without an insert_date count at no date.  The work is dealt out to so many ``tasks``, which should grow with the log:
    summaries are small when shuffled, but take much memory once they are laid out for each load date.
    """
    check_rules(rules, pairs)
    all_dates = F.array(*[F.lit(d).cast("date") for d in sorted(set(dates))])
    # The first load date that sees a row.
    seen = F.array_min(F.filter(all_dates, lambda d: F.col("insert_date") < d.cast("timestamp_ntz")))
    events = bucketed_events(log.withColumn("_seen", seen).where("_seen IS NOT NULL").drop("insert_date", "update_date"))
    events = clock.attach(events, "t_us", "w").repartition(tasks, "process_id", "bucket")
    in_bucket = Window.partitionBy("process_id", "bucket")
    versions = (events.withColumn("_versions", F.collect_set("_seen").over(in_bucket))
                .withColumn("load_date", _from_until(F.col("_versions"), F.col("_seen"), F.lit(None).cast("date"))))
    buckets = summarised(marked(versions, rules, version=("load_date",)), rules, version=("load_date",))
    changes = F.collect_set("load_date").over(Window.partitionBy("process_id"))
    until = F.lead("load_date").over(in_bucket.orderBy("load_date"))
    valid = (buckets.withColumn("_until", until).repartition(tasks, "process_id").withColumn("_changes", changes)
             .withColumn("load_date", _from_until(F.col("_changes"), F.col("load_date"), F.col("_until"))))
    net = joined_summaries(valid.drop("_changes", "_until"), rules, version=("load_date",))
    until = F.lead("load_date").over(Window.partitionBy("process_id").orderBy("load_date"))
    kept = net.withColumn("_until", until).withColumn("load_date", _from_until(all_dates, F.col("load_date"), F.col("_until")))
    return fact_rows(kept, rules, pairs, F.col("load_date"))
