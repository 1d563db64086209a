"""Writing KPI facts: append, restart-safe date replacement, upsert.

The fact table is a Parquet folder partitioned by ``insert_date``.  Loads that change earlier rows leave it as it is and add
versions beside it (``<table>.versions/<number>``).  A version holds the whole table anew, or only the load dates that it
replaces, which ``<number>_dates`` names.  Of each date, readers take the rows from the latest version that replaced it on.
Spark puts the file ``_SUCCESS`` into a folder when all else is in place, and versions without it don't count.  So readers
switch in one step, and a load that stops halfway, or leaves no row of a date, never shows a half table.

Every write
checks at the sink that no row lacks a ``process_id``: the check is a column
expression, so a bad row fails the write task itself instead of costing an
extra pass over the data.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workclock.plans.reports import kpi_fact_latest
from workclock.schemas import KPI_FACTS
from workclock.session import folder_names, path_exists

#: Versions that readers put together at most.
MAX_VERSIONS = 20


def _checked(facts: DataFrame) -> DataFrame:
    pid = F.col("process_id")
    guard = F.when(pid.isNull(), F.raise_error(F.lit("KPI fact row without process_id"))).otherwise(pid)
    return facts.select(guard.alias("process_id"), *[c for c in KPI_FACTS.fieldNames() if c != "process_id"])


def _parts(spark: SparkSession, path: str) -> list[str]:
    """The folders that hold the table's rows, latest first: all from the last version of the whole table on."""
    folder = f"{path.rstrip('/')}.versions"
    names, parts = folder_names(spark, folder), []
    for name in sorted((n for n in names if n.isdigit() and path_exists(spark, f"{folder}/{n}/_SUCCESS")), reverse=True):
        parts.append(f"{folder}/{name}")
        if f"{name}_dates" not in names:
            return parts
    return [*parts, path] if path_exists(spark, path) else parts


def _replaced_dates(spark: SparkSession, part: str) -> list[dt.date]:
    """The dates of which a version replaces all earlier rows; they are names of folders, so no job has to read them."""
    names = (n.partition("=")[2] for n in folder_names(spark, f"{part}_dates"))
    return [dt.date.fromisoformat(n) for n in names if n[:1].isdigit()]


def _without(facts: DataFrame, dates: list[dt.date]) -> DataFrame:
    return facts.where(~F.coalesce(F.col("insert_date").isin(dates), F.lit(False))) if dates else facts


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """Read a fact table written by these functions, with its declared schema; one not yet written is empty."""
    found, replaced = [], []
    for part in _parts(spark, path):
        found.append(_without(spark.read.schema(KPI_FACTS).parquet(part).select(*KPI_FACTS.fieldNames()), replaced))
        replaced = replaced + _replaced_dates(spark, part)
    return reduce(DataFrame.unionByName, found) if found else spark.createDataFrame([], KPI_FACTS)


def _write(facts: DataFrame, path: str, mode: str = "errorifexists") -> None:
    _checked(facts).write.mode(mode).partitionBy("insert_date").parquet(path)


def append_facts(facts: DataFrame, path: str) -> None:
    """Append rows to the fact table without deleting anything first."""
    if _parts(facts.sparkSession, path) in ([], [path]):
        _write(facts, path, "append")
    else:
        replace_dates(facts, path, [])


def _next_version(spark: SparkSession, path: str) -> str:
    folder = f"{path.rstrip('/')}.versions"
    last = max((int(n.removesuffix("_dates")) for n in folder_names(spark, folder)), default=0)
    return f"{folder}/{last + 1:08d}"


def publish(facts: DataFrame, path: str) -> None:
    """Make ``facts`` the new content of the fact table."""
    _write(facts, _next_version(facts.sparkSession, path))


def replace_dates(facts: DataFrame, path: str, dates: list[dt.date]) -> None:
    """Put ``facts`` in the place of all rows of the given load dates, also where a date has no row any more.

    Only these rows are written.  After ``MAX_VERSIONS`` loads the table is written whole again, so that readers never have
    many versions to put together.
    """
    spark, facts = facts.sparkSession, facts.select(*KPI_FACTS.fieldNames())
    if len(_parts(spark, path)) > MAX_VERSIONS:
        publish(_without(read_facts(spark, path), dates).unionByName(facts), path)
        return
    version = _next_version(spark, path)
    listed = spark.createDataFrame([(d, 0) for d in [*dates, None]], "insert_date date, _ int")
    listed.write.partitionBy("insert_date").parquet(f"{version}_dates")
    _write(facts, version)


def upserted(current: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The fact table after merging ``new_rows`` by process: one current row each.

    Processes in ``new_rows`` take their new row; the others keep their latest
    earlier row.  The merge is an anti-join plus a grouped ``max_by``.
    """
    keep = current.join(new_rows.select("process_id").distinct(), "process_id", "left_anti")
    return kpi_fact_latest(keep).unionByName(new_rows.select(*KPI_FACTS.fieldNames()))


def upsert_run(rows: DataFrame, path: str, run: int) -> None:
    """Merge-on-read upsert: store ``rows`` as run ``run`` of the fact table at ``path``.

    Each run is its own partition, overwritten whole by a rerun of the same
    run; the current table is each process's row from its latest run
    (``current_facts``).  Parquet has no in-place update, so the merge happens
    when the table is read, as a grouped ``max_by``.
    """
    (_checked(rows).withColumn("run", F.lit(run).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(path))


def read_run(spark: SparkSession, path: str, run: int) -> DataFrame:
    """The rows one run upserted."""
    df = spark.read.schema(_with_run()).parquet(path)
    return df.filter(F.col("run") == F.lit(run)).select(*KPI_FACTS.fieldNames())


def current_facts(spark: SparkSession, path: str) -> DataFrame:
    """The fact table after all upserted runs: one row per process, from its latest run."""
    df = spark.read.schema(_with_run()).parquet(path)
    cols = KPI_FACTS.fieldNames()
    return (df.groupBy("process_id").agg(F.max_by(F.struct(*cols), F.col("run")).alias("r"))
            .select(*[F.col(f"r.{c}").alias(c) for c in cols]))


def _with_run() -> T.StructType:
    """The fact schema plus the ``run`` partition column (a new object; schemas are shared)."""
    return T.StructType(list(KPI_FACTS.fields) + [T.StructField("run", T.LongType())])
