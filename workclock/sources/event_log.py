"""The event log: typed scan, validation split and exact de-duplication."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workclock import schemas
from workclock.sources.tables import conform

KPI_LOG_COLUMNS = ["process_id", "event_datetime", "content", "process_status"]

#: All characters with the Unicode property White_Space.
WHITE_SPACE = ("\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def event_log_scan(raw: DataFrame, column_map: dict[str, str] | None = None) -> DataFrame:
    """The four columns the KPI jobs use, typed as declared, values untouched.

    Audit columns are checked (they are part of the declared schema) but not
    returned, so the Parquet scan reads only four columns.
    """
    return conform(raw, schemas.EVENT_LOG, column_map).select(*KPI_LOG_COLUMNS)


def without_outer_space(text: str) -> F.Column:
    """The text without white space at its ends; NULL if nothing is left."""
    return F.nullif(F.btrim(F.col(text), F.lit(WHITE_SPACE)), F.lit(""))


def mended_spellings(log: DataFrame) -> DataFrame:
    """The log without outer white space in ids, contents and statuses, and with the latter two in upper case.

    ``mended`` tells which rows this changed.  Ids keep their case, since ids that differ in case may be two processes.
    """
    new = {"process_id": without_outer_space("process_id"),
           **{c: F.upper(without_outer_space(c)) for c in ("content", "process_status")}}
    same = reduce(and_, [F.col(c).eqNullSafe(value) for c, value in new.items()])
    return log.select(*[new[c].alias(c) if c in new else c for c in schemas.EVENT_LOG.fieldNames()], (~same).alias("mended"))


def with_quarantine_reason(log: DataFrame) -> DataFrame:
    """Every row with ``reason``: why it cannot be used, or NULL if accepted.

    A row needs a process and a time to take part in any KPI.  NULL content or
    status is accepted: such an event still orders and splits runs.
    """
    reason = (F.when(F.col("process_id").isNull(), F.lit("null_process_id"))
              .when(F.col("event_datetime").isNull(), F.lit("null_event_datetime")))
    return log.withColumn("reason", reason)


def split_quarantine(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows without ``reason``, rejected rows with ``reason``)."""
    tagged = with_quarantine_reason(log)
    accepted = tagged.filter(F.col("reason").isNull()).drop("reason")
    rejected = tagged.filter(F.col("reason").isNotNull())
    return accepted, rejected


def event_dedup(log: DataFrame) -> DataFrame:
    """One row per distinct row over all six columns (NULL equals NULL).

    ``distinct`` aggregates partially before its shuffle, so a row delivered
    many times is collapsed on the map side.
    """
    return log.select(*schemas.EVENT_LOG.fieldNames()).distinct()
