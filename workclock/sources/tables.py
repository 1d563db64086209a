"""Typed table reads.

A table is read with its declared schema: every declared column must exist with
its declared type, and only declared columns are returned.  Nothing is
inferred, so a renamed or retyped column fails the job at analysis time, before
any data is read.  Column pruning and filter pushdown still reach the Parquet
scan because the projection is a plain ``select``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workclock import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def conform(df: DataFrame, schema: T.StructType, column_map: dict[str, str] | None = None) -> DataFrame:
    """Select the declared columns of ``df`` under their declared names.

    ``column_map`` maps a declared name to the stored name where they differ.
    """
    column_map = column_map or {}
    stored = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        src = column_map.get(field.name, field.name)
        if src not in stored:
            raise SchemaMismatch(f"missing column {src!r} for {field.name!r}")
        if stored[src] != field.dataType:
            raise SchemaMismatch(
                f"column {src!r} is {stored[src].simpleString()}, declared {field.dataType.simpleString()}")
        # No alias when the name already matches: a no-op rename would keep two uses
        # of the same scan from sharing one exchange.
        cols.append(F.col(src) if src == field.name else F.col(src).alias(field.name))
    return df.select(*cols)


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str,
               column_map: dict[str, str] | None = None) -> DataFrame:
    """Read table ``name`` (``<tables_dir>/<name>.parquet``) with its declared schema."""
    return conform(spark.read.parquet(table_path(tables_dir, name)), schemas.TABLES[name], column_map)
