"""Reading documents and splitting them into words."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workclock.sources.tables import table_path

#: Characters that part words: space, tab, line feed, vertical tab, form feed and carriage return.
WORD_BREAKS = r"[\x20\x09-\x0D]"

ASCII_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def words(text: Column) -> Column:
    """The words of a text as an array, in order; NULL has none."""
    parts = F.split(F.coalesce(text, F.lit("")), WORD_BREAKS + "+")
    return F.filter(parts, lambda w: w != "")


def lower_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8 with A-Z in lower case; ``bytes.split`` parts at the same six characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(ASCII_LOWER).split()
