"""Joins in which frequent keys don't gather in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys borne by a larger share of the rows are joined by broadcast.  Fewer than 1 / HOT_SHARE keys can be.
HOT_SHARE = 0.001


def join_counted(rows: DataFrame, of_key: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` joined with ``of_key``, which has one row per ``key`` and in ``n`` how many rows bear that key.

    ``total`` is at least the sum of ``n``.  Rows of frequent keys stay in the tasks that read them, all others are shuffled.
    ``of_key`` is read several times, so it should be stored or cheap.  Rows with a NULL key are left out.
    """
    limit = int(total * HOT_SHARE)
    hot = F.broadcast(of_key.where(F.col("n") > limit))
    others = rows.join(hot, key, "left_anti").join(of_key.where(F.col("n") <= limit), key)
    return rows.join(hot, key).unionByName(others).drop("n")
