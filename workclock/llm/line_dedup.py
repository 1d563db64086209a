"""Remove boilerplate lines: lines that stand on many different sites.

How many sites a line stands on is estimated with one HyperLogLog sketch per line hash; sketches merge in the
aggregation, so a line found on millions of pages costs one small row per task.  Only lines whose estimate is too
close to the threshold to decide get an exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workclock.llm.texts import read
from workclock.session import stored

MIN_SITES = 10
#: log2 of the buckets of a sketch, and its standard error.
LOG_BUCKETS = 12
ERROR = 1.04 / 2 ** (LOG_BUCKETS / 2)


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Of lines (``line_hash``, ``site``, ``doc``), those on at least ``min_sites`` sites, with their lowest ``doc``."""
    spread = (lines.groupBy("line_hash")
              .agg(F.hll_sketch_agg("site", LOG_BUCKETS).alias("sketch"), F.min("doc").alias("home"))
              .select("line_hash", "home", F.hll_sketch_estimate("sketch").alias("sites"))
              .where(F.col("sites") >= min_sites * (1 - 4 * ERROR) - 1))
    spread = stored(spread, "line-spread")
    clear = F.col("sites") > min_sites * (1 + 4 * ERROR) + 1
    exact = (lines.join(spread.where(~clear).select("line_hash"), "line_hash", "left_semi")
             .distinct().groupBy("line_hash", "site").agg(F.lit(1).alias("one"))
             .groupBy("line_hash").agg(F.count("*").alias("exact_sites")).where(F.col("exact_sites") >= min_sites))
    return (spread.where(clear).select("line_hash", "home")
            .unionByName(spread.where(~clear).join(exact, "line_hash", "left_semi").select("line_hash", "home")))


def remove_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES, doc_id: str = "doc_id", text: str = "text",
                       site: str = "source") -> DataFrame:
    """``docs`` without boilerplate lines, and with ``n_lines`` and ``n_removed``.

    A line is boilerplate if it stands on at least ``min_sites`` sites.  It stays in the document with the lowest id
    that holds it, so no wording leaves the corpus, and goes from all others.  Lines without a word are never
    boilerplate.  Every row stays, an emptied one with an empty text.  NULL texts stay NULL and have no lines; a NULL
    site counts as one site, and documents under a NULL id count as one document after all others.  Repeated rows are
    treated alike.  Existing columns named like the two new ones are replaced.
    """
    docs = docs.drop("n_lines", "n_removed")
    row = [F.xxhash64(doc_id).alias("id_hash"), F.xxhash64(text).alias("text_hash")]
    lines = (docs.select(*row, F.xxhash64(site).alias("site"), F.col(doc_id).alias("doc"),
                         F.posexplode(F.split(text, "\n")).alias("position", "line"))
             .where(F.col("line").rlike(r"[^\x20\x09-\x0D]"))
             .withColumn("line_hash", F.xxhash64("line")).drop("line"))
    boilerplate = widespread_lines(lines.select("line_hash", "site", "doc"), min_sites)
    removed = (lines.join(boilerplate, "line_hash").where(~F.col("doc").eqNullSafe(F.col("home")))
               .groupBy("id_hash", "text_hash").agg(F.collect_set("position").alias("removed")))
    named = docs.withColumns({"__id_hash": row[0], "__text_hash": row[1]})
    joined = named.join(removed, (F.col("__id_hash") == removed.id_hash) & (F.col("__text_hash") == removed.text_hash),
                        "left").drop("id_hash", "text_hash", "__id_hash", "__text_hash")
    parts = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), F.col("removed"))
    return (joined.withColumn("__lines", parts)
            .withColumns({
                text: F.when(F.col("removed").isNull(), F.col(text))
                .otherwise(F.array_join(F.transform(kept, lambda i: F.col("__lines")[i]), "\n")),
                "n_lines": F.greatest(F.size("__lines"), F.lit(0)),
                "n_removed": F.greatest(F.size("removed"), F.lit(0))})
            .drop("__lines", "removed"))


def boilerplate_free_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its text less the lines that many sites share."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(docs).select("doc_id", "source", "n_lines", "n_removed", "text")
