"""Turn a raw document table into a training mix.

Five stages run in order, each on all that the one before it kept: toxic documents go, boilerplate lines go, one document
of each group of near duplicates stays, documents holding benchmark passages go, and the rest is mixed by source.  Each
stage's result is written before the next one starts, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workclock.llm import decontamination, line_dedup, mixing, near_duplicates, toxicity
from workclock.llm.texts import read, words
from workclock.session import stored


def _apart(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with only the used columns by name; the others wait in ``others``, where no new column can meet them."""
    return docs.select(*used, F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in used]).alias("others"))


def _together(apart: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, from where ``_apart`` left them."""
    return apart.select(*[F.col(c) if c in ("doc_id", "source", "text") and c in apart.columns else F.col("others")[c].alias(c)
                          for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier doesn't take for toxic."""
    scored = toxicity.score_toxicity(_apart(docs, "text"), toxicity.learnt_model(spark, tables_dir))
    return _together(scored.where(F.col("score") < toxicity.THRESHOLD), docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that many sites share; ``n_chars`` follows the text where lines went."""
    cleaned = line_dedup.remove_boilerplate(_apart(docs, "doc_id", "source", "text"))
    chars = F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("others.n_chars"))
    return _together(cleaned.withColumn("others", F.col("others").withField("n_chars", chars)), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Rows of one id are one document.  Rows under a NULL id stay, as nothing tells them apart.
    """
    groups = near_duplicates.group_near_duplicates(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark."""
    found = decontamination.find_benchmark_passages(_apart(docs, "text"), read(spark, tables_dir, "benchmark"))
    return _together(found.where("n_hit = 0"), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents of the mix, with ``taken``: how many of their words it takes, repeats counted.

    Rows of one id and source, a NULL id among them, share what the mix takes of them by their sizes.  An existing column
    ``taken`` is replaced.
    """
    taken = (mixing.mix(docs).groupBy("doc_id", "source").agg(F.sum("taken").alias("all_taken"), F.sum("size").alias("all_size"))
             .where("all_taken > 0"))
    mine = F.size(words(F.col("text"))) / F.col("all_size")
    apart = _apart(docs.drop("taken"), "doc_id", "source", "text")
    joined = apart.join(taken, apart.doc_id.eqNullSafe(taken.doc_id) & apart.source.eqNullSafe(taken.source)).select(
        apart["*"], F.round(mine * F.col("all_taken")).cast("long").alias("taken"))
    columns = [c for c in docs.columns if c != "taken"]
    kept = joined.where("taken > 0").withColumn("others", F.col("others").withField("taken", F.col("taken")))
    return _together(kept, [*columns, "taken"])


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
