"""Mix sources of a corpus to target sizes.

Each source gets a target of words, as a multiple of its own size that may be a fraction.  Whole epochs are taken
first: every document as often as the target holds the source.  The rest is a weighted sample without replacement
(Efraimidis and Spirakis): a document's key is an exponential draw divided by its quality weight, and documents are
taken in the order of their keys until the word budget is full, the last one in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workclock.llm.texts import read, words
from workclock.session import stored

#: Weights of the sources in code-point order, repeating.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a multiple of those of all documents, and the most often that a source is taken.
SHARE = 1.5
MOST = 2.0
#: Ranges of keys into which each source is cut, so that no task has to order a whole source.
KEY_RANGES = 8192
#: Weights whose keys the ranges are made for.  Each weight from 0.1 to 1 lies within twice one of them.
RANGE_WEIGHTS = (0.1, 0.2, 0.4, 0.8)


def text_quality(text: Column) -> Column:
    """A weight from 0.1 to 1: how far symbols are from making up half of a text, squared."""
    whole = F.coalesce(text, F.lit(""))
    odd = F.length(whole) - F.length(F.translate(whole, "#*$%&|<>{}[]\\^~_=+@", ""))
    return F.greatest(F.lit(0.1), F.pow(F.greatest(F.lit(0.0), 1 - 2 * odd / F.greatest(F.length(whole), F.lit(1))), F.lit(2.0)))


def key_range(key: Column) -> Column:
    """The number of the range that a key falls into; it grows with the key.

    Ranges hold equal shares of the keys of documents whose weights are dealt evenly over ``RANGE_WEIGHTS``.  Keys of any
    weight from 0.1 to 1 are at most eight times as frequent anywhere, so whatever the weights of a source, no range is
    expected to hold more than 8 / ``KEY_RANGES`` of its documents.
    """
    below = sum((1 - F.exp(-key * w) for w in RANGE_WEIGHTS), F.lit(0.0)) / len(RANGE_WEIGHTS)
    return F.floor(KEY_RANGES * below).cast("int")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST) -> DataFrame:
    """Targets of sources (``source``, ``source_size``): ``share`` of all words, dealt by weight.

    A source stops at ``most`` times its size and what it can't take is dealt to the others by weight.  One pass solves
    this.  With sources in the order in which they fill up, the words left by the first k, per weight of the rest, rise
    with k for as long as these do fill up and fall after that, so their largest value is the level that the rest
    reaches.  There is one row per source.
    """
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights) + 1)
    most_words = F.col("source_size") * F.lit(float(most))
    full = sizes.withColumn("weight", weight).withColumns({"most": most_words, "fills_at": most_words / F.col("weight")})
    before = Window.orderBy("fills_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    all_rows = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(all_rows) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / (F.sum("weight").over(all_rows) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    reached = F.max("level").over(all_rows) * F.col("weight")
    return full.withColumn("level", level).select("source", "source_size", F.least("most", reached).alias("target"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST,
        quality=text_quality, seed: int = 7, text: str = "text", source: str = "source",
        doc_id: str = "doc_id") -> DataFrame:
    """Per document: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``, all in words.

    ``taken`` counts repeats.  Keys come from a hash of the id, so reruns agree.  NULL and empty texts have no words and
    are never taken.  A NULL source is a source of its own, ordered last.  Repeated rows are rows of their own.  Only
    ids and numbers are shuffled.
    """
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id)), 11) + 0.5) * F.lit(2.0**-53)
    rows = stored(docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), F.size(words(F.col(text))).cast("long").alias("size"),
        (-F.log(chance) / quality(F.col(text))).alias("key")), "mix")
    rows = rows.withColumn("range", key_range(F.col("key")))
    ranges = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    in_order = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("range_size").over(in_order), F.lit(0)))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    same = lambda a, b, *names: [a[n].eqNullSafe(b[n]) for n in names]
    ranges = ranges.join(targets, same(ranges, targets, "source"), "left").select(
        ranges.source, "range", "before", "source_size", "target")
    within = Window.partitionBy("source", "range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    left = F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long") - F.col("before") - F.col("ahead")
    return (placed.join(ranges, same(placed, ranges, "source", "range"))
            .select("doc_id", placed.source, "size", "source_size", "target", "before", "ahead", epochs.alias("epochs"))
            .withColumn("taken", F.col("epochs") * F.col("size") + F.greatest(F.lit(0), F.least("size", left)))
            .select("doc_id", "source", "size", "source_size", "target", "taken"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many of its words the mix takes, with the size and target of its source."""
    taken = mix(read(spark, tables_dir, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", "taken", "source")
