"""Link documents whose sets of word shingles are similar by Jaccard's measure: a join through parity sketches.

Every shingle has a random hash.  XOR-ing those of a set gives a sketch in which shingles that two sets share cancel out, so
sketches differ in at most as many places as the sets do in shingles.  They are used twice:

* **Lookup.**  Similar sets have similar sizes, so each set belongs to one band of sizes and is compared within it and the
  next smaller one.  A band fixes the most shingles, d, in which two similar sets can differ.  A set's hashes are dealt out to
  s > d segments, each XOR-ed to one number.  Similar sets agree in s - d segments or more, and are joined on these.  Of
  every set the s - d - 1 least telling segments, with the fewest shingles, are left out.  That loses no pair: the most
  telling segment that two sets agree in ranks above s - d - 1 others in both.
* **Filter.**  Sets that meet in a segment are compared by a dense sketch of about two bits a shingle.

What passes is verified on the sets themselves.  Equal sets meet before all this and count as one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workclock.llm.components import connected_components
from workclock.llm.texts import lower_words, read
from workclock.session import stored

SHINGLE = 4
#: Sets are similar if 100 times their intersection is at least this many times their union.
PERCENT = 85
#: Most sets that one task compares with each other at a time; more under one segment are dealt out in blocks.
BLOCK = 5_000
#: Odd numbers that tell the words of a shingle, the segments and the bands apart.
_STEP, _BAND = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def shingle_hashes(text: str | None, shingle: int = SHINGLE) -> np.ndarray:
    """The distinct hashes of a text's shingles, sorted; a text with fewer words is one shingle, one without any has none."""
    words = lower_words(text)
    if not words:
        return np.empty(0, np.uint64)
    known = {w: xxhash.xxh64_intdigest(w) for w in set(words)}
    hashes = np.array([known[w] for w in words], np.uint64)
    width = min(shingle, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        # Squaring keeps sums over other positions apart.
        total = (total ^ hashes[i:len(words) - width + 1 + i]) * np.uint64(_STEP)
        total ^= total >> np.uint64(29)
    return np.unique(total)


@lru_cache
def size_bands(percent: int) -> list[int]:
    """The smallest size of each band: the first that is too large for the smallest of the band before."""
    out = [1]
    while out[-1] < 2**40:
        out.append(100 * out[-1] // percent + 1)
    return out


def lookup_keys(hashes: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Keys, at least one of which any two different similar sets share."""
    bands, keys = size_bands(percent), []
    own = int(np.searchsorted(bands, len(hashes), "right")) - 1
    for band in range(max(own - 1, 0), own + 1):
        # Of two similar sets, the smaller one lies in the band.
        smaller = bands[band + 1] - 1
        larger = 100 * smaller // percent
        differing = (100 - percent) * (smaller + larger) // (100 + percent)
        if not differing or len(hashes) > larger:
            continue
        segments = differing + 1 + differing // 2 + 1
        # Hashes are sorted, so those of a segment lie together.
        of = (hashes >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(of, prepend=np.uint64(segments)))
        parity, count = np.zeros(segments, np.uint64), np.zeros(segments, np.int64)
        parity[of[starts]] = np.bitwise_xor.reduceat(hashes, starts)
        count[of[starts]] = np.diff(starts, append=len(hashes))
        numbers = np.arange(segments, dtype=np.uint64)
        telling = np.lexsort((numbers, parity, count))[-differing - 1:]
        keys.append(parity[telling] + (numbers[telling] + np.uint64(1)) * np.uint64(_STEP) + np.uint64(band * _BAND % 2**64))
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def dense_sketch(hashes: np.ndarray) -> bytes:
    """The parity of shingles at each of at least two bits a shingle; their number is a power of two."""
    bits = 64 << max(0, (len(hashes) - 1).bit_length() - 5)
    places = (hashes & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=bits) & 1, bitorder="little").tobytes()


class _Sets:
    """Sets that share a key, by size and dense sketch."""

    def __init__(self, sizes: np.ndarray, sketches: list[bytes], percent: int):
        words = [np.frombuffer(s, np.uint64) for s in sketches]
        least = min(map(len, words))
        # A longer sketch folds into a shorter one.
        self.sketches = np.array([w if len(w) == least else np.bitwise_xor.reduce(w.reshape(-1, least)) for w in words])
        self.sizes, self.percent = sizes, percent

    def near(self, one: int, others: np.ndarray) -> np.ndarray:
        """Which of the others may be similar to one, going by their sketches."""
        both = self.sizes[others] + self.sizes[one]
        most = both - 2 * -(-self.percent * both // (100 + self.percent))
        return others[np.bitwise_count(self.sketches[others] ^ self.sketches[one]).sum(axis=1, dtype=np.int64) <= most]


def _forest(sets: _Sets) -> Iterator[tuple[int, int]]:
    """Pairs that connect what sketches take for similar; a dense group has one a member."""
    rest = np.arange(len(sets.sizes))
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            found = sets.near(at, rest)
            yield from ((at, x) for x in found)
            reached += list(found)
            rest = np.setdiff1d(rest, found, assume_unique=True)


def _across(sets: _Sets, components: np.ndarray) -> Iterator[tuple[int, int]]:
    """All pairs that sketches take for similar and no link has connected yet."""
    for at in range(len(components) - 1):
        others = np.flatnonzero(components[at + 1:] != components[at]) + at + 1
        if len(others):
            yield from ((at, x) for x in sets.near(at, others))


def _candidates(groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of sets to verify.  ``groups`` has one row per key, pair of blocks and set, with the set's
    ``component`` where links are known; without it, the pairs only connect all similar ones."""
    known = "component" in groups.columns
    group = ["key", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in (*batches, None):
            rows = rest if batch is None else batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if rows is None or not len(rows):
                continue
            at = rows[group].to_numpy(np.int64)
            starts = np.concatenate([[0], np.flatnonzero((at[1:] != at[:-1]).any(axis=1)) + 1, [len(rows)]])
            if batch is not None:
                rest, starts = rows.iloc[starts[-2]:], starts[:-1]  # the last group may go on
            nodes, sizes, sketches = rows["node"].to_numpy(), rows["size"].to_numpy(), rows["sketch"].to_numpy()
            out = []
            for a, b in zip(starts[:-1], starts[1:]):
                if b - a > 1:
                    components = rows["component"].to_numpy()[a:b] if known else None
                    if known and (components == components[0]).all():
                        continue
                    sets = _Sets(sizes[a:b], sketches[a:b], percent)
                    out += [(nodes[a + i], nodes[a + j]) for i, j in (_across(sets, components) if known else _forest(sets))]
            if out:
                yield pd.DataFrame(np.sort(np.array(out, np.int64), axis=1), columns=["a", "b"])

    return groups.repartition(*group).sortWithinPartitions(*group).mapInPandas(compare, "a long, b long").where("a < b").distinct()


def _in_blocks(keys: DataFrame, block: int) -> DataFrame:
    """Keys that several sets share, with each of their sets once per pair of blocks (``low``, ``high``) that it is part of."""
    of_key = Window.partitionBy("key").orderBy("node")
    shared = (keys.select("key", "node", (F.row_number().over(of_key) - 1).alias("at"), F.lead("node").over(of_key).alias("next"))
              .where("at > 0 or next is not null").select("key", "node", F.floor(F.col("at") / block).cast("int").alias("own")))
    shared = stored(shared, "shared-keys")
    last = shared.where("own > 0").groupBy("key").agg(F.max("own").alias("last"))
    blocks = F.explode(F.sequence(F.lit(0), F.coalesce("last", F.lit(0)))).alias("other")
    return shared.join(last, "key", "left").select("key", "node", "own", blocks).select(
        "key", "node", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def link_similar_texts(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT, text: str = "text", doc_id: str = "doc_id",
                       block: int = BLOCK) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, the size of its set, and ``component_id``, the smallest id that links lead to.

    Texts without a word, NULL ones too, have an empty set and no links.  Rows under one id are one document, so all of their
    texts belong together; rows under a NULL id get their size alone, as no link can name them.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))

    @F.pandas_udf("size long, digest binary, keys array<long>, sketch binary")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        sets = [shingle_hashes(t, shingle) for t in texts]
        return pd.DataFrame({"size": [len(s) for s in sets], "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                             "keys": [lookup_keys(s, percent).view(np.int64) if len(s) else [] for s in sets],
                             "sketch": [dense_sketch(s) for s in sets]})

    @F.pandas_udf("array<long>")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_hashes(t, shingle).view(np.int64) for t in texts])

    marked = stored(docs.select("doc_id", sketched("text").alias("s")).select("doc_id", "s.*"), "shingle-sketches")
    filled = marked.where("size > 0 and doc_id is not null")
    first = filled.groupBy("digest").agg(F.min("doc_id").alias("node"))
    single = filled.join(first.withColumnRenamed("digest", "of"), (F.col("digest") == F.col("of")) & (F.col("doc_id") == F.col("node")))
    groups = _in_blocks(single.select(F.explode("keys").alias("key"), "node"), block)
    sketches = marked.select(F.col("doc_id").alias("node"), "size", "sketch").where("size > 0").distinct()
    compared = stored(groups.join(sketches, "node"), "compared-sets")

    def verified(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs, "pairs")
        ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        sets = stored(docs.join(ids, "doc_id", "left_semi").select("doc_id", hashed("text").alias("set")), "sets")
        both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("set").alias("x")), "a")
                .join(sets.select(F.col("doc_id").alias("b"), F.col("set").alias("y")), "b"))
        shared = F.size(F.array_intersect("x", "y"))
        union = F.size("x") + F.size("y") - shared
        return stored(both.where(shared * 100 >= union * percent).select("a", "b"), "similar")

    several = filled.groupBy("doc_id").agg(F.min("digest").alias("a"), F.max("digest").alias("b")).where("a <> b").select("doc_id")
    same = filled.join(several, "doc_id", "left_semi").join(first, "digest").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    links = verified(_candidates(compared, percent)).unionByName(same)
    found = connected_components(links)
    # Pairs of the forest that turned out not to be similar may have hidden others that are.
    named = compared.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    missed = verified(_candidates(named, percent))
    if not missed.isEmpty():
        found = connected_components(links.unionByName(missed))
    of_set = first.join(found, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    return marked.join(of_set, "digest", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def similar_text_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many shingles it has, and the group of similar documents that it belongs to."""
    return link_similar_texts(read(spark, tables_dir, "documents"))
