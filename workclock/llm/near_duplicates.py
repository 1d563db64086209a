"""Group near-duplicate documents by SimHash fingerprints, looked up through a Golay code.

Two fingerprints of 64 bits are linked if they differ in at most four.  The bits form three segments, each of two
halves.  The 23-bit Golay code is perfect: every word lies within three errors of exactly one codeword.  So the
codewords to which a segment and its one-error neighbours decode, one or six of them, include a common one for any two
segments that differ in at most two bits.

Four errors over three segments leave only two cases, and each gives keys that both fingerprints must share:

* One segment is free of errors.  One of the other two has at most two: the clean segment with a codeword of that one.
* Each segment has an error.  Then two have exactly one, and so a clean half each, and the third has at most two: the
  two halves with a codeword of the third.

Fingerprints that meet under a key are compared bit by bit, so keys never add links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workclock.llm.components import connected_components
from workclock.llm.hot_keys import join_counted
from workclock.llm.texts import lower_words, read
from workclock.session import stored

SHINGLE = 4
MAX_BITS = 4
SEED = 42
#: Most fingerprints under one key that one task compares; more are dealt out in blocks.
BLOCK = 20_000

#: Lowest bit and width of the segments, and of their lower halves.
SEGMENTS = ((0, 21, 10), (21, 21, 10), (42, 22, 11))
#: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1, which generates the Golay code.
_GENERATOR = 0b101011100011


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a text: a bit is set if more than half of the shingles' hashes have it."""
    words = lower_words(text)
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    n = max(1, len(words) - shingle + 1)
    lasts = ends[len(words) - n:] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts[:n].tolist(), lasts.tolist())], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        counts += np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.uint64)[0])


def _syndromes(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator: zero for codewords."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, _GENERATOR << (bit - 11), 0)
    return words


def _corrections() -> np.ndarray:
    """The error of at most three bits that belongs to each syndrome."""
    errors = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    table = np.zeros(1 << 11, np.int64)
    table[_syndromes(errors)] = errors
    return table


_CORRECTION = _corrections()
_NEIGHBOURS = np.array([0, *(1 << b for b in range(23))])


def codewords(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each segment the codewords of itself and its one-error neighbours, as 12-bit numbers in rows of six,
    and which of the six count: words within two errors of a codeword have just that one."""
    near = segments[:, None] ^ _NEIGHBOURS
    found = np.sort((near ^ _CORRECTION[_syndromes(near)]) >> 11, axis=1)
    new = np.concatenate([np.ones((len(found), 1), bool), found[:, 1:] != found[:, :-1]], axis=1)
    first = np.argsort(~new, axis=1, kind="stable")[:, :6]
    return np.take_along_axis(found, first, 1), np.take_along_axis(new, first, 1)


def lookup_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lookup keys of fingerprints (unsigned): the row of each key, and the key."""
    parts = [(prints >> np.uint64(low)).astype(np.int64) & ((1 << width) - 1) for low, width, _ in SEGMENTS]
    halves = [(p & ((1 << half) - 1), p >> half) for p, (_, _, half) in zip(parts, SEGMENTS)]
    codes = [codewords(p) for p in parts]
    rows, keys, family = [], [], 0

    def add(exact: np.ndarray, segment: int) -> None:
        nonlocal family
        numbers, counts = codes[segment]
        at, which = np.nonzero(counts)
        rows.append(at)
        keys.append((family << 40) | (exact[at] << 12) | numbers[at, which])
        family += 1

    for clean, fuzzy in product(range(3), repeat=2):
        if clean != fuzzy:
            add(parts[clean], fuzzy)
    for fuzzy in range(3):
        a, b = (s for s in range(3) if s != fuzzy)
        for i, j in product(range(2), repeat=2):
            add(halves[a][i] << 11 | halves[b][j], fuzzy)
    return np.concatenate(rows), np.concatenate(keys)


def links_within(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the fingerprints just as all pairs of at most ``max_bits`` differing bits would.

    Each fingerprint reached is compared only with those not reached yet, so a dense group costs one link a member.
    """
    links = []
    rest = np.unique(prints)
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                found = rest[near]
                links += [(int(at), int(x)) for x in found]
                reached += list(found)
                rest = rest[~near]
    return links


_LINKS = "a long, b long, crowded long"


def _link_sorted(max_bits: int, block: int):
    """Turns rows (``key``, ``print``) sorted by key into links; rows of a key with more than ``block`` fingerprints
    come back as they are, the key under ``crowded``."""

    def flush(key: int, held: list[np.ndarray], crowded: bool) -> list[tuple]:
        prints = np.concatenate(held)
        if crowded:
            return [(int(p), None, key) for p in prints.view(np.int64)]
        return [(*np.array(link, np.uint64).view(np.int64).tolist(), None) for link in links_within(prints, max_bits)]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, held, n, crowded = None, [], 0, False
        # Typed before they meet a NULL, which would turn the numbers into inexact floats.
        frame = lambda rows: pd.DataFrame({c: pd.array(v, "Int64") for c, v in zip(("a", "b", "crowded"), zip(*rows))})
        for batch in (b for b in batches if len(b)):
            keys, prints = batch["key"].to_numpy(), batch["print"].to_numpy().view(np.uint64)
            out = []
            starts = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
            runs = np.flatnonzero(np.diff(starts) > 1)
            # Runs inside the batch with one row hold no pair; the first and last may go on in other batches.
            for r in sorted({0, len(starts) - 2, *runs.tolist()}):
                a, b = starts[r], starts[r + 1]
                if keys[a] != key:
                    if n > 1:
                        out += flush(key, held, crowded)
                    key, held, n, crowded = keys[a], [], 0, False
                held.append(prints[a:b])
                n += b - a
                if n > block:
                    out += flush(key, held, True)
                    held, n, crowded = [], 0, True
                elif crowded:
                    out += flush(key, held, True)
                    held, n = [], 0
            if out:
                yield frame(out)
        if n > 1 and (out := flush(key, held, crowded)):
            yield frame(out)

    return link


def _link_crowded(rows: DataFrame, max_bits: int, block: int) -> DataFrame:
    """Links of keys with many fingerprints: these are cut into blocks, and each pair of blocks is compared."""
    blocks = rows.groupBy("crowded").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    rows = rows.join(blocks, "crowded").withColumn("own", F.pmod(F.xxhash64("a"), F.col("blocks")).cast("int"))
    pairs = rows.select("crowded", "a", F.col("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    pairs = pairs.select("crowded", "a", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        found = links_within(group["a"].to_numpy().view(np.uint64), max_bits)
        return pd.DataFrame(np.array(found, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    return pairs.groupBy("crowded", "i", "j").applyInPandas(link, "a long, b long")


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints (``print``) that connect all of at most ``max_bits`` differing bits."""
    if not 0 <= max_bits <= 4:
        raise ValueError("the lookup keys find fingerprints of at most 4 differing bits")

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["print"].to_numpy()
            for at in range(0, len(values), 5000):
                some = values[at:at + 5000]
                rows, keys = lookup_keys(some.view(np.uint64))
                yield pd.DataFrame({"key": keys, "print": some[rows]})

    keys = prints.select("print").mapInPandas(keyed, "key long, print long")
    found = stored(keys.repartition("key").sortWithinPartitions("key").mapInPandas(_link_sorted(max_bits, block), _LINKS),
                   "links")
    crowded = found.where("crowded is not null").select("crowded", "a")
    links = found.where("crowded is null").select("a", "b")
    if not crowded.isEmpty():
        links = links.unionByName(_link_crowded(crowded, max_bits, block))
    return links.distinct()


def group_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS, text: str = "text",
                          doc_id: str = "doc_id") -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id that links lead to.

    Texts without a word, NULL ones too, have the fingerprint zero and are linked like any other.  Repeated rows share
    a fingerprint and so a component.  Documents under a NULL id count for the links but never name a component;
    one of only such documents is named NULL.  Copies meet in one fingerprint before any comparison.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    marked = stored(docs.select(F.col(doc_id).alias("doc_id"), simhash(text).alias("print")), "fingerprints")
    total = marked.count()
    prints = marked.groupBy("print").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    groups = connected_components(link_fingerprints(prints, max_bits)).withColumnRenamed("node", "print")
    linked = stored(prints.drop("n").join(groups, "print"), "linked-fingerprints")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"), F.count("*").alias("n"))
    named = join_counted(linked, smallest, "component", total).select("print", "component_id")
    of_print = stored(prints.join(named, "print", "left").select(
        "print", F.coalesce("component_id", "first_id").alias("component_id"), "n"), "named-fingerprints")
    return join_counted(marked, of_print, "print", total).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its fingerprint and the group of near duplicates that it belongs to."""
    return group_near_duplicates(read(spark, tables_dir, "documents").select("doc_id", "text"))
