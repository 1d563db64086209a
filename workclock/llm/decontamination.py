"""Find benchmark passages in documents with one Aho-Corasick automaton.

A benchmark item and a document are compared word by word, after A-Z are lowered; words are runs of letters,
digits and non-ASCII characters, so punctuation and layout never hide a passage.  Each run of ``window``
consecutive item words is a pattern (a shorter item is one pattern).  The automaton holds all patterns and reads
each document once; word numbers lead back to character offsets in the text as it was.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workclock.llm.texts import read
from workclock.session import stored

WINDOW = 10
#: A word in a text as it was, capitals included.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Lowers A-Z and turns the ASCII characters that no word holds into spaces.
_PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Characters of benchmark text that one automaton holds; a larger benchmark takes several passes.  Automaton and patterns take
#: about 440 bytes a character, so this is 220 MB in each Python worker.
ITEM_CHARS = 500_000

_HITS = "n_words long, hits array<struct<item_id: string, first_word: int, last_word: int, start: int, end: int>>"


def plain_words(text: str | None) -> list[str]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_PLAIN).decode("utf-8", "surrogatepass").split(" ")


def _null_first(item_id: str | None) -> tuple[bool, str]:
    return item_id is not None, item_id or ""


def patterns(items: list[tuple[str | None, str | None]], window: int) -> dict[str, list[str | None]]:
    """Each window of item words, spaces around every word, with the ids of the items that hold it."""
    found: dict[str, set[str | None]] = {}
    for item_id, text in items:
        words = [w for w in plain_words(text) if w]
        for i in range(max(1, len(words) - window + 1) if words else 0):
            found.setdefault(f" {' '.join(words[i:i + window])} ", set()).add(item_id)
    return {k: sorted(v, key=_null_first) for k, v in found.items()}


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(last, out[-1][1]))
        else:
            out.append((first, last))
    return out


def find(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, list[tuple]]:
    """The number of words in a text, and for each item the word and character ranges that its windows cover."""
    words = [w for w in plain_words(text) if w]
    if not words or not len(automaton):
        return len(words), []
    line = f" {' '.join(words)} "
    by_item: dict[str | None, list[tuple[int, int]]] = {}
    starts: list[int] = []
    for end, (length, ids) in automaton.iter(line):
        if not starts:
            at = 1
            for w in words:
                starts.append(at)
                at += len(w) + 1
        first = bisect.bisect_left(starts, end - length + 2)
        last = bisect.bisect_left(starts, end) - 1
        for item_id in ids:
            by_item.setdefault(item_id, []).append((first, last))
    if not by_item:
        return len(words), []
    spans = [m.span() for m in WORD.finditer(text)]
    return len(words), [(item_id, first, last, spans[first][0], spans[last][1])
                        for item_id in sorted(by_item, key=_null_first) for first, last in _merged(by_item[item_id])]


def _finder(items: list[tuple[str | None, str | None]], window: int):
    held = patterns(items, window)

    @F.pandas_udf(_HITS)
    def hits(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for pattern, ids in held.items():
            automaton.add_word(pattern, (len(pattern), ids))
        automaton.make_automaton()
        for batch in texts:
            yield pd.DataFrame([find(t, automaton) for t in batch], columns=["n_words", "hits"])

    return hits


def covered_words(hits: Column) -> Column:
    """How many words lie in at least one of the word ranges."""
    ordered = F.array_sort(F.transform(hits, lambda h: F.struct(h.first_word, h.last_word)))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("upto"))
    return F.aggregate(
        ordered, start,
        lambda acc, r: F.struct(
            (acc.n + F.greatest(F.lit(0), r.last_word - F.greatest(acc.upto, r.first_word - 1))).alias("n"),
            F.greatest(acc.upto, r.last_word).alias("upto")),
        lambda acc: acc.n)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text",
                            item_chars: int = ITEM_CHARS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside benchmark passages) and ``hits`` (item and ranges of each).

    Rows are judged one by one, so repeated rows and NULL ids need no care.  NULL and empty texts have no words and
    no hits; so do items without words.  Repeated ids count as one item, and so do all items under a NULL id, whose hits have
    a NULL ``item_id``.  Existing columns named like the three new ones are replaced.  Documents are never shuffled.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-chars // item_chars) or 1
    finder = lambda i: _finder([tuple(r) for r in items.where(
        F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).collect()], window)
    if passes == 1:
        out = docs.withColumn("__found", finder(0)(F.col(text)))
    else:
        # Each block is scanned for before the next one is fetched, so only one is held at a time.
        rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "documents")
        blocks = [stored(rows.select("row", finder(i)(F.col("doc")[text]).alias("found")), "hits") for i in range(passes)]
        found = reduce(DataFrame.union, blocks).groupBy("row").agg(F.struct(
            F.first("found.n_words").alias("n_words"),
            F.array_sort(F.flatten(F.collect_list("found.hits"))).alias("hits")).alias("__found"))
        out = rows.join(found, "row").select("doc.*", "__found")
    out = out.withColumns({"n_words": F.col("__found").n_words, "hits": F.col("__found").hits}).drop("__found")
    return out.withColumn("n_hit", covered_words(F.col("hits")))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and a digest of the items found.

    Items under a NULL id count as passages, but not among the items.
    """
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read(spark, tables_dir, "benchmark"))
    ids = F.array_sort(F.array_distinct(F.array_compact(F.col("hits.item_id"))))
    return found.select("doc_id", "n_words", "n_hit", F.size(ids).cast("long").alias("n_items"),
                        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "hits")
