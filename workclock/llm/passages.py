"""Find passages that repeat across documents, by content-defined chunks.

A gear hash rolls over each text, and a chunk ends where its value is the lowest of the neighbourhood.  Cuts so depend
on the nearby text alone: an insertion shifts the chunks after it but doesn't change them, and a repeated passage is
cut alike wherever it stands.  Chunks are compared by digest; a run of adjacent chunks that all occur in other
documents is a repeated passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workclock.llm.texts import read
from workclock.session import stored

#: A random 16-bit number for each byte; shifts leave a byte's share in the hash for the next 16 bytes.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b])) >> 16 for b in range(256)], np.uint16)
#: Bytes to both sides over which a cut has the lowest hash.  Chunks are longer than this and twice as long on average.
REACH = 16
#: Fewest characters of a reported passage.
LEAST_CHARS = 120


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash after each byte, of the up to 16 bytes that end there."""
    h = GEAR[data]
    for shift in (1, 2, 4, 8):
        before = h[:-shift] << np.uint16(shift)
        h = h.copy()
        h[shift:] += before
    return h


def cut(data: np.ndarray, reach: int = REACH) -> np.ndarray:
    """Where the chunks of a text in UTF-8 end, always between characters; the last end is that of the text."""
    n = len(data)
    if n <= reach:
        return np.array([n] if n else [], np.int64)
    h = gear_hashes(data).astype(np.int32)
    h[:-1][(data[1:] & 0xC0) == 0x80] = 1 << 16
    edge = np.full(reach, 1 << 16, np.int32)
    padded = np.concatenate([edge, h, edge])
    low, width = padded, 1
    while width < reach:
        step = min(width, reach - width)
        low, width = np.minimum(low[:-step], low[step:]), width + step
    ends = np.flatnonzero((h < low[:n]) & (h <= low[reach + 1:reach + 1 + n])) + 1
    return np.append(ends[(ends > reach) & (ends < n)], n)


def chunk_documents(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per chunk: ``row`` (of the document), ``doc_id``, ``digest``, and ``start`` and ``end`` in characters."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            counts, starts, stops, digests = [], [], [], []
            for value in batch.column(2):
                whole = (value.as_py() or "").encode("utf-8", "surrogatepass")
                data = np.frombuffer(whole, np.uint8)
                ends = cut(data)
                chars = np.cumsum((data & 0xC0) != 0x80)[ends - 1]
                at = ends.tolist()
                digests += [digest(whole[a:b]) for a, b in zip([0, *at], at)]
                counts.append(len(ends))
                starts += [np.zeros(min(1, len(ends)), np.int64), chars[:-1]]
                stops.append(chars)
            of = np.repeat(np.arange(len(counts)), counts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(of)), batch.column(1).take(pa.array(of)),
                 pa.array(np.array(digests, np.uint64).view(np.int64)),
                 pa.array(np.concatenate(starts).astype(np.int32)), pa.array(np.concatenate(stops).astype(np.int32))],
                names=["row", "doc_id", "digest", "start", "end"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).cast("long").alias("doc_id"), text)
    return rows.mapInArrow(chunks, "row long, doc_id long, digest long, start int, end int")


def repeated_passages(docs: DataFrame, least_chars: int = LEAST_CHARS, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per repeated passage of a document: ``doc_id``, ``start``, ``end``, ``first_doc_id`` and ``is_copy``.

    Offsets count characters, the end exclusive.  ``first_doc_id`` is the lowest id that holds most of the passage.
    ``is_copy`` is true if the passage stands in documents with lower ids: cutting out the copies leaves each passage once.
    Where repeated text is partly copied and partly first here, each part has a row.  A copied part of fewer than
    ``least_chars`` goes with the text around it and stays; a part that is first here may be shorter.  Documents without a
    repeated passage, empty and NULL texts among them, have no row.  Rows of one id count as one document, so what only
    they repeat isn't reported; so do rows under a NULL id, which are never first.
    """
    chunks = stored(chunk_documents(docs, text, doc_id), "chunks")
    repeated = (chunks.groupBy("digest").agg(F.min("doc_id").alias("home"), F.max("doc_id").alias("last"))
                .where("home < last").select("digest", "home"))
    found = chunks.join(repeated, "digest").drop("digest")
    in_text = Window.partitionBy("row").orderBy("start")
    apart = F.coalesce(F.col("start") != F.lag("end").over(in_text), F.lit(True))
    turns = lambda flag: apart | (F.col(flag) != F.lag(flag).over(in_text))
    number = lambda begins: F.sum(F.col(begins).cast("int")).over(in_text)
    length = F.sum(F.col("end") - F.col("start"))
    # A copied stretch counts from the length on at which it would be reported if it stood alone.
    parts = (found.withColumn("earlier", F.coalesce(F.col("home") < F.col("doc_id"), F.lit(False)))
             .withColumns({"new_run": apart, "new_stretch": turns("earlier")})
             .withColumns({"run": number("new_run"), "stretch": number("new_stretch")})
             .withColumn("is_copy", F.col("earlier") & (length.over(Window.partitionBy("row", "stretch")) >= least_chars))
             .withColumn("new_part", turns("is_copy")).withColumn("part", number("new_part"))
             .groupBy("row", "run", "part").agg(
                 F.first("doc_id").alias("doc_id"), F.min("start").alias("start"), F.max("end").alias("end"),
                 F.mode("home", True).alias("first_doc_id"), F.first("is_copy").alias("is_copy")))
    return (parts.withColumn("run_chars", length.over(Window.partitionBy("row", "run"))).where(F.col("run_chars") >= least_chars)
            .select("doc_id", "start", "end", "first_doc_id", "is_copy"))


def repeated_passage_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every passage that stands in more than one document, in each of them."""
    return repeated_passages(read(spark, tables_dir, "documents").select("doc_id", "text"))
