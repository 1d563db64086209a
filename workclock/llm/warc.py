"""Write web captures to WARC archives, and assemble archived transactions into one row per capture.

A capture has three records: the request, the response and metadata.  Request and metadata name the response's record
in ``WARC-Concurrent-To``.  A response whose payload was already archived is a ``revisit`` record that names the
record holding the payload.

Records are text in UTF-8 that ends with two line ends, so Spark's text writer makes the archives with these as its
line line separator.  Reading follows each record's ``Content-Length``, since payloads may hold anything, and gives back whole
records: what was sent and received, with its headers.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workclock.llm.texts import read
from workclock.session import new_output_dir, stored

#: Payloads of fewer bytes are always archived in full.
LEAST_REVISIT = 1000
#: Records of an archive file.  A task reads a file record by record, but holds it compressed.
FILE_RECORDS = 5_000
#: Records, and bytes of payload, that a task hands on at once.
BATCH_RECORDS, BATCH_BYTES = 1000, 16 << 20

_END = "\r\n"
_RECORD = ("id string, type string, concurrent_to string, refers_to string, target_uri string, payload_bytes long, "
           "payload_digest string, block string, date string, http_head string, payload binary")


def _record_id(kind: str, *parts: Column) -> Column:
    """A record id made from what tells the record apart, so that a second run of a lost task writes the same."""
    h = F.sha1(F.concat_ws(":", F.lit(kind), *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]))
    parts = [F.substring(h, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(date: str, kind: Column | str, record_id: Column, headers: dict[str, Column], block: Column) -> Column:
    """A WARC record less its two closing line ends.  Headers that are NULL are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    named = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Date": F.lit(date), **headers, "Content-Length": F.octet_length(block)}
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in named.items()]
    return F.concat(F.concat_ws(_END, F.lit("WARC/1.1"), *lines), F.lit(_END * 2), block)


def write_archive(pages: DataFrame, path: str, date: dt.datetime | None = None) -> None:
    """Archive pages (``page_id``, ``url``, ``html``) as gzipped WARC files under ``path``.

    Of equal payloads of at least ``LEAST_REVISIT`` bytes, one of the largest page id is written; the others become
    revisits.  A NULL html is an empty payload.  Every row has its own capture, also where ids are NULL or whole rows
    repeated: records are named by row numbers too, so ``pages`` should come straight from files, whose rows keep their
    order when a task runs again.  ``date`` is when the pages were captured, now by default.
    """
    date = (date or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit(""))
    told = pages.select("page_id", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20").alias("url"), payload.alias("payload"),
                        F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("bytes"),
                        F.monotonically_increasing_id().alias("row"))
    repeated = (told.where(F.col("bytes") >= LEAST_REVISIT).groupBy("digest", "bytes")
                .agg(F.max(F.struct("page_id", "row")).alias("first"), F.count("*").alias("n")).where("n > 1")
                .select("digest", "bytes", F.col("first.row").alias("first_row")))
    told = told.join(repeated, ["digest", "bytes"], "left")
    revisit = F.col("first_row").isNotNull() & (F.col("first_row") != F.col("row"))
    own = [F.col("page_id"), F.col("digest"), F.col("row")]
    # A payload that others refer to is named by its digest.
    shared_id = _record_id("payload", F.col("digest"))
    response_id = F.when(F.col("first_row") == F.col("row"), shared_id).otherwise(_record_id("response", *own))
    uri = F.col("url")
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}Content-Length: "),
                    F.col("bytes"), F.lit(_END * 2))
    response = _record(
        date, F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")), response_id,
        {"WARC-Target-URI": uri, "WARC-Payload-Digest": F.concat(F.lit("sha1:"), F.col("digest")),
         "WARC-Profile": F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
         "WARC-Refers-To": F.when(revisit, shared_id),
         "Content-Type": F.lit("application/http; msgtype=response")},
        F.when(revisit, head).otherwise(F.concat(head, F.col("payload"))))
    request = _record(date, "request", _record_id("request", *own),
                      {"WARC-Target-URI": uri, "WARC-Concurrent-To": response_id,
                       "Content-Type": F.lit("application/http; msgtype=request")},
                      F.concat(F.lit("GET "), F.coalesce(uri, F.lit("/")), F.lit(f" HTTP/1.1{_END * 2}")))
    metadata = _record(date, "metadata", _record_id("metadata", *own),
                       {"WARC-Target-URI": uri, "WARC-Concurrent-To": response_id,
                        "Content-Type": F.lit("application/warc-fields")},
                       F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id"), F.lit(_END)), F.lit("")))
    (told.select(F.explode(F.array(request, response, metadata)).alias("value"))
     .write.option("lineSep", _END * 2).option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(path))


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n") if b":" in line)
    return {k.strip().lower().decode(): v.strip().decode("utf-8", "replace") for k, _, v in pairs}


def parse(archive: BinaryIO) -> Iterator[tuple]:
    """The records of an uncompressed WARC file, as ``_RECORD`` has them, held one at a time.

    A response is parted into its HTTP head and its payload, in bytes as it was received.  A revisit has a head alone; the
    length of the payload it stands for is what that says.  Digests are those that the records name.  Requests, metadata and
    notes on the archive have their block as text; the block of any other record is its payload.
    """
    while first := archive.readline():
        head = _fields(first + b"".join(iter(archive.readline, b"\r\n")))
        block = archive.read(int(head.get("content-length", 0)))
        archive.read(4)  # the line ends that close the record
        kind, n, text, http_head, payload = head.get("warc-type"), None, None, None, None
        if kind in ("request", "metadata", "warcinfo"):
            text = block.decode("utf-8", "replace")
        elif kind in ("response", "revisit") and (split := block.find(b"\r\n\r\n")) >= 0:
            http_head = block[:split].decode("utf-8", "replace")
            payload = block[split + 4:] if kind == "response" else None
            n = int(_fields(block[:split]).get("content-length", 0)) if kind == "revisit" else None
        elif kind != "revisit":
            payload = block
        yield (head.get("warc-record-id"), kind, head.get("warc-concurrent-to"), head.get("warc-refers-to"),
               head.get("warc-target-uri"), n if payload is None else len(payload),
               head.get("warc-payload-digest", "").rpartition(":")[2] or None, text, head.get("warc-date"), http_head, payload)


def _in_batches(records: Iterator[tuple]) -> Iterator[list[tuple]]:
    some, size = [], 0
    for record in records:
        some.append(record)
        size += len(record[-1] or b"")
        if len(some) == BATCH_RECORDS or size >= BATCH_BYTES:
            yield some
            some, size = [], 0
    if some:
        yield some


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the gzipped WARC files under ``path``; the digest of a payload is taken from its bytes."""

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [f.split()[0] for f in _RECORD.split(", ")]
        for batch in batches:
            for content in batch["content"]:
                for some in _in_batches(parse(gzip.open(io.BytesIO(content)))):
                    yield pd.DataFrame(some, columns=names).astype({"payload_bytes": "Int64"})

    found = spark.read.format("binaryFile").load(path).select("content").mapInPandas(records, _RECORD)
    return found.withColumn("payload_digest", F.coalesce(F.sha1("payload"), "payload_digest"))


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture, with its ``response`` (or revisit), ``request`` and ``metadata`` nested in it.

    Request and metadata meet the record that they are concurrent to under its id.  A capture without one of them has
    NULL there, and of several records of a kind the one with the smallest id counts.  Records that are concurrent to
    nothing in the archive are left out.  Dates, HTTP heads and payloads are nested too where ``records`` has them; the payload
    of a revisit is with the capture that it refers to.
    """
    whole = [c for c in ("date", "http_head", "payload") if c in records.columns]
    archived = F.col("type").isin("response", "revisit")
    nested = {"response": (archived, F.struct("id", "type", "refers_to", "target_uri", "payload_bytes", "payload_digest", *whole))}
    nested |= {kind: (F.col("type") == kind, F.struct("id", "target_uri", "block")) for kind in ("request", "metadata")}
    return (records.groupBy(F.when(archived, F.col("id")).otherwise(F.col("concurrent_to")).alias("capture"))
            .agg(*[F.min_by(F.when(of, record), F.when(of, F.col("id"))).alias(kind) for kind, (of, record) in nested.items()])
            .where("capture is not null and response is not null"))


def archived_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and return one row per page with what was archived for it.

    Length and digest are those of the payload that the archive holds, for a revisit in the record that it refers to.
    """
    path = new_output_dir(spark, "warc")
    write_archive(read(spark, tables_dir, "pages").select("page_id", "url", "html"), path)
    # Payloads have been measured by now, so they needn't move with their captures.
    captures = stored(assemble(read_records(spark, path).drop("payload")).withColumn(
        "page_id", F.nullif(F.regexp_extract("metadata.block", r"^page-id: (-?\d+)", 1), F.lit("")).cast("long")), "captures")
    holders = captures.where("response.type = 'response'").select(
        F.col("capture").alias("holder"), F.col("page_id").alias("holder_page"), F.col("response").alias("held"))
    whole = lambda name: F.coalesce(f"held.{name}", f"response.{name}").alias(name)
    return (captures.join(holders, captures.response.refers_to == holders.holder, "left")
            .select("page_id", whole("payload_bytes"), whole("payload_digest"), F.col("response.type").alias("record_type"),
                    F.col("holder_page").alias("refers_to"), "capture", "request", "metadata", "response.http_head"))
