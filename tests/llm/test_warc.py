"""Archives written and read back."""

import hashlib
import io
import tempfile

from workclock.llm.warc import archived_captures, assemble, parse, read_records, write_archive

LONG = "<p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nü</p>" * 40
PAGES = [(1, "http://a.example/x y", LONG), (2, None, LONG), (3, "http://c.example/\r\nx: y", LONG), (4, "u", "short"), (5, "u", "short"),
         (6, "u", None), (7, "u", ""), (-8, "u", "\r\n\r\n"), (9, "u", LONG + "!")]


def captured(spark, rows):
    path = tempfile.mkdtemp(prefix="workclock-warc-") + "/archive"
    write_archive(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    return assemble(read_records(spark, path)).collect()


def test_round_trip(spark):
    found = captured(spark, PAGES)
    page = {r.capture: int(r.metadata.block.split(": ")[1]) for r in found}
    assert sorted(page.values()) == sorted(p for p, _, _ in PAGES)
    html = {p: (h or "").encode() for p, _, h in PAGES}
    for r in found:
        payload = html[page[r.capture]]
        assert r.response.payload_bytes == len(payload)
        assert r.response.payload_digest == hashlib.sha1(payload).hexdigest()
        assert r.request.block.startswith("GET ")
    assert {page[r.capture]: page[r.response.refers_to] for r in found if r.response.type == "revisit"} == {1: 3, 2: 3}


def test_payloads_and_heads_are_read_back(spark):
    found = captured(spark, PAGES)
    page = {r.capture: int(r.metadata.block.split(": ")[1]) for r in found}
    html = {p: (h or "").encode() for p, _, h in PAGES}
    for r in found:
        assert r.response.payload == (None if r.response.type == "revisit" else html[page[r.capture]])
        assert r.response.http_head.startswith("HTTP/1.1 200 OK\r\nContent-Type: text/html") and r.response.date


def test_records_of_other_kinds_keep_their_bytes():
    # Made up for the test: an image kept as a resource, and a response without an HTTP head.
    record = "WARC/1.1\r\nWARC-Type: {}\r\nContent-Length: 3\r\n\r\n"
    archive = b"".join(record.format(kind).encode() + b"\xff\x00\n\r\n\r\n" for kind in ("resource", "response"))
    assert [(r[1], r[5], r[-1]) for r in parse(io.BytesIO(archive))] == [("resource", 3, b"\xff\x00\n"), ("response", 3, b"\xff\x00\n")]


def test_every_row_has_its_capture(spark, tmp_path):
    rows = [(1, "u", LONG), (1, "u", LONG), (1, "v", LONG), (None, "u", LONG), (None, None, None), (None, None, None), (2, "u", "short"),
            (2, "u", "short"), (None, "u", LONG * 2), (None, "u", LONG * 2)]
    spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    found = archived_captures(spark, str(tmp_path)).collect()
    digest = lambda html: hashlib.sha1((html or "").encode()).hexdigest()
    tell = lambda r: (r.page_id, r.payload_digest, r.record_type, r.refers_to)
    want = [(1, digest(LONG), "response", None), *[(i, digest(LONG), "revisit", 1) for i in (1, 1, None)], *[(None, digest(""), "response", None)] * 2,
            *[(2, digest("short"), "response", None)] * 2, *[(None, digest(LONG * 2), kind, None) for kind in ("response", "revisit")]]
    assert sorted(map(tell, found), key=str) == sorted(want, key=str)
    assert len({r.capture for r in found}) == len(rows) and all(r.request and r.metadata for r in found)


def test_records_are_read_one_at_a_time():
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1000004\r\n\r\n\r\n\r\n" + b"x" * 1_000_000 + b"\r\n\r\n"

    class Archive(io.BytesIO):
        asked = 0

        def read(self, size):
            self.asked = max(self.asked, size)
            return super().read(size)

    archive = Archive(record * 20)
    assert [r[5] for r in parse(archive)] == [1_000_000] * 20 and archive.asked == 1_000_004


def test_incomplete_transactions(spark):
    schema = ("id string, type string, concurrent_to string, refers_to string, target_uri string, payload_bytes long, "
              "payload_digest string, block string")
    rows = [("a", "response", None, None, "u", 1, "d", None), ("m2", "metadata", "a", None, "u", None, None, "second"),
            ("m1", "metadata", "a", None, "u", None, None, "first"), ("r", "request", "gone", None, "u", None, None, ""),
            (None, "metadata", None, None, None, None, None, None), ("i", "warcinfo", None, None, None, None, None, "")]
    found, = assemble(spark.createDataFrame(rows, schema)).collect()
    assert (found.capture, found.request, found.metadata.block) == ("a", None, "first")


def test_no_pages(spark):
    assert captured(spark, []) == []
