from __future__ import annotations

import gzip

import pandas as pd

from tidewater.llm import warc
from tidewater.llm.queries import nested_captures


def test_captures_are_stored_whole(spark, tables):
    folder = tables(pages=pd.DataFrame({"page_id": [1, 2], "url": ["http://h.test/1", "http://h.test/2"], "html": ["<p>a</p>", "<p>b</p>"]}))
    rows = sorted(nested_captures(spark, folder).collect(), key=lambda r: r["response"]["uri"])
    assert [bytes(r["response"]["payload"]) for r in rows] == [b"<p>a</p>", b"<p>b</p>"]
    assert [(r["request"]["type"], r["request"]["uri"]) for r in rows] == [("request", "http://h.test/1"), ("request", "http://h.test/2")]
    assert [r["metadata"]["fields"]["page-id"] for r in rows] == ["1", "2"]


def test_payloads_do_not_move_when_read(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://h.test/1", "a"), (2, "http://h.test/2", "a")], "page_id long, url string, html string")
    warc.write_archive(pages, str(tmp_path / "archive"), "2026-02-02T00:00:00Z")
    parts = warc.read_parts(spark, str(tmp_path / "archive"))
    assert "Exchange" not in parts._jdf.queryExecution().executedPlan().toString()
    assert [r["apart_from"] for r in parts.collect()] == [None, None]


def test_records_apart_from_their_response(spark, tmp_path):
    """The archive is made up for the test: requests and metadata lie before, beside and far from their responses."""

    def record(kind, name, of=None, block=b""):
        lines = [f"WARC-Type: {kind}", f"WARC-Record-ID: {name}", *([f"WARC-Concurrent-To: {of}"] if of else []), f"Content-Length: {len(block)}"]
        return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"

    http = b"HTTP/1.1 200 OK\r\n\r\n"
    records = [
        record("warcinfo", "i"), record("request", "q3", "r1"), record("response", "r2", block=http + b"two"), record("request", "q2", "r2"),
        record("response", "r1", block=http + b"one"), record("request", "q1", "r1"), record("request", "q0", "r1"), record("metadata", "m0"),
        record("response", "r3", block=http), record("metadata", "m2", "r2", b"page-id: 2\r\n"), record("metadata", "m9", "gone"),
    ]
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive" / "part.warc.gz").write_bytes(gzip.compress(b"".join(records)))

    def rows(captures):
        return sorted((r["record_id"], bytes(r["response"]["payload"]), r["request"] and r["request"]["record_id"], r["metadata"] and r["metadata"]["record_id"]) for r in captures.collect())

    found = rows(warc.read_captures(spark, str(tmp_path / "archive")))
    assert found == [("r1", b"one", "q0", None), ("r2", b"two", "q2", "m2"), ("r3", b"", None, None)]
    assert found == rows(warc.assemble_captures(warc.read_archive(spark, str(tmp_path / "archive"))))
