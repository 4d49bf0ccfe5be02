"""Web archives: pages to WARC files and back to one row per capture.

A capture is three records: request, response and metadata.  Request and
metadata name the response they belong to in ``WARC-Concurrent-To``.  A payload
that another capture already holds is not written again; a revisit record
refers to that capture.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import spread_key
from tidewater.llm.storage import stored

LINE = "\r\n"
RECORD = "type string, record_id string, concurrent_to string, refers_to string, uri string, digest string, payload_bytes long, payload binary, fields map<string,string>"
RECORD_TYPE = pa.struct(
    [(f.split()[0], pa.string()) for f in RECORD.split(", ")[:6]]
    + [("payload_bytes", pa.int64()), ("payload", pa.binary()), ("fields", pa.map_(pa.string(), pa.string()))]
)
NESTED = "struct<" + ", ".join(f.replace(" ", ": ", 1) for f in RECORD.split(", ")) + ">"
# Without a response among them, ``apart_from`` names the response that the records belong to.
PARTS = f"record_id string, apart_from string, response {NESTED}, request {NESTED}, metadata {NESTED}"
PARTS_TYPE = pa.struct([("record_id", pa.string()), ("apart_from", pa.string()), *[(k, RECORD_TYPE) for k in ("response", "request", "metadata")]])
BASE32, EXTENDED_HEX = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def sha1_base32(data: Column) -> Column:
    """SHA-1 in upper-case base32, from groups of 60, 60 and 40 bits: 15 hex digits are 12 characters."""
    groups = [F.lpad(F.conv(F.substring(F.sha1(data), first, n), 16, 32), n * 4 // 5, "0") for first, n in ((1, 15), (16, 15), (31, 10))]
    return F.translate(F.concat(*groups), EXTENDED_HEX, BASE32)


def _record(kind: str | Column, record_id: Column, fields: list[tuple[str, Column]], block: Column) -> Column:
    """One record without the empty lines that end it; fields with a null value are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    named = [("WARC-Type", kind), ("WARC-Record-ID", record_id), *fields, ("Content-Length", F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws(LINE, F.lit("WARC/1.1"), *[F.concat(F.lit(f"{n}: "), v) for n, v in named]), F.lit(LINE * 2), block)


def _record_id(kind: str, page_id: Column) -> Column:
    """A record id that follows from the page, so a task that runs again writes the same."""
    h = F.md5(F.concat(F.lit(f"{kind} "), page_id.cast("string")))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def write_archive(pages: DataFrame, path: str, date: str, least_revisit_bytes: int = 0) -> None:
    """Write every page as a capture into gzipped WARC files under ``path``.

    Of captures with equal payloads of at least ``least_revisit_bytes``, the one
    with the smallest page id holds the payload.  A null html is an empty
    payload.  Line breaks in a URL are written as blanks.
    """
    payload = F.coalesce("html", F.lit(""))
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", " ")
    # A column of its own: as a join key, the hash would be computed at every comparison while rows are sorted.
    found = pages.select("page_id", uri.alias("uri"), payload.alias("payload"), F.unhex(F.sha2(payload, 256)).alias("content"))
    holders = found.groupBy(F.col("content").alias("held")).agg(F.min("page_id").alias("holder"))
    found = found.join(holders, spread_key("content") == spread_key("held"))
    size = F.octet_length("payload")
    revisit = (F.col("page_id") != F.col("holder")) & (size >= least_revisit_bytes)
    response, holder = _record_id("response", F.col("page_id")), _record_id("response", F.col("holder"))
    uri, when = ("WARC-Target-URI", F.col("uri")), ("WARC-Date", F.lit(date))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "), size.cast("string"), F.lit(LINE * 2))
    records = F.concat_ws(
        LINE * 2,
        _record("request", _record_id("request", F.col("page_id")), [uri, when, ("WARC-Concurrent-To", response)],
                F.concat(F.lit("GET "), F.col("uri"), F.lit(f" HTTP/1.1{LINE * 2}"))),
        _record(
            F.when(revisit, "revisit").otherwise("response"), response,
            [uri, when, ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), sha1_base32(F.col("payload").cast("binary")))),
             ("WARC-Refers-To", F.when(revisit, holder)),
             ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))],
            F.concat(http, F.when(revisit, "").otherwise(F.col("payload"))),
        ),
        _record("metadata", _record_id("metadata", F.col("page_id")), [uri, when, ("WARC-Concurrent-To", response)],
                F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(LINE))),
    )
    found.select(records.alias("value")).write.option("lineSep", LINE * 2).option("compression", "gzip").text(path)


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n"))
    return {k.decode("utf-8", "replace").strip().lower(): v.decode("utf-8", "replace").strip() for k, colon, v in pairs if colon}


def _read_record(head: dict[str, str], block: bytes) -> tuple:
    kind, payload, fields, size, digest = head.get("warc-type"), block, {}, len(block), None
    if kind in ("request", "response", "revisit"):
        lines, _, payload = block.partition(b"\r\n\r\n")
        fields, size = _fields(lines), len(payload)
    elif kind == "metadata":
        fields = _fields(block)
    if kind == "response":
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    elif kind == "revisit":  # the payload is elsewhere; the record says what it is
        size, digest = int(fields.get("content-length", 0)), head.get("warc-payload-digest", "").removeprefix("sha1:")
    names = ("warc-record-id", "warc-concurrent-to", "warc-refers-to", "warc-target-uri")
    return kind, *[head.get(n) for n in names], digest, size, payload, list(fields.items())


def split_records(chunks: Iterator[bytes]) -> Iterator[tuple]:
    """Records from the bytes of archives; each takes as many bytes as its header says."""
    held, parts, need = b"", [], 0
    for chunk in chunks:
        parts.append(chunk)
        need -= len(chunk)
        if need > 0:
            continue
        held, parts, at = held + b"".join(parts), [], 0
        while True:
            while held[at : at + 2] == b"\r\n":
                at += 2
            end = held.find(b"\r\n\r\n", at)
            if end < 0:
                need = 0
                break
            head = _fields(held[at:end])
            stop = end + 4 + int(head.get("content-length", 0))
            if stop > len(held):
                need = stop - len(held)
                break
            yield _read_record(head, held[end + 4 : stop])
            at = stop
        held = held[at:]


def side_by_side(records: Iterator[tuple]) -> Iterator[tuple]:
    """Neighbouring records of one capture as a row, see ``PARTS``.

    A second record of the same kind begins the next row.
    """
    kinds, name, found = ("response", "request", "metadata"), None, {}

    def row() -> tuple:
        ids = (name, None) if "response" in found else (None, name)
        return *ids, *[found.get(kind) for kind in kinds]

    for record in records:
        kind = "response" if record[0] == "revisit" else record[0]
        of = record[1] if kind == "response" else record[2]
        if kind not in kinds or (of is None and kind != "response"):
            continue
        if found and (of != name or kind in found):
            yield row()
            found = {}
        name, found[kind] = of, record
    if found:
        yield row()


def _unpack(spark: SparkSession, path: str, row_type: pa.StructType, schema: str, assembled: bool) -> DataFrame:
    """Records or, if ``assembled``, neighbouring records of the gzipped archives under ``path``.

    Spark's text reader unpacks the files line by line, so a task holds few
    records at a time however large the archive is.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        chunks = (b"".join(x + b"\n" for x in b.column(0).cast(pa.binary()).to_pylist()) for b in batches)
        records = split_records(chunks)
        for row in side_by_side(records) if assembled else records:
            rows.append(row)
            held += sum(len(record[7]) for record in row[2:] if record) if assembled else len(row[7])
            if held > 4 << 20 or len(rows) == 5000:
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(read, schema)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzipped archives under ``path``, see ``RECORD``."""
    return _unpack(spark, path, RECORD_TYPE, RECORD, assembled=False)


def read_parts(spark: SparkSession, path: str) -> DataFrame:
    """Captures as far as their records lie side by side in the archives, see ``PARTS``."""
    return _unpack(spark, path, PARTS_TYPE, PARTS, assembled=True)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """Store one nested row per capture in the archives under ``path``, as ``assemble_captures`` gives.

    Records side by side are put together where they are read, so that no
    payload moves.  Only if a request or metadata record lies apart from its
    response are they joined.
    """
    parts = stored(read_parts(spark, path), "captures")
    whole, apart = parts.where("apart_from is null").drop("apart_from"), parts.where("apart_from is not null")
    if apart.select("apart_from").isEmpty():
        return whole
    for kind in ("request", "metadata"):
        far = apart.where(F.col(kind).isNotNull()).groupBy("apart_from").agg(F.min_by(kind, f"{kind}.record_id").alias("far"))
        least = F.when(F.col(kind).isNull() | (F.col("far.record_id") < F.col(f"{kind}.record_id")), F.col("far")).otherwise(F.col(kind))
        whole = whole.join(far, F.col("record_id") == F.col("apart_from"), "left").withColumn(kind, least).drop("apart_from", "far")
    return stored(whole, "captures")


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``record_id, response, request, metadata``.

    ``response`` is the response or revisit record.  A request or metadata
    record is joined by the response it names; a missing one is null, and of
    several the one with the smallest id counts.
    """
    whole = F.struct(*[c for c in records.columns])

    def named(kind: str) -> DataFrame:
        own = records.where(F.col("type") == kind).groupBy(F.col("concurrent_to").alias(f"{kind}_of"))
        return own.agg(F.min_by(whole, F.col("record_id")).alias(kind))

    responses = records.where(F.col("type").isin("response", "revisit")).select("record_id", whole.alias("response"))
    return (
        responses.join(named("request"), F.col("record_id") == F.col("request_of"), "left")
        .join(named("metadata"), F.col("record_id") == F.col("metadata_of"), "left")
        .select("record_id", "response", "request", "metadata")
    )


def capture_digests(captures: DataFrame) -> DataFrame:
    """What each page's capture holds; revisits name the page whose capture has the payload.

    Pages that repeat an id each get a row.
    """
    page = F.col("metadata.fields")["page-id"].cast("long")
    flat = captures.select(
        page.alias("page_id"), "record_id", F.col("response.payload_bytes").alias("payload_bytes"), F.col("response.digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"), F.col("response.refers_to").alias("refers_to_id"),
    )
    holders = flat.where("record_type = 'response'").select(F.col("record_id").alias("holder_id"), F.col("page_id").alias("refers_to")).distinct()
    return flat.join(holders, spread_key("refers_to_id") == spread_key("holder_id"), "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
