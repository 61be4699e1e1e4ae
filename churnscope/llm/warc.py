"""Web archives: writing pages as WARC records and reading them back.

A page is an HTTP response with chunked transfer framing. A block longer than
one segment is spread over continuation records, which name the first record
as their origin. A page whose payload is already archived becomes a short
revisit record that refers to the page holding it.

The archives are plain WARC 1.1 files. Blocks never contain the line that
opens a record, because the writer ends a chunk inside it; so Spark can split
large archives at record boundaries and read the parts in parallel.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnscope.llm.store import stored
from churnscope.llm.text import map_batches
from churnscope.sources.tables import new_work_dir, read_table

OPENING = b"WARC/1.1\r\n"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_RECORD_ID = re.compile(rb"<urn:page:(-?\d*):([A-Z2-7]*)(?:-\d+)?>")
_RECORDS = (
    "page_id long, record_id string, record_type string, refers_to long, payload_digest string, "
    "segment long, total_length long, whole boolean, block binary"
)
_PAGES = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "complete boolean, payload binary"
)


def chunked(payload: bytes, chunk_bytes: int = 1 << 14) -> bytes:
    """Frame a payload for chunked transfer. A chunk ends inside every
    occurrence of the line that opens a WARC record."""
    cuts = set(range(chunk_bytes, len(payload), chunk_bytes))
    at = payload.find(OPENING)
    while at >= 0:
        cuts.add(at + 4)
        at = payload.find(OPENING, at + 1)
    out, start = [], 0
    for end in [*sorted(cuts), len(payload)]:
        if end > start:
            out += [b"%x\r\n" % (end - start), payload[start:end], b"\r\n"]
            start = end
    return b"".join([*out, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body, or None where the framing is broken.
    Chunk extensions and trailers are passed over."""
    out, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        try:
            size = int(body[at:end].split(b";")[0], 16) if end >= 0 else -1
        except ValueError:
            return None
        if size < 0:
            return None
        if size == 0:
            return b"".join(out)
        at = end + 2 + size
        if body[at : at + 2] != b"\r\n":
            return None
        out.append(body[end + 2 : at])
        at += 2


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _records(page_id: int | None, payload: bytes, first: int | None, number: int | None, segment_bytes: int) -> Iterator[bytes]:
    digest = payload_digest(payload).encode()
    own = b"urn:page:%s:%s%s" % (b"" if page_id is None else b"%d" % page_id, digest, b"" if number is None else b"-%d" % number)

    def record(kind: bytes, block: bytes, *more: bytes, suffix: bytes = b"") -> bytes:
        head = [b"WARC-Type: " + kind, b"WARC-Record-ID: <%s%s>" % (own, suffix), *more]
        return OPENING + b"\r\n".join([*head, b"Content-Length: %d" % len(block), b"\r\n"]) + block

    state = b"WARC-Payload-Digest: sha1:" + digest
    if first is not None:
        block = _HTTP + b"Content-Length: %d\r\n\r\n" % len(payload)
        yield record(b"revisit", block, state, b"WARC-Refers-To: <urn:page:%d:%s>" % (first, digest))
        return
    block = _HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= segment_bytes:
        yield record(b"response", block, state)
        return
    origin = b"WARC-Segment-Origin-ID: <%s>" % own
    starts = range(0, len(block), segment_bytes)
    for number, start in enumerate(starts, start=1):
        more = [b"WARC-Segment-Number: %d" % number]
        if start == starts[-1]:
            more.append(b"WARC-Segment-Total-Length: %d" % len(block))
        part = block[start : start + segment_bytes]
        if number == 1:
            yield record(b"response", part, state, *more)
        else:
            yield record(b"continuation", part, origin, *more, suffix=b":%d" % number)


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, segment_bytes: int = 1 << 15) -> None:
    """Write a record for every page (``page_id``, ``html``) to new WARC files
    in ``folder``.

    The payload is the html in UTF-8, empty for NULL. Of pages with equal
    payloads of at least ``min_revisit_bytes`` the one with the smallest id is
    a response and the others revisit it. Record ids hold a number that tells
    repeated rows apart; only a response that others may revisit has none,
    unless its own row is repeated.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.coalesce("html", F.lit("")).alias("html")).withColumn("sha", F.sha1("html"))
    long_enough = pages.where(F.octet_length("html") >= min_revisit_bytes)
    rows = long_enough.groupBy("sha", "page_id").agg(F.count("*").alias("n"))
    first = F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "n")))
    repeated = rows.groupBy("sha").agg(first.alias("first"), F.sum("n").alias("n")).where("n > 1")
    repeated = repeated.select("sha", F.col("first.page_id").alias("first"), (F.col("first.n") == 1).alias("single"))
    # Stored, so that the join below shuffles both sides by itself and Spark
    # can split a payload that very many pages share.
    linked = pages.join(stored(repeated, "warc-repeated"), "sha", "left")
    referred = F.coalesce((F.col("first") == F.col("page_id")) & F.col("single"), F.lit(False))
    linked = linked.withColumn("number", F.when(~referred, F.monotonically_increasing_id()))

    def records(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for page_id, html, first, number in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            out += _records(page_id, html.encode(), None if first == page_id else first, number, segment_bytes)
            size += len(html)
            if size > 1 << 23:
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])
                out, size = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["value"])

    written = map_batches(linked.select("page_id", "html", "first", "number"), records, "value binary")
    written.select(F.col("value").cast("string")).write.option("lineSep", "\r\n\r\n").text(folder)


def _page_of(record_id: bytes | None) -> int | None:
    found = _RECORD_ID.match(record_id or b"")
    return int(found[1]) if found and found[1] else None


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``, one row each. ``whole`` says
    whether the block has its stated length."""
    lines = spark.read.option("lineSep", "\r\n\r\n" + OPENING.decode()).text(folder)

    def parsed(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        columns: list[list] = [[] for _ in names]
        for raw in batch.column(0).to_pylist():
            head, _, rest = raw.removeprefix(OPENING).partition(b"\r\n\r\n")
            field = {k.strip().lower(): v.strip() for k, _, v in (line.partition(b":") for line in head.split(b"\r\n"))}
            if b"warc-type" not in field:
                continue
            length = int(field.get(b"content-length", b"0"))
            total = field.get(b"warc-segment-total-length")
            origin = field.get(b"warc-segment-origin-id", field.get(b"warc-record-id", b""))
            values = (
                _page_of(origin), origin.decode(), field[b"warc-type"].decode(), _page_of(field.get(b"warc-refers-to")),
                field.get(b"warc-payload-digest", b"").decode().removeprefix("sha1:") or None,
                int(field.get(b"warc-segment-number", b"0")), None if total is None else int(total), len(rest) >= length, rest[:length],
            )
            for column, value in zip(columns, values, strict=True):
                column.append(value)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    names = [c.split()[0] for c in _RECORDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
    return map_batches(lines.select(F.col("value").cast("binary")), parsed, _RECORDS)


def reassemble(records: DataFrame) -> DataFrame:
    """The pages in WARC records.

    Segments are brought together by their origin, ordered by number (one
    that occurs twice counts once) and checked against the stated total
    length; then the transfer framing is taken off. Returns ``page_id``,
    ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``,
    ``complete`` and ``payload``. For a revisit the length and digest are
    those of the full payload it refers to, and ``payload`` is NULL. A record
    with missing segments, a wrong length, broken framing or another digest
    than stated has ``complete`` = false.
    """
    origin = ["page_id", "record_id"]
    part = F.struct("segment", "total_length", "whole", "block", "record_type", "refers_to", "payload_digest")
    alone = records.where("segment = 0").select(*origin, F.array(part).alias("parts"))
    spread_out = records.where("segment > 0").groupBy(*origin).agg(F.collect_list(part).alias("parts"))

    def decoded(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        out = []
        for page_id, parts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            parts = [p for _, p in sorted({p["segment"]: p for p in parts}.items())]
            first, last = parts[0], parts[-1]
            block = b"".join(p["block"] for p in parts)
            whole = all(p["whole"] for p in parts)
            if first["segment"]:
                whole &= [p["segment"] for p in parts] == list(range(1, len(parts) + 1)) and last["total_length"] == len(block)
            head, _, body = block.partition(b"\r\n\r\n")
            field = {k.strip().lower(): v.strip() for k, _, v in (line.partition(b":") for line in head.split(b"\r\n"))}
            if first["record_type"] == "revisit":
                size, digest, payload = int(field.get(b"content-length", b"0")), first["payload_digest"], None
            else:
                payload = unchunked(body) if field.get(b"transfer-encoding") == b"chunked" else body
                whole &= payload is not None
                size, digest = len(payload or b""), payload_digest(payload or b"")
                whole &= digest == first["payload_digest"]
            out.append((page_id, size, digest, first["record_type"], first["refers_to"], whole, payload))
        columns = list(zip(*out, strict=True)) if out else [()] * len(types)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    names = [c.split()[0] for c in _PAGES.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.bool_(), pa.binary()]
    return map_batches(alone.union(spread_out).select("page_id", "parts"), decoded, _PAGES)


def archive_pages_job(spark: SparkSession, tables: str) -> DataFrame:
    """Archive all pages as WARC files, read the archives back and list what
    each page's record holds."""
    folder = new_work_dir(spark, "warc")
    write_archives(read_table(spark, tables, "pages").select("page_id", "html"), folder)
    return reassemble(read_records(spark, folder)).drop("payload")
