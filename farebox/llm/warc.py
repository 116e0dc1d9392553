"""WARC archives of web pages: writing, and reading with reassembly of segmented records.

A page whose record would exceed the segment size is written as a first
record and continuations.  Reading groups the continuations by the id of the first record,
orders them by segment number, checks the total length and then undoes the
chunked transfer framing of the HTTP response.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import cut_lineage

_END = "\r\n\r\n"
_DATE = "2024-01-01T00:00:00Z"


def pieces(data: bytes, size: int) -> Iterator[bytes]:
    """Cut UTF-8 bytes into pieces of at most ``size``, never within a character."""
    at = 0
    while at < len(data):
        end = min(at + size, len(data))
        while end < len(data) and end > at + 1 and data[end] & 0xC0 == 0x80:
            end -= 1
        yield data[at:end]
        at = end


def frame_chunks(payload: bytes, size: int = 8192) -> bytes:
    """A payload in chunked transfer framing."""
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in pieces(payload, size)) + b"0\r\n\r\n"


def join_chunks(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + size])
        if len(parts[-1]) != size:
            raise ValueError("a chunk is cut short")
        at = line + 2 + size + 2


def _record(kind: str, block: bytes, fields: dict) -> str:
    head = {"WARC-Type": kind, "WARC-Date": _DATE, **fields, "Content-Length": len(block)}
    return "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None) + "\r\n" + block.decode()


def _write(segment_bytes: int) -> Callable:
    """Task code: the WARC records of each page, without the blank lines after a record."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for page in batch.to_pylist():
                origin = f"<urn:uuid:{uuid.uuid4()}>"
                payload = (page["html"] or "").encode()
                fields = {
                    "WARC-Record-ID": origin, "Page-ID": page["page_id"], "Content-Type": "application/http; msgtype=response",
                    "WARC-Target-URI": page["url"] and quote(page["url"], safe=":/?#[]@!$&'()*+,;=%"),
                    "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
                }
                if page["original"] is not None and page["original"] != page["page_id"]:
                    fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "Refers-To-Page-ID": page["original"]}
                    records.append(_record("revisit", b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload), fields))
                    continue
                block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + frame_chunks(payload)
                first, *rest = pieces(block, segment_bytes)
                records.append(_record("response", first, fields | ({"WARC-Segment-Number": 1} if rest else {})))
                for number, part in enumerate(rest, 2):
                    total = len(block) if number == len(rest) + 1 else None
                    records.append(_record("continuation", part, {
                        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Segment-Origin-ID": origin, "WARC-Segment-Number": number, "WARC-Segment-Total-Length": total}))
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.string())], ["value"])

    return run


def write_archives(pages: DataFrame, path: str, segment_bytes: int = 32 << 10) -> None:
    """Write one gzipped WARC file per task to ``path``, with a record for each row of ``page_id``, ``url`` and ``html``.

    Of pages with equal HTML, the one with the largest id is a response and the others are
    revisits that refer to it.  Rows that repeat this id are responses too.  Null HTML is
    empty.  Where all ids are null, all pages are responses.
    """
    keyed = pages.select("page_id", "url", "html", F.sha1(F.coalesce(F.col("html"), F.lit("")).cast("binary")).alias("digest"))
    originals = keyed.groupBy("digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    # Read from a table of its own, the small side leaves the join free to split a digest that many pages share.
    marked = keyed.join(cut_lineage(originals), "digest", "left")
    marked.mapInArrow(_write(segment_bytes), "value string").write.option("lineSep", _END).option("compression", "gzip").text(path)


def read_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, in lower case, and block of each record of a gzipped WARC file."""
    with gzip.open(io.BytesIO(content)) as file:
        while line := file.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"no WARC record begins with {line[:20]!r}")
            fields = {}
            while (line := file.readline()).strip():
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
            yield fields, file.read(int(fields["content-length"]))


_FIELDS = "origin string, segment int, total long, type string, page_id long, refers_to long, digest string, block binary"


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task code: the records of whole archive files, a few megabytes at a time."""
    kinds = [pa.string(), pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    number = lambda fields, name: int(fields[name]) if name in fields else None
    emit = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], [f.split()[0] for f in _FIELDS.split(", ")])
    for batch in batches:
        for content in batch.column("content"):
            rows, size = [], 0
            for fields, block in read_records(content.as_py()):
                rows.append((
                    fields.get("warc-segment-origin-id", fields["warc-record-id"]), number(fields, "warc-segment-number"), number(fields, "warc-segment-total-length"),
                    fields["warc-type"], number(fields, "page-id"), number(fields, "refers-to-page-id"), fields.get("warc-payload-digest"), block))
                size += len(block)
                if size > 8 << 20:
                    yield emit(rows)
                    rows, size = [], 0
            if rows:
                yield emit(rows)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task code: payload, its size and digest, from the ordered segments of a record."""
    for batch in batches:
        payloads, sizes, digests = [], [], []
        for record in batch.select(["type", "total", "digest", "segments"]).to_pylist():
            numbers = [s["segment"] for s in record["segments"]]
            block = b"".join(s["block"] for s in record["segments"])
            head, _, payload = block.partition(b"\r\n\r\n")
            head = head.lower()
            whole = numbers == [None] or numbers == list(range(1, len(numbers) + 1)) and record["total"] == len(block)
            if record["type"] == "revisit":
                payloads.append(None), sizes.append(int(head.split(b"content-length:")[1].split()[0])), digests.append(record["digest"].removeprefix("sha1:"))
                continue
            if whole and b"transfer-encoding: chunked" in head:
                payload = join_chunks(payload)
            payloads.append(payload if whole else None), sizes.append(len(payload) if whole else None)
            digests.append(base64.b32encode(hashlib.sha1(payload).digest()).decode() if whole else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("type"), batch.column("refers_to"), pa.array(payloads, pa.binary()), pa.array(sizes, pa.int64()), pa.array(digests, pa.string())],
            ["page_id", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Per page: ``page_id``, ``record_type``, ``refers_to``, ``payload``, ``payload_bytes``, ``payload_digest``.

    Only segmented records are shuffled.  A record with a missing segment or a wrong total
    length has no payload, size or digest.  A revisit has no payload, but the size and digest of the page it refers to.
    """
    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parse, _FIELDS)
    segment = F.struct("segment", "block")
    whole = records.filter("segment IS NULL").select("page_id", "type", "refers_to", "total", "digest", F.array(segment).alias("segments"))
    joined = records.filter("segment IS NOT NULL").groupBy("origin").agg(
        F.max("page_id").alias("page_id"), F.lit("response").alias("type"), F.max("refers_to").alias("refers_to"),
        F.max("total").alias("total"), F.max("digest").alias("digest"), F.array_sort(F.collect_list(segment)).alias("segments"))
    return whole.unionByName(joined.drop("origin")).mapInArrow(
        _decode, "page_id long, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string")
