"""WARC archives written and read as tables of record chunks.

A payload larger than one chunk is stored as several WARC records, the first one and its
continuations, as the format provides for.  Each chunk is one row (record id, chunk number,
bytes), so neither writing nor reading holds a whole archived record, and digests are carried
from chunk to chunk.  Archives are written and read by Spark's text source and may lie
wherever Spark can write.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payload bytes of one chunk.
CHUNK_BYTES = 1 << 20
#: Every record begins with this text; payloads are cut inside any copy of it, so none holds it whole.
RECORD_START = b"WARC/1.1\r\nWARC-Type: "
RECORD_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CHUNKS = "record_id string, chunk int, page_id long, refers_to long, bytes long, digest string, final boolean, data binary, type string"


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _cuts(payload: memoryview, size: int) -> list[int]:
    """Where the chunks of a payload begin, with the end; no chunk holds the start of a record."""
    cuts, at = [0], 0
    whole = payload.obj
    while at < len(payload):
        after = min(at + size, len(payload))
        found = whole.find(RECORD_START, at, after)
        at = after if found < 0 else found + len(RECORD_START) - 2
        cuts.append(at)
    return cuts if len(cuts) > 1 else [0, 0]


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest}')}>"


def _records(page_id: int | None, url: str | None, payload: bytes, holder: int | None, size: int) -> Iterator[bytes]:
    """The WARC records of one page: a revisit of `holder`, or its payload in one or more chunks."""
    view, digest = memoryview(payload), hashlib.sha1()
    for start in range(0, len(view), size):
        digest.update(view[start:start + size])
    name = _base32(digest.digest())
    own = _record_id(page_id, name)
    described = [f"X-Page-Id: {'' if page_id is None else page_id}", f"X-Payload-Length: {len(payload)}",
                 f"WARC-Payload-Digest: sha1:{name}", "WARC-Date: 1970-01-01T00:00:00Z",
                 "WARC-Target-URI: " + (url or "").replace("\r", "%0D").replace("\n", "%0A")]

    def record(fields: list[str], block: bytes | memoryview) -> bytes:
        head = "\r\n".join([*fields, f"Content-Length: {len(block)}"]).encode() + b"\r\n\r\n"
        return b"".join((RECORD_START, head, block))

    if holder is not None and holder != page_id:
        yield record(["revisit", f"WARC-Record-ID: {own}", *described, f"WARC-Profile: {_PROFILE}",
                      f"X-Refers-To-Page-Id: {holder}", f"WARC-Refers-To: {_record_id(holder, name)}"], b"")
        return
    cuts = _cuts(view, size)
    for number, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False), 1):
        parts = [f"WARC-Segment-Number: {number}"] if len(cuts) > 2 else []
        if number > 1:
            parts += [f"WARC-Segment-Origin-ID: {own}"]
            if end == len(payload):
                parts += [f"WARC-Segment-Total-Length: {len(payload)}"]
        yield record(["response" if number == 1 else "continuation",
                      "WARC-Record-ID: " + (own if number == 1 else f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, own + str(number))}>"),
                      *described, *parts], view[start:end])


def write_warc(pages: DataFrame, path: str, smallest_copy: int = 0, chunk_bytes: int = CHUNK_BYTES,
               compression: str = "gzip") -> None:
    """Write pages (page_id, url, html) as WARC files under a new folder.

    Of pages with equal payloads of `smallest_copy` bytes or more, the one with the largest
    page_id stores the payload and the others revisit it.  A null html is an empty payload.
    Repeated rows each get a record; rows with a null page_id are kept and never revisited.
    Further columns are ignored.  Files are compressed as a whole; "none" leaves them plain.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumn("hash", F.sha1("payload"))
    holders = hashed.where(F.length("payload") >= smallest_copy).groupBy("hash").agg(F.max("page_id").alias("holder"))
    planned = hashed.join(holders, "hash", "left").select("page_id", "url", "payload", "holder")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting, held = [], 0
            for page_id, url, html, holder in zip(*batch.columns, strict=True):
                for record in _records(page_id.as_py(), url.as_py(), html.as_py(), holder.as_py(), chunk_bytes):
                    waiting.append(record)
                    held += len(record)
                    if held > 8 * chunk_bytes:
                        yield pa.RecordBatch.from_arrays([pa.array(waiting, pa.binary())], ["value"])
                        waiting, held = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(waiting, pa.binary())], ["value"])

    records = planned.mapInArrow(rows, "value binary").select(F.col("value").cast("string"))
    records.write.text(path, compression=compression, lineSep=RECORD_END)


def _parse(record: bytes) -> tuple:
    """One row of the chunk table; a chunk that is a whole payload comes with its digest, not its bytes."""
    head, _, block = record.partition(b"\r\n\r\n")
    kind, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    size = int(fields["Content-Length"])
    block = memoryview(block)[:size]
    if len(block) < size:
        raise ValueError(f"record {fields['WARC-Record-ID']} ends early")
    page_id = int(fields["X-Page-Id"]) if fields["X-Page-Id"] else None
    number = int(fields.get("WARC-Segment-Number", 0))
    if kind == "revisit":
        return (fields["WARC-Record-ID"], 0, page_id, int(fields["X-Refers-To-Page-Id"]), int(fields["X-Payload-Length"]),
                fields["WARC-Payload-Digest"].removeprefix("sha1:"), True, None, kind)
    if not number:
        return fields["WARC-Record-ID"], 0, page_id, None, size, _base32(hashlib.sha1(block).digest()), True, None, kind
    return (fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"]), number, page_id, None, size, None,
            "WARC-Segment-Total-Length" in fields, bytes(block), kind)


def _join_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Carry length and digest through the chunks of each record; the rows come in their order."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    digest, length, copies, last, kind = hashlib.sha1(), 0, 0, 0, None
    for batch in batches:
        whole = batch.filter(pc.equal(batch["chunk"], 0))
        yield pa.RecordBatch.from_arrays(
            [whole["page_id"], whole["bytes"], whole["digest"], whole["type"], whole["refers_to"]], names)
        found = []
        parts = batch.filter(pc.greater(batch["chunk"], 0))
        for chunk, page_id, final, data, own in zip(*(parts[c] for c in ("chunk", "page_id", "final", "data", "type")), strict=True):
            number = chunk.as_py()
            if number == 1 and last != 1:
                digest, length, copies, kind = hashlib.sha1(), 0, 0, own.as_py()
            copies += number == 1
            if number != last:  # a repeated page brings each of its chunks again
                content = data.as_buffer()
                digest.update(content)
                length += len(content)
            last = number
            if final.as_py():
                found.append((page_id.as_py(), length, _base32(digest.digest()), kind, None))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)]
                                         if found else [pa.array([], t) for t in types], names)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of archives written by `write_warc`: one row per record or chunk.

    A payload in one chunk is only measured here; larger ones bring their bytes, with the
    record's id and the chunk number from 1.
    """
    lines = spark.read.text(path, lineSep=RECORD_START.decode()).where(F.length("value") > 0).select(F.col("value").cast("binary"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["record_id", "chunk", "page_id", "refers_to", "bytes", "digest", "final", "data", "type"]
        types = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.binary(), pa.string()]
        for batch in batches:
            parsed = [_parse(record.as_py()) for record in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*parsed, strict=True), types, strict=True)]
                                             if parsed else [pa.array([], t) for t in types], names)

    return lines.mapInArrow(rows, _CHUNKS)


def archived_pages(chunks: DataFrame) -> DataFrame:
    """One row per archived page: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    ordered = chunks.repartition("record_id").sortWithinPartitions("record_id", "chunk")
    return ordered.mapInArrow(_join_chunks, "page_id long, payload_bytes long, payload_digest string, "
                                            "record_type string, refers_to long")
