"""Web archive (WARC) files with revisits, segmented records and chunked payloads.

A page is written as an HTTP response in chunked framing. Of equal payloads one is stored, the
others revisit it. A long response is cut into segments: one record and its continuations,
which may lie in other files. A reader groups continuations by the identifier of the first
segment, puts them in order, verifies the total length and takes the chunks apart.

Each record is a gzip member of its own, as is usual for ``.warc.gz`` files.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidewater.session import work_dir

from .common import prepare_python, sized, stored, table, with_rows
from .files import FILE_BYTES, read_files, write_files

#: Payloads from this size on are stored once.
SHARED_BYTES = 100
SEGMENT_BYTES = 64 << 10
CHUNK_BYTES = 16 << 10
LINE = b"\r\n"
#: Ends each file: a gzip member without content.
ENDING = gzip.compress(b"", mtime=0)
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = "record_id string, kind string, uri string, digest string, refers_to string, segment int, total_length long, block binary"


def record(fields: dict[str, str | int | None], block: bytes) -> bytes:
    """One WARC record; fields that are null are left out."""
    lines = [b"WARC/1.1", *(f"{k}: {v}".encode() for k, v in fields.items() if v is not None), b"Content-Length: %d" % len(block)]
    return LINE.join([*lines, b"", block, b"", b""])


def chunked(payload: bytes) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in [*parts, b""])


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing."""
    parts, at = [], 0
    while True:
        end = body.index(LINE, at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        if len(parts[-1]) < size:
            raise ValueError("a chunk is cut short")
        at = end + 2 + size + 2


def page_records(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response with its continuations."""
    kind = "response" if refers_to is None else "revisit"
    head = [b"HTTP/1.1 200 OK", b"Content-Type: text/html; charset=utf-8"]
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date, "WARC-Payload-Digest": f"sha256:{digest}",
              "WARC-Target-URI": " ".join(uri.split()) if uri else None, "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<{refers_to}>"}
        yield record(fields, LINE.join([*head, b"Content-Length: %d" % len(payload), b"", b""]))
        return
    block = LINE.join([*head, b"Transfer-Encoding: chunked", b"", chunked(payload)])
    if len(block) <= SEGMENT_BYTES:
        yield record(fields, block)
        return
    yield record(fields | {"WARC-Segment-Number": 1}, block[:SEGMENT_BYTES])
    for at in range(SEGMENT_BYTES, len(block), SEGMENT_BYTES):
        number = at // SEGMENT_BYTES + 1
        yield record({"WARC-Type": "continuation", "WARC-Record-ID": f"<{record_id}:{number}>", "WARC-Date": date,
                      "WARC-Segment-Origin-ID": f"<{record_id}>", "WARC-Segment-Number": number,
                      "WARC-Segment-Total-Length": len(block) if at + SEGMENT_BYTES >= len(block) else None}, block[at : at + SEGMENT_BYTES])


def write_pages(pages: DataFrame, path: str) -> None:
    """Write ``page_id``, ``url`` and ``html`` of each row as WARC files under ``path``.

    Of rows with equal payloads of ``SHARED_BYTES`` or more, the one with the smallest page_id
    is stored (a null one comes last) and the others revisit it. A null html is an empty payload.
    """
    prepare_python(pages.sparkSession)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = with_rows(pages, "page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256)).withColumn(
        "record_id", F.concat_ws(":", F.lit("urn:page"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.hex("row_file"), "row_no"))
    first = F.min(F.struct(F.col("page_id").isNull(), "page_id", "record_id")).getField("record_id")
    shared = rows.filter(F.length("payload") >= SHARED_BYTES).groupBy("digest").agg(F.count("*").alias("n"), first.alias("first"))
    shared = stored(shared.filter("n > 1").select("digest", "first"), "shared-payloads")
    rows = rows.join(sized(shared), "digest", "left").select(
        "record_id", "url", "payload", "digest", F.when(F.col("first") != F.col("record_id"), F.col("first")).alias("refers_to"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches):
        out = lambda: pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], names=["content"])
        members, size = [], 0
        for batch in batches:
            for page in zip(*(column.to_pylist() for column in batch.columns)):
                for x in page_records(*page, date):
                    members.append(gzip.compress(x, 1, mtime=0))
                    size += len(members[-1])
                    if size >= FILE_BYTES:
                        yield out()
                        members, size = [], 0
        if members:
            yield out()

    write_files(rows.mapInArrow(pack, "content binary"), ENDING, path)


def parse(content: bytes) -> Iterator[tuple]:
    """The records of one file, as in ``RECORD``; ``record_id`` of a continuation is that of its origin."""
    file = gzip.GzipFile(fileobj=io.BytesIO(content))
    bare = lambda value: value and value.strip("<>")
    while version := file.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        fields = {}
        while line := file.readline().strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = file.read(int(fields["content-length"]))
        total = fields.get("warc-segment-total-length")
        yield (bare(fields.get("warc-segment-origin-id") or fields["warc-record-id"]), fields["warc-type"], fields.get("warc-target-uri"),
               fields.get("warc-payload-digest"), bare(fields.get("warc-refers-to")), int(fields.get("warc-segment-number", 0)),
               total and int(total), block)


def read_records(spark: SparkSession, path: str, segmented: bool) -> DataFrame:
    """The records of all files that are (or aren't) segments, as in ``RECORD``."""
    prepare_python(spark)
    schema = to_arrow_schema(T.StructType.fromDDL(RECORD))

    def unpack(batches):
        as_batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], names=schema.names)
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for row in parse(content.as_py()):
                    if (row[5] > 0) == segmented:
                        rows.append(row)
                        size += len(row[-1])
                    if size >= FILE_BYTES:
                        yield as_batch(rows)
                        rows, size = [], 0
                if rows:
                    yield as_batch(rows)

    return read_files(spark, path).mapInArrow(unpack, RECORD)


def reassembled(segments: DataFrame) -> DataFrame:
    """Whole records from their segments. One that lacks a part, or has not its total length, raises an error."""
    first = lambda c: F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c)
    whole = segments.groupBy("record_id").agg(
        *[first(c) for c in ("kind", "uri", "digest", "refers_to")], F.max("total_length").alias("total_length"),
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"))
    block = F.expr("aggregate(parts, cast('' AS binary), (all, part) -> concat(all, part.block))")
    right = F.coalesce(F.length("block") == F.col("total_length"), F.lit(False))
    return whole.withColumn("block", block).select(
        "record_id", "kind", "uri", "digest", "refers_to", F.lit(0).alias("segment"), "total_length",
        F.when(right, F.col("block")).otherwise(F.raise_error(F.concat(F.lit("segments are missing of "), "record_id")).cast("binary")).alias("block"))


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """The pages of all files: ``record_id``, ``kind``, ``uri``, ``digest``, ``refers_to``, ``payload``, ``payload_bytes``.

    A revisit has no payload, but the size and digest of the one that it refers to.
    """

    def body(batches):
        for batch in batches:
            payloads, sizes = [], []
            for block in batch.column("block").to_pylist():
                head, _, rest = block.partition(LINE + LINE)
                fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(LINE)[1:])}
                payload = unchunked(rest) if fields.get(b"transfer-encoding") == b"chunked" else rest or None
                payloads.append(payload)
                sizes.append(len(payload) if payload is not None else int(fields.get(b"content-length", 0)))
            kept = ["record_id", "kind", "uri", "digest", "refers_to"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(payloads, pa.binary()), pa.array(sizes, pa.int64())],
                                             names=[*kept, "payload", "payload_bytes"])

    records = read_records(spark, path, False).unionByName(reassembled(read_records(spark, path, True)))
    return records.mapInArrow(body, "record_id string, kind string, uri string, digest string, refers_to string, payload binary, payload_bytes long")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to an archive and read back what became of each."""
    path = work_dir(spark, "warc")
    write_pages(table(spark, root, "pages"), path)
    page = lambda c: F.expr(f"try_cast(split({c}, ':')[2] AS bigint)")
    digest = F.coalesce(F.sha2("payload", 256), F.substring_index("digest", ":", -1))
    return read_pages(spark, path).select(page("record_id").alias("page_id"), "payload_bytes", digest.alias("payload_digest"),
                                          F.col("kind").alias("record_type"), page("refers_to").alias("refers_to"))
