"""WARC archives: write web pages as records and read them back.

Payloads over one segment are written as a response record and continuation
records. Reading groups continuations by the record that they started from, orders
them by segment number, checks the total length, and decodes the chunked transfer
framing of the HTTP message.

Spark's own text sink writes the archives and its binary source reads them, so
they can lie in any store that Spark reaches. A record ends with two line breaks,
which is the sink's line separator here.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderflow.llm.workspace import Workspace

SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 16 << 10
#: With SEGMENT_BYTES, this bounds an archive's size.
RECORDS_PER_FILE = 2000
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD = (
    "record_type string, record_id string, target_uri string, refers_to string, origin_id string, segment int, "
    "total_length long, payload_digest string, block binary"
)
_NAMES = [column.split()[0] for column in _RECORD.split(", ")]
_TYPES = [pa.string()] * 5 + [pa.int32(), pa.int64(), pa.string(), pa.binary()]


def record_id(page_id: int | None, digest: str) -> str:
    """The id of a page's record. The digest tells apart pages that share an id."""
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def digest_of(payload: bytes) -> str:
    """Upper-case base32 of the payload's SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """A payload in chunked transfer framing."""
    view = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join([b"%x\r\n%b\r\n" % (len(part), part) for part in view]) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + size])
        if len(parts[-1]) != size or body[line + 2 + size : line + 4 + size] != b"\r\n":
            raise ValueError("a chunk is cut off")
        at = line + size + 4


def _record(fields: list[tuple[str, object]], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b" % (head.encode(), len(block), block)


def page_records(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, segment_bytes: int) -> list[bytes]:
    """The records of one page: a revisit, or a response with its continuations."""
    digest = digest_of(payload)
    own = record_id(page_id, digest)
    fields = [("WARC-Record-ID", own), ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if url:
        fields.append(("WARC-Target-URI", "".join(url.split())))
    http = [("Content-Type", "application/http;msgtype=response")]
    if refers_to is not None:
        more = [("WARC-Type", "revisit"), ("WARC-Profile", _REVISIT), ("WARC-Refers-To", record_id(refers_to, digest))]
        return [_record(more + fields + http, b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload))]
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= segment_bytes:
        return [_record([("WARC-Type", "response"), *fields, *http], block)]
    parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    records = [_record([("WARC-Type", "response"), *fields, ("WARC-Segment-Number", 1), *http], parts[0])]
    for number, part in enumerate(parts[1:], 2):
        more = [("WARC-Type", "continuation"), ("WARC-Record-ID", f"{own[:-1]}:{number}>"), ("WARC-Date", "1970-01-01T00:00:00Z"),
                ("WARC-Segment-Origin-ID", own), ("WARC-Segment-Number", number)]
        if number == len(parts):
            more.append(("WARC-Segment-Total-Length", len(block)))
        records.append(_record(more, part))
    return records


def write_archives(pages: DataFrame, path: str, space: Workspace, revisit_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives in ``path``.

    Of equal payloads of at least ``revisit_bytes``, the one with the smallest id
    is a response and the others revisit it. Null html is an empty payload.

    Every row gets its record. Equal rows with the smallest id are all responses, with
    one record id. Pages without an id revisit a page that has one, else they are responses.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    digests = pages.filter(F.octet_length("payload") >= revisit_bytes).select("page_id", F.unhex(F.sha1("payload")).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("pages"))
    first = space.store(first.filter("first is not null and pages > 1").select("digest", "first"), "first-pages")
    same = (F.unhex(F.sha1("payload")) == F.col("digest")) & (F.octet_length("payload") >= revisit_bytes)
    pages = pages.join(first, same, "left").selectExpr("page_id", "url", "payload", "nullif(first, page_id) as refers_to")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*[column.to_pylist() for column in batch.columns])
            made = [record for row in rows for record in page_records(*row, segment_bytes)]
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], names=["record"])

    made = pages.mapInArrow(records, "record binary").selectExpr("cast(record as string)")
    made.write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path, compression="gzip")


def parse_records(archive: bytes) -> Iterator[tuple]:
    """The records of one archive, gzipped or not, as rows of ``read_records``."""
    if archive[:2] == b"\x1f\x8b":
        archive = gzip.decompress(archive)
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        lines = archive[at:end].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        field = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        start, length = end + 4, int(field["content-length"])
        at = start + length + 4
        if archive[at - 4 : at] != b"\r\n\r\n":
            raise ValueError(f"the record at byte {start} is cut off")
        number, total = field.get("warc-segment-number"), field.get("warc-segment-total-length")
        yield (
            field["warc-type"], field["warc-record-id"], field.get("warc-target-uri"), field.get("warc-refers-to"),
            field.get("warc-segment-origin-id"), int(number) if number else None, int(total) if total else None,
            field.get("warc-payload-digest"), archive[start : start + length],
        )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``, with its block as written."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = list(parse_records(content.as_py()))
                arrays = [pa.array(values, kind) for values, kind in zip(zip(*rows), _TYPES)] if rows else []
                if rows:
                    yield pa.RecordBatch.from_arrays(arrays, names=_NAMES)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return files.select("content").mapInArrow(parse, _RECORD)


_MESSAGE = (
    "record_type string, record_id string, target_uri string, refers_to string, payload_digest string, "
    "payload_bytes long, payload binary"
)


def _messages(with_payload: bool):
    """Decode HTTP messages; a segmented one comes as ordered parts."""

    def row(kind, own, uri, refers_to, digest, parts, total) -> tuple:
        block = parts[0] if len(parts) == 1 else b"".join(parts)
        if total is not None and len(block) != total:
            raise ValueError(f"{own} has {len(block)} bytes in its segments instead of {total}")
        head, _, body = block.partition(b"\r\n\r\n")
        fields = head.lower()
        if kind == "revisit":
            length = int(fields.split(b"content-length:")[1].split(b"\r\n")[0])
            return kind, own, uri, refers_to, digest.removeprefix("sha1:"), length, None
        payload = dechunked(body) if b"transfer-encoding: chunked" in fields else body
        found = digest_of(payload)
        if digest and digest != f"sha1:{found}":
            raise ValueError(f"{own} doesn't have the payload of its digest")
        return kind, own, uri, refers_to, found, len(payload), payload if with_payload else None

    names = [column.split()[0] for column in _MESSAGE.split(", ")]
    types = [pa.string()] * 5 + [pa.int64(), pa.binary()]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row(*values) for values in zip(*[column.to_pylist() for column in batch.columns])]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types)], names=names)

    return decode


def read_messages(spark: SparkSession, path: str, space: Workspace, with_payload: bool = True) -> DataFrame:
    """The responses and revisits in ``path``, whole and decoded.

    Only segmented records are shuffled. A message whose segments don't add up to
    its total length, or whose payload doesn't have its digest, fails the read.
    Records that the archives hold more than once come back as often.
    """
    records = space.store(read_records(spark, path), "records")
    fields = ["record_type", "record_id", "target_uri", "refers_to", "payload_digest"]
    whole = records.filter("segment is null").select(*fields, F.array("block").alias("parts"), F.lit(None).cast("long").alias("total"))
    origin = F.coalesce("origin_id", "record_id").alias("origin")
    parts = records.filter("segment is not null").select("*", origin).groupBy("origin").agg(
        *[F.max(F.when(F.col("segment") == 1, F.col(name))).alias(name) for name in fields],
        F.array_sort(F.collect_set(F.struct("segment", "block")))["block"].alias("parts"),
        F.max("total_length").alias("total"),
        F.count_if(F.col("segment") == 1).alias("copies"),
    )
    parts = parts.withColumn("copy", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1)))))
    return whole.union(parts.drop("origin", "copies", "copy")).mapInArrow(_messages(with_payload), _MESSAGE)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to archives, read them back, and report what each holds: one row
    per row of ``pages``, also for repeated and null ids."""
    space = Workspace(spark, "archives")
    path = f"{space.root}/archives"
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path, space)
    page = lambda name: F.nullif(F.regexp_extract(name, r"^<urn:page:([0-9-]*):", 1), F.lit("")).cast("long")
    return read_messages(spark, path, space, with_payload=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
    )
