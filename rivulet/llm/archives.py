"""Web archives: converting the legacy ARC format to WARC, and reading WARC files.

An ARC file begins with a version block that names the fields of its record headers: five in version 1,
ten in version 2. A record is that one header line and as many bytes as it declares. The converter parses
both versions and derives what WARC asks for: record identifiers, ISO timestamps, record types and payload
digests. Of records with equal payloads only one holds it; the others are `revisit` records that refer to it.

Archives are written by Spark's text writer and read as whole files, so any storage that Spark reaches
will do. Each task writes one gzip file; files are read record by record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.config import work_path
from rivulet.llm.storage import bounded_batches, read_table

# Header fields of an ARC record by format version.
ARC_FIELDS = {
    1: ("URL", "IP-address", "Archive-date", "Content-type", "Archive-length"),
    2: ("URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename", "Archive-length"),
}
# Smaller payloads are stored each time: a reference would save nothing.
REVISIT_FROM = 1000
CAPTURED = "20240304000000"
_NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "urn:web-archive-records")
BATCH_BYTES = 4_000_000


class ArcRecord(NamedTuple):
    fields: dict[str, str]
    content: bytes


def arc_version_block(version: int = 1) -> bytes:
    """The record that opens an ARC file, without the line feed that ends every record."""
    body = f"{version} 0 web-archive\n{' '.join(ARC_FIELDS[version])}\n".encode()
    dashes = " - - - 0 pages.arc" if version == 2 else ""
    return f"filedesc://pages.arc 0.0.0.0 {CAPTURED} text/plain{dashes} {len(body)}\n".encode() + body


def arc_record(url: str, content: bytes, version: int = 1) -> bytes:
    """One record of HTML content. Spaces and control characters of the address are percent-encoded."""
    url = "".join(f"%{ord(c):02X}" if ord(c) <= 32 or ord(c) == 127 else c for c in url) or "-"
    middle = " 200 - - 0 pages.arc" if version == 2 else ""
    return f"{url} 0.0.0.0 {CAPTURED} text/html{middle} {len(content)}\n".encode() + content


def read_arc(file: io.BufferedIOBase) -> Iterator[ArcRecord]:
    """The records of an ARC file after its version block. Lengths decide where records end, not their content."""
    opening = file.readline()
    if not opening:
        return
    block = file.read(int(opening.split()[-1]))
    fields = ARC_FIELDS[int(block.split(maxsplit=1)[0])]
    while line := file.readline():
        if not line.strip():
            continue  # the line feed between records
        values = line.decode().rstrip("\r\n").split(" ")
        if len(values) != len(fields):
            raise ValueError(f"an ARC header has {len(values)} fields instead of {len(fields)}: {line[:200]!r}")
        content = file.read(length := int(values[-1]))
        if len(content) != length:
            raise ValueError("an ARC record ends before its declared length")
        yield ArcRecord(dict(zip(fields, values, strict=True)), content)


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """HTTP headers, with the empty line that ends them, and the payload."""
    head, line, payload = content.partition(b"\r\n\r\n")
    return (head + line, payload) if line else (b"", content)


def http_header(head: bytes, name: bytes) -> str | None:
    for line in head.split(b"\r\n")[1:]:
        key, _, value = line.partition(b": ")
        if key.lower() == name.lower():
            return value.decode()
    return None


def record_id(page_id: int | None, digest: str, url: str) -> str:
    """The same identifier for the same page in every run."""
    return f"<urn:uuid:{uuid.uuid5(_NAMESPACE, str(page_id) if page_id is not None else f'{url} {digest}')}>"


def warc_record(record: ArcRecord, refers_to: int | None) -> bytes:
    """The WARC form of an ARC record, without the two line ends that close it."""
    head, payload = split_http(record.content)
    digest = hashlib.sha1(payload)
    page = http_header(head, b"X-Page-Id")
    url, date = record.fields["URL"], record.fields["Archive-date"]
    lines = [
        "WARC/1.0",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {record_id(page and int(page), digest.hexdigest(), url)}",
        f"WARC-Date: {date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
        f"WARC-Target-URI: {url}",
        f"WARC-IP-Address: {record.fields['IP-address']}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(digest.digest()).decode()}",
        "Content-Type: application/http; msgtype=response",
    ]
    block = record.content
    if refers_to is not None:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: {record_id(refers_to, '', '')}")
        lines.append(f"X-Refers-To-Page: {refers_to}")
        block = head
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def read_warc(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:200]!r}")
        fields = {}
        while (line := file.readline()).strip():
            key, _, value = line.decode().rstrip("\r\n").partition(": ")
            fields[key] = value
        yield fields, file.read(int(fields["Content-Length"]))


def _arc_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["record"])
    yield batch_of([arc_version_block()])
    for batch in batches:
        rows = []
        for page_id, url, html in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            page = f"X-Page-Id: {page_id}\r\n" if page_id is not None else ""
            payload = (html or "").encode("utf-8", "surrogatepass")
            head = f"HTTP/1.1 200 OK\r\n{page}Content-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
            rows.append(arc_record(url or "", head.encode() + payload))
        yield batch_of(rows)


def _write(records: DataFrame, path: str, ends: str) -> None:
    """Write binary records to gzip files. Casting to text changes no byte."""
    lines = records.select(F.col("record").cast("string"))
    lines.write.option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").option("lineSep", ends).text(path)


def write_arc(pages: DataFrame, path: str) -> None:
    """Write `pages` (page_id, url, html) as ARC files to a new folder; null html is empty."""
    bounded_batches(pages.sparkSession)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    _write(rows.mapInArrow(_arc_rows, "record binary"), path, "\n")


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("content")


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[io.BufferedIOBase]:
    for batch in batches:
        for content in batch.column(0):
            yield io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer())), 1 << 16)


def _batched(rows: Iterator[tuple[int, tuple]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Batches of bounded size from (bytes, row)."""
    held, size = [], 0
    for n, row in rows:
        held.append(row)
        size += n + 200
        if size >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple[int, tuple]]:
        for file in _opened(batches):
            for record in read_arc(file):
                head, payload = split_http(record.content)
                page = http_header(head, b"X-Page-Id")
                yield 0, (page and int(page), len(payload), hashlib.sha1(payload).digest())

    return _batched(rows(), pa.schema([("page_id", pa.int64()), ("size", pa.int64()), ("digest", pa.binary())]))


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple[int, tuple]]:
        for file in _opened(batches):
            for record in read_arc(file):
                head, payload = split_http(record.content)
                page = http_header(head, b"X-Page-Id")
                line = " ".join(record.fields.values()).encode() + b"\n"
                yield len(record.content), (page and int(page), hashlib.sha1(payload).digest(), line, record.content)

    names = [("page_id", pa.int64()), ("digest", pa.binary()), ("header", pa.binary()), ("content", pa.binary())]
    return _batched(rows(), pa.schema(names))


def _warc_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for header, content, refers_to in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
            values = header.decode().rstrip("\n").split(" ")
            fields = next(f for f in ARC_FIELDS.values() if len(f) == len(values))
            rows.append(warc_record(ArcRecord(dict(zip(fields, values, strict=True)), content), refers_to))
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["record"])


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str) -> None:
    """Convert all ARC files of a folder to WARC files in a new folder.

    Of the pages with equal payloads of REVISIT_FROM bytes or more, the one with the largest id keeps it.
    Digests are compared first, without the pages; a much repeated page is split over tasks by the join.
    """
    files = _files(spark, arc_path)
    payloads = files.mapInArrow(_payloads, "page_id long, size long, digest binary").where(F.col("size") >= REVISIT_FROM)
    repeated = payloads.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("_n"))
    repeated = repeated.where("_n > 1 and refers_to is not null").drop("_n")
    records = files.mapInArrow(_records, "page_id long, digest binary, header binary, content binary")
    later = F.when(F.coalesce(F.col("page_id") != F.col("refers_to"), F.lit(True)), F.col("refers_to"))
    rows = records.join(repeated, "digest", "left").select("header", "content", later.alias("refers_to"))
    _write(rows.mapInArrow(_warc_rows, "record binary"), warc_path, "\r\n\r\n")


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple[int, tuple]]:
        for file in _opened(batches):
            for fields, block in read_warc(file):
                head, _ = split_http(block)
                page, refers_to = http_header(head, b"X-Page-Id"), fields.get("X-Refers-To-Page")
                digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                size = int(http_header(head, b"Content-Length"))
                about = (fields["WARC-Type"], refers_to and int(refers_to), fields["WARC-Record-ID"], fields["WARC-Date"])
                yield 0, (page and int(page), size, digest, *about)

    names = ("payload_digest", "record_type", "refers_to", "record_id", "captured_at")
    types = (pa.string(), pa.string(), pa.int64(), pa.string(), pa.string())
    return _batched(rows(), pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), *zip(names, types, strict=True)]))


def read_archives(spark: SparkSession, warc_path: str) -> DataFrame:
    """One row per record of the WARC files of a folder, with size and SHA-1 of the full payload."""
    schema = (
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
        "record_id string, captured_at string"
    )
    return _files(spark, warc_path).mapInArrow(_index, schema)


def archived_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write all `pages` as a legacy archive, convert it to WARC and read that back."""
    arc, warc = work_path(spark, "arc"), work_path(spark, "warc")
    write_arc(read_table(spark, table_dir, "pages"), arc)
    convert_archives(spark, arc, warc)
    return read_archives(spark, warc)
