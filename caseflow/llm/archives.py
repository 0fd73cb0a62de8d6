"""Converting legacy ARC web archives to WARC.

An ARC file opens with a version block that names the fields of its record lines;
version 2 has more of them than version 1. Records follow, each as long as its line
declares. The converter gives every record what WARC wants and ARC lacks: an
identifier (the same on every run), an ISO timestamp, a record type and digests.
Of records with equal payloads the first is stored and the others revisit it.

Archives are read file by file, as a stream, plain or gzip-compressed. WARC files
are written with one gzip member per record, so readers can seek in them.

Defined cases: an empty payload is a payload of no bytes; payloads under
``MIN_REVISIT_BYTES`` are always stored; a record cut off by the end of its file
keeps what is there and is marked as truncated, also where compressed data are cut
off or damaged; an unreadable record line costs its record, and reading goes on at the
next one; an empty archive gives no records.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from caseflow.llm import words as w

MIN_REVISIT_BYTES = 100
BATCH_BYTES = 4 << 20

ARC_RECORD = ("record_id string, url string, ip string, date string, content_type string, truncated boolean, "
              "http_head binary, payload binary, payload_bytes bigint, payload_digest string")
WARC_RECORD = ("record_id string, record_type string, url string, date string, refers_to string, http_head binary, payload binary, "
               "payload_bytes bigint, payload_digest string")


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Response head, with the empty line that ends it, and payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, end, payload = block.partition(b"\r\n\r\n")
    return head + end, payload


class Unpacked(io.RawIOBase):
    """A gzip file that ends where its data are cut off or damaged."""

    def __init__(self, packed: BinaryIO):
        self.file, self.at = gzip.GzipFile(fileobj=packed), 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self.at

    def readinto(self, buffer: memoryview) -> int:
        try:
            data = self.file.read1(len(buffer))
        except (EOFError, OSError, zlib.error):
            return 0
        buffer[:len(data)] = data
        self.at += len(data)
        return len(data)


def record_line(line: bytes, fields: list[str]) -> dict[str, str] | None:
    """The named fields of an ARC record line, or None if it isn't one."""
    values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)
    record = dict(zip(fields, values, strict=False))
    whole = len(values) == len(fields) and ":" in record["URL"] and all(record[x].isascii() and record[x].isdigit() for x in ("Archive-date", "Archive-length"))
    return record if whole else None


def arc_records(name: str, file: BinaryIO) -> Iterator[dict]:
    opening = file.readline().split()
    if not opening:
        return
    version = file.read(int(opening[-1])).decode("utf-8", "replace").splitlines()
    fields = version[1].split()
    while line := file.readline():
        record = record_line(line, fields)
        if not record:
            continue
        offset = file.tell() - len(line)
        length = int(record["Archive-length"])
        block = file.read(length)
        head, payload = split_http(block)
        yield {"record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{offset}')}", "url": record["URL"], "ip": record["IP-address"],
               "date": record["Archive-date"], "content_type": record["Content-type"], "truncated": len(block) < length,
               "http_head": head, "payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()}


def warc_records(name: str, file: BinaryIO) -> Iterator[dict]:
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := file.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.lower()] = value.strip()
        head, payload = split_http(file.read(int(fields["content-length"])))
        stored = fields["warc-type"] != "revisit"
        yield {"record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"], "url": fields.get("warc-target-uri"),
               "date": fields["warc-date"], "refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "http_head": head, "payload": payload,
               "payload_bytes": len(payload) if stored else None,
               "payload_digest": hashlib.sha256(payload).hexdigest() if stored else fields["warc-payload-digest"].removeprefix("sha256:")}


def _read(spark: SparkSession, path: str, parse: Callable[[str, BinaryIO], Iterator[dict]], schema: str, columns: tuple[str, ...]) -> DataFrame:
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    kept = [field for field in schema.split(", ") if not columns or field.split()[0] in columns]
    names = [field.split()[0] for field in kept]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64(), "boolean": pa.bool_()}
        arrow = pa.schema([(field.split()[0], kinds[field.split()[1]]) for field in kept])
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                data = io.BytesIO(memoryview(content.as_buffer()))
                file = io.BufferedReader(Unpacked(data)) if content.as_buffer()[:2].to_pybytes() == b"\x1f\x8b" else data
                rows, size = [], 0
                for record in parse(path.as_py(), file):
                    rows.append({name: record[name] for name in names})
                    size += len(record["payload"])
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, arrow)
    return files.mapInArrow(records, ", ".join(kept))


def read_arc(spark: SparkSession, path: str, columns: tuple[str, ...] = ()) -> DataFrame:
    """Records of the ARC files under ``path``; only ``columns`` of them if any are given."""
    return _read(spark, path, arc_records, ARC_RECORD, columns)


def read_warc(spark: SparkSession, path: str, columns: tuple[str, ...] = ()) -> DataFrame:
    """Records of the WARC files under ``path``; a revisit has no payload size of its own."""
    return _read(spark, path, warc_records, WARC_RECORD, columns)


@F.arrow_udf(StringType())
def _packed(heads: pa.Array, http_heads: pa.Array, payloads: pa.Array) -> pa.Array:
    """Each record as one gzip member without its last byte, which is the line separator of ``write_warc``.

    The last byte holds the top bits of the record's size and is zero under 16 MB;
    longer records are followed by an empty member, which ends in zero.
    """
    rows = []
    for head, http, payload in zip(heads.to_pylist(), http_heads.to_pylist(), payloads.to_pylist(), strict=True):
        member = gzip.compress(b"".join((head.encode(), http, payload, b"\r\n\r\n")), 4, mtime=0)
        rows.append((member if not member[-1] else member + gzip.compress(b"", mtime=0))[:-1])
    offsets = [0]
    for row in rows:
        offsets.append(offsets[-1] + len(row))
    return pa.LargeStringArray.from_buffers(len(rows), pa.array(offsets, pa.int64()).buffers()[1], pa.py_buffer(b"".join(rows)))


def convert_arc(spark: SparkSession, source: str, target: str, order: Column | None = None) -> None:
    """Write the ARC records under ``source`` as WARC files under ``target``.

    Among equal payloads the record with the smallest ``order`` (an expression over
    the records' heads, by default their date) is stored.
    """
    place = F.col("date") if order is None else order
    heads = read_arc(spark, source, ("record_id", "url", "date", "http_head", "payload_bytes", "payload_digest"))
    first = F.min(F.struct(place.isNull().alias("unknown"), place.alias("place"), "record_id", "url", "date"))
    shared = w.stored(heads.where(F.col("payload_bytes") >= MIN_REVISIT_BYTES).groupBy("payload_digest")
                      .agg(first.alias("first"), F.count("*").alias("n")).where("n > 1").select("payload_digest", "first"), "shared-payloads")
    records = read_arc(spark, source).join(shared, "payload_digest", "left")
    revisit = F.coalesce(F.col("first.record_id") != F.col("record_id"), F.lit(False))
    http = F.length("http_head") > 0

    def iso(date: str) -> Column:
        return F.regexp_replace(date, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")

    def field(name: str, value: Column, where: Column | None = None) -> Column:
        line = F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
        return line if where is None else F.when(where, line).otherwise("")
    size = F.length("http_head") + F.when(revisit, 0).otherwise(F.length("payload"))
    head = F.concat(
        F.lit("WARC/1.0\r\n"), field("WARC-Type", F.when(revisit, "revisit").when(http, "response").otherwise("resource")),
        field("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))), field("WARC-Date", iso("date")), field("WARC-Target-URI", F.col("url")),
        field("WARC-IP-Address", F.col("ip"), F.col("ip") != "0.0.0.0"), field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        field("WARC-Truncated", F.lit("disconnect"), F.col("truncated")),
        field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"), revisit),
        field("WARC-Refers-To", F.concat(F.lit("<"), "first.record_id", F.lit(">")), revisit),
        field("Content-Type", F.when(http, "application/http; msgtype=response").otherwise(F.col("content_type"))),
        field("Content-Length", size.cast("string")), F.lit("\r\n"))
    payload = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    records.select(_packed(head, "http_head", payload)).write.option("lineSep", "\0").text(target)
