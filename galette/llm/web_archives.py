"""Web archives (WARC) packaged in ZIP files, written and read by ranges.

An archive holds two stored members: ``archive/data.warc.gz``, one gzip member
per record, and ``indexes/index.jsonl`` with the place of each record.  A
reader finds both through the ZIP directory and reads only the ranges it needs,
without unpacking the archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
# An archive is closed when its records reach this size; one read covers about RANGE_BYTES.
ARCHIVE_BYTES = 16 << 20
RANGE_BYTES = 2 << 20
# A task reads about so many bytes of archives.
TASK_BYTES = 8 << 20

RECORDS = "page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit of page ``refers_to`` that leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _name(page_id),
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": None if refers_to is None else _name(refers_to),
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of RECORDS from one record; a revisit has no payload but its length and digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    revisit = headers["WARC-Type"] == "revisit"
    number = lambda name: int(found[1]) if (found := re.fullmatch(r"<urn:page:(-?\d+)>", headers.get(name, ""))) else None
    return {
        "page_id": number("WARC-Record-ID"), "url": headers.get("WARC-Target-URI"), "payload": None if revisit else payload,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
        "record_type": headers["WARC-Type"], "refers_to": number("WARC-Refers-To"),
    }


def package(records: list[tuple[dict, bytes]]) -> bytes:
    """A ZIP archive of (index entry, compressed record) pairs.  Its comment is a line feed, the last byte."""
    out, offset, index = io.BytesIO(), 0, []
    for entry, data in records:
        index.append(json.dumps(entry | {"offset": offset, "length": len(data)}))
        offset += len(data)
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
        with archive.open(DATA, "w", force_zip64=True) as member:
            for _, data in records:
                member.write(data)
        archive.writestr(INDEX, "\n".join(index))
        archive.comment = b"\n"
    return out.getvalue()


def _archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records, size = [], 0
    close = lambda: pa.RecordBatch.from_arrays([pa.array([package(records)[:-1]], pa.binary())], names=["archive"])
    for batch in batches:
        for row in zip(*(batch.column(k) for k in range(4))):
            page_id, url, payload, refers_to = (value.as_py() for value in row)
            data = gzip.compress(record_bytes(page_id, url, payload, refers_to), 6, mtime=0)
            records.append(({"page_id": page_id, "url": url}, data))
            size += len(data)
            if size >= ARCHIVE_BYTES:
                yield close()
                records, size = [], 0
    if records:
        yield close()


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write pages (page_id, url, html) as archives below ``folder``, a new folder on shared storage.

    Of pages with equal html the one with the smallest page_id is stored, the
    others become revisits of it.  A null html is empty, and so its own group
    of equal pages.  Rows without page_id are stored in full, as are rows that
    repeat the page_id and html of the first page.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("content", F.sha2("payload", 256))
    contents = rows.select("page_id", "content").filter("page_id is not null")
    first = contents.groupBy("content").agg(F.min("page_id").alias("refers_to"))
    # An id may stand on several contents, each with a first page of its own.
    revisits = contents.join(first, "content").filter("page_id > refers_to").distinct()
    # Spark's text writer ends every row with the line feed that is the comment of its archive.
    (
        rows.join(revisits, ["page_id", "content"], "left").select("page_id", "url", "payload", "refers_to")
        .mapInArrow(_archives, "archive binary").select(F.col("archive").cast("string"))
        .write.option("maxRecordsPerFile", 1).text(folder)
    )


def open_archive(path: str):
    """A ZIP directory over a file of any store that Arrow reads; only requested ranges are fetched."""
    store, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return zipfile.ZipFile(store.open_input_file(name))


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of neighbouring records in each archive, from its index."""
    for batch in batches:
        for path in batch.column(0).to_pylist():
            with open_archive(path) as archive:
                entries = [json.loads(line) for line in archive.read(INDEX).splitlines()]
            runs: list[list[int]] = []
            for entry in entries:
                if not runs or runs[-1][1] >= RANGE_BYTES:
                    runs.append([entry["offset"], 0])
                runs[-1][1] += entry["length"]
            offsets, lengths = zip(*runs)
            yield pa.RecordBatch.from_arrays(
                [pa.array([path] * len(runs)), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())], names=["path", "offset", "length"]
            )


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    schema = pa.schema(list(zip([field.split()[0] for field in RECORDS.split(", ")], types)))
    for batch in batches:
        for path, offset, length in zip(*(column.to_pylist() for column in batch.columns)):
            with open_archive(path) as archive, archive.open(DATA) as member:
                member.seek(offset)
                data, rows = member.read(length), []
            while data:
                record = zlib.decompressobj(wbits=31)
                rows.append(parse_record(record.decompress(data)))
                data = record.unused_data
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``, as RECORDS.  A folder without archives gives no rows."""
    files = spark.read.format("binaryFile").load(folder)
    tasks = (files.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + 1
    ranges = files.select("path").repartition(tasks, "path").mapInArrow(_ranges, "path string, offset bigint, length bigint")
    return ranges.repartition(tasks, F.xxhash64("path", "offset")).mapInArrow(_records, RECORDS)
