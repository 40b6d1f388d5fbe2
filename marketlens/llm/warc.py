"""Web archives (WARC) packed in ZIP files, written once and read by byte ranges.

A package holds its records as one member that the ZIP does not compress, each record
compressed for itself, and an index of their places. A reader needs only the end of
the file, the ZIP's directory and the index to fetch any record; nothing is extracted.
Files are opened through the file system of their path, local or remote.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from .frames import stored, table

RECORDS = "archive/data.warc.gz"
INDEX = "indexes/index.cdx"
_ID = "urn:x-page:"
_UNSAFE = re.compile(r"[^!-~]")


def with_references(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Add `payload`, `digest` and `refers_to` to pages (page_id, url, html).

    Of equal payloads of at least `least_bytes`, the one with the smallest page_id is kept, and the others
    refer to it. A null html is an empty payload.
    """
    held = (pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
            .withColumn("digest", F.sha2("payload", 256)))
    large = held.where(F.length("payload") >= least_bytes)
    first = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    return held.join(first, "digest", "left").select("page_id", "url", "payload", "digest", F.expr("if(first < page_id, first, null)").alias("refers_to"))


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit with the headers alone."""
    kind = "response" if refers_to is None else "revisit"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += payload if refers_to is None else b""
    target = _UNSAFE.sub(lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url or f"{_ID}{page_id}")
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{_ID}{page_id}>", f"WARC-Target-URI: {target}", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{_ID}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join([*head, "", ""]).encode() + block + b"\r\n\r\n", 6, mtime=0)


def write_packages(pages: DataFrame, folder: str, records: int = 5000) -> DataFrame:
    """Write the rows of `with_references` as packages of up to `records` records in `folder`; returns their paths.

    File names are new for each attempt of a task, and only finished files are named in the result.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base, recursive=True)
        for batch in batches:
            for at in range(0, len(batch), records):
                name = f"pages-{uuid.uuid4().hex}.zip"
                with system.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                    index, place = [], 0
                    with package.open(RECORDS, "w", force_zip64=True) as member:
                        for row in batch.iloc[at : at + records].itertuples(index=False):
                            made = record(row.page_id, row.url, row.payload, row.digest, None if pd.isna(row.refers_to) else int(row.refers_to))
                            member.write(made)
                            index.append(f"{row.page_id} {place} {len(made)}\n")
                            place += len(made)
                    package.writestr(INDEX, "".join(index))
                yield pd.DataFrame({"path": [f"{folder}/{name}"]})

    return stored(pages.withColumn("refers_to", F.col("refers_to").cast("string")).mapInPandas(write, "path string"), "packages")


@dataclass
class Member:
    """A stored member of a ZIP file: where its bytes begin, and how many there are."""

    start: int
    size: int


def members(file: BinaryIO, size: int) -> dict[str, Member]:
    """Stored members of a ZIP file of `size` bytes, from its central directory, ZIP64 included."""
    tail_at = max(0, size - 65_557)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory found")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        file.seek(tail_at + end - 20)
        signature, _, where, _ = struct.unpack("<4sIQI", file.read(20))
        if signature != b"PK\x06\x07":
            raise ValueError("the ZIP64 directory is missing")
        file.seek(where)
        count, length, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    directory, at, found = file.read(length), 0, {}
    for _ in range(count):
        method, packed, full, name_size, extra_size, note_size, local = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            tag, held = struct.unpack_from("<HH", extra)
            if tag == 1:  # only the values that did not fit above, in this order
                values = iter(struct.unpack_from(f"<{held // 8}Q", extra, 4))
                full, packed, local = (next(values) if v == 0xFFFFFFFF else v for v in (full, packed, local))
            extra = extra[4 + held :]
        at += 46 + name_size + extra_size + note_size
        if method == 0:
            file.seek(local)
            name_size, extra_size = struct.unpack("<26xHH", file.read(30))
            found[name] = Member(local + 30 + name_size + extra_size, packed)
    return found


def _number(record_id: str) -> int:
    return int(record_id.strip("<>").removeprefix(_ID))


def parse(raw: bytes) -> dict:
    """One compressed record: `page_id`, `url`, `record_type`, `refers_to`, `payload_bytes`, `payload_digest` and `payload`."""
    head, _, rest = zlib.decompress(raw, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return {"page_id": _number(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": _number(fields["WARC-Refers-To"]) if revisit else None, "payload_bytes": size, "payload_digest": digest,
            "payload": None if revisit else payload}


PARSED = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def read_packages(paths: DataFrame, range_bytes: int = 4_000_000, task_ranges: int = 4) -> DataFrame:
    """All records of the packages in column `path`, with the columns of `PARSED`.

    First the directories and indexes are read. Then ranges of neighbouring records, about
    `range_bytes` each, are read, about `task_ranges` of them by a task. A damaged record stops the job.
    """

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_file(name) as file:
                    held = members(file, file.size())
                    file.seek(held[INDEX].start)
                    lines = [tuple(map(int, line.split())) for line in file.read(held[INDEX].size).decode().splitlines()]
                ranges: dict[int, list[int]] = {}
                for _, at, size in lines:
                    ranges.setdefault(at // range_bytes, [held[RECORDS].start + at]).append(size)
                yield pd.DataFrame({"path": path, "start": [r[0] for r in ranges.values()], "sizes": [r[1:] for r in ranges.values()]})

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start, sizes in batch.itertuples(index=False):
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_file(name) as file:
                    file.seek(start)
                    rows = [parse(file.read(size)) for size in sizes]
                yield pd.DataFrame(rows).astype({"refers_to": "Int64"})

    ranges = stored(paths.select("path").mapInPandas(locate, "path string, start bigint, sizes array<bigint>"), "record-ranges")
    return ranges.repartition(max(1, ranges.count() // task_ranges), "path", "start").mapInPandas(fetch, PARSED)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives, then list their records as read back."""
    packages = write_packages(with_references(table(spark, folder, "pages")), scratch_path(spark, "archives"))
    return read_packages(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
