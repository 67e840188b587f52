"""WARC archives in seekable Zstandard bundles.

Records are grouped into frames that can be decompressed alone, and a seek
table at the end of a bundle lists the frames' sizes. The index table names for
each record its bundle, its frame and its place in the frame, so one record
costs one small read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple
from uuid import uuid4

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlens.llm.storage import stored

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 256 << 20
# Skippable frame that holds the seek table, and its closing number.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "record_id string, bundle string, frame int, frame_start long, frame_size long, place long, size long"


def open_folder(uri: str) -> tuple[FileSystem, str]:
    """File system and path of a local path or a URI."""
    return FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", uri))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


class Record(NamedTuple):
    record_id: str
    kind: str
    refers_to: str | None
    payload_bytes: int
    digest: str
    payload: bytes


def format_record(record_id: str, url: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the size and digest of its payload, not the bytes."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', lambda c: f'%{ord(c[0]):02X}', url)}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> Record:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: fields[name][len("<urn:page:") : -1] if name in fields else None
    return Record(
        page("WARC-Record-ID"),
        fields["WARC-Type"],
        page("WARC-Refers-To"),
        int(re.search(rb"Content-Length: (\d+)", http)[1]),
        fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        payload,
    )


class BundleWriter:
    """Writes records to bundles of bounded size and returns their index rows."""

    def __init__(self, folder: str):
        self.files, self.folder = open_folder(folder)
        self.files.create_dir(self.folder)
        self.out = None
        self.records: list[tuple[str, bytes]] = []
        self.size = 0

    def add(self, record_id: str, data: bytes) -> list[tuple]:
        self.records.append((record_id, data))
        self.size += len(data)
        return self.flush() if self.size >= FRAME_BYTES else []

    def flush(self) -> list[tuple]:
        """Close the current frame, and the bundle once it is full."""
        if not self.records:
            return []
        if self.out is None:
            self.name = f"{uuid4().hex}.warc.zst"  # a repeated task writes other files
            self.out = self.files.open_output_stream(f"{self.folder}/{self.name}", compression=None)
            self.frames: list[tuple[int, int]] = []
            self.written = 0
        frame = zstandard.ZstdCompressor(level=3).compress(b"".join(data for _, data in self.records))
        self.out.write(frame)
        rows, place = [], 0
        for record_id, data in self.records:
            rows.append((record_id, self.name, len(self.frames), self.written, len(frame), place, len(data)))
            place += len(data)
        self.frames.append((len(frame), place))
        self.written += len(frame)
        self.records, self.size = [], 0
        if self.written >= BUNDLE_BYTES:
            self.close()
        return rows

    def close(self) -> None:
        """Append the seek table and end the bundle."""
        if self.out is not None:
            table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames)
            table += struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
            self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
            self.out.close()
            self.out = None


def seek_table(source: pa.NativeFile) -> list[tuple[int, int]]:
    """(start, compressed size) of every frame of a bundle, from its end."""
    end = source.size()
    count, _, magic = struct.unpack("<IBI", source.read_at(9, end - 9))
    if magic != SEEKABLE:
        raise ValueError("the file has no seek table")
    sizes = struct.unpack(f"<{2 * count}I", source.read_at(8 * count, end - 9 - 8 * count))[::2]
    starts = [0]
    for size in sizes:
        starts.append(starts[-1] + size)
    return list(zip(starts, sizes, strict=False))


def read_record(folder: str, bundle: str, frame_start: int, frame_size: int, place: int, size: int) -> Record:
    """One record by its index row, from the frame that holds it."""
    files, path = open_folder(folder)
    with files.open_input_file(f"{path}/{bundle}") as source:
        frame = zstandard.ZstdDecompressor().decompressobj().decompress(source.read_at(frame_size, frame_start))
    return parse_record(frame[place : place + size])


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> DataFrame:
    """Archive every row of ``pages`` under ``folder`` and return the index.

    Of rows with equal payloads, that with the largest id is written in full
    and the others as revisits of it, rows without an id too if another row has
    one. Repeated rows with the largest id are all written in full. A null
    payload is empty. ``folder`` must
    be one that every executor reaches; only bundles that the index names belong
    to the archive, since a repeated task leaves an earlier bundle behind.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(id_column).alias("id"), F.coalesce(url_column, F.lit("")).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    groups = rows.groupBy("digest").agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = rows.select("id", "digest").join(groups, "digest").where("first is not null and (id is null or id < first)")
    revisits = revisits.select(F.col("id").alias("later"), F.col("digest").alias("same"), "first").distinct()
    records = rows.join(revisits, F.col("id").eqNullSafe(F.col("later")) & (F.col("digest") == F.col("same")), "left").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")), "url", "payload", F.col("first").cast("string")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = BundleWriter(folder)
        names = [field.split()[0] for field in INDEX.split(", ")]
        kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 4]

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            rows = []
            for i in range(len(batch)):
                record_id, url, payload, refers_to = (column[i].as_py() for column in batch.columns)
                rows += writer.add(record_id, format_record(record_id, url, payload, refers_to, date))
            yield table(rows)
        yield table(writer.flush())
        writer.close()

    return stored(records.mapInArrow(write, INDEX), "archive-index")


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """All records of the bundles that ``index`` names, one row each:
    (record_id, record_type, refers_to, payload_bytes, payload_digest, payload, intact).

    Frames are dealt over tasks. Size and digest of a response are taken from
    its payload, and ``intact`` tells whether they are those that its header
    names. A revisit has its header's, and null for ``payload`` and ``intact``.
    """
    schema = "record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary, intact boolean"

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        for batch in batches:
            for bundle in batch.column(0).to_pylist():
                with files.open_input_file(f"{path}/{bundle}") as source:
                    starts, sizes = zip(*seek_table(source), strict=True)
                yield pa.RecordBatch.from_arrays([pa.array([bundle] * len(starts)), pa.array(starts), pa.array(sizes)], ["b", "s", "n"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        for batch in batches:
            for bundle, start, size in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                with files.open_input_file(f"{path}/{bundle}") as source:
                    data = zstandard.ZstdDecompressor().decompressobj().decompress(source.read_at(size, start))
                found, place = [], 0
                while place < len(data):
                    head = data.index(b"\r\n\r\n", place) + 4
                    end = head + int(re.search(rb"\r\nContent-Length: (\d+)", data[place:head])[1]) + 4
                    r = parse_record(data[place:end])
                    size, digest, payload, intact = r.payload_bytes, r.digest, None, None
                    if r.refers_to is None:
                        size, digest, payload = len(r.payload), payload_digest(r.payload), r.payload
                        intact = (size, digest) == (r.payload_bytes, r.digest)
                    found.append((r.record_id, r.kind, r.refers_to, size, digest, payload, intact))
                    place = end
                kinds = [pa.string()] * 3 + [pa.int64(), pa.string(), pa.binary(), pa.bool_()]
                names = [field.split()[0] for field in schema.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], names)

    bundles = index.select("bundle").distinct().mapInArrow(frames, "bundle string, start long, size long")
    return bundles.repartition("bundle", "start").mapInArrow(read, schema)
