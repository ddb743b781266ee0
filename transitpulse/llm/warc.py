"""WARC archives: write records with deduplicated payloads, and salvage damaged files.

Archives are gzip files with one member per record. Of records with equal
payloads one is a ``response``; the others are ``revisit`` records that refer to
it and store no payload. The reader checks each member's checksum, its version
line, its header and its length. After a failed check it searches for the next
place where a valid member (in plain files: a version line) begins, goes on from
there, and reports the bytes in between as a gap.

Tasks write through the file system that the archive folder's URI names, under
names of their own. Only files in the returned manifest belong to the archive,
so a task that ran twice leaves no record twice.

Defined results: a null payload is an empty payload; rows with a null id are
written without one and read back with null; an empty table gives no files.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.session import new_run_dir, table_path

ROLL_BYTES = 64 << 20  # a file is closed at this size
READ_BYTES = 1 << 20
_MEMBER, _VERSION = b"\x1f\x8b\x08", b"WARC/1."
_MARK = re.compile(re.escape(_MEMBER) + b"|" + re.escape(_VERSION))
_GAP, _RECORD = "gap", "record"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(record_id: str, uri: str, payload: bytes, refers_to: str | None = None) -> bytes:
    """One WARC/1.1 record. A revisit keeps the HTTP header, which tells the payload's length, and its digest."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Target-URI: {' '.join(uri.split())}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to:
        lines.insert(2, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.insert(3, f"WARC-Refers-To: <{refers_to}>")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(data) + packer.flush()


@dataclass
class Record:
    """A record that passed every check."""

    offset: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        return self.block.partition(b"\r\n\r\n")[2]

    @property
    def payload_length(self) -> int:
        """Of the full payload, which a revisit tells in its HTTP header."""
        if self.headers.get("warc-type") != "revisit":
            return len(self.payload)
        return int(parse_headers(self.block.partition(b"\r\n\r\n")[0]).get("content-length", 0))


@dataclass
class Gap:
    """Bytes ``start`` to ``end`` that no valid record covers, and the check that failed at their start."""

    start: int
    end: int
    reason: str


def parse_headers(text: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in text.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


class Damaged(Exception):
    """A check that failed while a record was read."""


@dataclass
class _Window:
    """The part of a stream from ``start`` on that may still be needed."""

    source: object
    start: int = 0
    data: bytearray = field(default_factory=bytearray)
    ended: bool = False
    blank: float = -1  # place in the stream of the last blank line found, infinite if none is left

    def fill(self, size: int) -> bool:
        """Hold ``size`` bytes or more, if the stream has them."""
        while len(self.data) < size and not self.ended:
            more = self.source.read(max(READ_BYTES, size - len(self.data)))
            self.data += more
            self.ended = not more
        return len(self.data) >= size

    def blank_line(self) -> int:
        """Where the first blank line is, or -1. Headers have no greatest length (think of data: URIs), so this
        reads on to the stream's end; the place is kept, so many damaged headers cost one search."""
        if self.blank < self.start:
            searched = 0
            while (found := self.data.find(b"\r\n\r\n", searched)) < 0:
                searched = max(0, len(self.data) - 3)
                if not self.fill(len(self.data) + 1):
                    break
            self.blank = self.start + found if found >= 0 else float("inf")
        return -1 if self.blank == float("inf") else int(self.blank) - self.start

    def drop(self, size: int) -> None:
        del self.data[:size]
        self.start += size


def _parse(data: bytes | bytearray, offset: int) -> tuple[Record, int]:
    """The record at the start of ``data`` and its size; ``data`` holds all of it."""
    if not data.startswith(_VERSION):
        raise Damaged("no version line")
    end = data.find(b"\r\n\r\n")
    if end < 0:
        raise Damaged("header has no end")
    headers = parse_headers(bytes(data[:end]))
    length = headers.get("content-length", "")
    if not length.isdecimal():
        raise Damaged("no content length")
    stop = end + 4 + int(length)
    if data[stop : stop + 4] != b"\r\n\r\n":
        raise Damaged("record does not end at its length")
    record = Record(offset, headers, bytes(data[end + 4 : stop]))
    digest = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") == "response" and digest.startswith("sha1:") and digest[5:] != payload_digest(record.payload):
        raise Damaged("payload differs from its digest")
    return record, stop + 4


def _member(window: _Window) -> tuple[Record, int]:
    """The record in the gzip member at the window's start, and the member's size."""
    unpacker, parts, used = zlib.decompressobj(wbits=31), [], 0
    while not unpacker.eof:
        if not window.fill(used + 1):
            raise Damaged("member is cut off")
        piece = bytes(window.data[used : used + READ_BYTES])
        try:
            parts.append(unpacker.decompress(piece))
        except zlib.error as error:
            raise Damaged("member fails its checks") from error
        if used == 0 and not parts[0].startswith(_VERSION[: len(parts[0])]):
            raise Damaged("no version line")
        used += len(piece) - len(unpacker.unused_data)
    data = b"".join(parts)
    record, size = _parse(data, window.start)
    if size != len(data):
        raise Damaged("member holds more than its record")
    return record, used


def _plain(window: _Window) -> tuple[Record, int]:
    """The uncompressed record at the window's start, and its size."""
    if not window.data.startswith(_VERSION):
        raise Damaged("no version line")
    end = window.blank_line()
    if end < 0:
        raise Damaged("header has no end")
    length = parse_headers(bytes(window.data[:end])).get("content-length", "")
    if length.isdecimal() and not window.fill(end + 8 + int(length)):
        raise Damaged("record is cut off")
    return _parse(window.data, window.start)


def salvage(source) -> Iterator[Record | Gap]:
    """Every valid record of a binary stream, in order, and the gaps between them.

    Works on gzip and plain archives, holding one record at a time (in plain ones, all up to the next blank line).
    """
    window, gap = _Window(source), None
    while window.fill(1):
        window.fill(len(_VERSION))
        read = _member if window.data.startswith(_MEMBER) else _plain
        try:
            record, size = read(window)
        except Damaged as damage:
            gap = gap or Gap(window.start, window.start, str(damage))
            # Step on to the next place that may begin a record; a mark may lie across two reads.
            window.drop(1)
            while window.fill(len(_VERSION)):
                if mark := _MARK.search(window.data):
                    window.drop(mark.start())
                    break
                window.drop(len(window.data) - len(_VERSION) + 1)
            else:
                window.drop(len(window.data))
            continue
        if gap:
            yield Gap(gap.start, window.start, gap.reason)
            gap = None
        yield record
        window.drop(size)
    if gap:
        yield Gap(gap.start, window.start, gap.reason)


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The folder's file system and its path there. Spark writes local folders as ``/a``, ``file:/a`` or ``file:///a``."""
    local = re.fullmatch("(?:file:)?/*(/.*)", folder)
    return fs.FileSystem.from_uri(f"file://{local[1]}" if local else folder)


def write_archive(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``id``, ``uri`` and ``payload`` (binary) as records; returns the manifest (file, records).

    Copies are found by digest on small rows; payloads are then dealt out once,
    by id. The record with the largest id of its copies keeps the payload.
    """
    spark = rows.sparkSession
    rows = rows.select("id", "uri", F.coalesce("payload", F.lit(b"")).alias("payload"))
    digests = rows.select("id", F.sha1("payload").alias("digest"))
    first = digests.groupBy("digest").agg(F.max("id").alias("first"))
    copies = digests.join(first, "digest").where("id <> first").groupBy("id").agg(F.max("first").alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, target, out, size, records = [], None, None, 0, 0
        system, root = open_folder(folder)
        for batch in batches:
            for key, uri, payload, refers_to in zip(*(batch[c] for c in ("id", "uri", "payload", "refers_to"))):
                if out is None:
                    system.create_dir(root)
                    target, size, records = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = system.open_output_stream(f"{root}/{target}", compression=None)
                name = lambda x: f"urn:record:{x.as_py() if x.is_valid else ''}"
                refers = name(refers_to) if refers_to.is_valid else None
                member = gzip_member(record_bytes(name(key), uri.as_py() or "", payload.as_py(), refers))
                out.write(member)
                size, records = size + len(member), records + 1
                if size >= ROLL_BYTES:
                    out.close()
                    files.append((target, records))
                    out = None
        if out is not None:
            out.close()
            files.append((target, records))
        yield pa.RecordBatch.from_arrays(
            [pa.array([f for f, _ in files], pa.string()), pa.array([n for _, n in files], pa.int64())], ["file", "records"]
        )

    manifest = f"{folder}/manifest"
    rows.join(copies, "id", "left").mapInArrow(run, "file string, records long").write.parquet(manifest)
    return spark.read.parquet(manifest)


_READ = (
    "file string, kind string, start long, end long, reason string, id string, type string, uri string, "
    "payload_bytes long, payload_digest string, refers_to string"
)


def read_archive(manifest: DataFrame, folder: str) -> DataFrame:
    """Every record of the manifest's files, and every quarantined gap (``kind``: record or gap)."""
    kinds = {"string": pa.string(), "long": pa.int64()}
    columns = [c.split() for c in _READ.split(", ")]
    schema = pa.schema([(name, kinds[kind]) for name, kind in columns])

    def row(file: str, found: Record | Gap) -> dict:
        if isinstance(found, Gap):
            return {"file": file, "kind": _GAP, "start": found.start, "end": found.end, "reason": found.reason}
        of = found.headers.get
        bare = lambda x: x.strip("<>").removeprefix("urn:record:") if x else None
        return {
            "file": file, "kind": _RECORD, "start": found.offset, "id": bare(of("warc-record-id")) or None,
            "type": of("warc-type"), "uri": of("warc-target-uri"), "payload_bytes": found.payload_length,
            "payload_digest": of("warc-payload-digest", "").removeprefix("sha1:"), "refers_to": bare(of("warc-refers-to")),
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        for batch in batches:
            for file in batch["file"].to_pylist():
                rows = []
                with system.open_input_stream(f"{root}/{file}", compression=None) as source:
                    for found in salvage(source):
                        rows.append(row(file, found))
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    # One task per file: the names are so short that Spark would put them all into one task.
    return manifest.select("file").repartition(max(1, manifest.count()), "file").mapInArrow(run, _READ)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the stored pages as an archive in the shared folder, and return what its records say."""
    pages = spark.read.parquet(table_path(base_dir, "pages"))
    folder = new_run_dir(spark, "archive")
    rows = pages.select(F.col("page_id").alias("id"), F.col("url").alias("uri"), F.col("html").cast("binary").alias("payload"))
    found = read_archive(write_archive(rows, folder), folder).where(F.col("kind") == _RECORD)
    return found.select(
        F.col("id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        F.col("type").alias("record_type"),
        F.col("refers_to").cast("long").alias("refers_to"),
    )
