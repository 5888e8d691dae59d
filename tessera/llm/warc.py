"""WARC archives as seekable Zstandard files.

Records are grouped into frames that each decompress alone. Two skippable frames
end the file: a map from record identifiers to their frame and offset in it, and
the seek table of the Zstandard seekable format. So one record costs one frame
to read, and any Zstandard tool still unpacks the whole archive.
"""

from __future__ import annotations

import base64
import json
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import attach, read, shared_folder, write_shared

#: Bytes of records in a frame, about.
FRAME_BYTES = 1 << 20
#: Magic numbers of the record map's frame, of the seek table's frame, and of the seek table's end.
RECORD_MAP, SEEK_TABLE, SEEK_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, record_type string, uri string, payload binary, payload_bytes long, payload_digest string, refers_to string")


def store(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a URI or path, and the path in it."""
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return pyarrow.fs.FileSystem.from_uri(path)


def digest_text(sha1: str) -> str:
    """A hexadecimal SHA-1 as bare upper-case base32."""
    return base64.b32encode(bytes.fromhex(sha1)).decode()


def record_bytes(record: dict, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP head, with the full payload's length, and no payload."""
    revisit = record["refers_to"] is not None
    payload = record["payload"] or b""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:record:{record['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": record["uri"] and "".join(c if c > " " else f"%{ord(c):02X}" for c in record["uri"]),
        "WARC-Payload-Digest": "sha1:" + digest_text(record["sha1"]),
        "WARC-Refers-To": f"<urn:record:{record['refers_to']}>" if revisit else None,
        "WARC-Profile": PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block) + (0 if revisit else len(payload)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"".join([b"WARC/1.1\r\n", lines.encode(), b"\r\n", block, b"" if revisit else payload, b"\r\n\r\n"])


def parse_record(data: bytes, at: int) -> tuple[dict, int]:
    """The record that begins at `at`, and where the next one does."""
    end = data.index(b"\r\n\r\n", at)
    head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
    begin = end + 4
    stop = begin + int(head["Content-Length"])
    body = data.index(b"\r\n\r\n", begin) + 4
    http = dict(line.split(": ", 1) for line in data[begin:body - 4].decode().split("\r\n")[1:])
    name = lambda key: head[key].removeprefix("<urn:record:").removesuffix(">") if key in head else None
    record = {
        "record_id": name("WARC-Record-ID"), "record_type": head["WARC-Type"], "uri": head.get("WARC-Target-URI"),
        "payload": data[body:stop] if head["WARC-Type"] == "response" else None, "payload_bytes": int(http["Content-Length"]),
        "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:"), "refers_to": name("WARC-Refers-To"),
    }
    return record, stop + 4


@dataclass
class ArchiveWriter:
    """Writes records to one open archive, a frame at a time."""

    out: object
    date: str
    frames: list[tuple[int, int]] = field(default_factory=list)
    places: dict[str, tuple[int, int]] = field(default_factory=dict)
    held: bytearray = field(default_factory=bytearray)

    def add(self, record: dict) -> None:
        self.places[record["record_id"]] = (len(self.frames), len(self.held))
        self.held += record_bytes(record, self.date)
        if len(self.held) >= FRAME_BYTES:
            self.end_frame()

    def end_frame(self) -> None:
        if self.held:
            packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.held))
            self.out.write(packed)
            self.frames.append((len(packed), len(self.held)))
            self.held = bytearray()

    def close(self) -> None:
        self.end_frame()
        places = zstandard.ZstdCompressor().compress(json.dumps(self.places).encode())
        self.out.write(struct.pack("<II", RECORD_MAP, len(places)) + places)
        # The record map is a frame without content, so that offsets add up.
        frames = [*self.frames, (len(places) + 8, 0)]
        self.out.write(struct.pack("<II", SEEK_TABLE, 8 * len(frames) + 9))
        self.out.write(b"".join(struct.pack("<II", *f) for f in frames) + struct.pack("<IBI", len(frames), 0, SEEK_END))
        self.out.close()


class ArchiveReader:
    """Reads one archive, from its seek table."""

    def __init__(self, path: str):
        files, name = store(path)
        self.file = files.open_input_file(name)
        size = self.file.size()
        n, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEK_END:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(8 * n, size - 9 - 8 * n)
        at, self.frames = 0, []
        for packed, _ in struct.iter_unpack("<II", table):
            self.frames.append((at, packed))
            at += packed

    def frame(self, k: int) -> bytes:
        at, packed = self.frames[k]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at))

    def __iter__(self) -> Iterator[dict]:
        for k in range(len(self.frames) - 1):
            data, at = self.frame(k), 0
            while at < len(data):
                record, at = parse_record(data, at)
                yield record

    def get(self, record_id: str) -> dict | None:
        """One record, from its frame alone."""
        at, packed = self.frames[-1]
        places = json.loads(zstandard.ZstdDecompressor().decompress(self.file.read_at(packed - 8, at + 8)))
        if record_id not in places:
            return None
        frame, offset = places[record_id]
        return parse_record(self.frame(frame), offset)[0]


def with_revisits(pages: DataFrame, key: str, payload: Column, least_bytes: int) -> DataFrame:
    """Add record_id, payload, sha1 and refers_to: the largest key of the same payload, null for that one itself."""
    rows = pages.select("*", F.col(key).alias("_key"), F.coalesce(payload, F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    digests = pages.select(F.col(key).alias("_key"), F.coalesce(payload, F.lit("")).cast("binary").alias("payload"))
    same = (digests.select(F.sha1("payload").alias("sha1"), "_key", F.octet_length("payload").alias("n"))
            .groupBy("sha1").agg(F.max("_key").alias("_last"), F.count(F.lit(1)).alias("_copies"), F.max("n").alias("_bytes")))
    rows = attach(rows, same, "sha1", "_copies")
    refers = F.when((F.col("_last") > F.col("_key")) & (F.col("_bytes") >= least_bytes), F.col("_last").cast("string"))
    return rows.withColumns({"record_id": F.coalesce(F.col("_key").cast("string"), F.lit("")), "refers_to": refers})


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", uri: str = "url", payload: str = "html",
                   least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page as a WARC record to archives in `folder`, one for each task.

    Of pages with equal payloads of at least `least_bytes`, that with the largest
    key is a response and the others revisit it. Null payloads are empty, null
    URLs are left out, rows with the same key are all written, and no rows give no archive.
    A row without a key is a response whose record identifier is empty.
    Other columns are ignored.

    Returns one row for each archive: path and n_records. An archive of a task
    that failed or ran twice is in the folder, but not in this list.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, writer, n = f"{folder}/{uuid.uuid4().hex}.warc.zst", None, 0
        for batch in batches:
            for record in batch.to_pylist():
                if writer is None:
                    files, name = store(path)
                    files.create_dir(name.rpartition("/")[0], recursive=True)
                    writer = ArchiveWriter(files.open_output_stream(name, compression=None), date)
                writer.add(record)
                n += 1
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n]})

    rows = with_revisits(pages.select(key, uri, payload), key, F.col(payload), least_bytes)
    rows = rows.select("record_id", F.col(uri).alias("uri"), "payload", "sha1", "refers_to")
    return write_shared(rows.mapInArrow(write, "path string, n_records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the listed archives (column path): record_id, record_type,
    uri, payload (null for revisits), payload_bytes, payload_digest and refers_to."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()), ("payload", pa.binary()),
                            ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.string())])
        for batch in batches:
            for path in batch.column(0).to_pylist():
                held, size = [], 0
                for record in ArchiveReader(path):
                    held.append(record)
                    size += record["payload_bytes"]
                    if size >= 16 * FRAME_BYTES or len(held) == 10_000:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return archives.select("path").repartition(max(archives.count(), 1)).mapInArrow(records, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives in shared storage and read them back."""
    pages = read(spark, folder, "pages", "page_id", "url", "html")
    records = read_archives(write_archives(pages, shared_folder(spark, "warc")))
    return records.select(F.col("record_id").try_cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast("long").alias("refers_to"))
