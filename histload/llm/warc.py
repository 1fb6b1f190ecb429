"""Web archives (WARC) as a Spark data source, for reading and writing.

``register(spark)`` once, then ``spark.read.format("warc").load(folder)`` and
``df.write.format("warc").save(folder)``. Files are read by Python workers, from
local folders that all machines share and from the object stores and file
systems that pyarrow knows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage

from histload.llm.common import free_name, own_columns

SCHEMA = "record_id string, record_type string, target_uri string, date string, refers_to string, payload_digest string, payload_bytes long, payload binary"
#: Columns that are headers of a record as they stand.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri", "date": "warc-date", "refers_to": "warc-refers-to"}
#: Bytes of files for a task, where files are smaller.
TASK = 64 << 20
BATCH = 8 << 20


@dataclass
class Files(InputPartition):
    paths: list[str]


@dataclass
class Written(WriterCommitMessage):
    path: str | None


def bare(value: str | None) -> str | None:
    return value[1:-1] if value and value[0] == "<" and value[-1] == ">" else value


def digest_hex(value: str | None) -> str | None:
    """A SHA-1 header as lower-case hexadecimal, from base 32 or as it is."""
    label, _, code = (value or "").partition(":")
    if label.lower() != "sha1":
        return None
    return base64.b32decode(code.upper()).hex() if len(code) == 32 else code.lower()


def headers(stream) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name; a repeated name keeps its first value."""
    found: dict[str, str] = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found.setdefault(name.strip().lower(), value.strip())
    return found


class Reader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.payload = options.get("payload", "true").lower() != "false"
        self.wanted: list[tuple[str, set]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take over equality on header columns; a record that fails is never decoded."""
        for f in filters:
            if isinstance(f, EqualTo | In) and len(f.attribute) == 1 and f.attribute[0] in HEADERS:
                self.wanted.append((f.attribute[0], {f.value} if isinstance(f, EqualTo) else set(f.value)))
            else:
                yield f

    def partitions(self) -> list[Files]:
        """Whole files, the small ones together."""
        system, root = fs.FileSystem.from_uri(self.path)
        info = system.get_file_info(root)
        listed = [info] if info.is_file else system.get_file_info(fs.FileSelector(root))
        parts: list[Files] = []
        room = 0
        for f in sorted((f for f in listed if f.is_file and f.base_name[0] not in "._"), key=lambda f: f.path):
            if f.size > room:
                parts.append(Files([]))
                room = TASK
            parts[-1].paths.append(f.path)
            room -= f.size
        return parts or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(self.path)
        schema = pa.schema([(c, pa.binary() if c == "payload" else pa.int64() if c == "payload_bytes" else pa.string()) for c in columns()])
        rows, size = [], 0
        for path in partition.paths:
            with system.open_input_file(path) as raw:
                stream = io.BufferedReader(gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw)
                for row in self.records(stream, seekable=not path.endswith(".gz")):
                    rows.append(row)
                    size += 500 + len(row["payload"] or b"")
                    if size > BATCH:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    def records(self, stream, seekable: bool) -> Iterator[dict]:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue  # the empty lines after a record
            about = headers(stream)
            left = int(about.get("content-length", 0))
            row = {c: bare(about.get(h)) for c, h in HEADERS.items()}
            if all(row[c] in values for c, values in self.wanted):
                http = about.get("content-type", "").startswith("application/http")
                block = io.BytesIO(stream.read(left)) if self.payload or http else None
                left = 0 if block else left
                length = int(about.get("content-length", 0))
                if http:
                    block.readline()
                    inner = headers(block)
                    length = int(inner.get("content-length", length - block.tell()))
                full = self.payload and row["record_type"] != "revisit"
                yield row | {"payload_digest": digest_hex(about.get("warc-payload-digest")), "payload_bytes": length, "payload": block.read() if full else None}
            if seekable:
                stream.seek(left, io.SEEK_CUR)
            while left > 0 and not seekable:
                left -= len(stream.read(min(left, 1 << 20))) or left


class Writer(DataSourceArrowWriter):
    """Writes a file for each task, seen by readers once all are complete."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"].rstrip("/")
        self.gzip = options.get("compression", "gzip") == "gzip"

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        system, root = fs.FileSystem.from_uri(self.path)
        name = f"part-{uuid.uuid4().hex}.warc" + ".gz" * self.gzip
        out = None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    system.create_dir(f"{root}/_unfinished", recursive=True)
                    out = system.open_output_stream(f"{root}/_unfinished/{name}", compression=None)
                record = render(row)
                out.write(gzip.compress(record, 4, mtime=0) if self.gzip else record)
        if out:
            out.close()
        return Written(name if out else None)

    def commit(self, messages: list[Written | None]) -> None:
        system, root = fs.FileSystem.from_uri(self.path)
        system.create_dir(root, recursive=True)
        for m in messages:
            if m and m.path:
                system.move(f"{root}/_unfinished/{m.path}", f"{root}/{m.path}")

    def abort(self, messages: list[Written | None]) -> None:
        system, root = fs.FileSystem.from_uri(self.path)
        for m in messages:
            if m and m.path:
                system.delete_file(f"{root}/_unfinished/{m.path}")


def render(row: dict) -> bytes:
    """A record of an HTTP response, or of a revisit, which leaves the payload out."""
    payload = row["payload"] or b""
    inner = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = inner + (payload if row["record_type"] != "revisit" else b"")
    about = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": row.get("date") or "1970-01-01T00:00:00Z",
        "WARC-Target-URI": row.get("target_uri"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "WARC-Refers-To": f"<{row['refers_to']}>" if row.get("refers_to") else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if row["record_type"] == "revisit" else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {' '.join(v.split())}\r\n" for k, v in about.items() if v)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def columns() -> list[str]:
    return [c.split()[0] for c in SCHEMA.split(", ")]


class WebArchive(DataSource):
    """Records of the WARC files of a folder, or of one file.

    With the option ``payload`` set to ``false`` no payload is decoded. A
    record without payload, such as a revisit, has a null one.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> Reader:
        return Reader(self.options)

    def writer(self, schema, overwrite: bool) -> Writer:
        return Writer(self.options)


def register(spark: SparkSession) -> None:
    """Make the format known to a session and let Spark hand filters to it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WebArchive)


def mark_revisits(pages: DataFrame, key: str, payload: str, least: int = 1000) -> DataFrame:
    """Tell pages that repeat a payload from the one that keeps it.

    Of pages with equal payloads of at least ``least`` bytes, the one with the
    largest ``key`` is the response and the others revisit it. Adds
    ``record_type`` and ``original``, the response's key for revisits, which
    replace columns of these names; all others stay, whatever their names.
    """
    by, first = free_name(pages, "revisit_digest"), free_name(pages, "first_key")
    digest = F.when(F.octet_length(payload) >= least, F.sha1(payload))
    marked = pages.withColumn(by, digest)
    kept = marked.where(F.col(by).isNotNull()).groupBy(by).agg(F.max(key).alias(first), F.count("*").alias("n")).where("n > 1")
    joined = marked.join(kept.drop("n"), by, "left")
    again = F.col(first).isNotNull() & (F.col(key).isNull() | (F.col(key) < F.col(first)))
    return joined.select(*own_columns(pages, "record_type", "original"), F.when(again, "revisit").otherwise("response").alias("record_type"), F.when(again, F.col(first)).alias("original"))
