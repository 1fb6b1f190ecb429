"""Files of compressed token ids, as a Spark data source.

A table of documents and their tokens, sorted by key over its partitions, becomes
one file for each partition. A file is a row of blocks of up to a million ids.
Each block is coded anew (``id_coder``) and carries a checksum of its ids, so a
damaged one is noticed and spoils no other. Long documents continue in the next
block. The list of files, which ends the write, says in which order they follow
each other and how many ids precede each, so all can be read at the same time.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from histload.llm import id_coder
from histload.llm.common import tasks_for

SCHEMA = "key long, start long, ids binary"
LIST = "files.json"
#: Ids in a block, at most, and bytes of ids in a batch of rows read.
BLOCK, BATCH = 1 << 20, 16 << 20
#: Before each block: pieces, ids, ids of the alphabet, bytes of the table of pieces and of the coded ids, checksum of the ids.
HEAD = struct.Struct("<6I")
#: A piece of a document: its key, its ids, and whether the key is null (1) and the document goes on (2).
PIECE = np.dtype([("key", "<i8"), ("ids", "<u4"), ("marks", "u1")])


class Damaged(ValueError):
    """A block's ids do not have their checksum."""


@dataclass
class File(InputPartition, WriterCommitMessage):
    """A file, the ids in it and before it, and the first key."""

    name: str | None
    ids: int = 0
    start: int = 0
    first: int | None = None


def block(pieces: list[tuple[int | None, np.ndarray, bool]], alphabet: int) -> bytes:
    """A block of document pieces: key, ids, and whether the document goes on."""
    table = np.array([(k or 0, len(ids), (k is None) + 2 * more) for k, ids, more in pieces], PIECE)
    ids = np.concatenate([p[1] for p in pieces])
    about, coded = zlib.compress(table.tobytes(), 1), id_coder.encode(ids, alphabet)
    return HEAD.pack(len(pieces), len(ids), alphabet, len(about), len(coded), zlib.crc32(ids.astype("<u4").tobytes())) + about + coded


def blocks(stream) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pieces and ids of each block of a file."""
    while head := stream.read(HEAD.size):
        _, n, alphabet, about, coded, checksum = HEAD.unpack(head)
        table = np.frombuffer(zlib.decompress(stream.read(about)), PIECE)
        ids = id_coder.decode(stream.read(coded), n, alphabet).astype("<u4")
        if zlib.crc32(ids.tobytes()) != checksum:
            raise Damaged("the ids of a block do not have their checksum")
        yield table, ids


class Writer(DataSourceArrowWriter):
    """Writes a file for each task; readers see only those of the list written at the end."""

    def __init__(self, options: dict[str, str]):
        self.path = options["path"].rstrip("/")
        self.alphabet = int(options["alphabet"])

    def write(self, batches: Iterator[pa.RecordBatch]) -> File:
        system, root = fs.FileSystem.from_uri(self.path)
        file, out, held, room = File(None), None, [], BLOCK
        for batch in batches:
            for key, tokens in zip(batch.column("key").to_pylist(), batch.column("ids"), strict=True):
                if out is None:
                    file = File(f"part-{uuid.uuid4().hex}.ids", first=key)
                    system.create_dir(root, recursive=True)
                    out = system.open_output_stream(f"{root}/{file.name}", compression=None)
                ids = np.frombuffer(tokens.as_buffer() or b"", "<u4")
                file.ids += len(ids)
                while len(ids) > room:
                    out.write(block([*held, (key, ids[:room], True)], self.alphabet))
                    ids, held, room = ids[room:], [], BLOCK
                held.append((key, ids.copy(), False))
                room -= len(ids)
        if out:
            out.write(block(held, self.alphabet))
            out.close()
        return file

    def commit(self, messages: list[File | None]) -> None:
        """List the files by their first keys: a row for each task, nulls first."""
        system, root = fs.FileSystem.from_uri(self.path)
        files = sorted((m for m in messages if m and m.name), key=lambda m: (m.first is not None, m.first or 0))
        system.create_dir(root, recursive=True)
        with system.open_output_stream(f"{root}/{LIST}", compression=None) as out:
            out.write(json.dumps([[f.name, f.ids] for f in files]).encode())

    def abort(self, messages: list[File | None]) -> None:
        system, root = fs.FileSystem.from_uri(self.path)
        for m in messages:
            if m and m.name:
                system.delete_file(f"{root}/{m.name}")


class Reader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"].rstrip("/")

    def partitions(self) -> list[File]:
        system, root = fs.FileSystem.from_uri(self.path)
        files, start = [], 0
        with system.open_input_stream(f"{root}/{LIST}", compression=None) as listed:
            for name, ids in json.loads(listed.read()):
                files.append(File(name, ids, start))
                start += ids
        return files or [File(None)]

    def read(self, file: File) -> Iterator[pa.RecordBatch]:
        if file.name is None:
            return
        system, root = fs.FileSystem.from_uri(self.path)
        schema = pa.schema([("key", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
        keys, starts, tokens, size, at = [], [], [], 0, file.start
        begun: list[bytes] = []
        with system.open_input_stream(f"{root}/{file.name}", compression=None) as stream:
            for table, ids in blocks(stream):
                end = np.cumsum(table["ids"].astype(np.int64))
                for key, marks, i, j in zip(table["key"].tolist(), table["marks"].tolist(), (end - table["ids"]).tolist(), end.tolist(), strict=True):
                    begun.append(ids[i:j].tobytes())
                    if marks & 2:
                        continue
                    whole, begun = b"".join(begun), []
                    keys.append(None if marks & 1 else key)
                    starts.append(at)
                    tokens.append(whole)
                    at += len(whole) // 4
                    size += len(whole)
                    if size > BATCH:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip((keys, starts, tokens), schema.types, strict=True)], schema=schema)
                        keys, starts, tokens, size = [], [], [], 0
        yield pa.record_batch([pa.array(c, t) for c, t in zip((keys, starts, tokens), schema.types, strict=True)], schema=schema)


class TokenFiles(DataSource):
    """Documents' token ids: ``key``, ``start`` (the ids of all documents before it) and ``ids`` (little-endian
    unsigned 32-bit numbers). To write, the option ``alphabet`` says below which number all ids are."""

    @classmethod
    def name(cls) -> str:
        return "tokens"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> Reader:
        return Reader(self.options)

    def writer(self, schema, overwrite: bool) -> Writer:
        return Writer(self.options)


def write(docs: DataFrame, key: str, text: str, encode, alphabet: int, folder: str) -> None:
    """Write the tokens of all ``docs``, made by ``encode`` from their texts, to the new ``folder`` in the order of ``key``.

    Rows with a null key come first. Those with equal keys are all kept, in any order. An empty table gives no files.
    """
    docs.sparkSession.dataSource.register(TokenFiles)
    rows = docs.select(F.col(f"`{key}`").cast("long").alias("key"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange(tasks_for(docs), "key").sortWithinPartitions("key")
    ordered.select("key", encode("text").alias("ids")).write.format("tokens").option("alphabet", alphabet).mode("append").save(folder)


def read(spark: SparkSession, folder: str) -> DataFrame:
    spark.dataSource.register(TokenFiles)
    return spark.read.format("tokens").load(folder)
