"""Pieces that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histload.session import run_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Cuts the lineage: what follows reads files that survive lost executors,
    and several uses do not compute ``df`` again.
    """
    path = run_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tasks_for(df: DataFrame) -> int:
    """The session's number of shuffle partitions, for explicit repartitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, longer by underscores where ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def own_columns(df: DataFrame, *left_out: str) -> list:
    """The columns of ``df`` without those ``left_out``, whatever their names hold."""
    skipped = {c.lower() for c in left_out}
    return [F.col(f"`{c}`") for c in df.columns if c.lower() not in skipped]


def text_or_empty(name: str):
    return F.coalesce(F.col(name), F.lit(""))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all ``texts``, in order, and the number of words of each.

    Words are separated by ASCII white space; A to Z count as lower case.
    """
    split = [t.lower().split() for t in texts]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    words = np.empty(int(counts.sum()), dtype=object)
    at = 0
    for some in split:
        words[at : at + len(some)] = some
        at += len(some)
    return pd.util.hash_array(words, categorize=False), counts


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (the finalizer of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def shingle_sets(texts: list[bytes], words: int, at_once: int = 3_000_000) -> Iterator[np.ndarray]:
    """The shingle set of each text, made from about ``at_once`` bytes of text at a time."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size > at_once:
            yield from _shingle_sets(held, words)
            held, size = [], 0
    yield from _shingle_sets(held, words)


def _shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``words`` words.

    A text with fewer words has its whole word sequence as its only shingle;
    one without words has none.
    """
    hashes, counts = word_hashes(texts)
    ends = np.cumsum(counts)
    rolled = np.zeros(len(hashes), np.uint64)
    for k in range(min(words, len(hashes))):
        full = len(hashes) - k
        rolled[:full] = mix(rolled[:full] + hashes[k:] + np.uint64(k + 1))
    sets = []
    for end, n in zip(ends.tolist(), counts.tolist(), strict=True):
        if n >= words:
            sets.append(np.unique(rolled[end - n : end - words + 1]))
        elif n:
            short = np.uint64(n)
            for h in hashes[end - n : end]:
                short = mix(np.array([short ^ h]))[0]
            sets.append(np.array([short], np.uint64))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def texts_of(column: pa.Array) -> Iterator[str | None]:
    """The texts of a column one by one, so that the others are held once."""
    return (x.as_py() for x in column)


def bytes_of(column: pa.Array) -> Iterator[bytes]:
    """A text or binary column as bytes, one by one, nulls as empty."""
    return (b"" if (held := x.as_buffer()) is None else held.to_pybytes() for x in column)


def column_of(values: Iterable[bytes | None], kind: pa.DataType) -> pa.Array:
    """A column of type ``kind`` (text or binary) from values in bytes, which are not held besides it."""
    whole, ends, there = bytearray(), [0], []
    for value in values:
        whole += value or b""
        ends.append(len(whole))
        there.append(value is not None)
    valid = None if all(there) else pa.array(there).buffers()[1]
    return pa.Array.from_buffers(kind, len(there), [valid, pa.array(ends, pa.int32()).buffers()[1], pa.py_buffer(whole)])


def binaries(column: pa.Array) -> list[bytes]:
    """A text or binary column as bytes, nulls as empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else pa.binary()
    return [x or b"" for x in column.cast(kind).to_pylist()]
