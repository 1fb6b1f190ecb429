"""Fingerprints of texts by the phrases of a Lempel-Ziv parse.

A text is read from left to right and cut into phrases, each the shortest run
of characters not met as a phrase before. Texts that would compress each other
well share phrases. The lowest hashes of a text's phrase set are its
fingerprint, and two fingerprints tell how much of their phrase sets is shared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

#: Hashes in a fingerprint, of eight hexadecimal digits each.
HASHES = 64


def parse(text: str, known: set[str], at: int = 0, size: int = 1) -> tuple[int, int]:
    """Add the phrases of ``text`` from place ``at`` on to those ``known``, and tell where the last piece begins.

    That piece is a phrase already, or empty, and adds none. A phrase without its
    last character is a phrase too, so the length of the next one can be searched
    from that of the one before (``size``), up or down.
    """
    n = len(text)
    while at < n:
        piece = text[at : at + size]
        if piece in known:
            while piece in known:
                size += 1
                if at + size > n:
                    return at, size
                piece = text[at : at + size]
        else:
            size = len(piece)
            while size > 1 and (shorter := text[at : at + size - 1]) not in known:
                piece = shorter
                size -= 1
        known.add(piece)
        at += size
    return at, size


def phrases(text: str) -> set[str]:
    """The phrases of ``text``."""
    known: set[str] = set()
    parse(text, known)
    return known


def lowest_hashes(found: set[str]) -> np.ndarray:
    """The fingerprint of a set of phrases, in numbers."""
    hashes = pd.util.hash_array(np.array(list(found), dtype=object), categorize=False) >> np.uint64(32)
    return np.unique(hashes)[:HASHES]


def written(hashes: np.ndarray) -> str:
    return hashes.astype(">u4").tobytes().hex()


def fingerprint(text: str) -> str:
    return written(lowest_hashes(phrases(text)))


def common_beginning(a: str, b: str) -> int:
    """How many characters two texts begin with alike."""
    alike, most = 0, min(len(a), len(b))
    while alike < most:
        middle = (alike + most + 1) // 2
        if a[alike:middle] == b[alike:middle]:
            alike = middle
        else:
            most = middle - 1
    return alike


def fingerprints_of_both(a: str, b: str) -> tuple[str, str]:
    """The fingerprints of two texts; what they begin with alike is parsed once."""
    shared: set[str] = set()
    end = parse(a[: common_beginning(a, b)], shared)
    lowest = lowest_hashes(shared)
    out = []
    for text in (a, b):
        known = shared.copy()
        parse(text, known, *end)
        out.append(written(np.union1d(lowest, lowest_hashes(known - shared))[:HASHES]))
    return out[0], out[1]


def likeness(a: str, b: str) -> float:
    """The estimated share of common phrases in all phrases of two texts, from 0 to 1.

    The lowest hashes of both together are a fair sample of all phrases. Two
    texts without phrases are alike.
    """
    x, y = (np.frombuffer(bytes.fromhex(f), ">u4") for f in (a, b))
    both, n = np.unique(np.concatenate([x, y]), return_counts=True)
    return float((n[:HASHES] == 2).mean()) if len(both) else 1.0


def fingerprints():
    """A function from a text column to its fingerprints; null texts are as empty ones."""

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t or "") for t in texts.to_pylist()], pa.string())

    return of


def revision_fingerprints():
    """A function from a text column and one of revised texts to the fingerprints of both, ``before`` and ``after``.

    Costs less than two separate calls, the more the later a text was changed.
    """

    @F.arrow_udf("before string, after string")
    def of(texts: pa.Array, revised: pa.Array) -> pa.Array:
        both = [fingerprints_of_both(a.as_py() or "", b.as_py() or "") for a, b in zip(texts, revised, strict=True)]
        return pa.StructArray.from_arrays([pa.array([pair[i] for pair in both], pa.string()) for i in (0, 1)], ["before", "after"])

    return of


def likenesses():
    """A function from two fingerprint columns to their likeness; null if either is."""

    @F.arrow_udf("double")
    def of(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([None if x is None or y is None else likeness(x, y) for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], pa.float64())

    return of
