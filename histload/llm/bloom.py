"""Bloom filters over a column of hashes: which rows are worth shuffling.

Each hash falls into two slots. A filter holds a bit for each slot and is small
enough for every task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slots for each hash, and all of them at most (64 MB of bits). In larger tables slots are shared more
#: often, so more rows pass that need not; results stay the same.
ROOM, SLOTS = 16, 1 << 29
#: Bits in a piece of the merged filter, as Spark's bitmap functions make them.
PIECE = 1 << 15


def slots_for(hashes: DataFrame, most: int = SLOTS) -> int:
    return min(1 << max(ROOM * hashes.count() - 1, 1).bit_length(), most)


def places(hash: str, slots: int) -> Column:
    """The slots of a hash, one to a row."""
    return F.explode(F.array(*[F.shiftrightunsigned(hash, by).bitwiseAND(slots - 1) for by in (0, 32)]))


def bits_of(met: DataFrame, slots: int) -> np.ndarray:
    """A bit for each slot: whether the column ``slot`` of ``met`` has it."""
    position = F.col("slot").bitwiseAND(PIECE - 1)
    pieces = met.groupBy(F.shiftright("slot", 15).alias("piece")).agg(F.bitmap_construct_agg(position).alias("bits"))
    out = np.zeros(-(-slots // PIECE) * PIECE // 8, np.uint8)
    for r in pieces.toLocalIterator():  # SLOTS bits at most
        out[r["piece"] * PIECE // 8 :][: len(r["bits"])] = np.frombuffer(r["bits"], np.uint8)
    return out


def in_both(spark, bits: np.ndarray, slots: int):
    """A function from an array of hashes to whether both their slots are set, for use within tasks."""
    shared = spark.sparkContext.broadcast(bits)

    def maybe(column: pa.Array) -> pa.Array:
        bits, h = shared.value, np.asarray(column).view(np.uint64)
        places = [(h >> np.uint64(by) & np.uint64(slots - 1)).astype(np.int64) for by in (0, 32)]
        return pa.array(np.logical_and(*[bits[at >> 3] >> (at & 7) & 1 for at in places]))

    return maybe


def maybe_among(ids: DataFrame):
    """A function for use within tasks, from an array of hashes (``xxhash64``) to whether they may be those of the column ``id`` of ``ids``.

    It is wrong about few of the others.
    """
    hashes = ids.select(F.xxhash64("id").alias("hash"))
    slots = slots_for(hashes)
    return in_both(ids.sparkSession, bits_of(hashes.select(places("hash", slots).alias("slot")), slots), slots)
