"""Packing tokenized documents into sequences of one length with little waste.

The plan is made from the histogram of piece lengths, not from the pieces:
best-fit takes the lengths from long to short and puts all pieces of a length
into the fullest open sequences that have room. Each step fills a run of
sequences in the same way, so the plan is a short list of runs, whatever the
number of pieces. Pieces then take the planned places by their rank among the
pieces of their length.
"""

from __future__ import annotations

import bisect

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histload.llm.common import own_columns, stored


def cut(docs: DataFrame, ids: str, size: int) -> DataFrame:
    """Cut the token column ``ids`` (little-endian 32-bit) into pieces of at most ``size`` tokens.

    Adds ``piece`` (from 0), ``start``, ``length`` and ``piece_ids`` and drops
    ``ids``. The first piece takes what does not fill a whole one. Rows
    without tokens have no piece.
    """
    n = "cast(octet_length(`{0}`) / 4 as bigint)".format(ids)
    head = f"({n} - 1) % {size} + 1"
    pieces = F.expr(
        f"""transform(sequence(0, cast(({n} - 1) div {size} as int)), i -> struct(
            i as piece,
            if(i = 0, 0L, {head} + (i - 1) * {size}L) as start,
            if(i = 0, {head}, {size}L) as length))"""
    )
    found = docs.where(F.octet_length(ids) > 0).withColumn("cut_piece", F.explode(pieces))
    return found.select(
        *[F.col(f"`{c}`") for c in docs.columns if c not in (ids, "piece", "start", "length", "piece_ids")],
        "cut_piece.*",
        F.expr(f"substring(`{ids}`, cast(cut_piece.start * 4 + 1 as int), cast(cut_piece.length * 4 as int))").alias("piece_ids"),
    )


def plan(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit over ``counts`` (pieces by length) into sequences of ``size``.

    Returns runs (length, first rank, first sequence, pieces in each sequence,
    offset of the first), ordered by length and first rank.
    """
    runs, used = [], 0
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of open sequences, as first and number
    sizes: list[int] = []

    def leave(free: int, first: int, n: int) -> None:
        if free and n:
            if free not in room:
                room[free] = []
                bisect.insort(sizes, free)
            room[free].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                free = sizes[at]
                first, n = room[free].pop()
                if not room[free]:
                    del room[free], sizes[at]
            else:
                free = size
                first, n = used, -(-left // (size // length))
                used += n
            each = free // length
            whole = min(n, left // each)
            if whole:
                runs.append((length, rank, first, each, size - free))
                rank += whole * each
                left -= whole * each
                leave(free - each * length, first, whole)
            if whole < n and left:  # the last sequence takes what is left
                runs.append((length, rank, first + whole, left, size - free))
                leave(free - left * length, first + whole, 1)
                whole, left = whole + 1, 0
            leave(free, first + whole, n - whole)
    return sorted(runs)


def pack(pieces: DataFrame, size: int, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset``: a place for every row in sequences of ``size``.

    ``length`` is between 1 and ``size`` in every row. Places in a sequence
    follow each other without gaps from 0. Equal rows take a place each; an
    empty table stays empty.
    """
    kept = F.struct(*own_columns(pieces, "sequence_id", "offset")).alias("pack_piece")  # apart from the names used below
    # Numbered before they are stored: a later scan may split the files in another way.
    rows = stored(pieces.select(kept, F.col(length).cast("long").alias("pack_length"), F.monotonically_increasing_id().alias("pack_row")), "pieces")
    rows = rows.withColumn("pack_part", F.shiftright("pack_row", 33))
    counts = stored(rows.groupBy("pack_part", "pack_length").agg(F.count("*").alias("n")), "piece-counts")
    histogram = {r["pack_length"]: r["n"] for r in counts.groupBy("pack_length").agg(F.sum("n").alias("n")).collect()}  # a row for each length
    runs = np.array(plan(histogram, size) or [(0, 0, 0, 1, 0)], np.int64)
    # Ranks of a length are below 2**40, so length and rank make one sorted key.
    key = (runs[:, 0] << 40) + runs[:, 1]

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        own, rank = np.asarray(lengths), np.asarray(ranks)
        run = runs[np.searchsorted(key, (own << 40) + rank, side="right") - 1]
        since = rank - run[:, 1]
        return pa.StructArray.from_arrays([pa.array(run[:, 2] + since // run[:, 3]), pa.array(run[:, 4] + since % run[:, 3] * own)], ["sequence_id", "offset"])

    before = Window.partitionBy("pack_length").orderBy("pack_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("pack_part", "pack_length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("pack_start"))
    within = Window.partitionBy("pack_part", "pack_length").orderBy("pack_row")
    ranked = rows.withColumn("pack_rank", F.row_number().over(within) - 1).join(starts, ["pack_part", "pack_length"])
    placed = ranked.withColumn("pack_place", place("pack_length", F.col("pack_start") + F.col("pack_rank")))
    return placed.select("pack_piece.*", "pack_place.*")
