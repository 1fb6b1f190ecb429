"""Near copies among embedding vectors, found by product quantisation.

Vectors belong to the inverted list of the nearest coarse centroid and are
described by codes of what remains, one code for each subspace. A vector looks
through its own list and those whose border is at most half as far as a link can
reach, so that at least one of two linked vectors looks through the other's list,
rules most vectors out by distances looked up from their codes, and compares
the rest by their exact cosine. The distance of a vector to its own codes is
kept with it, so that ruling out never loses a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histload.llm.common import stored
from histload.llm.components import components

#: Vectors that centroids and codes are fitted on, at most.
SAMPLE = 20_000
#: Vectors to a list, list entries or visitors to a task's block, and codes to a subspace.
LIST, BLOCK, CODES = 2_000, 2_000, 64


def centroids(x: np.ndarray, k: int, turns: int = 8, seed: int = 5) -> np.ndarray:
    """Plain k-means. Fewer distinct rows than ``k`` give fewer centroids."""
    x = np.asarray(x, np.float64)
    found = np.unique(x[np.random.default_rng(seed).permutation(len(x))[:k]], axis=0)
    for _ in range(turns):
        near = nearest(x, found)
        sums = np.zeros_like(found)
        np.add.at(sums, near, x)
        n = np.bincount(near, minlength=len(found))
        found[n > 0] = sums[n > 0] / n[n > 0, None]
    return found


def squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``x`` to all of ``y``."""
    return np.maximum((x**2).sum(1)[:, None] + (y**2).sum(1) - 2 * x @ y.T, 0)


def nearest(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.concatenate([squares(x[i : i + 4096], y).argmin(1) for i in range(0, len(x), 4096)]) if len(x) else np.empty(0, np.int64)


@dataclass
class Quantiser:
    """Coarse centroids and, for each subspace (a slice of the dimensions), its codes."""

    coarse: np.ndarray
    spaces: list[tuple[int, int]]
    codes: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Quantiser:
        coarse = centroids(sample, lists)
        rest = sample - coarse[nearest(sample, coarse)]
        edges = np.linspace(0, sample.shape[1], min(8, sample.shape[1]) + 1).astype(int).tolist()
        spaces = list(zip(edges[:-1], edges[1:], strict=True))
        return cls(coarse, spaces, [centroids(rest[:, i:j], CODES) for i, j in spaces])

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The codes of each row and its distance to what they stand for."""
        found = np.stack([nearest(rest[:, i:j], c) for (i, j), c in zip(self.spaces, self.codes, strict=True)], 1)
        near = np.concatenate([c[found[:, k]] for k, c in enumerate(self.codes)], 1)
        return found.astype(np.uint8), np.sqrt(((rest - near) ** 2).sum(1))

    def distances(self, rest: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Squared distances of uncoded rows to coded ones, summed from a table for each subspace."""
        return sum(squares(rest[:, i:j], c)[:, codes[:, k]] for k, ((i, j), c) in enumerate(zip(self.spaces, self.codes, strict=True)))


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer pairs that connect the same ids: each id and the smallest it reaches."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = at[: len(a)], at[len(a) :]
    root = np.arange(len(ids))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, root[x], low)
        np.minimum.at(new, root[y], low)
        new = new[new[root]]
        if (new == root).all():
            return ids, ids[root]
        root = new


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``.

    Returns for every row ``key``, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest key it reaches) and ``kept``, true for one
    row of each component. Null labels, null or zero vectors and vectors with
    null or non-finite components link with nothing, nor do vectors of
    different length. Equal vectors are compared once and counted.
    """
    spark = vectors.sparkSession
    numbers = F.transform(vector, lambda v: v.cast("double"))
    fit = F.forall(numbers, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(numbers, lambda v: v != 0)
    rows = stored(vectors.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.when(fit & F.col(label).isNotNull(), numbers).alias("v")), "vectors")
    usable = rows.where("v is not null and id is not null")
    distinct = stored(usable.groupBy("label", "v").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    n, width = distinct.agg(F.count("*"), F.max(F.size("v"))).first()
    if not n:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))

    def matrix(column: pa.Array) -> np.ndarray:
        """Unit vectors, the shorter ones filled up with zeros."""
        held = column.to_pylist()
        out = np.zeros((len(held), width))
        for i, v in enumerate(held):
            out[i, : len(v)] = v
        out /= np.abs(out).max(1, keepdims=True) if len(out) else 1  # keeps squares of huge components finite
        return out / np.sqrt((out**2).sum(1, keepdims=True))

    drawn = distinct.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").toArrow()
    quantiser = spark.sparkContext.broadcast(Quantiser.fit(matrix(drawn.column(0)), int(np.clip(n // LIST, 1, SAMPLE // 4))))  # bounded by SAMPLE
    far = np.sqrt(2 - 2 * cosine)
    fields = "label {0}, size int, list int, visits boolean, id long, copies long, own int, visited array<int>, unit binary".format(rows.schema["label"].dataType.simpleString())

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coarse = quantiser.value.coarse
        apart = np.sqrt(squares(coarse, coarse)) + 1e-12
        for whole in batches:
            for at in range(0, len(whole), 2000):
                batch = whole.slice(at, 2000)
                unit = matrix(batch.column("v"))
                to = squares(unit, coarse)
                own = to.argmin(1)
                beyond = (to - to[np.arange(len(to)), own][:, None]) / (2 * apart[own])
                row, lists = np.nonzero((beyond <= far / 2 + 1e-9) | (np.arange(len(coarse)) == own[:, None]))
                take = pa.array(np.concatenate([np.arange(len(unit)), row]))
                both = np.concatenate([own, lists]).astype(np.int32)
                binary = pa.array([u.tobytes() for u in unit], pa.binary())
                size = pa.array([len(v) for v in batch.column("v").to_pylist()], pa.int32())
                visits = pa.array(np.arange(len(both)) >= len(unit))
                ends = np.searchsorted(row, np.arange(len(unit) + 1)).astype(np.int32)
                visited = pa.ListArray.from_arrays(pa.array(ends), pa.array(lists.astype(np.int32)))
                columns = [batch.column("label").take(take), size.take(take), pa.array(both), visits, batch.column("id").take(take), batch.column("copies").take(take)]
                columns += [pa.array(own.astype(np.int32)).take(take), visited.take(pa.array([*range(len(unit)), *[None] * len(row)], pa.int64())), binary.take(take)]
                yield pa.record_batch(columns, ["label", "size", "list", "visits", "id", "copies", "own", "visited", "unit"])

    entries = stored(distinct.mapInArrow(assign, fields), "vector-lists")
    place = ["label", "size", "list"]
    blocks = entries.groupBy(*place).agg(
        F.ceil(F.count_if(~F.col("visits")) / BLOCK).cast("int").alias("rows"), F.ceil(F.count_if(F.col("visits")) / BLOCK).cast("int").alias("columns")
    )
    spread = entries.join(blocks.where("rows > 0 and columns > 0"), place)
    own_row, own_column = F.pmod(F.xxhash64("id"), "rows").cast("int"), F.pmod(F.xxhash64("id"), "columns").cast("int")
    spread = spread.withColumn("other", F.explode(F.when(F.col("visits"), F.sequence(F.lit(0), F.col("rows") - 1)).otherwise(F.sequence(F.lit(0), F.col("columns") - 1))))
    spread = spread.withColumns({"row": F.when(F.col("visits"), F.col("other")).otherwise(own_row), "column": F.when(F.col("visits"), own_column).otherwise(F.col("other"))})

    def compare(block: pa.Table) -> pa.Table:
        unit = np.frombuffer(b"".join(block.column("unit").to_pylist()), np.float64).reshape(-1, width)
        visits, ids, copies = (np.asarray(block.column(c).combine_chunks().to_numpy(zero_copy_only=False)) for c in ("visits", "id", "copies"))
        own = quantiser.value
        home = np.asarray(block.column("own"))
        back = np.zeros((len(unit), len(own.coarse)), bool)  # the lists that a listed vector visits itself
        looked = block.column("visited").to_pylist()
        for i in np.flatnonzero(~visits):
            back[i, looked[i]] = True
        rest = unit - own.coarse[block.column("list")[0].as_py()]
        listed = np.flatnonzero(~visits)
        codes, error = own.encode(rest[listed])
        a, b = [], []
        asked = np.flatnonzero(visits)
        for at in range(0, len(asked), 256):
            some = asked[at : at + 256]
            x, y = np.nonzero(own.distances(rest[some], codes) <= (far + error + 1e-6) ** 2)
            x, y = some[x], listed[y]
            near = np.concatenate([np.einsum("ij,ij->i", unit[x[i : i + 20_000]], unit[y[i : i + 20_000]]) for i in range(0, len(x), 20_000)] or [np.empty(0)]) >= cosine
            a.append(x[near & (ids[x] != ids[y])])
            b.append(y[near & (ids[x] != ids[y])])
        a, b = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (a, b))
        once = ~back[b, home[a]]  # found from this side only, so counted for both here
        linked = (np.bincount(a, copies[b], len(ids)) + np.bincount(b[once], copies[a[once]], len(ids))).astype(np.int64)
        some = np.flatnonzero(linked)
        left, right = forest(ids[a], ids[b])
        return pa.table({"a": np.concatenate([ids[some], left]), "b": np.concatenate([ids[some], right]), "n": np.concatenate([linked[some], np.zeros(len(left), np.int64)])})

    found = stored(spread.select(*place, "row", "column", "visits", "id", "copies", "own", "visited", "unit").groupBy(*place, "row", "column").applyInArrow(compare, "a long, b long, n long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    groups = components(found.select("a", "b"))
    firsts = distinct.select("label", "v", F.col("id").alias("first"), "copies").join(counts, "first", "left").join(groups.withColumnRenamed("id", "first"), "first", "left")
    named = rows.join(firsts, ["label", "v"], "left")
    group = F.coalesce("component", "first", "id")
    links = F.when(F.col("id").isNull() | F.col("first").isNull(), 0).otherwise(F.coalesce("n", F.lit(0)) + F.col("copies") - 1)
    return named.select(F.col("id").alias(key), links.cast("long").alias("n_links"), group.alias("component_id"), F.coalesce(F.col("id") == group, F.lit(True)).alias("kept"))
