"""Groups of documents whose sets of word shingles are nearly equal.

Two sets that are similar enough share their first k shingles, in any order of
all shingles, within a prefix of each that grows by one with k. The order puts
the shingles of frequent passages last, so prefixes hold rare ones. A rare
shingle is indexed alone. Where a shingle stays frequent within the prefixes,
k = 2 is used: documents meet only by a pair of such shingles. Every pair of
documents that meets and whose sketches are close enough is verified on the
full sets, except where both are already known to be in one group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histload.llm.bloom import maybe_among
from histload.llm.common import binaries, shingle_sets, stored
from histload.llm.components import components

#: Frequent shingles that are put last in the order. Which ones they are
#: changes the work, never the result.
LAST = 100_000
#: Hashes, or bytes of text, that a Python worker holds at a time, and rows.
LOT, ROWS = 500_000, 500
#: A shingle in more prefixes than this is indexed in pairs.
FREQUENT = 200
#: Documents of each index entry that all others of it are compared with first.
CENTRES = 8


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, ROWS) for batch in batches for i in range(0, len(batch), ROWS))


def frequent_shingles(docs: DataFrame, text: str, words: int) -> np.ndarray:
    """The hashes of the ``LAST`` most repeated shingles, most frequent first, from all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeated(sets):
            found, n = np.unique(np.concatenate(sets), return_counts=True)
            return pa.record_batch([pa.array(found[n > 2].view(np.int64)), pa.array(n[n > 2])], ["shingle", "n"])

        held, size = [], 0
        for batch in slices(batches):
            for s in shingle_sets(binaries(batch.column(0)), words, LOT):
                held.append(s)
                size += len(s)
                if size > LOT:
                    yield repeated(held)
                    held, size = [], 0
        if held:
            yield repeated(held)

    counted = docs.select(text).mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "shingle").limit(LAST).toPandas()
    return top["shingle"].to_numpy(np.int64).view(np.uint64)


def sketch(s: np.ndarray) -> bytes:
    """Two to four bits for each shingle of a set, and 64 at least: whether the number of shingles that fall into a bit is odd.

    A shingle that only one of two sets has changes one bit, so sketches differ in at most as many bits as sets in shingles.
    """
    bits = 1 << max(2 * len(s) - 1, 63).bit_length()
    odd = np.bincount((s & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def least_apart(x: bytes, y: bytes) -> int:
    """The least number of shingles that only one of two sets has, by their sketches. The longer one is folded to the other's length."""
    short, long = sorted((x, y), key=len)
    folded, size = int.from_bytes(long, "little"), len(long)
    while size > len(short):
        size //= 2
        folded = folded >> 8 * size ^ folded & (1 << 8 * size) - 1
    return (folded ^ int.from_bytes(short, "little")).bit_count()


def describe(docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """Per row: ``id``, the size ``n`` of its set, the set's ``digest`` and ``sketch``, its ``prefix`` for k = 2
    and the last place in the order up to which the prefix holds all of the set (``reach``)."""
    last = frequent_shingles(docs, text, words)
    order = np.argsort(last)
    shared = docs.sparkSession.sparkContext.broadcast((last[order], order))  # at most LAST entries

    def prefix(s: np.ndarray) -> np.ndarray:
        """Places in the order of all shingles, which are below 2**63: by hash, then the frequent ones."""
        hashes, place = shared.value
        places = s >> np.uint64(1)
        if len(hashes):
            at = np.minimum(np.searchsorted(hashes, s), len(hashes) - 1)
            places = np.where(hashes[at] == s, (2**63 - 1 - place[at]).astype(np.uint64), places)
        return np.sort(places)[: len(s) + percent * len(s) // -100 + 2]

    def describe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets(binaries(batch.column(1)), words, LOT))
            prefixes = [prefix(s).view(np.int64) for s in sets]
            yield pa.record_batch(
                [
                    batch.column(0).cast(pa.int64()),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([sketch(s) for s in sets], pa.binary()),
                    pa.array(prefixes, pa.list_(pa.int64())),
                    pa.array([p[-1] if len(p) < len(s) else 2**63 - 1 for p, s in zip(prefixes, sets, strict=True)], pa.int64()),
                ],
                ["id", "n", "digest", "sketch", "prefix", "reach"],
            )

    return docs.select(key, text).mapInArrow(describe_batches, "id long, n long, digest binary, sketch binary, prefix array<long>, reach long")


def possible(common: str, percent: int):
    """Whether sets of ``l_n`` and ``r_n`` shingles can be similar if their prefixes share at most ``common``.

    What the shorter-reaching prefix holds beyond those is missing in the other set.
    """
    needed = f"ceil({percent} * (l_n + r_n) / {100 + percent})"
    missing = lambda n: f"least({n}, {n} - ceil({percent} * {n} / 100) + 2) - ({common}) <= {n} - {needed}"
    return F.expr(f"least(l_n, r_n) * 100 >= greatest(l_n, r_n) * {percent} and coalesce(if(l_reach <= r_reach, {missing('l_n')}, {missing('r_n')}), true)")


def sides(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` twice for a join with themselves, their columns led by ``l_`` and ``r_``."""
    return tuple(rows.select(*[F.col(c).alias(f"{side}_{c}") for c in rows.columns]) for side in "lr")


def met_by_rare(index: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of different groups that share a rare shingle and may share enough.

    ``frequent`` is the number of frequent shingles in a row's prefix, which
    bounds how many of them a pair has in common.
    """
    left, right = sides(index)
    sizes = f"least(l_n, r_n) * 100 >= greatest(l_n, r_n) * {percent}"
    met = left.join(right, F.col("l_token") == F.col("r_token")).where(f"l_id < r_id and l_group <> r_group and {sizes}")
    counted = met.groupBy("l_id", "r_id", "l_n", "r_n", "l_reach", "r_reach", "l_frequent", "r_frequent").agg(F.count("*").alias("single"))
    return counted.where(possible("single + least(l_frequent, r_frequent)", percent)).select(F.col("l_id").alias("a"), F.col("r_id").alias("b"))


def met_by_combinations(frequent: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of different groups that share two frequent shingles and, without a rare one, enough.

    ``frequent`` holds the frequent shingles ``t`` of each row's prefix. Many
    documents that quote one passage have the same ones, so each different
    ``t`` is indexed once, and its documents are told apart only by what
    decides whether a pair is possible: their size and reach. Only the
    documents of possible combinations are paired.
    """
    members = stored(frequent.where("size(t) > 1").withColumn("kind", F.xxhash64("t")).withColumn("shape", F.xxhash64("kind", "n", "reach")), "frequent-shingles")
    kinds = members.groupBy("kind").agg(F.any_value("t").alias("t"))
    pairs_of_t = "flatten(transform(t, (x, i) -> transform(slice(t, i + 2, size(t)), y -> xxhash64(x, y))))"
    left, right = sides(kinds.select("kind", F.explode(F.expr(pairs_of_t)).alias("token")))
    shared = left.join(right, F.col("l_token") == F.col("r_token")).where("l_kind < r_kind").groupBy("l_kind", "r_kind").agg(F.count("*").alias("c"))
    # f shingles make f * (f - 1) / 2 combinations.
    common = shared.select("l_kind", "r_kind", F.expr("ceil((1 + sqrt(1 + 8 * c)) / 2)").alias("common"))
    common = common.union(kinds.select("kind", "kind", F.size("t").cast("long")))
    left, right = sides(members.groupBy("kind", "shape", "n", "reach").agg(F.min("group").alias("low"), F.max("group").alias("high")))
    apart = "(l_kind <> r_kind or l_shape <= r_shape) and least(l_low, r_low) < greatest(l_high, r_high)"
    shapes = stored(common.join(left, "l_kind").join(right, "r_kind").where(F.expr(apart) & possible("common", percent)).select("l_shape", "r_shape"), "possible-shapes")
    left, right = sides(members.select("shape", "id", "group"))
    met = shapes.join(left, "l_shape").join(right, "r_shape").where("l_group <> r_group and (l_shape <> r_shape or l_id < r_id)")
    return met.select(F.least("l_id", "r_id").alias("a"), F.greatest("l_id", "r_id").alias("b"))


def likely(pairs: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that their sketches do not rule out."""

    @F.arrow_udf("boolean")
    def open_(x: pa.Array, y: pa.Array, sizes: pa.Array, others: pa.Array) -> pa.Array:
        found = []
        for p, q, n, m in zip(binaries(x), binaries(y), sizes.to_pylist(), others.to_pylist(), strict=True):
            needed = -(-percent * (n + m) // (100 + percent))
            found.append(least_apart(p, q) <= n + m - 2 * needed)
        return pa.array(found, pa.bool_())

    side = lambda name, sketched, n: described.select(F.col("id").alias(name), F.col("sketch").alias(sketched), F.col("n").alias(n))
    joined = pairs.join(side("a", "x", "n"), "a").join(side("b", "y", "m"), "b")
    return joined.where(open_("x", "y", "n", "m")).select("a", "b")


def full_sets(docs: DataFrame, key: str, text: str, words: int, ids: DataFrame) -> DataFrame:
    """The ``id`` and ``shingles`` of the rows that have one of ``ids``, and of a few others.

    Texts stay where they are read: a Bloom filter tells which are wanted.
    """
    maybe = maybe_among(ids)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batch.filter(maybe(batch.column(2))) for batch in batches):
            found = [s.tobytes() for s in shingle_sets(binaries(batch.column(1)), words, LOT)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.binary())], ["id", "shingles"])

    id_ = F.col(key).cast("long")
    return docs.where(id_.isNotNull()).select(id_.alias("id"), F.col(text).alias("text"), F.xxhash64(id_).alias("hash")).mapInArrow(sets, "id long, shingles binary")


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose ``sets`` share ``percent`` of their union."""

    @F.arrow_udf("boolean")
    def near(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for i in range(0, len(left), ROWS):
            for x, y in zip(binaries(left.slice(i, ROWS)), binaries(right.slice(i, ROWS)), strict=True):
                common = _common(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64))
                found.append(100 * common >= percent * ((len(x) + len(y)) // 8 - common))
        return pa.array(found, pa.bool_())

    side = lambda name, shingles: sets.select(F.col("id").alias(name), F.col("shingles").alias(shingles))
    return pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").where(near("x", "y")).select("a", "b")


def _common(x: np.ndarray, y: np.ndarray) -> int:
    both = np.sort(np.concatenate([x, y]))
    return int((both[1:] == both[:-1]).sum())


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by chains of pairs whose shingle sets share ``percent`` of their union.

    Returns ``key``, ``n_shingles`` and ``component_id`` (the smallest key of
    the group, its own if it has no partner) for every row. A shingle is a run
    of ``words`` words, lower-cased in ASCII; a text with fewer words is one
    shingle, and one without words has none and no partner. Rows with the same
    key count as one document; a null key has no group.
    """
    described = stored(describe(docs, key, text, words, percent), "shingles")
    filled = described.where("n > 0 and id is not null")
    copies = filled.groupBy("digest").agg(F.min("id").alias("a"))
    equal = filled.join(copies, "digest").where("id <> a").select("a", F.col("id").alias("b"))
    first = filled.join(copies.select(F.col("a").alias("id"), "digest"), ["id", "digest"], "left_semi")
    tokens = first.select("id", "n", F.explode("prefix").alias("token"))
    # Most shingles are met once. They are dealt out once, and dropped where they are counted. The
    # frequent ones, which are last in the order, would fill a task each, and are counted before they are dealt out.
    frequent = F.col("token") >= 2**63 - 1 - LAST
    repeated = tokens.where(frequent).groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    rare = tokens.where(~frequent).withColumn("df", F.count("*").over(Window.partitionBy("token"))).where("df > 1")
    entries = stored(tokens.where(frequent).join(repeated, "token").unionByName(rare), "shingle-index")

    near = lambda a, b: f"least({a}, {b}) * 100 >= greatest({a}, {b}) * {percent}"

    def verified(met: DataFrame) -> DataFrame:
        """The links among pairs that met; full sets are made only for documents that may have one."""
        pairs = stored(likely(met.distinct(), described, percent), "near-pairs")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        return stored(linked(pairs, stored(full_sets(docs, key, text, words, wanted), "shingle-sets"), percent), "near-links")

    # First against a few others, which joins most of a large group without comparing all its pairs.
    centres = [F.min(F.struct(F.xxhash64("id", F.lit(i)).alias("draw"), "id", "n")) for i in range(CENTRES)]
    drawn = entries.groupBy("token").agg(F.array(*centres).alias("c")).select("token", F.explode(F.array_distinct(F.transform("c", lambda c: F.struct(c["id"].alias("id"), c["n"].alias("n"))))).alias("centre"))
    met = entries.join(drawn, "token").where(f"id <> centre.id and {near('n', 'centre.n')}")
    links = verified(met.select(F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b")))

    # Then all pairs that are still in different groups.
    groups = stored(components(links), "near-groups").withColumnRenamed("component", "group")
    rows = stored(entries.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id")), "shingle-index")
    apart = rows.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("token")
    left = rows.where("df > 2").join(apart, "token", "left_semi")  # the two of a smaller entry have been compared
    reach = described.groupBy("id", "n").agg(F.when(F.count("*") == 1, F.max("reach")).alias("reach"))  # unknown for repeated keys
    left = left.join(reach, ["id", "n"])
    frequent = left.where(f"df > {FREQUENT}").groupBy("id", "n", "group", "reach").agg(F.sort_array(F.collect_set("token")).alias("t"))
    rare = left.where(f"df <= {FREQUENT}").join(left.groupBy("id").agg(F.count_if(F.expr(f"df > {FREQUENT}")).alias("frequent")), "id")
    met = met_by_rare(rare.select("id", "n", "group", "reach", "frequent", "token"), percent).union(met_by_combinations(frequent, percent))
    links = links.union(verified(met))
    everyone = components(links.union(equal))
    named = described.join(everyone, "id", "left")
    return named.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
