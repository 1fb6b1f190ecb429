"""Documents resampled towards the wording of a target corpus.

Texts are described by how often their words and word pairs fall into each of
10,000 buckets. What a bucket gains a document is the logarithm of its share in
the target over its share in all documents, in thousandths. A document's weight
is the mean gain of its words and pairs.

Weights are exact sums of whole numbers, taken bit by bit: a document's counts
are laid out as planes of 10,000 bits, one for each binary digit, and so are the
gains. Where a plane of counts and one of gains are both set, their digits'
values multiply, so each pair of planes takes one AND and one count of bits.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from histload.llm.common import binaries, stored, text_or_empty

BUCKETS = 10_000
#: Letters, digits and everything beyond ASCII make words, in lower case; the rest parts them.
LETTERS = bytes(b | 32 if chr(b).isalpha() and b < 128 else b if chr(b).isdigit() and b < 128 or b > 127 else 32 for b in range(256))
#: Words whose checksums a Python worker remembers, and longest words whose pairs are worked out side by side.
REMEMBERED, LONGEST = 500_000, 48


def _shifts() -> np.ndarray:
    """What CRC-32 makes of a checksum when 0 to ``LONGEST`` + 1 zero bytes follow, by each of its four bytes.

    A checksum is linear in the one before, so the parts are combined by XOR.
    """
    of_byte = np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], np.uint64)
    tables = np.zeros((LONGEST + 2, 4, 256), np.uint64)
    for k in range(4):
        now = np.arange(256, dtype=np.uint64) << np.uint64(8 * k)
        for length in range(LONGEST + 2):
            tables[length, k] = now
            now = (now >> np.uint64(8)) ^ of_byte[(now & np.uint64(255)).astype(np.int64)]
    return tables


class Words(dict):
    """The CRC-32 of words met before and, 32 bits further up, of the same words after a space."""

    def __init__(self):
        super().__init__()
        self.shifts = _shifts()

    def __missing__(self, word: bytes) -> int:
        known = zlib.crc32(word) | zlib.crc32(b" " + word) << 32
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) <= LONGEST:
            self[word] = known
        return known

    def buckets(self, text: bytes) -> tuple[np.ndarray, int]:
        """The buckets of all words and word pairs of ``text``, and the number of words."""
        words = text.translate(LETTERS).split()
        n = len(words)
        if not n:
            return np.empty(0, np.int64), 0
        sums = np.fromiter(map(self.__getitem__, words), np.uint64, n)
        alone, spaced = sums & np.uint64(0xFFFFFFFF), sums[1:] >> np.uint64(32)
        # The checksum of "a b" is that of "a", carried on over the length of " b", XOR that of " b".
        sizes = np.fromiter(map(len, words[1:]), np.int64, n - 1) + 1
        before = alone[:-1]
        pairs = spaced.copy()
        for k in range(4):
            pairs ^= self.shifts[np.minimum(sizes, LONGEST + 1), k, (before >> np.uint64(8 * k) & np.uint64(255)).astype(np.int64)]
        for i in np.flatnonzero(sizes > LONGEST + 1):
            pairs[i] = zlib.crc32(b" " + words[i + 1], int(before[i]))
        return np.concatenate([alone, pairs]).astype(np.int64) % BUCKETS, n


def planes(numbers: np.ndarray) -> np.ndarray:
    """The binary digits of whole numbers from 0, a plane for each digit, 64 numbers to a word."""
    digits = max(int(numbers.max()).bit_length(), 1)
    bits = (numbers[None, :] >> np.arange(digits)[:, None] & 1).astype(np.uint8)
    packed = np.packbits(bits, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


class Gains:
    """Gains of all buckets as planes, those above zero and those below apart."""

    def __init__(self, gains: np.ndarray):
        self.sides = [(1, planes(np.maximum(gains, 0))), (-1, planes(np.maximum(-gains, 0)))]

    def total(self, counts: np.ndarray) -> int:
        """The sum of the gains, each taken as often as ``counts`` says."""
        total = 0
        for i, plane in enumerate(planes(counts)):
            for sign, side in self.sides:
                met = np.bitwise_count(side & plane).sum(axis=1, dtype=np.int64).tolist()
                total += sign * sum(n << (i + j) for j, n in enumerate(met))
        return total


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many words and word pairs of all ``texts`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, total = Words(), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for t in binaries(batch.column(0)):
                total += np.bincount(words.buckets(t)[0], minlength=BUCKETS)
        met = np.flatnonzero(total)
        yield pa.record_batch([pa.array(met), pa.array(total[met])], ["bucket", "n"])

    summed = texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(BUCKETS, np.int64)
    for r in summed.collect():  # a row for each bucket
        out[r["bucket"]] = r["n"]
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of each bucket's share in ``target`` over that in ``source``, rounded down.

    Every bucket counts once more than it was met.
    """
    of_source, of_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * of_source / ((s + 1) * of_target))) for s, t in zip(source.tolist(), target.tolist(), strict=True)])


def weighted(docs: DataFrame, gain: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``words``, ``n_features`` (words and word pairs) and ``weight``, their mean gain rounded down (0 without any)."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)  # a number for each bucket

    @F.arrow_udf("words long, n_features long, weight long")
    def weigh(texts: pa.Array) -> pa.Array:
        words, own = Words(), Gains(shared.value)
        out = []
        for t in binaries(texts):
            found, n = words.buckets(t)
            out.append((n, len(found), own.total(np.bincount(found, minlength=BUCKETS)) // len(found) if n else 0))
        columns = np.array(out, np.int64).reshape(-1, 3).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], ["words", "n_features", "weight"])

    added = ("words", "n_features", "weight", "weighed")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    return docs.select(*kept, weigh(text_or_empty(text)).alias("weighed")).select(*[c for c in docs.columns if c not in added], "weighed.*")


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 25, seed: int = 7, least_words: int = 20) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words``, the likelier the more their words are those of ``target``.

    Returns for every row ``key``, ``n_features``, ``weight``, ``score`` and
    ``rank``. A score is the weight and a random part (Gumbel noise, which makes
    the highest scores a sample without replacement) that depends on the key and
    ``seed`` alone. Ranks count the drawn documents from 1 by falling score and,
    among equal scores, rising key; they are null for all others. Null texts have
    no words. Rows with a null key have no score and are never drawn; those with
    equal keys are drawn each.
    """
    gain = gains(bucket_counts(docs, text), bucket_counts(target, text))
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((chance + 0.5) / 4294967296.0)))
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    weighed = weighted(rows, gain).select("key", "words", "n_features", "weight", (F.col("weight") + noise).cast("long").alias("score"))
    scored = stored(weighed, "importance").withColumn("fit", F.col("key").isNotNull() & (F.col("words") >= least_words))

    # Scores lie within some 60,000 of each other, so this table stays small.
    counts = scored.where("fit").groupBy("score").agg(F.count("*").alias("n"))
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = counts.select("score", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("before"), F.floor(F.sum("n").over(everyone) * percent / 100).alias("drawn"))
    before = before.where("before < drawn")
    placed = scored.join(F.broadcast(before), "score", "left")
    near = F.col("fit") & F.col("drawn").isNotNull()
    # Noise spreads the documents: of all keys, fewer than one in 2,700 can have the same score.
    rank = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("key", "n_features"))
    ranked = placed.where(near).withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= F.col("drawn"), F.col("rank")))
    others = placed.where(~near).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(others).select(F.col("key").alias(key), "n_features", "weight", "score", "rank")
