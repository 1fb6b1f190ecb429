"""Removing passages that an earlier document already holds, byte for byte.

All strings of ``LENGTH`` bytes are put in an order that brings equal ones
together, and neighbours are compared, as along a suffix array read to that
depth. Suffixes are not sorted whole. Each string holds a sampled eight-byte
word at the same offset wherever it occurs: the one with the lowest hash. That
word deals the strings out to tasks, in windows of neighbours that share it.
Within a task three words make a name, three names the next one, and the names
are sorted.

Frequent words are sampled only from strings that hold no other, such as those
of a passage in very many documents. Equal ones among these are first compared
where they are read; the smallest keys' strings alone are dealt out, each by its
whole content. So no task's share grows with the copies of a passage.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histload.llm.common import bytes_of, column_of, free_name, mix, own_columns, stored, tasks_for

#: Strings of so many bytes are sought, by words of so many.
LENGTH, WORD = 50, 8
#: Strings in a window, at most; each has a bit in a mask.
WINDOW = 48
#: Bytes of text handled at a time, and groups of windows for each shuffle task.
CHUNK, GROUPS = 4_000_000, 8
#: Words are frequent from so many occurrences on, if a word's strings could also
#: fill a group; they are counted in one of so many blocks of text.
FREQUENT, SAMPLED, BLOCK = 20_000, 16, 4096
#: Rarer words of a lot of blocks are not counted.
FEWEST = 8
#: The hashes of frequent words have this bit, which puts them last.
LAST = np.uint64(1 << 63)
#: Marks a place that stands for all equal strings of its text.
ALL = 1 << 31
#: Where the words lie that together make up a string.
PARTS = [0, 8, 16, 24, 32, 40, LENGTH - WORD]


def words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number; the last seven places have none."""
    x = text.astype(np.uint64)
    for step in (1, 2, 4):
        further = x[step:] << np.uint64(8 * step)
        further |= x[:-step]
        x = further
    return x


def lowest(hashes: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each ``width`` neighbours."""
    reach = 1
    while 2 * reach <= width:
        hashes = np.minimum(hashes[:-reach], hashes[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(hashes[:-rest], hashes[rest:]) if rest else hashes


def spread(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``first[i]``, ``first[i] + 1`` and so on, ``sizes[i]`` of them, for all i."""
    places = np.repeat(first - np.cumsum(sizes) + sizes, sizes)
    places += np.arange(len(places))
    return places


def tag(text: bytes, tagged: bool) -> int:
    """A checksum that tells rows with the same key apart, where there are any."""
    return zlib.crc32(text) & 0x7FFFFFFF if tagged else 0


def ranks(word: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Hashes of words, those of the sorted ``frequent`` ones last."""
    hashes = mix(word)
    if not len(frequent):
        return hashes
    some = np.zeros(1 << 20, bool)
    some[mix(frequent) >> np.uint64(44)] = True
    maybe = np.flatnonzero(some[hashes >> np.uint64(44)])
    hashes >>= np.uint64(1)
    hashes[maybe[frequent[np.searchsorted(frequent, word[maybe]) % len(frequent)] == word[maybe]]] |= LAST
    return hashes


def alike(word: np.ndarray, begin: np.ndarray, kind: str | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings equal strings together, where each lot of equal ones begins in it, and a name for each string."""
    single = mix(word)
    last = single[begin + PARTS[-1]] * np.uint64(11)
    triple = single[8:-8] * np.uint64(3)
    triple += single[:-16]
    single *= np.uint64(5)
    triple += single[16:]
    names = triple[begin] + triple[begin + 24] * np.uint64(7) + last
    del single, triple
    order = np.argsort(names, kind=kind)
    name = names[order]
    same = name[1:] == name[:-1]
    pairs = np.flatnonzero(same)
    left, right = begin[order[pairs]], begin[order[pairs + 1]]
    if not all((word[left + p] == word[right + p]).all() for p in PARTS):  # two strings with one name: sort the strings themselves
        order = np.lexsort([word[begin + p] for p in PARTS])
        sort = begin[order]
        same = np.logical_and.reduce([word[sort[1:] + p] == word[sort[:-1] + p] for p in PARTS])
    return order, np.flatnonzero(np.append(True, ~same)), names


def compared(key: np.ndarray, owner: np.ndarray, word: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Compare strings of the same lot of documents with each other.

    Returns which also start in a document with a smaller key, and of the others
    one for each document, whether it stands for several, and its name.
    """
    order, head, names = alike(word, begin, "stable")
    sizes = np.diff(np.append(head, len(order)))
    found = np.zeros(len(order), bool)
    found[order] = np.repeat(np.minimum.reduceat(key[order], head), sizes) < key[order]
    lot, own = np.repeat(np.arange(len(head)), sizes), owner[order]
    first = np.flatnonzero(np.append(True, (lot[1:] != lot[:-1]) | (own[1:] != own[:-1])))
    several = np.diff(np.append(first, len(order))) > 1
    left = ~found[order[first]]
    return found, order[first][left], several[left], names[order[first]][left]


def packed(pack, *columns: np.ndarray) -> bytes:
    """Three columns of numbers, compressed by their bytes' places."""
    return pack(np.stack(columns).astype("<i8").view(np.uint8).reshape(3, -1, 8).transpose(0, 2, 1).tobytes())


def unpacked(unpack, rows: list[bytes]) -> np.ndarray:
    """The columns of all ``rows``, one after the other."""
    return np.concatenate([np.empty((3, 0), np.int64), *(np.frombuffer(unpack(a), np.uint8).reshape(3, 8, -1).transpose(0, 2, 1).copy().view("<i8")[:, :, 0] for a in rows)], 1)


def windows(keys: np.ndarray, texts: list[bytes], groups: int, tagged: bool = True, frequent: np.ndarray = np.empty(0, np.uint64)) -> Iterator[tuple[int, bytes, bytes | None]]:
    """The windows of some documents by group: their documents, places and sizes, and their text.

    Rows without text hold repeats that are already found, with masks for sizes.
    """
    lengths = np.array([len(t) for t in texts])
    whole = np.frombuffer(b"".join(texts), np.uint8)
    if len(whole) < LENGTH:
        return
    starts, strings = np.cumsum(lengths) - lengths, np.maximum(lengths - LENGTH + 1, 0)
    if not strings.any():
        return
    at = spread(starts, strings)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), strings)
    word = words(whole)
    own = lowest(ranks(word, frequent), LENGTH - WORD + 1)[at]
    run = np.flatnonzero(np.append(True, (own[1:] != own[:-1]) | (owner[1:] != owner[:-1])))
    pieces = -(-np.diff(np.append(run, len(at))) // WINDOW)
    first = np.repeat(run, pieces) + WINDOW * spread(np.zeros(len(run), np.int64), pieces)
    sizes = np.diff(np.append(first, len(at)))
    group = (mix(own[first]) % np.uint64(groups)).astype(np.int64)
    sums = np.array([tag(t, tagged) for t in texts], np.int64)
    pack = zstandard.ZstdCompressor(level=5).compress
    several = np.zeros(len(first), np.int64)
    common = np.flatnonzero(own >= LAST) if len(frequent) else []
    if len(common):
        found, single, more, names = compared(keys[owner[common]], owner[common], word, at[common])
        rare = own[first] < LAST
        first, sizes = np.append(first[rare], common[single]), np.append(sizes[rare], np.ones(len(single), np.int64))
        group = np.append(group[rare], (mix(names) % np.uint64(groups)).astype(np.int64))
        several = np.append(several[rare], more * ALL)
        again = common[found]
        if len(again):
            document, inside = owner[again], at[again] - starts[owner[again]]
            base = inside // WINDOW * WINDOW
            head = np.flatnonzero(np.append(True, (document[1:] != document[:-1]) | (base[1:] != base[:-1])))
            masks = np.bitwise_or.reduceat(np.int64(1) << (inside - base), head)
            yield int(names[0] % np.uint64(groups)) if len(names) else 0, packed(pack, keys[document[head]], (sums[document[head]] << 32) + base[head], masks), None
    order = np.argsort(group, kind="stable")
    first, sizes, group, several = first[order], sizes[order], group[order], several[order]
    document = owner[first]
    place = (sums[document] << 32) + at[first] - starts[document] + several
    bounds = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group)).tolist()
    for i, j in zip(bounds[:-1], bounds[1:], strict=True):
        text = whole[spread(at[first[i:j]], sizes[i:j] + LENGTH - 1)]
        yield int(group[i]), packed(pack, keys[document[i:j]], place[i:j], sizes[i:j]), pack(text.tobytes())


def repeated(keys: np.ndarray, sizes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether each string of the windows also starts in a document with a smaller key."""
    word = words(text)
    begin = spread(np.cumsum(sizes + LENGTH - 1) - sizes - LENGTH + 1, sizes)
    key = np.repeat(keys, sizes)
    order, head, _ = alike(word, begin)
    least = np.minimum.reduceat(key[order], head)
    found = np.zeros(len(key), bool)
    found[order] = np.repeat(least, np.diff(np.append(head, len(key)))) < key[order]
    return found


def equal(text: bytes, places: np.ndarray) -> np.ndarray:
    """Where ``text`` holds the strings that start at ``places``."""
    order, head, _ = alike(words(np.frombuffer(text, np.uint8)), np.arange(len(text) - LENGTH + 1))
    asked = np.zeros(len(order), bool)
    asked[places] = True
    return order[np.repeat(np.logical_or.reduceat(asked[order], head), np.diff(np.append(head, len(order))))]


def frequent_words(source: DataFrame, groups: int) -> np.ndarray:
    """Words whose strings could fill a group of their own, from a sample of the text blocks of all rows.

    The choice changes where strings are compared, never what is found.
    """
    share = (LENGTH - WORD + 1) * groups  # at most so many words are frequent

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush():
            found, n = np.unique(np.concatenate([words(np.frombuffer(b, np.uint8)) for b in blocks]), return_counts=True)
            some = n >= max(FEWEST, n.sum() / (2 * share))
            return pa.record_batch([pa.array([None, *found[some].view(np.int64).tolist()], pa.int64()), pa.array([n.sum(), *n[some].tolist()], pa.int64())], ["word", "n"])

        blocks, size, at = [], 0, 0  # at: where the next block begins
        for batch in batches:
            for t in bytes_of(batch.column(1)):
                while at < len(t):
                    blocks.append(t[at : at + BLOCK])
                    size += len(blocks[-1])
                    at += SAMPLED * BLOCK
                at -= len(t)
                blocks = blocks if not blocks or len(blocks[-1]) >= WORD else blocks[:-1]
                if size > CHUNK:
                    yield flush()
                    blocks, size = [], 0
        if blocks:
            yield flush()

    counts = stored(source.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "frequent-words")
    total = counts.where("word is null").agg(F.sum("n")).first()[0] or 0
    found = counts.where(F.col("word").isNotNull() & (F.col("n") > max(FREQUENT / SAMPLED, total / share))).select("word").collect()
    return np.sort(np.array([r[0] for r in found], np.int64).view(np.uint64))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every byte that lies in a string of 50 bytes which also starts in a document with a smaller ``key``.

    Adds to each row ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes) and ``kept`` (what is left, binary). Matches are judged on the texts
    as given and do not cross documents. Rows with the same key do not cut each
    other; a null key neither cuts nor is cut; null texts are empty. The new
    columns replace those of the same names; all others stay.
    """
    groups = GROUPS * tasks_for(docs)
    tagged = not docs.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").isEmpty()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(keys, texts):
            rows = list(windows(np.array(keys, np.int64), texts, groups, tagged, frequent.value))
            return pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int32(), pa.binary(), pa.binary()))], ["part", "about", "text"])

        keys, texts, size = [], [], 0
        for batch in batches:
            for k, t in zip(batch.column(0).to_pylist(), bytes_of(batch.column(1)), strict=True):
                if len(t) >= LENGTH:
                    keys.append(k)
                    texts.append(t)
                    size += len(t)
                if size > CHUNK:
                    yield flush(keys, texts)
                    keys, texts, size = [], [], 0
        if keys:
            yield flush(keys, texts)

    def compare(part: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        abouts, texts = part.column("about").to_pylist(), part.column("text").to_pylist()
        ready = unpacked(unpack, [a for a, t in zip(abouts, texts, strict=True) if t is None])
        keys, places, sizes = unpacked(unpack, [a for a, t in zip(abouts, texts, strict=True) if t is not None])
        if not len(keys):
            return pa.table(dict(zip(["id", "place", "mask"], ready, strict=True)))
        text = np.frombuffer(b"".join(unpack(t) for t in texts if t is not None), np.uint8)
        found = repeated(keys, sizes, text)
        first = np.cumsum(sizes) - sizes
        mask = np.bitwise_or.reduceat(found.astype(np.int64) << (np.arange(len(found)) - np.repeat(first, sizes)), first)
        some = mask != 0
        rows = np.concatenate([ready, np.stack([keys[some], places[some], mask[some]])], 1)
        return pa.table(dict(zip(["id", "place", "mask"], rows, strict=True)))

    source = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), text)
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_words(source, groups))  # fewer than 43 for each group
    parts = source.mapInArrow(deal, "part int, about binary, text binary")
    found = parts.groupBy("part").applyInArrow(compare, "id long, place long, mask long")
    by, marked, new = (free_name(docs, name) for name in ("repeat_id", "repeat_marks", "repeat_cut"))
    marks = found.groupBy(F.col("id").alias(by)).agg(F.collect_list(F.struct("place", "mask")).alias(marked))

    @F.arrow_udf("struct<n_bytes:long,n_removed:long,n_spans:long,kept:binary>")
    def cut(texts: pa.Array, marked: pa.Array) -> pa.Array:
        flat = marked.flatten()
        places, masks = (np.asarray(flat.field(i)) for i in (0, 1))
        ends = np.cumsum(np.asarray(marked.value_lengths().fill_null(0)))
        counts = []

        def left(t: bytes, start: int, end: int) -> bytes:
            removed = np.zeros(0, bool)
            if end > start:
                own = places[start:end] >> 32 == tag(t, tagged)
                window, bit = np.nonzero(masks[start:end][own][:, None] >> np.arange(WINDOW) & 1)
                edges = np.zeros(len(t) + 1, np.int64)
                at = (places[start:end][own] & (ALL - 1))[window] + bit
                every = places[start:end][own] & ALL != 0
                if every.any():
                    at = np.append(at, equal(t, (places[start:end][own] & (ALL - 1))[every]))
                np.add.at(edges, at, 1)
                np.add.at(edges, at + LENGTH, -1)
                removed = np.cumsum(edges[:-1]) > 0
            n = int(removed.sum())
            counts.append((len(t), n, int(removed[:1].sum() + (removed[1:] & ~removed[:-1]).sum())))
            return np.frombuffer(t, np.uint8)[~removed].tobytes() if n else t

        kept = column_of(map(left, bytes_of(texts), [0, *ends[:-1].tolist()], ends.tolist()), pa.binary())
        numbers = np.array(counts, np.int64).reshape(-1, 3)
        return pa.StructArray.from_arrays([*(pa.array(numbers[:, i]) for i in range(3)), kept], ["n_bytes", "n_removed", "n_spans", "kept"])

    added = ["n_bytes", "n_removed", "n_spans", "kept"]
    kept = own_columns(docs, *added)
    joined = docs.select(*kept).join(marks, F.col(key) == F.col(by), "left")
    return joined.withColumn(new, cut(F.col(text), marked)).select(*kept, f"{new}.*")


def readable():
    """A function from what is left, in bytes, to text; characters cut in part are left out."""

    @F.arrow_udf("string")
    def read(kept: pa.Array) -> pa.Array:
        return column_of((k.decode("utf-8", "ignore").encode() for k in bytes_of(kept)), pa.string())

    return read
