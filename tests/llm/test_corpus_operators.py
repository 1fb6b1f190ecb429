"""Operators that compare rows, against plain versions on small made-up rows."""

import random

import numpy as np
import pytest
import zstandard

import corpus_pipeline
from histload.llm import bpe, near_vectors, ngram_join, packing, repeats, warc
from histload.session import run_dir


def groups(links, ids):
    """The smallest id that each id reaches."""
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def near_texts():
    draw = random.Random(4)
    base = [[f"w{draw.randrange(500)}" for _ in range(60)] for _ in range(6)]
    texts = ["", None, "one two", "One  two", " ".join(base[0])]
    for i in range(40):
        words = list(base[i % 6])
        for _ in range(i % 4):
            words[draw.randrange(60)] = "new"
        texts.append(" ".join(words))
    for i in range(30):  # one passage quoted in texts of their own
        texts.append(" ".join(base[i % 2][: 20 + i % 3] + [f"own{i // 4}-{k}" for k in range(i % 7 + i % 4)]))
    return texts


@pytest.mark.parametrize("frequent", [2, 200])
def test_near_copies_equal_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(ngram_join, "FREQUENT", frequent)
    monkeypatch.setattr(ngram_join, "CENTRES", 1 if frequent == 2 else 8)
    texts = near_texts()
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, texts[4], "y")], "doc_id long, text string, component string")
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and len(sets[i] & sets[j]) * 100 >= 80 * len(sets[i] | sets[j])]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_copies(df).collect()}
    want = groups(links, range(len(sets)))
    assert {i: got[i] for i in want} == {i: (len(sets[i]), want[i]) for i in want}
    assert got[None][1] is None
    assert ngram_join.near_copies(df.limit(0)).count() == 0


def test_sketches_rule_out_only_sets_that_are_apart():
    draw = np.random.default_rng(9)
    pool = draw.integers(0, 2**64, 5000, np.uint64)
    for n in (1, 30, 70, 300, 2000):
        for changed in (0, 1, n // 10, n // 3, n):
            x, y = pool[:n], pool[changed : n + changed + changed % 7]
            apart = len(np.setxor1d(x, y))
            least = ngram_join.least_apart(ngram_join.sketch(x), ngram_join.sketch(y))
            assert least <= apart and least >= 0.4 * apart - 2


def test_full_sets_are_made_where_texts_are_read(spark, tmp_path):
    spark.createDataFrame([(i, f"a b c d e f {i}") for i in range(300)] + [(None, "a b")], "doc_id int, text string").write.parquet(f"{tmp_path}/docs")
    found = ngram_join.full_sets(spark.read.parquet(f"{tmp_path}/docs"), "doc_id", "text", 5, spark.range(0, 300, 30))
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    sets = {r.id: len(r.shingles) // 8 for r in found.collect()}
    assert {i: sets[i] for i in range(0, 300, 30)} == dict.fromkeys(range(0, 300, 30), 3)
    assert len(sets) < 60


@pytest.mark.parametrize("frequent", [repeats.FREQUENT, 0])
def test_repeats_equal_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    monkeypatch.setattr(repeats, "FEWEST", min(frequent, repeats.FEWEST))
    draw = random.Random(5)
    pool = ["".join(draw.choice("ab é") for _ in range(n)) for n in (30, 49, 50, 51, 80, 200)]
    texts = ["".join(draw.choice(pool) for _ in range(draw.randrange(4))) for _ in range(40)] + ["a" * 500, "a" * 300, None]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, texts[40], 1)], "doc_id long, text string, kept int")
    got = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeats.without_repeats(df).collect()}
    seen = set()
    for i, t in enumerate(texts):
        b = (t or "").encode()
        starts = [b[p : p + 50] for p in range(len(b) - 49)]
        removed = {q for p, s in enumerate(starts) if s in seen for q in range(p, p + 50)}
        assert got[i] == (len(b), len(removed), bytes(c for q, c in enumerate(b) if q not in removed))
        seen.update(starts)
    assert got[None][1] == 0
    assert repeats.without_repeats(df.limit(0)).count() == 0


def test_copies_of_a_passage_are_dealt_out_once_a_chunk():
    passage = random.Random(8).randbytes(300)
    frequent = np.unique(np.concatenate([repeats.words(np.frombuffer(t, np.uint8)) for t in (passage, b"-" * 60)]))

    def dealt(copies):
        texts = [passage] * copies + [b"-" * 100 * copies]
        rows = repeats.windows(np.arange(len(texts)), texts, 4, True, frequent)
        return sum(len(zstandard.decompress(text)) for _, _, text in rows if text is not None)

    assert dealt(500) == dealt(5) == 50 * (251 + 1)


def test_near_vectors_equal_brute_force(spark):
    draw = random.Random(6)
    base = [[draw.gauss(0, 1) for _ in range(8)] for _ in range(5)]
    rows = [(i, [x + draw.gauss(0, 0.15) for x in base[i % 5]], i % 2) for i in range(60)]
    rows += [(60, rows[0][1], 0), (61, rows[0][1], None), (62, [0.0] * 8, 0), (63, None, 0), (64, [float("nan")] * 8, 0), (65, [1.0], 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")

    def cosine(x, y):
        dot = lambda a, b: sum(p * q for p, q in zip(a, b, strict=True))
        return dot(x, y) / (dot(x, x) * dot(y, y)) ** 0.5

    usable = rows[:61]
    links = [(a[0], b[0]) for a in usable for b in usable if a[0] != b[0] and a[2] == b[2] and cosine(a[1], b[1]) >= 0.93]
    want = groups(links, [r[0] for r in rows])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors.near_vectors(df).collect()}
    assert got == {i: (sum(a == i for a, _ in links), c, c == i) for i, c in want.items()}
    assert near_vectors.near_vectors(df.limit(0)).count() == 0


def test_pieces_fill_sequences_without_gaps(spark):
    draw = random.Random(7)
    rows = [(i % 50, bytes(4 * draw.choice([1, 3, 7, 10, 25, 10, 10]))) for i in range(300)] + [(1, b""), (None, None)]
    df = spark.createDataFrame(rows, "doc_id int, ids binary")
    pieces = packing.pack(packing.cut(df, "ids", 10), 10).collect()
    assert sum(p.length for p in pieces) == sum(len(b or b"") // 4 for _, b in rows)
    by_sequence = {}
    for p in pieces:
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for held in by_sequence.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 10
    assert packing.pack(packing.cut(df.limit(0), "ids", 10), 10).count() == 0


def test_places_stay_when_files_are_split_anew(spark):
    """As when executors are lost and fewer cores read larger splits."""
    draw = random.Random(9)
    df = spark.createDataFrame([(i, draw.randint(1, 10)) for i in range(4000)], "id long, length int").repartition(7)
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    packed = packing.pack(df, 10)
    try:
        spark.conf.set(key, "4k")
        rows = packed.collect()
    finally:
        spark.conf.set(key, before)
    taken = {(r.sequence_id, r.offset + i) for r in rows for i in range(r.length)}
    assert len(rows) == 4000 and len(taken) == sum(r.length for r in rows) and max(at for _, at in taken) < 10
    assert len({s for s, _ in taken}) == max(s for s, _ in taken) + 1 <= 1.02 * len(taken) / 10


@pytest.mark.parametrize("dimensions", [64, 256])
def test_near_vectors_in_few_directions(spark, monkeypatch, dimensions):
    """Vectors that vary in six dimensions lie across many borders between lists."""
    monkeypatch.setattr(near_vectors, "LIST", 60)
    draw = np.random.default_rng(1)
    x = np.zeros((1200, dimensions))
    x[:, :6] = draw.normal(size=(1200, 6))
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.93).sum(1) - 1
    got = {r.vec_id: r.n_links for r in near_vectors.near_vectors(df).collect()}
    assert want.sum() > 500 and [got[i] for i in range(1200)] == want.tolist()


def test_training_sequences_hold_all_tokens(spark):
    texts = ["one two three " * 900, "a short text", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = sorted(corpus_pipeline.training_sequences(spark, df, "").collect(), key=lambda p: (p.doc_id, p.piece))
    assert all(len(p.piece_ids) == 4 * p.length for p in pieces)
    codec, end = bpe.Codec(bpe.read_vocabulary()), (2).to_bytes(4, "little")
    for i, text in enumerate(texts):
        ids = b"".join(p.piece_ids for p in pieces if p.doc_id == i)
        assert ids.endswith(end) and codec.decode([ids[:-4]]) == [text or ""]


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_archives_round_trip(spark, compression):
    warc.register(spark)
    pages = spark.createDataFrame([(1, b"x" * 2000), (2, b"x" * 2000), (3, b"\r\n\r\nWARC/1.1\r\n"), (4, b"")], "id long, payload binary")
    marked = warc.mark_revisits(pages, "id", "payload").selectExpr("concat('urn:page:', id) record_id", "record_type", "'http://a.test/' target_uri", "concat('urn:page:', original) refers_to", "payload")
    folder = run_dir(spark, "archives")
    marked.write.format("warc").option("compression", compression).mode("append").save(folder)
    read = spark.read.format("warc").load(folder)
    got = {r.record_id[9:]: (r.record_type, r.refers_to, r.payload_bytes, r.payload and bytes(r.payload)) for r in read.collect()}
    assert got == {"1": ("revisit", "urn:page:2", 2000, None), "2": ("response", None, 2000, b"x" * 2000), "3": ("response", None, 14, b"\r\n\r\nWARC/1.1\r\n"), "4": ("response", None, 0, b"")}
    assert read.where("record_type = 'revisit'").count() == 1
    headers = spark.read.format("warc").option("payload", "false").load(folder)
    assert headers.where("payload is not null").count() == 0
