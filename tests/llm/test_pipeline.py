"""The stages from documents to training sequences, on made-up documents whose other columns are named like those that the stages add."""

import random

import pytest

import corpus_pipeline as pipeline
from histload.llm import packing, personal_data, repeats, warc

#: Names that the operators use for columns of their own.
NAMES = ["trusted", "text_hash", "kept", "n_removed", "repeat_id", "repeat_cut", "others", "component_id", "score", "pack_row", "original", "revisit_digest", "a.b"]
SCHEMA = ", ".join(["doc_id long", "text string", "n_chars int", *(f"`{n}` string" for n in NAMES)])


def documents(spark, texts):
    return spark.createDataFrame([(i, t, len(t or ""), *NAMES) for i, t in enumerate(texts)], SCHEMA)


def prose(draw, n):
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(5)) for _ in range(n))


def texts_of(df):
    rows = df.collect()
    assert all(r[3:] == tuple(NAMES) and (r.n_chars or 0) == len(r.text or "") for r in rows)
    return {r.doc_id: r.text for r in rows}


def test_one_of_near_copies_stays(spark):
    draw = random.Random(1)
    text = prose(draw, 100)
    docs = documents(spark, [text, text + " end", prose(draw, 100), "", None, ""])
    assert sorted(texts_of(pipeline.one_of_near_copies(spark, docs, ""))) == [0, 2, 3, 4, 5]


def test_repeated_passages_go_from_later_documents(spark):
    draw = random.Random(2)
    passage, own = prose(draw, 60), prose(draw, 30)
    docs = documents(spark, [passage, own + passage, passage, None, "short"])
    got = texts_of(pipeline.without_repeated_passages(spark, docs, ""))
    assert got == {0: passage, 1: own, 2: "", 3: "", 4: "short"}


def test_personal_data_is_masked(spark):
    docs = documents(spark, ["write to ann@example.org now", "nothing here", None, ""])
    got = texts_of(pipeline.without_personal_data(spark, docs, ""))
    assert got == {0: "write to [email] now", 1: "nothing here", 2: None, 3: ""}


def test_operators_keep_columns_with_their_own_names(spark):
    docs = documents(spark, ["x" * 2000, "x" * 2000, "y"])
    marked = {r.doc_id: r for r in warc.mark_revisits(docs, "doc_id", "text").collect()}
    assert [(marked[i].record_type, marked[i].original, marked[i].revisit_digest) for i in range(3)] == [
        ("revisit", 1, "revisit_digest"), ("response", None, "revisit_digest"), ("response", None, "revisit_digest")]
    cut = {r.doc_id: r for r in repeats.without_repeats(docs).collect()}
    assert [(cut[i].n_removed, cut[i].repeat_id, cut[i]["a.b"]) for i in range(3)] == [(0, "repeat_id", "a.b"), (2000, "repeat_id", "a.b"), (0, "repeat_id", "a.b")]
    packed = packing.pack(docs.where("doc_id < 2").withColumnRenamed("n_chars", "length"), 4000).collect()
    assert sorted((r.sequence_id, r.offset, r.pack_row) for r in packed) == [(0, 0, "pack_row"), (0, 2000, "pack_row")]
    known = personal_data.with_patterns(docs, personal_data.learn(docs)).collect()
    assert {(r.text_hash, r.trusted) for r in known} == {("text_hash", None)}


@pytest.fixture
def folder(spark, tmp_path):
    draw = random.Random(3)
    good = [f"The {w} river runs past the old mill. " + prose(draw, 80) + "." for w in ["wide", "slow", "cold"] for _ in range(30)]
    junk = ["$$$ !!! 999 " * 30 + str(i) for i in range(30)]
    texts = good + junk + [good[0]]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    marks = [(i, int(i < len(good)), 0) for i in range(len(good) + len(junk))]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_all_stages(spark, folder):
    pieces = pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == set(range(90))  # neither junk nor the copy
    by_sequence = {}
    for r in pieces:
        assert len(r.piece_ids) == 4 * r.length
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
