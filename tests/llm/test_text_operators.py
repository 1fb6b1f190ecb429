"""Operators that look at one text at a time. All texts are made up for the tests."""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from histload.llm import bpe, fingerprints, licences, personal_data, quality, repeats
from histload.llm.common import bytes_of, column_of

ODD = ["", " ", "  a", "a  b", "x\n \n y", "a" * 3000, "don't you'll 12ab", "<|endoftext|> hi", "日本語 😀", " " * 300 + "x", "\x1c \x85 b\xa0c"]


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(bpe.read_vocabulary())


def test_tokens_equal_the_tokenizers_library(codec):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ranks = bpe.ranks_codec(bpe.read_vocabulary(name="byte_bpe_50k.tiktoken"), (("<|endoftext|>", 50256),))
    draw = random.Random(1)
    texts = ODD + ["".join(draw.choice("the inra\n\té'😀1.-") for _ in range(draw.randint(1, 60))) for _ in range(2000)]
    for text in texts:
        want = np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert codec.encode(text) == want, text
        assert ranks.encode_to_numpy(text, allowed_special="all").tobytes() == want, text
    assert codec.decode([codec.encode(t) for t in texts]) == texts


def test_encoder_keeps_other_columns_and_nulls(spark):
    vocabulary = bpe.read_vocabulary()
    df = spark.createDataFrame([(1, None), (1, "a b"), (None, "")], "ids long, text string")
    rows = df.withColumn("tokens", bpe.encoder(spark, vocabulary)(F.col("text"))).withColumn("back", bpe.decoder(spark, vocabulary)(F.col("tokens"))).collect()
    assert [(r.ids, r.back) for r in rows] == [(1, ""), (1, "a b"), (None, "")]


def test_identifiers_by_form():
    text = "mail a.b@c.example, host 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111, call +1 (555) 010-2000."
    found = [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.formed(text)]
    assert found == [("email", "a.b@c.example"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-2000")]
    assert personal_data.formed("@" * 50_000 + "1" * 50_000) == []


@pytest.mark.parametrize("number", ["555 010 2000", "020 7946 0958", "(555) 010-2000", "4111 1111 1111 1112"])
def test_numbers_in_groups_are_candidates(number):
    text = f"At 10.0.0.1 my phone is {number}, or so."
    spans = personal_data.unformed(text, personal_data.formed(text))
    assert [(text[a:b], personal_data.pattern(text, a)) for a, b in spans] == [(number, "phone is")]


def test_contexts_reveal_identifiers_without_form(spark):
    rows = [(f"My phone is +1 555 010 {1000 + i} now.",) for i in range(20)] + [("My phone is 0555-0199-22 now, box 12345678.",), (None,), ("",)]
    df = spark.createDataFrame(rows, "text string")
    patterns = personal_data.learn(df)
    assert dict(patterns.collect()) == {"phone is": 3}
    masked = dict(personal_data.with_patterns(df, patterns).select("text", personal_data.masked()("text", "trusted")).collect())
    assert len(masked) == len(rows) and [masked[r[0]] for r in rows[-3:]] == ["My phone is [phone] now, box 12345678.", None, ""]
    assert dict(personal_data.learn(df.limit(0)).collect()) == {}


def test_licences_by_likeness(spark):
    df = spark.createDataFrame([("Words.\nreleased under the MIT license",), ("Released it to the license office today",), (None,)], "text string")
    assert [[n.licence for n in r[0]] for r in df.select(licences.scanner()(F.col("text"))).collect()] == [["MIT"], [], []]


def test_found_identifiers_make_further_patterns_trusted(spark):
    # Made-up numbers: ten follow two patterns, one of which never has a country code.
    rows = [f"My phone is +1 555 010 {1000 + i} now." for i in range(60)]
    rows += [f"{before} 0555-0199-{10 + i} now." for i in range(10) for before in ("My phone is", "Please ring me:")]
    df = spark.createDataFrame([(r,) for r in rows], "text string")
    assert dict(personal_data.learn(df).collect()) == {"phone is": 3, "ring me": 3}


def test_any_number_of_patterns_is_used(spark):
    df = spark.range(10_500).select(F.format_string("word%s is 0555-0199-22", F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("text"))
    patterns = df.select(F.regexp_extract("text", "^(.* is)", 1).alias("pattern"), F.lit(3).alias("kind"))
    masked = personal_data.with_patterns(df, patterns).select(personal_data.masked()("text", "trusted").alias("text"))
    assert masked.where("text like '% is [phone]'").count() == 10_500


def test_full_licences_and_notices_within_lines():
    full = licences.full_texts()
    own = licences.Scanner({name: [*licences.TEMPLATES.get(name, []), *full.get(name, [])] for name in licences.TEMPLATES | full}, licences.DICE)
    for name, (text,) in full.items():
        for wrapped in (text, " ".join(text.split())):
            assert [n["licence"] for n in own.scan(f"Some words of our own.\n{wrapped}\nAnd some more.")] == [name]
    assert own.scan("Words.\nCopyright 2020 X. Licensed under CC BY 4.0. More words follow here.") == [{"line": 1, "licence": "CC-BY-4.0", "dice": 1.0}]


def test_phrases_equal_a_plain_parse():
    draw = random.Random(2)
    for text in [*ODD, *("".join(draw.choice("ab c") for _ in range(300)) for _ in range(50))]:
        known, phrase = set(), ""
        for c in text:
            phrase += c
            if phrase not in known:
                known.add(phrase)
                phrase = ""
        assert fingerprints.phrases(text) == known
    for a, b in [("", ""), ("", "ab"), ("abab" * 9, "abab" * 9), ("abcabcabc and on", "abcabcabx"), ("a" * 40, "a" * 37 + "b"), ("xy", "zxy")]:
        assert fingerprints.fingerprints_of_both(a, b) == (fingerprints.fingerprint(a), fingerprints.fingerprint(b))
    same = fingerprints.fingerprint("one text and more of it")
    assert fingerprints.likeness(same, same) == 1 and fingerprints.likeness(same, "") == 0 and fingerprints.likeness("", "") == 1


def test_quality_is_learned_from_good_and_unlabelled_texts():
    draw = np.random.default_rng(0)
    good, bad = draw.normal(1, 1, (600, 14)), draw.normal(-1, 1, (300, 14))
    model = quality.fit(good[:200], np.concatenate([good[200:400], bad[:100]]), 2 / 3)
    assert (model.scores(good[400:]) > 0.5).mean() > 0.95 and (model.scores(bad[100:]) < 0.5).mean() > 0.95
    untaught = quality.fit(np.empty((0, 14)), good, 0.4)
    assert np.allclose(untaught.scores(np.array([quality.describe(b"")])), 0.4)


@pytest.mark.parametrize(
    ("notice", "licence"),
    [
        ("Licensed under CC BY-ND 4.0.", "CC-BY-ND-4.0"),
        ("This work is licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"),
        ("This work is licensed under the GNU Affero General Public License, version 3.", "AGPL-3.0-only"),
        ("This work is licensed under the GNU General Public License, version 3.0.", "GPL-3.0-only"),
        ("This work is licensed under the GNU General Public License, version 1.", "GPL-1.0-only"),
        ("Licensed under the Apache License, Version 1.1.", "Apache-1.1"),
        ("Licensed under the Apache License, Version 3.0.", None),  # made up for the test: there is none
        (licences.full_texts()["BSD-2-Clause"][0], "BSD-2-Clause"),
        (licences.full_texts()["BSD-3-Clause"][0], "BSD-3-Clause"),
    ],
)
def test_like_notices_are_told_apart(notice, licence):
    full = licences.full_texts()
    known = {name: [*licences.TEMPLATES.get(name, []), *full.get(name, [])] for name in licences.TEMPLATES | full}
    found = licences.Scanner(known, licences.DICE).scan(f"Some words before.\n{notice}\nAnd some after.")
    assert [f["licence"] for f in found] == ([licence] if licence else [])


def test_texts_are_described_without_a_copy_of_all_of_them():
    texts = pa.array([None, *(f"{i} some words\n" * 700 for i in range(2999))])
    tracemalloc.start()
    seen = quality.described(texts)
    held = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert held < texts.nbytes / 2
    assert (seen == [quality.describe((t or "").encode()) for t in texts.to_pylist()]).all()
    assert not len(quality.described(texts[:0]))


def test_columns_from_bytes_equal_those_from_lists():
    for values in ([], [None], ["a", None, "", "日本語 😀"], ["a", "b"]):
        coded = [None if v is None else v.encode() for v in values]
        for kind, want in ((pa.string(), values), (pa.binary(), coded)):
            made = column_of(coded, kind)
            made.validate(full=True)
            assert made.equals(pa.array(want, kind))
            assert list(bytes_of(made)) == [v or b"" for v in coded]


def test_what_is_left_is_read_without_a_second_copy():
    kept = pa.array([None, *(b"%d some words\n" % i * 700 for i in range(2999))], pa.binary())
    tracemalloc.start()
    texts = repeats.readable().func(kept)
    held = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert held < kept.nbytes * 1.5  # the result, with room to grow
    assert texts.to_pylist() == [(k or b"").decode() for k in kept.to_pylist()]
