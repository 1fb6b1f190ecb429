"""Token ids through the coder and through files. All texts are made up for the tests."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from histload.llm import bpe, id_coder, token_files, word_tokens
from histload.session import run_dir

ODD = ["", " ", "  a", "x\n \n y", "a" * 3000, "don't you'll 12ab", "<|endoftext|> hi<|startoftext|>", "日本語 😀", "\x1c \x85 b\xa0c", "ΟΔΟΣ Σ", "İI é ́", "ß ẞ ² Ⅷ", "<|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(name="word_bpe_49k.json")


@pytest.mark.parametrize("n", [0, 1, 2, 255, 256, 511, 513, 70_001])
def test_coded_ids_come_back(n):
    draw = np.random.default_rng(n)
    for alphabet, ids in [(49_408, draw.integers(0, 49_408, n)), (49_408, draw.zipf(1.3, n) % 49_408), (7, np.full(n, 6)), (1, np.zeros(n, int)), (300, np.arange(n) % 300)]:
        coded = id_coder.encode(ids.astype(np.uint32), alphabet)
        assert (id_coder.decode(coded, n, alphabet) == ids).all()


def test_repeated_ids_take_little_room():
    assert len(id_coder.encode(np.arange(70_001, dtype=np.uint32) % 300, 300)) < 70_001 // 8


def test_word_tokens_equal_the_tokenizers_library(vocabulary):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    draw = random.Random(1)
    texts = ODD + ["".join(draw.choice("the inra\n\té'sSΣİ😀1.-́Éñ&% ") for _ in range(draw.randint(1, 60))) for _ in range(3000)]
    got = word_tokens.word_tokens(vocabulary).encode(texts)
    for text, ids in zip(texts, got, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_documents_come_back_from_files(spark, vocabulary):
    texts = [*ODD, "some more words " * 400, None]
    rows = [(9 * i % len(texts), t, "x") for i, t in enumerate(texts)] + [(None, "no key", "y"), (3, "again", "z"), (3, "again", "z")]
    df = spark.createDataFrame(rows, "id int, text string, key string")
    tokens = word_tokens.encoder(spark, vocabulary, end=1)
    own = word_tokens.word_tokens(vocabulary)
    folder = run_dir(spark, "token-files")
    token_files.write(df, "id", "text", tokens, own.size, folder)
    got = sorted(((r.start, r.key, bytes(r.ids)) for r in token_files.read(spark, folder).collect()), key=lambda r: r[0])
    end = (1).to_bytes(4, "little")
    want = [(i, ids + end) for (i, *_), ids in zip(rows, own.encode([t or "" for _, t, _ in rows]), strict=True)]
    order = lambda r: (r[0] is not None, r[0] or 0, r[1])
    assert sorted((r[1:] for r in got), key=order) == sorted(want, key=order)
    assert [r[1] for r in got] == sorted((r[0] for r in rows), key=lambda k: (k is not None, k or 0))
    assert [r[0] for r in got] == np.cumsum([0, *(len(r[2]) // 4 for r in got)])[:-1].tolist()
    empty = run_dir(spark, "token-files")
    token_files.write(df.limit(0), "id", "text", tokens, own.size, empty)
    assert token_files.read(spark, empty).count() == 0


def test_long_documents_span_blocks_and_damage_is_noticed(tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK", 100)
    ids = [np.arange(n, dtype="<u4") for n in (30, 0, 450, 100, 7)]
    options = {"path": str(tmp_path), "alphabet": "500"}
    writer = token_files.Writer(options)
    batch = pa.record_batch([pa.array(range(5), pa.int64()), pa.array([i.tobytes() for i in ids], pa.binary())], ["key", "ids"])
    writer.commit([writer.write(iter([batch])), None])
    reader = token_files.Reader(options)
    (file,) = reader.partitions()
    read = [r for b in reader.read(file) for r in b.to_pylist()]
    assert [(r["key"], r["start"], r["ids"]) for r in read] == [(k, s, i.tobytes()) for k, s, i in zip(range(5), (0, 30, 30, 480, 580), ids, strict=True)]
    path = tmp_path / file.name
    content = bytearray(path.read_bytes())
    content[-5] ^= 1  # damaged on purpose
    path.write_bytes(content)
    with pytest.raises((token_files.Damaged, zlib.error)):
        list(reader.read(file))


def test_texts_are_tokenized_as_they_are_read(spark, vocabulary):
    alive, most = set(), []

    class Text(str):
        """A text that is known to be held until it is let go."""

        def __del__(self):
            alive.discard(id(self))

        def as_py(self):
            alive.add(id(self))
            most.append(len(alive))
            return self

    encode = word_tokens.encoder(spark, vocabulary, end=1).func
    assert len(encode(Text("some words " * 60_000 + str(i)) for i in range(12))) == 12
    assert max(most) < 8


def test_a_word_that_repeats_is_looked_up_once(vocabulary):
    looked_up = []

    class Counted(word_tokens.WordTokens):
        def __getitem__(self, piece):
            looked_up.append(piece)
            return super().__getitem__(piece)

        def get(self, piece):
            looked_up.append(piece)
            return super().get(piece)

    assert len(Counted(vocabulary).encode(["again and again"] * 50)) == 50
    assert sorted(looked_up) == ["again", "and"]
