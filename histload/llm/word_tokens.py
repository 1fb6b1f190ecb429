"""Tokens of lower-cased words by a byte-pair vocabulary whose tokens know the ends of words.

The vocabulary file is that of the tokenizers library, and so are the tokens.
They are worked out by the tiktoken library, which is several times as fast. It
has no notion of word ends, so each word is followed by a space, which no word
contains, and the space is part of the tokens that end one.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import functions as F

from histload.llm.bpe import byte_alphabet

#: How the vocabulary's texts are cut into words, once they are in lower case.
#: Letters form a word of their own between these.
CUTS = regex.compile(r"('(?:[stmd]|re|ve|ll)|\p{N}|[^\s\p{L}\p{N}]+)")
SPACES = regex.compile(r"[^\S\n]")
WORD_END = "</w>"
#: Pieces of text that a Python worker remembers.
REMEMBERED = 200_000
#: Characters of text that are cut up at a time.
AT_ONCE = 2_000_000


class WordTokens(dict):
    """A tokenizer that remembers the tokens of the pieces of text it has met."""

    def __init__(self, vocabulary: str):
        super().__init__()
        file = json.loads(vocabulary)
        alphabet = byte_alphabet()

        def spelled(token: str) -> bytes:
            ended = token.endswith(WORD_END)
            return bytes(alphabet[c] for c in (token[: -len(WORD_END)] if ended else token)) + b" " * ended

        ranks = {spelled(token): i for token, i in file["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.ranks = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.line_break = ranks[b"\n "]
        self.size = max([*ranks.values(), *self.special.values()]) + 1

    def work_out(self, pieces: list[str]) -> list[bytes]:
        """The tokens of pieces of text without spaces, all in one go with a line break between them."""
        spaced = " ".join(CUTS.split(SPACES.sub(" ", "\n".join(pieces))))
        ids = self.ranks.encode_to_numpy(" " + spaced.replace("\n", " \n ") + " \n ", disallowed_special=()).astype("<u4")
        ends = np.flatnonzero(ids == self.line_break).tolist()
        tokens = ids.tobytes()
        return [tokens[4 * i : 4 * j] for i, j in zip([0, *(end + 1 for end in ends)], ends)]

    def plain(self, texts: list[str]) -> list[bytes]:
        """The tokens of texts without special ones. Each different piece is looked up once, and remembered if it repeats."""
        lowered = []
        for text in texts:
            if not text.isascii():
                text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # whatever its place in the word
            lowered.append(text.lower().replace("\n", " "))
        split = pc.split_pattern(pa.array(lowered, pa.large_string()), " ")
        coded = split.flatten().dictionary_encode()
        seen = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        tokens = list(map(self.get, seen))
        new = [i for i, known in enumerate(tokens) if known is None]
        which = coded.indices.to_numpy()
        if new:
            if len(self) + len(new) > REMEMBERED:
                self.clear()
            repeats = (np.bincount(which, minlength=len(seen)) > 1).tolist()
            for i, ids in zip(new, self.work_out([seen[i] for i in new]), strict=True):
                tokens[i] = ids
                if repeats[i]:
                    self[seen[i]] = ids
        known = np.frombuffer(b"".join(tokens), "<u4")
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens)) // 4
        sizes = lengths[which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = known[np.repeat((np.cumsum(lengths) - lengths)[which] - ends[:-1], sizes) + np.arange(ends[-1])]
        return [ids[i:j].tobytes() for i, j in pairwise(ends[split.offsets.to_numpy()].tolist())]

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The tokens of each text, little-endian unsigned 32-bit numbers; a special token's own spelling becomes that token."""
        out: list[bytes] = []
        held, size = [], 0
        for text in texts:
            if any(s in text for s in self.special):
                parts = self.cut.split(text)
                plain = iter(self.plain(parts[::2]))
                out += self.plain(held)
                out.append(b"".join(self.special[p].to_bytes(4, "little") if i % 2 else next(plain) for i, p in enumerate(parts)))
                held, size = [], 0
                continue
            held.append(text)
            size += len(text)
            if size > AT_ONCE:
                out += self.plain(held)
                held, size = [], 0
        return out + self.plain(held)


@lru_cache(maxsize=2)
def word_tokens(vocabulary: str) -> WordTokens:
    """The tokenizer of a vocabulary file's content, made once in each Python worker."""
    return WordTokens(vocabulary)


def encoder(spark, vocabulary: str, end: int | None = None):
    """A function from a text column to its tokens in a binary column.

    The token ``end`` is added to every text. Null texts are as empty ones.
    """
    shared = spark.sparkContext.broadcast(vocabulary)  # a vocabulary file, whatever the size of the data
    last = b"" if end is None else end.to_bytes(4, "little")

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        own = word_tokens(shared.value)
        tokens = own.encode(t.as_py() or "" for t in texts)  # one by one, so that only some texts are held twice
        for i, ids in enumerate(tokens):
            tokens[i] = ids + last
        return pa.array(tokens, pa.binary())

    return encode
