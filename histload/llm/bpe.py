"""Byte-pair encoding by an automaton compiled from a merge list, and decoding.

A state of the automaton stands for the last token emitted, and its arcs are
labelled with the tokens that may follow. It starts with one state and arc for
each byte, all of which may follow each other. The merges are then applied in
order, each as a gadget on the automaton so far. The merge of u and v

* adds a state for the token uv, entered from where u was entered and left to
  where v led, and
* cuts the arc from u to v, whose path the new token replaces.

After the last merge exactly one path spells each word, and its arcs are the
word's tokens. A full table of arcs would hold the square of the vocabulary,
so the gadgets are kept and each arc is worked out from them when a word first
meets it, then looked up.
"""

from __future__ import annotations

import base64
import json
import os
from collections import defaultdict
from functools import cached_property, lru_cache
from itertools import pairwise
from struct import pack

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

from histload.llm.common import binaries, column_of, texts_of

#: How byte-level tokenizers of this family cut a text into words.
WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: The same words, written so that a match never gives characters back.
RANKS_WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: A space before anything but white space always starts a new word.
CUTS = regex.compile(r" (?=\S)")
SPACE = regex.compile(r"\s")
#: Words and pieces of text remembered by a Python worker, with their tokens.
REMEMBERED = 500_000


def byte_alphabet() -> dict[str, int]:
    """The printable stand-ins of bytes in vocabulary files: visible Latin-1
    characters stand for themselves, the others for 256 and up, in order."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class MergeAutomaton:
    """The automaton of one vocabulary's merges."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]):
        alphabet = byte_alphabet()
        self.labels = {i: bytes(alphabet[c] for c in token) for token, i in vocab.items() if all(c in alphabet for c in token)}
        self.gadgets: dict[int, tuple[int, int, int]] = {}  # new token: its merge's place, left and right token
        self.cut: dict[tuple[int, int], int] = {}  # arc: place of the merge that cuts it
        for place, (left, right) in enumerate(merges, 1):
            u, v, uv = vocab[left], vocab[right], vocab[left + right]
            self.gadgets.setdefault(uv, (place, u, v))
            self.cut.setdefault((u, v), place)
        self.arcs: defaultdict[int, dict[int, bool]] = defaultdict(dict)  # by state, then token
        self.met = 0
        spelled = {label: i for i, label in self.labels.items() if i in self.gadgets or len(label) == 1}
        #: For all that a token can begin with: the tokens that it begins with, longest first.
        self.begun: dict[bytes, list[tuple[int, int]]] = {}
        for label in spelled:
            for n in range(1, len(label) + 1):
                if label[:n] not in self.begun:
                    shorter = self.begun.get(label[: n - 1], [])
                    self.begun[label[:n]] = [(spelled[label[:n]], n), *shorter] if label[:n] in spelled else shorter

    def follows(self, x: int, y: int) -> bool:
        """Whether the finished automaton has an arc from state ``x`` to ``y``."""
        state, token, now = x, y, len(self.cut) + 2
        while True:
            if self.cut.get((x, y), now) < now:
                found = False
                break
            made_x, left_x, right_x = self.gadgets.get(x, (0, x, x))
            made_y, left_y, _ = self.gadgets.get(y, (0, y, y))
            if not made_x and not made_y:
                found = True
                break
            if made_x == made_y:  # the new state's arc to itself: where v led to u
                x, y, now = right_x, left_y, made_x
            elif made_x > made_y:  # left to where v led before the cut
                x, now = right_x, made_x
            else:  # entered from where u is entered after the cut
                y, now = left_y, made_y + 1
        self.met += 1
        if self.met % (4 * REMEMBERED) == 0:
            self.arcs.clear()
        self.arcs[state][token] = found
        return found

    def path(self, word: bytes) -> list[int]:
        """The tokens on the only path that spells ``word``.

        Takes the longest arc first. The path to a place in the word is unique,
        so a place from which no arc leads on is never entered again.
        """
        begun, n = self.begun, len(word)
        tokens: list[int] = []
        dead: set[int] = set()
        at, most = 0, n
        while at < n:
            size = 3
            if word[at : at + 3] in begun:
                while at + size < n and word[at : at + size + 1] in begun:
                    size += 1
            else:
                size = 2 if word[at : at + 2] in begun else 1
            arcs = self.arcs[tokens[-1]] if tokens else None
            for token, size in begun[word[at : at + size]]:
                if size <= most and at + size not in dead:
                    if arcs is None:
                        break
                    ok = arcs.get(token)
                    if self.follows(tokens[-1], token) if ok is None else ok:
                        break
            else:
                dead.add(at)
                most = len(self.labels[tokens.pop()])
                at -= most
                most -= 1
                continue
            tokens.append(token)
            at += size
            most = n
        return tokens


class _Unsplit(Exception):
    """A space was followed by white space: the cheap split does not hold."""


class _Pieces(dict):
    """Tokens, as bytes, of pieces of text that follow a space."""

    def __init__(self, codec: Codec):
        super().__init__()
        self.codec = codec

    def __missing__(self, piece: str) -> bytes:
        if not piece or SPACE.match(piece):
            raise _Unsplit
        if piece.isalpha():
            ids = self.codec.word(" " + piece)
        elif piece[-1] in ".,:;!?" and piece[:-1].isalpha():
            return self[piece[:-1]] + self.codec.words(piece[-1])
        else:
            ids = self.codec.words(" " + piece)
        if len(self) >= REMEMBERED:
            self.clear()
        if len(piece) < 64:
            self[piece] = ids
        return ids


class Codec:
    """Texts to tokens and back. Tokens are little-endian unsigned 32-bit numbers."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["model"]["merges"]]
        self.automaton = MergeAutomaton(model["model"]["vocab"], merges)
        self.special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        self.labels = self.automaton.labels | {i: text.encode() for text, i in self.special.items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.known: dict[str, bytes] = {}
        self.pieces = _Pieces(self)

    def word(self, word: str) -> bytes:
        tokens = self.automaton.path(word.encode())
        return pack(f"<{len(tokens)}I", *tokens)

    def words(self, text: str) -> bytes:
        out = []
        for word in [text] if len(text) == 1 else WORDS.findall(text):
            ids = self.known.get(word)
            if ids is None:
                ids = self.word(word)
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                if len(word) < 64:
                    self.known[word] = ids
            out.append(ids)
        return b"".join(out)

    def plain(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        try:
            return self.words(first) + b"".join(map(self.pieces.__getitem__, rest))
        except _Unsplit:
            first, *rest = CUTS.split(text)
            return self.words(first) + b"".join(map(self.pieces.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        if self.split_special and any(s in text for s in self.special):
            parts = self.split_special.split(text)
            return b"".join(np.array([self.special[p]], "<u4").tobytes() if p in self.special else self.plain(p) for p in parts if p)
        return self.plain(text)

    @cached_property
    def spelling(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All labels end to end, and the start and length of each token's."""
        lengths = np.zeros(max(self.labels) + 1, np.int64)
        for i, label in self.labels.items():
            lengths[i] = len(label)
        whole = np.frombuffer(b"".join(self.labels[i] for i in sorted(self.labels)), np.uint8)
        return whole, np.cumsum(lengths) - lengths, lengths

    def decode(self, ids: list[bytes]) -> list[str]:
        """Emit the label of every arc taken, for many texts at once.

        Bytes that are not UTF-8 become replacement characters.
        """
        whole, starts, lengths = self.spelling
        tokens = np.frombuffer(b"".join(ids), "<u4").astype(np.int64)
        sizes = lengths[tokens]
        ends = np.cumsum(sizes)
        text = whole[np.repeat(starts[tokens] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)].tobytes()
        cuts = np.concatenate([[0], ends])[np.cumsum([0, *(len(i) // 4 for i in ids)])].tolist()
        return [text[i:j].decode("utf-8", "replace") for i, j in pairwise(cuts)]


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> Codec:
    """The codec of a vocabulary file's content, compiled once in each Python worker."""
    return Codec(vocabulary)


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The content of a byte-level BPE vocabulary file, by default below ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encoder(spark, vocabulary: str):
    """A function from a text column to its tokens as a binary column.

    Null and empty texts have no tokens. A special token's own spelling in a
    text becomes that token.
    """
    shared = spark.sparkContext.broadcast(vocabulary)  # a vocabulary file, whatever the size of the data

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        own = codec(shared.value)
        return column_of((own.encode(t or "") for t in texts_of(texts)), pa.binary())

    def apply(text: Column) -> Column:
        return encode(text)

    return apply


def decoder(spark, vocabulary: str):
    """A function from a column of tokens, as ``encoder`` makes them, to their text."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        own = codec(shared.value)
        held = binaries(ids)
        return pa.array([t for at in range(0, len(held), 256) for t in own.decode(held[at : at + 256])], pa.string())

    def apply(ids: Column) -> Column:
        return decode(ids)

    return apply


def ranks_encoder(spark, ranks: str, special: dict[str, int]):
    """As ``encoder``, by the tiktoken library and a file of ranks: quicker where only the tokens matter."""
    shared = spark.sparkContext.broadcast(ranks)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        own = ranks_codec(shared.value, tuple(special.items()))
        return column_of((own.encode_to_numpy(t or "", allowed_special="all").astype("<u4").tobytes() for t in texts_of(texts)), pa.binary())

    def apply(text: Column) -> Column:
        return encode(text)

    return apply


@lru_cache(maxsize=2)
def ranks_codec(ranks: str, special: tuple[tuple[str, int], ...]) -> tiktoken.Encoding:
    known = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=RANKS_WORDS, mergeable_ranks=known, special_tokens=dict(special))
