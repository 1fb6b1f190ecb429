"""An adaptive context-mixing range coder for blocks of token ids.

The next id is predicted from how often each id came so far (order 0), from
what followed the last id (order 1) and from what followed the last two (order
2). The three predictions share one distribution, in which a range coder codes
the id, from the part of the highest order that predicts it. How much orders 1 and 2 count depends on how often they were
right in a row, and is itself learned on the way. All sums are in whole numbers,
so a reader on another machine arrives at the same distribution.

A block is cut into lanes of equal length that share one model and are coded
side by side, one id of each at a time. Nothing outlives a block.
"""

from __future__ import annotations

import numpy as np

#: Ids in a lane, at least, where a block has more than one, and lanes in a block.
LANE, LANES = 256, 4096
#: Parts that the distribution is divided into, those that order 0 has at least,
#: and the sum of its counts. All are powers of two, in bits.
PARTS, LEAST, COUNTS = 26, 20, 20
#: What a sighting adds to an id's count, which begins with 1.
SIGHTING = 8
#: Remembered pairs of ids, in bits, and how often a prediction is known to have held in a row.
PAIRS, TRUST = 18, 8
#: How the trust in a prediction changes if it holds, and if not; at 1 or less it is given up for a new one.
MORE = np.minimum(np.arange(TRUST) + 1, TRUST - 1).astype(np.uint8)
LESS = np.maximum(np.arange(TRUST) // 2, 1).astype(np.uint8)
WORD = np.uint64(32)
#: A range below this is narrowed to end at the next full word, if it would cross it.
NARROW = np.uint64(1 << 31)


class Model:
    """What the ids of a block so far say about the next ones, for all lanes."""

    def __init__(self, ids: int, lanes: int):
        self.counts = np.ones(ids, np.int32)
        self.below = np.zeros(ids + 1, np.int32)
        self.after = [np.zeros(ids, np.int32), np.zeros(1 << PAIRS, np.int32)]
        self.trust = [np.zeros(ids, np.uint8), np.zeros(1 << PAIRS, np.uint8)]
        self.right = np.ones((3, TRUST * TRUST), np.int64)  # by who was right (order 1, order 2, neither) and their trust
        self.last = np.zeros((2, lanes), np.int64)

    def predict(self, lanes: int) -> None:
        """The distribution of the next id of the first ``lanes`` lanes."""
        np.cumsum(self.counts, out=self.below[1:])
        self.total = int(self.below[-1])
        one, two = self.last[:, :lanes]
        self.at = [one, (one * 0x9E3779B1 + two * 0x85EBCA6B >> 7) & ((1 << PAIRS) - 1)]
        self.first, self.second = (a[i] for a, i in zip(self.after, self.at, strict=True))
        self.known = [t[i] for t, i in zip(self.trust, self.at, strict=True)]
        self.cell = self.known[0] * np.uint8(TRUST) + self.known[1]
        parts = (1 << PARTS) - (1 << LEAST)
        share = self.right * parts // self.right.sum(0)
        self.of_first = share[0][self.cell] * (self.first != self.second)
        self.of_second = share[1][self.cell]
        self.guessed = self.of_first + self.of_second
        self.rest = (1 << PARTS) - self.guessed

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First part and number of parts of ``ids``: those of the highest order that predicts them."""
        self.second_held, self.first_held = ids == self.second, ids == self.first
        start = np.where(self.second_held, 0, self.of_second)
        size = np.where(self.second_held, self.of_second, self.of_first)
        rare = np.flatnonzero(~(self.second_held | self.first_held))
        few, rest = ids[rare], self.rest[rare]
        below = self.below[few] * rest // self.total
        start[rare] = self.guessed[rare] + below
        size[rare] = self.below[few + 1] * rest // self.total - below
        return start, size

    def find(self, part: np.ndarray) -> np.ndarray:
        """The ids that hold the given parts."""
        ids = np.where(part < self.of_second, self.second, self.first).astype(np.int64)
        rare = np.flatnonzero(part >= self.guessed)
        share = ((part[rare] - self.guessed[rare] + 1) * self.total - 1) // self.rest[rare]
        order = np.argsort(share)  # neighbours are found faster one after the other
        ids[rare[order]] = np.searchsorted(self.below, share[order].astype(np.int32), side="right") - 1
        return ids

    def learn(self, ids: np.ndarray) -> None:
        hit = np.where(self.second_held, 1, np.where(self.first_held, 0, 2))
        self.right += np.bincount(hit * TRUST * TRUST + self.cell, minlength=self.right.size).reshape(self.right.shape)
        guesses = ((self.first, self.first_held), (self.second, self.second_held))
        for after, trust, at, known, (guess, held) in zip(self.after, self.trust, self.at, self.known, guesses, strict=True):
            after[at] = np.where(held | (known > 1), guess, ids)
            trust[at] = np.where(held, MORE[known], LESS[known])
        np.add.at(self.counts, ids, np.int32(SIGHTING))
        self.total += SIGHTING * len(ids)
        while self.total > 1 << COUNTS:
            self.counts += 1
            self.counts >>= 1
            self.total = int(self.counts.sum())
        self.last[1, : len(ids)] = self.last[0, : len(ids)]
        self.last[0, : len(ids)] = ids


class Ranges:
    """The range of each lane: all numbers that begin with what was coded so far."""

    def __init__(self, lanes: int):
        self.low = np.zeros(lanes, np.uint64)
        self.size = np.full(lanes, 2**64 - 1, np.uint64)

    def narrow(self, start: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Narrow the first lanes to the given parts. Returns the lanes whose first word is settled, and the words."""
        low, size = self.low[: len(start)], self.size[: len(start)]
        step = size >> np.uint64(PARTS)
        low += step * start.astype(np.uint64)
        size[:] = step * parts.astype(np.uint64)
        settled = (low ^ (low + size - np.uint64(1))) >> WORD == 0
        crossing = ~settled & (size < NARROW)
        size[crossing] = -low[crossing] & np.uint64(2**32 - 1)
        done = np.flatnonzero(settled | crossing)
        words = (low[done] >> WORD).astype("<u4")
        low[done] <<= WORD
        size[done] <<= WORD
        return done, words


def shape(n: int) -> tuple[int, int, int]:
    """Lanes, ids in every lane, and lanes that hold one more, for ``n`` ids."""
    lanes = min(max(n // LANE, 1), LANES)
    return lanes, n // lanes, n % lanes


def encode(ids: np.ndarray, alphabet: int) -> bytes:
    """Code ``ids``, all below ``alphabet``: the number of words of each lane, then the words."""
    n = len(ids)
    if not n:
        return b""
    lanes, every, more = shape(n)
    sizes = every + (np.arange(lanes) < more)
    begin = np.cumsum(sizes) - sizes
    model, ranges = Model(alphabet, lanes), Ranges(lanes)
    who, words = [], []
    for i in range(every + bool(more)):
        now = ids[begin[: lanes if i < every else more] + i].astype(np.int64)
        model.predict(len(now))
        done, settled = ranges.narrow(*model.interval(now))
        who.append(done)
        words.append(settled)
        model.learn(now)
    # The last word lies between the ends of the range, whatever follows it.
    who.append(np.arange(lanes))
    words.append(((ranges.low + ranges.size - np.uint64(1)) >> WORD).astype("<u4"))
    lane = np.concatenate(who)
    coded = np.concatenate(words)[np.argsort(lane, kind="stable")]
    return np.bincount(lane, minlength=lanes).astype("<u4").tobytes() + coded.tobytes()


def decode(coded: bytes, n: int, alphabet: int) -> np.ndarray:
    """The ``n`` ids that ``encode`` coded."""
    if not n:
        return np.empty(0, np.uint32)
    lanes, every, more = shape(n)
    numbers = np.frombuffer(coded, "<u4")
    held, words = numbers[:lanes].astype(np.int64), np.append(numbers[lanes:], np.uint32(0)).astype(np.uint64)
    end = np.cumsum(held)
    at = end - held

    def following(who: np.ndarray) -> np.ndarray:
        """The next word of the lanes ``who``; zeros after the last one."""
        word = np.where(at[who] < end[who], words[np.minimum(at[who], len(words) - 1)], np.uint64(0))
        at[who] += 1
        return word

    everyone = np.arange(lanes)
    value = following(everyone) << WORD
    value |= following(everyone)
    sizes = every + (everyone < more)
    begin = np.cumsum(sizes) - sizes
    model, ranges = Model(alphabet, lanes), Ranges(lanes)
    out = np.empty(n, np.uint32)
    for i in range(every + bool(more)):
        now = lanes if i < every else more
        model.predict(now)
        part = (value[:now] - ranges.low[:now]) // (ranges.size[:now] >> np.uint64(PARTS))
        ids = model.find(np.minimum(part, np.uint64((1 << PARTS) - 1)).astype(np.int64))
        out[begin[:now] + i] = ids
        done, _ = ranges.narrow(*model.interval(ids))
        value[done] = value[done] << WORD | following(done)
        model.learn(ids)
    return out
