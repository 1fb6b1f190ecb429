"""Personal data in texts: identifiers of known form, and others found by their context.

Identifiers of four kinds have a form of their own. They seed the search for
others: the words before them are lexical patterns, and patterns and the
identifiers they introduce form a graph. A pattern is trusted for a kind by the
share of its different identifiers believed to be of that kind, an identifier
by its best pattern, in turns: identifiers believed in one turn support further
patterns in the next, until no more patterns are trusted. Trusted patterns then point out identifiers
whose form alone says nothing, such as a phone number without a country code.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histload.llm.common import column_of, free_name, own_columns, stored, texts_of

KINDS = ["email", "ip", "card", "phone"]
LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
SPACE = re.compile(r"\s")
#: Groups of digits with single spaces, dots, hyphens or brackets between them.
GROUPED = re.compile(r"""(?<![^\s(\[{<"'])\(?[0-9]+(?:(?:\)[ .-]?|[ .-]\(?)[0-9]+)+(?![^\s.,;:!?)\]}>"'])""")
AROUND = ".,;:!?()[]{}<>\"'"

#: A pattern needs so many different identifiers of a kind, and this trust.
SUPPORT, TRUST = 5, 0.8
#: Turns at least.
TURNS = 3
LONGEST = 64
#: Digits in a number written in groups, at most; what follows is another.
MOST = 19


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def formed(text: str) -> list[tuple[int, int, int]]:
    """Identifiers known by their form: start, place in ``KINDS`` and end, in order.

    Matches of a kind are taken from the left without overlap; one that fails
    its check is dropped whole.
    """
    found = []
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            found.append((start, 0, end))
        at = text.find("@", max(end, at + 1))
    first = DIGIT.search(text)
    if first:
        since = first.start()
        for m in IP.finditer(text, since):
            parts = [p.lstrip("0") for p in m[0].split(".")]
            if all(len(p) < 4 and int(p or 0) <= 255 for p in parts):
                found.append((m.start(), 1, m.end()))
        for m in CARD.finditer(text, since):
            if m.end() - m.start() < 40:
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and luhn(digits):
                    found.append((m.start(), 2, m.end()))
        for m in PHONE.finditer(text, max(since - 1, 0)):
            if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def unformed(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Words with an at sign or five digits, and numbers written in groups, that no known identifier touches."""
    taken, bare, past = bytearray(len(text)), [], 0
    for a, _, b in known:
        taken[a:b] = b"\1" * (b - a)
        if b > past:
            bare += [text[past:a], chr(0) * (b - max(a, past))]
            past = b
    found = []
    for m in GROUPED.finditer("".join([*bare, text[past:]])):
        digits = end = 0
        for group in re.finditer(r"[0-9]+", m[0]):
            if end and digits + len(group[0]) > MOST:
                break
            digits, end = digits + len(group[0]), group.end()
        if digits >= 5 and " " in m[0][:end]:
            start = m.start() + (m[0][0] == "(" and ")" not in m[0][:end])
            end += m.start()
            taken[start:end] = b"\1" * (end - start)
            found.append((start, end))
    past = 0
    for mark in re.finditer(r"[0-9]{2,}|@", text):
        if mark.start() < past:
            continue
        start = mark.start()
        while start > past and not text[start - 1].isspace():
            start -= 1
        space = SPACE.search(text, mark.end())
        past = space.start() if space else len(text)
        if past - start > LONGEST:
            continue
        word = text[start:past]
        start += len(word) - len(word.lstrip(AROUND))
        word = word.strip(AROUND)
        end = start + len(word)
        if (sum(map(str.isdigit, word)) >= 5 or "@" in word[1:-1]) and taken.find(1, start, end) < 0:
            found.append((start, end))
    return sorted(found)


def pattern(text: str, start: int) -> str | None:
    """The two words before ``start`` on its line, without case and marks; null if there are fewer."""
    words = text[max(0, start - LONGEST) : start].rpartition("\n")[2].lower().split()[-2:]
    words = [w.strip(AROUND) for w in words]
    return " ".join(words) if len(words) == 2 and all(words) and not DIGIT.search("".join(words)) else None


def learn(docs: DataFrame, text: str = "text") -> DataFrame:
    """All patterns to trust (``pattern``), each with the place of its kind in ``KINDS`` (``kind``), from all of ``docs``."""

    @F.arrow_udf("array<struct<pattern:string,identifier:string,kind:int>>")
    def contexts(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts_of(texts):
            known = formed(t or "")
            seen = [*known, *((a, None, b) for a, b in unformed(t or "", known))]
            rows.append([{"pattern": p, "identifier": t[a:b], "kind": k} for a, k, b in seen if (p := pattern(t, a))])
        return pa.array(rows, pa.list_(pa.struct([("pattern", pa.string()), ("identifier", pa.string()), ("kind", pa.int32())])))

    graph = stored(docs.select(F.inline(contexts(text))).groupBy("pattern", "identifier").agg(F.min("kind").alias("seed")), "contexts")
    sizes = graph.groupBy("pattern").agg(F.count("*").alias("size"), F.count_if(F.col("seed").isNull()).alias("open")).where(f"size >= {SUPPORT}")
    edges = stored(graph.join(sizes, "pattern"), "pattern-graph")
    seeds = edges.where("seed is not null").select("pattern", "size", "open", F.col("seed").alias("kind"), F.lit(1.0).alias("belief"))
    trust, known, turn = None, -1, 0
    while True:
        if trust is None:
            believed, unknown = seeds, 0.5 * F.col("open")
        else:
            unseeded = edges.where("seed is null")
            best = unseeded.join(trust, "pattern").groupBy("identifier", "kind").agg(F.max("trust").alias("belief"))
            believed, unknown = seeds.unionByName(unseeded.join(best, "identifier").select(seeds.columns)), F.lit(0.0)
        weighed = believed.groupBy("pattern", "kind", "size", "open").agg(F.sum("belief").alias("sum"), F.count_if(F.col("belief") >= TRUST).alias("support"))
        trust = stored(weighed.where(f"support >= {SUPPORT}").select("pattern", "kind", "support", ((F.col("sum") + unknown) / F.col("size")).alias("trust")), "pattern-trust")
        before, known, turn = known, trust.where(f"trust >= {TRUST}").count(), turn + 1
        if turn >= TURNS and known <= before:
            break
    best = trust.where(f"trust >= {TRUST}").groupBy("pattern").agg(F.min(F.struct((-F.col("support")).alias("least"), "kind")).alias("best"))
    return stored(best.select("pattern", "best.kind"), "trusted-patterns")


def with_patterns(docs: DataFrame, patterns: DataFrame, text: str = "text") -> DataFrame:
    """Add ``trusted``: those of ``patterns`` that stand before a candidate in the row's text.

    A column of that name is replaced; all others stay, whatever their names.
    """

    @F.arrow_udf("array<string>")
    def before(texts: pa.Array) -> pa.Array:
        return pa.array([sorted({p for a, _ in unformed(t, formed(t)) if (p := pattern(t, a))}) if t else [] for t in texts_of(texts)], pa.list_(pa.string()))

    # Equal texts have equal patterns, so rows need no key of their own.
    asked = docs.select(F.xxhash64(text).alias("text_hash"), F.explode(before(text)).alias("pattern")).distinct()
    trusted = stored(asked.join(patterns, "pattern").groupBy("text_hash").agg(F.collect_list(F.struct("pattern", "kind")).alias("trusted")), "patterns-by-text")
    name = free_name(docs, "text_hash")
    kept = docs.select(own_columns(docs, "trusted"))
    return kept.join(trusted.withColumnRenamed("text_hash", name), F.xxhash64(text) == F.col(name), "left").drop(name)


def finder():
    """A function from a text and its trusted patterns to its personal data, ordered by start and kind.

    Each has ``kind``, ``start`` and ``end`` (in characters, end exclusive) and
    ``learned``, true where a pattern pointed it out. Null and empty texts have
    none.
    """

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,learned:boolean>>")
    def find(texts: pa.Array, patterns: pa.Array) -> pa.Array:
        rows = []
        for t, own in zip(texts_of(texts), patterns.to_pylist(), strict=True):
            trusted = {p["pattern"]: p["kind"] for p in own or []}
            found = [(a, k, b, False) for a, k, b in formed(t or "")]
            if trusted and t:
                more = ((a, trusted.get(pattern(t, a)), b, True) for a, b in unformed(t, [f[:3] for f in found]))
                found = sorted([*found, *(m for m in more if m[1] is not None)])
            rows.append([{"kind": KINDS[k], "start": a, "end": b, "learned": new} for a, k, b, new in found])
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("learned", pa.bool_())])))

    return find


def masked():
    """A function from a text and its trusted patterns to the text with its personal data replaced by their kinds in brackets."""

    def without(t: str | None, own: list[dict] | None) -> bytes | None:
        if t is None:
            return None
        trusted = {p["pattern"]: p["kind"] for p in own or []}
        known = formed(t)
        more = [(a, trusted[p], b) for a, b in unformed(t, known) if (p := pattern(t, a)) in trusted] if trusted and t else []
        out, past = [], 0
        for a, k, b in sorted([*known, *more]):
            if a >= past:
                out += [t[past:a], f"[{KINDS[k]}]"]
            past = max(past, b)
        return "".join([*out, t[past:]]).encode()

    @F.arrow_udf("string")
    def mask(texts: pa.Array, patterns: pa.Array) -> pa.Array:
        return column_of(map(without, texts_of(texts), patterns.to_pylist()), pa.string())

    return mask
