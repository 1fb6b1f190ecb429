"""Resampling and the filter audit against plain versions. All texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import pytest

from histload.llm import filter_audit, importance


def features(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def buckets(texts):
    return Counter(zlib.crc32(f.encode()) % 10_000 for t in texts for f in features(t)[1])


def made_up_texts():
    draw = random.Random(3)
    pool = [f"w{i}" for i in range(80)] + ["Äpfel", "x_y", "a-b", "日本語", "q" * 70, "Z9"]
    texts = [" ".join(draw.choice(pool) for _ in range(draw.choice([5, 19, 20, 60]))) for _ in range(150)]
    return [*texts, None, "", "...", "one", "w1 " * 3000, texts[0]]


def test_resampling_equals_a_plain_version(spark):
    texts, target = made_up_texts(), ["w1 w2 w3 w1 w2", "Äpfel w4", None]
    source, aim = buckets(texts), buckets(target)
    s_all, t_all = sum(source.values()), sum(aim.values())
    gain = lambda b: math.floor(1000 * math.log((aim[b] + 1) * (s_all + 10_000) / ((source[b] + 1) * (t_all + 10_000))))
    want, fit = {}, []
    for i, t in enumerate(texts):
        words, found = features(t)
        weight = sum(gain(zlib.crc32(f.encode()) % 10_000) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
        fit += [i] * (len(words) >= 20)
    for rank, i in enumerate(sorted(fit, key=lambda i: (-want[i][2], i))[: 25 * len(fit) // 100], 1):
        want[i][3] = rank
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, None, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, weight int")
    got = {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in importance.resample(df, spark.createDataFrame([(t,) for t in target], "text string")).collect()}
    assert got.pop(None) == [0, 0, None, None]
    assert got == want
    assert importance.resample(df.limit(0), df.limit(0)).count() == 0


def plain_audit(rows, marks):
    first = {}
    for i, t, _ in rows:
        if i is not None:
            first[t or ""] = min(first.get(t or "", i), i)
    failed = []
    for i, t, part in rows:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        tests = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", t)) > 5 * len(t), bool(re.search("[#$%&*|]", t)), i is not None and first[t] < i)
        failed.append((i, part or "", {x for x, fails in zip("ABCDE", tests, strict=True) if fails}))
    out = {}
    for part in {p for _, p, _ in failed}:
        own = [(i, f) for i, p, f in failed if p == part]
        removed_by = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [(i, f) for i, f in left if letter in f]
                left = [(i, f) for i, f in left if letter not in f]
                removed_by[letter] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(letter in f for _, f in own) - len(gone), sum(f == {letter} for _, f in own),
                    sum(marks.get(i, (0, 0))[0] == 1 for i, _ in gone), sum(marks.get(i, (0, 0))[1] == 1 for i, _ in gone),
                ]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(removed_by[order[step - 1]])
    return out


@pytest.mark.parametrize("slots", [filter_audit.SLOTS, 8])
def test_filter_audit_equals_running_every_order(spark, monkeypatch, slots):
    monkeypatch.setattr(filter_audit, "SLOTS", slots)
    draw = random.Random(5)
    word = lambda: draw.choice(["Some", "words", "ABC", "x", "y#", "\x1cz"]) if draw.random() < 0.5 else f"v{draw.randrange(900)}"
    texts = [draw.choice([" ", "\n", "  "]).join(word() for _ in range(draw.choice([3, 49, 50, 80]))) for _ in range(60)]
    rows = [(i, draw.choice([*texts, *texts[:5] * 5, None, ""]), draw.choice(["a", "b", None, ""])) for i in range(200)]
    rows += [(None, texts[0], "a"), (None, "only here", "a"), (7, texts[1], "b"), (7, texts[1], "b")]
    df = spark.createDataFrame([(*r, "x", True) for r in rows], "doc_id int, text string, source string, fails string, maybe boolean")
    marks = {i: (draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in range(0, 200, 3)}
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()], "doc_id int, quality int, toxic int")
    got = filter_audit.audit(df, labels, filter_audit.web_filters()).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == plain_audit(rows, marks)
    assert filter_audit.audit(df.limit(0), labels, filter_audit.web_filters()).count() == 0
