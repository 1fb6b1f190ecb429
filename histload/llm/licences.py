"""Licence notices in texts, by likeness to templates.

Texts and templates are normalised to words and compared by the Dice
coefficient of their sets of word bigrams: twice the shared ones over the sum
of both. Passages are runs of whole sentences or lines anywhere in a text, of
about a template's size; a short one must also name the same version and kind of
licence as the template. Templates are short notices and full licence texts; one
that shares too few bigrams with the whole text is not looked for.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from importlib import resources

import pyarrow as pa
from pyspark.sql import functions as F

#: Licence notices by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'],
    "Apache-1.1": ["Licensed under the Apache License, Version 1.1.", "Licensed under the Apache Software License, Version 1.1."],
    "MIT": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3."],
    "GPL-2.0-only": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-1.0-only": ["This work is licensed under the GNU General Public License, version 1."],
    "AGPL-3.0-only": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "LGPL-2.1-only": ["This work is licensed under the GNU Lesser General Public License, version 2.1."],
    "LGPL-3.0-only": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license.", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related rights to this work."],
}
DICE = 0.8
#: Words that tell licences with otherwise like notices apart. Notices of up to so many bigrams must agree in them.
TELLING = {"affero", "lesser", "library", "nc", "nd", "sa", "noncommercial", "noderivatives", "noderivs", "sharealike"}
SHORT = 30
SENTENCE = re.compile(r"(?<=[.;:!?])\s+")
WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")


def bigrams(text: str) -> frozenset[tuple[str, str]]:
    words = WORD.findall(text.lower())
    return frozenset(zip(words, words[1:], strict=False))


def telling_words(pairs: Iterable[tuple[str, str]]) -> tuple[set[str], set[str]]:
    """The words of some bigrams that name a kind of licence, and their numbers, such as versions."""
    words = {word.removesuffix(".0") for pair in pairs for word in pair}
    return words & TELLING, {word for word in words if word[0].isdigit()}


def full_texts() -> dict[str, list[str]]:
    """The full licence texts that come with this package, by SPDX identifier."""
    files = resources.files("histload.llm").joinpath("licence_texts").iterdir()
    return {f.name.removesuffix(".txt"): [f.read_text("utf-8")] for f in files if f.name.endswith(".txt")}


class Scanner:
    """Templates, and for each of their bigrams those that hold it."""

    def __init__(self, templates: dict[str, list[str]], dice: float):
        self.templates = sorted(((name, b) for name, texts in templates.items() for t in texts if (b := bigrams(t))), key=lambda t: (t[0], len(t[1])))
        self.dice = dice
        self.holders: dict[tuple[str, str], list[int]] = {}
        for i, (_, template) in enumerate(self.templates):
            for pair in template:
                self.holders.setdefault(pair, []).append(i)

    def best_runs(self, template: frozenset, pairs: list, starts: list[int]) -> list[tuple[int, float, int, int]]:
        """For each start of a sentence or line the run that is most like ``template``: shared bigrams, coefficient, start and end."""
        telling = telling_words(template) if len(template) <= SHORT else None
        most, found = len(template) * (2 - self.dice) / self.dice + 1e-9, []
        for k, start in enumerate(starts[:-1]):
            if template.isdisjoint(pairs[start : starts[k + 1]]):
                continue
            seen, shared, best = set(), 0, None
            for begin, end in zip(starts[k:-1], starts[k + 1 :], strict=True):
                new = set(pairs[max(begin - 1, start) : end - 1]) - seen
                seen |= new
                shared += len(new & template)
                if len(seen) > most:
                    break
                dice = 2 * shared / (len(seen) + len(template))
                if dice >= self.dice and (best is None or dice > best[1]):
                    names, numbers = telling_words(seen) if telling else (None, None)
                    if not telling or (names == telling[0] and numbers >= telling[1]):
                        best = shared, dice, start, end
            if best:
                found.append(best)
        return found

    def scan(self, text: str) -> list[dict]:
        """The notices in ``text``, in order. Of those that overlap, the one that shares most with its template."""
        words = WORD.findall(text.lower())
        pairs = list(zip(words, words[1:], strict=False))
        shared = Counter(i for pair in self.holders.keys() & set(pairs) for i in self.holders[pair])
        likely = [i for i, n in shared.items() if n >= len(self.templates[i][1]) * self.dice / (2 - self.dice) - 1e-9]
        if not likely:
            return []
        starts, lines = [], []
        at = 0
        for i, line in enumerate(text.lower().split("\n")):
            for sentence in SENTENCE.split(line):
                n = len(WORD.findall(sentence))
                if n:
                    starts.append(at)
                    lines.append(i)
                    at += n
        line_of = dict(zip(starts, lines, strict=True))
        starts.append(at)
        runs = [(-n, -dice, self.templates[i][0], a, b) for i in likely for n, dice, a, b in self.best_runs(self.templates[i][1], pairs, starts)]
        taken, found = bytearray(at), []
        for _, dice, name, a, b in sorted(runs):
            if taken.find(1, a, b) < 0:
                taken[a:b] = b"\1" * (b - a)
                found.append((a, {"line": line_of[a], "licence": name, "dice": -dice}))
        return [notice for _, notice in sorted(found, key=lambda f: f[0])]


def scanner(templates: dict[str, list[str]] | None = None, dice: float = DICE):
    """A function from a text column to its licence notices: ``line`` (from 0), ``licence`` and ``dice``.

    Without ``templates``, those of this module and the full texts are sought.
    Null and empty texts have none.
    """
    if templates is None:
        full = full_texts()
        templates = {name: [*TEMPLATES.get(name, []), *full.get(name, [])] for name in TEMPLATES | full}
    own = Scanner(templates, dice)

    @F.arrow_udf("array<struct<line:int,licence:string,dice:double>>")
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("line", pa.int32()), ("licence", pa.string()), ("dice", pa.float64())]))
        return pa.array([own.scan(t or "") for t in texts.to_pylist()], kind)

    return scan
