"""Find licence notices in documents with a trained paragraph classifier.

A logistic regression on word n-grams names the family of each paragraph's
licence, or none.  It learns from notices set among ordinary paragraphs and
with words lost; a temperature fitted on other such paragraphs calibrates
it.  A family counts as found only if one of its notices confirms it.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm.sampling import sampled

#: Short notices by licence family; # stands for any number.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "Apache": [
        "Licensed under the Apache License, Version #.",
        "Released under the Apache License, Version #.",
        "Licensed under the Apache License, Version # (the \"License\"); you may not use this file except in compliance with the License.",
    ],
    **{short: [
        f"This work is licensed under the GNU {name}, version #.",
        f"Released under the GNU {name}, version #.",
        f"Licensed under the GNU {name}.",
        f"Licensed under the {short} #.",
        f"Licensed under the {short} v#.",
        f"Licensed under the {short}v#.",
        f"redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation",
    ] for short, name in (("GPL", "General Public License"), ("LGPL", "Lesser General Public License"),
                          ("AGPL", "Affero General Public License"))},
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. #.",
        "Licensed under the Mozilla Public License, version #.",
        "Released under the Mozilla Public License, version #.",
    ],
    "EPL": [
        "made available under the terms of the Eclipse Public License #",
        "Licensed under the Eclipse Public License, version #.",
    ],
    "BSD": [
        "Licensed under the BSD #-Clause License.",
        "Released under the BSD #-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ],
    "ISC": [
        "Licensed under the ISC License.",
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    **{f"CC-{short}": [
        f"Licensed under CC {short} #.",
        f"This work is licensed under a Creative Commons {name} # International License.",
    ] for short, name in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                          ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                          ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))},
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "all rights reserved": ["All rights reserved."],
}
CC_NAME = r"\b(?:CC|Creative\s+Commons)" + "".join(rf"(?:\W+(?:{x}))?" for x in (
    "BY|Attribution", "NC|NonCommercial", "SA|ShareAlike|ND|NoDerivatives"))
#: Families that have versions, and how a text names them.
NAMES = {
    "Apache": r"Apache\s+License",
    "GPL": r"GNU\s+General\s+Public\s+License|\bGPL",
    "LGPL": r"Lesser\s+General\s+Public\s+License|\bLGPL",
    "AGPL": r"Affero\s+General\s+Public\s+License|\bAGPL",
    "MPL": r"Mozilla\s+Public\s+License",
    "EPL": r"Eclipse\s+Public\s+License",
} | {family: CC_NAME for family in NOTICES if family.startswith("CC-")}
#: A version directly after the name, or after the word version later in the sentence.
VERSIONED = {family: re.compile(
    rf"(?:{name})(?:[\s,-]*|[^.]{{0,120}}?\bversion\s*)(?:v(?:ersion)?[\s.]*)?(\d(?:\.\d)?)(?!\d|\.\d)", re.IGNORECASE)
    for family, name in NAMES.items()}
#: What the conditions of the BSD licences' text say: the second of both, and the third of one.
BSD_SECOND, BSD_THIRD = (re.compile(r"\W+".join(x.split()), re.IGNORECASE) for x in (
    "redistributions in binary form must reproduce", "may be used to endorse or promote products"))
#: Characters, and lines, in which the conditions follow the start of the BSD text.
BSD_LENGTH, AFTER_LINES = 1_500, 30
WORD = re.compile(r"#|\d+(?:\.\d+)*|[^\W\d_]+")
#: Words of the shingles that confirm a notice, and the share of its shingles that a paragraph must have.
SHINGLE_WORDS, LEAST_SHARE = 5, 0.8
LEAST_CHANCE = 0.5
#: Ordinary paragraphs that the classifier learns from, about.
MAX_SAMPLE = 5_000


def words_of(text: str) -> list[str]:
    """The words in lower case, with # for each number."""
    return ["#" if w[0].isdecimal() else w for w in WORD.findall(text.lower())]


def with_version(family: str, notice: str, after: str) -> str:
    """The licence's name with the version that the notice, or the text after it, names; without one, the family."""
    if family == "BSD":
        if named := re.search(r"BSD\W*([0-4])\W*Clause", notice, re.IGNORECASE):
            return f"BSD-{named[1]}-Clause"
        text = (notice + "\n" + after)[:len(notice) + BSD_LENGTH]
        return "BSD-3-Clause" if BSD_THIRD.search(text) else "BSD-2-Clause" if BSD_SECOND.search(text) else family
    if family not in VERSIONED:
        return family
    named = VERSIONED[family].search(f"{notice}\n{after[:200]}")
    return f"{family}-{named[1] if '.' in named[1] else named[1] + '.0'}" if named else family


def ngrams(words: list[str]) -> set[tuple[str, ...]]:
    """Runs of two and three words."""
    return {*zip(words, words[1:]), *zip(words, words[1:], words[2:])}


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i:i + SHINGLE_WORDS]) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))}


class Wrapped:
    """Finds notices in the words of a paragraph, wherever its lines break."""

    def __init__(self, confirming: dict[str, list[set[tuple[str, ...]]]]) -> None:
        self.notices = [(family, one) for family, sets in confirming.items() for one in sets]
        self.having = defaultdict(list)
        for number, (_, one) in enumerate(self.notices):
            for s in one:
                self.having[s].append(number)
        self.lengths = {len(s) for s in self.having}

    def places(self, words: list[str]) -> list[tuple[float, int, int, str]]:
        """Likeness, first word, end and family of each notice; several may share words."""
        hits, out = defaultdict(list), []
        for n in self.lengths:
            for k, s in enumerate(zip(*(words[i:] for i in range(n)))):
                for number in self.having.get(s, ()):
                    hits[number].append((k, s))
        for number, found in hits.items():
            family, one = self.notices[number]
            # A notice may be longer than its model by a quarter.
            reach = (len(one) + SHINGLE_WORDS) * 5 // 4

            def near(i: int) -> tuple[float, int]:
                own = [h for h in found[i:i + reach] if h[0] < found[i][0] + reach]
                return len({s for _, s in own}) / len(one), len(own)

            i = 0
            while i < len(found):
                share, count = near(i)
                if share < LEAST_SHARE or i + 1 < len(found) and near(i + 1)[0] > share:
                    i += 1
                    continue
                last, s = found[i + count - 1]
                out.append((share, found[i][0], last + len(s), family))
                i += count
        return out


class Classifier(NamedTuple):
    """Weights by n-gram, one column per family, the last for none; ``families`` names the others."""

    families: list[str]
    bias: np.ndarray
    weights: dict[tuple[str, ...], np.ndarray]
    temperature: float

    def chances(self, words: list[str]) -> np.ndarray | None:
        """The chance of each family and of none; None if no n-gram is known, which means none."""
        known = [self.weights[g] for g in ngrams(words) & self.weights.keys()]
        return _softmax((self.bias + sum(known)) / self.temperature) if known else None


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def examples(plain: list[list[str]], notices: dict[str, list[str]], seed: int) -> list[tuple[list[str], int]]:
    """Notices within ordinary words and with words lost, and ordinary paragraphs, some with a few of a notice's words."""
    rng, out = random.Random(seed), []
    around = lambda: (rng.choice(plain) if plain and rng.random() < 0.5 else [])[:rng.randrange(12)]
    for family, texts in enumerate(notices.values()):
        for words in map(words_of, texts):
            for _ in range(40):
                out.append((around() + [w for w in words if rng.random() > 0.05] + around(), family))
                at = rng.randrange(len(words))
                out.append((around() + words[at:at + max(1, len(words) // 4)] + around(), len(notices)))
    return out + [(words, len(notices)) for words in plain]


def train(plain: list[str], notices: dict[str, list[str]] = NOTICES) -> Classifier:
    """Fit the classifier; ``plain`` are ordinary paragraphs."""
    ordinary = [words_of(p) for p in plain]
    vocabulary = sorted({g for texts in notices.values() for t in texts for g in ngrams(words_of(t))})
    place = {g: i for i, g in enumerate(vocabulary)}

    def table(rows):
        x = np.zeros((len(rows), len(place)))
        for row, (words, _) in zip(x, rows):
            row[[place[g] for g in ngrams(words) & place.keys()]] = 1
        return x, np.array([family for _, family in rows])

    # Half of the ordinary paragraphs teach, the others calibrate.
    (x, y), (x2, y2) = (table(examples(ordinary[i::2], notices, i)) for i in (0, 1))
    weights, bias = np.zeros((len(place), len(notices) + 1)), np.zeros(len(notices) + 1)
    for _ in range(300):
        error = _softmax(x @ weights + bias) - np.eye(len(bias))[y]
        weights -= 2.0 * (x.T @ error / len(y) + 1e-4 * weights)
        bias -= 2.0 * error.mean(axis=0)
    loss = lambda t: -np.log(_softmax((x2 @ weights + bias) / t)[np.arange(len(y2)), y2] + 1e-12).mean()
    return Classifier(list(notices), bias, dict(zip(vocabulary, weights)), min((0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0), key=loss))


def license_notices(docs: DataFrame, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """One row per licence notice: doc_id, line (from 0), license, chance, likeness and text.

    A notice stands in one line, or runs over several lines without a blank
    one between them; then ``line`` is its first and ``text`` has them all.
    ``likeness`` is the share of a model notice's five-word shingles that it
    has, at least 0.8.  ``license`` has the version if the notice names one.  Null and empty texts give no row, repeated rows
    repeated ones; other columns are ignored.
    """
    lines = (sampled(docs, "doc_id", MAX_SAMPLE).select(F.split("text", "\n")[0].alias("line"))
             .filter("line != ''").collect())
    confirming = {family: [shingles(words_of(t)) for t in texts] for family, texts in notices.items()}
    known = {s for sets in confirming.values() for one in sets for s in one}
    plain = [r["line"] for r in lines if not shingles(words_of(r["line"])) & known]
    model = train(plain, notices)

    wrapped = Wrapped(confirming)

    def named(words: list[str]) -> tuple[str, float] | None:
        chances = model.chances(words)
        if chances is None or chances[:-1].max() < LEAST_CHANCE:
            return None
        return model.families[int(chances[:-1].argmax())], float(chances[:-1].max())

    def in_paragraph(lines: list[tuple[int, str]], text: list[str]) -> Iterator[tuple[int, str, float, float, str]]:
        """The notices of lines that follow each other: those within a line, then those over several."""
        after = lambda number: "\n".join(text[number + 1:number + 1 + AFTER_LINES])
        words, line_of, taken = [], [], set()
        for at, (number, line) in enumerate(lines):
            own = words_of(line)
            words += own
            line_of += [at] * len(own)
            if not (name := named(own)):
                continue
            parts = {n: {tuple(own[k:k + n]) for k in range(len(own) - n + 1)} for n in range(1, SHINGLE_WORDS + 1)}
            likeness = max(sum(s in parts[len(s)] for s in one) / len(one) for one in confirming[name[0]])
            if likeness >= LEAST_SHARE:
                taken.add((name[0], at))
                yield number, with_version(name[0], line, after(number)), name[1], likeness, line
        if len(lines) == 1:
            return
        for likeness, start, end, family in sorted(wrapped.places(words), key=lambda x: (-x[0], x[1] - x[2], x[1])):
            first, last = line_of[start], line_of[end - 1]
            over = {(family, at) for at in range(first, last + 1)}
            if first == last or over & taken or not (name := named(words[start:end])) or name[0] != family:
                continue
            taken |= over
            notice = "\n".join(line for _, line in lines[first:last + 1])
            yield lines[first][0], with_version(family, notice, after(lines[last][0])), name[1], likeness, notice

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i, text in enumerate(batch["text"]):
                text = (text.as_py() or "").split("\n")
                for filled, lines in groupby(enumerate(text), lambda x: bool(x[1].strip())):
                    if filled:
                        found += [(i, *row) for row in in_paragraph(list(lines), text)]
            columns = list(zip(*found)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(columns[0], pa.int32())), pa.array(columns[1], pa.int32()),
                 pa.array(columns[2], pa.string()), pa.array(columns[3], pa.float64()), pa.array(columns[4], pa.float64()),
                 pa.array(columns[5], pa.string())],
                names=["doc_id", "line", "license", "chance", "likeness", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, line int, license string, chance double, likeness double, text string")


def license_notices_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return license_notices(spark.read.parquet(f"{source_dir}/documents.parquet"))
