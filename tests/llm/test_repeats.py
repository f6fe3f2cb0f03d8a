"""Repeated byte strings of small, made-up texts against a count of all their strings."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from metrolens.llm import repeats
from metrolens.llm.repeats import without_repeated_strings

SCHEMA = "doc_id int, text string, start string"


def by_hand(rows, size):
    bodies = [(i, (t or "").encode()) for i, t in rows]
    times = Counter(b[p:p + size] for _, b in bodies for p in range(len(b) - size + 1))
    out = []
    for i, b in bodies:
        gone = [any(times[b[p:p + size]] > 1 for p in range(max(0, q - size + 1), min(q, len(b) - size) + 1))
                for q in range(len(b))]
        starts = [q for q in range(len(b)) if gone[q] and (q == 0 or not gone[q - 1])]
        out.append((i, len(b), len(starts), bytes(x for x, g in zip(b, gone) if not g)))
    return sorted(out, key=repr)


def result(rows, spark, parts=3):
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(parts)
    return sorted(((r.doc_id, r.n_bytes, len(r.spans), bytes(r.kept)) for r in without_repeated_strings(df).collect()),
                  key=repr)


def test_equals_a_count_of_all_strings(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(60)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared = [prose(n) for n in (30, 45, 45, 120)]
    texts = [prose(rng.randint(0, 60)) + rng.choice(shared) + prose(rng.randint(0, 60)) for _ in range(40)]
    texts += [texts[0], texts[0], shared[0] * 3, "a" * 700, "ab" * 300, "a" * 199, "a" * 200, None, "", " "]
    for t in texts[:12]:  # near copies
        at = rng.randrange(len(t))
        texts.append(t[:at] + "#" + t[at + rng.randint(0, 2):])
    rows = [*enumerate(texts), (0, texts[0]), (0, texts[1]), (None, texts[2]), (None, None)]
    assert result(rows, spark) == by_hand(rows, 200)


@pytest.mark.parametrize("size, phrase, block", [(30, 10, 50), (12, 8, 7)])
def test_every_string_start_has_a_trigger(monkeypatch, size, phrase, block):
    rng = random.Random(size)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 150))) for _ in range(25)]
    texts += [texts[3][5:] + "c" + texts[4], "a" * 90]
    for name, value in (("STRING_BYTES", size), ("PHRASE_BYTES", phrase), ("BLOCK", block)):
        monkeypatch.setattr(repeats, name, value)
    for t in texts:
        starts = {p for _, _, start, end, _, _ in repeats.surroundings(t.encode()) for p in range(start, end)}
        assert starts == set(range(len(t) - size + 1))
    assert all(len(repeats.triggers(t.encode())) == len(t) - size + 1 for t in texts if len(t) >= size)


def test_empty_table(spark):
    assert result([], spark, 1) == []
