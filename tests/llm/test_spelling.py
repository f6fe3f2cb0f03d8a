"""Spelling variants of small, made-up word lists against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

from metrolens.llm.spelling import corpus_words, disjoint_pivots, spelling_variants


def one_edit(a, b):
    """Whether one inserted, deleted or replaced letter parts two words."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[same + (len(a) >= len(b)):] == b[same + (len(b) >= len(a)):]


def by_hand(words, factor=10):
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= 7).items() if c >= 2}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= factor * n[w] else None
    def root(w):
        return root(form[w]) if form[w] else w
    return sorted((w, form[w] or "", root(w), n[w], len(near[w]), n.get(form[w])) for w in n)


def result(df):
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n) for r in df.collect())


def test_equals_all_pairs(spark):
    rng = random.Random(3)
    words = []
    for base in ["".join(rng.choices("abcé", k=rng.randint(7, 10))) for _ in range(40)] + ["aaaaaaa", "abababab"]:
        times = 400
        while times > 1:  # chains of ever rarer misspellings
            words += [base] * times
            at = rng.randrange(len(base))
            base = base[:at] + rng.choice(["", "b", "ab", base[at] * 2]) + base[at + 1:]
            times //= rng.choice([1, 3, 12, 20]) + 1
        words += [base[1:], "q" + base, base + "z"] * 2
    words += ["lengthening"] * 300 + ["lengthenin"] * 25 + ["lngthenin"] * 2
    words += ["short", "oncealone", None, "", "m" * 4000, "m" * 4000, "m" * 4001, "m" * 4001]
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(3)
    expected = by_hand(words)
    assert sum(bool(e[1]) for e in expected) > 20 and any(e[1] and e[1] != e[2] for e in expected)
    assert result(spelling_variants(table)) == expected


def test_words_of_texts(spark):
    texts = ["Straßenbahn ÉCOLES écoles, foo_barbarian x" * 2, "", None, "×÷ Ābcdefgh"]
    found = corpus_words(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    lower = lambda w: "".join(c.lower() if c < "\x80" else c for c in w)
    assert sorted(map(tuple, found)) == sorted(
        (i, lower(w)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7)


def test_pivots_have_the_least_weight():
    rng = random.Random(5)
    for _ in range(200):
        grams = [(p, rng.randint(1, 9)) for p in sorted(rng.sample(range(12), 4))]
        weight = dict(grams)
        a, b = disjoint_pivots(grams)
        assert b >= a + 2
        assert weight[a] + weight[b] == min(weight[p] + weight[q] for p in weight for q in weight if q >= p + 2)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []
