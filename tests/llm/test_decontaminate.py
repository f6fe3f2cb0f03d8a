"""Benchmark passages in documents against a plain search."""

from __future__ import annotations

import random
import re

import pytest

from metrolens.llm import decontaminate
from metrolens.llm.decontaminate import contamination, without_contaminated, without_passages


def words_of(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def plain(text, items):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        n = min(10, len(own))
        for window in {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else ():
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) == window:
                    hit.update(range(i, i + n))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found), bool(hit)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(4)
    vocabulary = ["a", "b", "É", "é", "the", "x1", "ßt"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "' "]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([0, 1, 3, 9, 10, 11, 25, 40, 40])] + [(9, None), (None, "q r s"), (20, text(12))]
    items.append((30, items[7][1]))
    items[1] = (1, "lone")
    docs = [None, "", "a", "LONE wolf", "q r, S"]
    for _, item in items[2:9]:
        docs += [text(6) + item.upper().replace("É", "é") + text(6), item, text(3) + item[: len(item) // 2] + text(4)]
    docs += [text(60) for _ in range(10)] + ["a b " * 3000 + items[7][1]]
    return [(i, t, i, "n") for i, t in enumerate(docs)] + [(1, "", 1, "n")], items


@pytest.mark.parametrize("per_pass", [decontaminate.WINDOWS_PER_PASS, 20])
def test_matches_a_plain_search(spark, tables, monkeypatch, per_pass):
    monkeypatch.setattr(decontaminate, "WINDOWS_PER_PASS", per_pass)
    rows, items = tables
    docs = spark.createDataFrame(rows, "doc_id long, text string, row long, window string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    named = [i for i in items if i[0] is not None]
    want = sorted((i, *plain(t, named)[:1], *plain(t, items)[1:2], plain(t, named)[2]) for i, t, *_ in rows)
    got = sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in contamination(docs, benchmark).collect())
    assert got == want
    clean = without_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == [i for i, _, hit, _ in want if not hit]


def test_cut_texts_keep_the_rest(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"Start, here. {item.upper()}! The end."), (2, None), (3, "No. Hit!")],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert [r.text for r in without_passages(docs, benchmark).sort("doc_id").collect()] == [
        "Start, here! The end.", None, "No. Hit!"]
    assert {r.contaminated for r in contamination(docs, benchmark.limit(0)).collect()} == {False}
    assert contamination(docs.limit(0), benchmark).count() == 0


def test_a_long_benchmark_text_within_a_document(spark):
    item = " ".join(str(i * 7919 % 100_003) for i in range(20_000))
    docs = spark.createDataFrame([(1, f"before {item} after"), (2, item[:60_000])], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, item)], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in contamination(docs, benchmark).collect()}
    part = len(item[:60_000].split())
    assert found[1] == (20_002, 20_000, ["5"])
    assert found[2][0] == part and part - 1 <= found[2][1] <= part
    assert without_passages(docs, benchmark).filter("doc_id = 1").first().text == "before after"
