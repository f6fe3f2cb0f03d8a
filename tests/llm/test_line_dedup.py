"""Repeated passages across documents built for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from metrolens.llm import line_dedup
from metrolens.llm.line_dedup import MIN_WORDS, without_repeated_lines

SCHEMA = "doc_id long, text string, start int, lines string"


def test_passages_go_from_all_documents_but_the_first(spark):
    rng = random.Random(2)
    line = lambda: " ".join(f"w{rng.randrange(10_000)}" for _ in range(rng.randrange(4, 45)))
    passages = [[line() for _ in range(9)] for _ in range(6)] + [[" ".join(f"x{i}" for i in range(60))]]
    rows, own = [], {}
    for i in range(60):
        own[i] = [line() for _ in range(8)]
        passage = passages[i % 7]
        rows.append((i, "\n".join(own[i][:4] + passage + own[i][4:]), i, None))
    got = {r.doc_id: r for r in without_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, text, start, _ in rows:
        assert got[i].text == (text if i < 7 else "\n".join(own[i]))
        assert got[i].start == start


def test_passages_of_a_few_short_lines(spark):
    rng = random.Random(3)
    line = lambda words: " ".join(f"w{rng.randrange(10_000)}" for _ in range(words))
    passages = [[line(-(-MIN_WORDS // n)) for _ in range(n)] for n in (2, 3, 4, 5) for _ in range(25)]
    own = [[line(12) for _ in range(6)] for _ in range(2 * len(passages))]
    rows = [(i, "\n".join(o[:3] + passages[i % len(passages)] + o[3:]), i, None) for i, o in enumerate(own)]
    got = {r.doc_id: r.text for r in without_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {i: text if i < len(passages) else "\n".join(own[i]) for i, text, *_ in rows}


def test_neighbours_known_from_different_documents_stay(spark):
    one, two = (" ".join(f"{k}word{i}" for i in range(MIN_WORDS - 10)) for k in "ab")
    rows = [(1, f"first\n{one}"), (2, f"second\n{two}"), (3, f"third\n{one}\n{two}"), (4, f"fourth\n{one}\n{two}")]
    docs = spark.createDataFrame([(i, t, 0, None) for i, t in rows], SCHEMA)
    got = {r.doc_id: r.text for r in without_repeated_lines(docs).collect()}
    assert got == dict(rows) | {4: "fourth"}


def test_every_repeated_passage_and_no_other(spark):
    rng = random.Random(4)
    pool = ["", " ", *(" ".join(f"p{k}w{i}" for i in range(rng.choice((1, 7, 15, 24, 60)))) for k in range(12))]
    texts = [[rng.choice(pool) for _ in range(rng.randrange(1, 12))] for _ in range(80)]
    words = lambda lines: sum(len(x.split()) for x in lines)
    runs = [(d, i, j) for d, t in enumerate(texts) for i in range(len(t)) for j in range(i + 1, len(t) + 1)
            if t[i].strip() and t[j - 1].strip() and words(t[i:j]) >= MIN_WORDS]
    first, cut = {}, set()
    for d, i, j in runs:
        at = first.setdefault(tuple(texts[d][i:j]), (d, i, j))
        if at[0] < d or at[2] <= i:
            cut |= {(d, k) for k in range(i, j)}
    want = {}
    for d, t in enumerate(texts):
        rest = [x for k, x in enumerate(t) if (d, k) not in cut]
        want[d] = "\n".join(rest) if words(rest) or len(rest) == len(t) else ""
    docs = spark.createDataFrame([(d, "\n".join(t), 0, None) for d, t in enumerate(texts)], SCHEMA)
    assert cut and {r.doc_id: r.text for r in without_repeated_lines(docs).collect()} == want


def test_equal_hashes_of_different_texts_cut_nothing(spark, monkeypatch):
    """All chunks and all windows get the same hash, so that only their texts tell them apart."""
    pieces = line_dedup._pieces
    monkeypatch.setattr(line_dedup, "_pieces", lambda docs: pieces(docs).withColumn("hash", F.lit(0).cast("long")))
    rows = [(k, "\n".join(" ".join(f"{k}x{i}y{j}" for j in range(20)) for i in range(8))) for k in range(4)]
    docs = spark.createDataFrame([(i, t, 0, None) for i, t in rows], SCHEMA)
    assert {r.doc_id: r.text for r in without_repeated_lines(docs).collect()} == dict(rows)


def test_an_insertion_moves_no_other_chunk_border(spark):
    lines = [" ".join(f"w{i}x{j}" for j in range(MIN_WORDS)) for i in range(200)]
    texts = ["\n".join(lines), "\n".join(lines[:100] + ["one more"] + lines[100:])]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    found = line_dedup._pieces(docs).filter("chunk").groupBy("hash").agg(F.count("*").alias("n")).collect()
    assert len(found) > 20 and sum(r.n == 1 for r in found) <= 4


def test_odd_rows(spark):
    words = [f"w{i}" for i in range(MIN_WORDS)]
    short = "\n".join([" ".join(words[:20]), " ".join(words[20:40])])
    whole = "\n".join([" ".join(words[:25]), " ".join(words[25:])] * 3)
    rows = [(1, None), (2, ""), (3, short), (4, short), (5, whole), (5, whole), (6, whole), (None, whole), (7, "\n\n"), (8, "\n\n"),
            (9, "one line")]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], SCHEMA)
    out = without_repeated_lines(docs)
    assert out.columns == docs.columns
    got = [(r.doc_id, r.text) for r in out.collect()]
    assert len(got) == len(rows)
    texts = dict(got)
    assert [texts[i] for i in (1, 2, 3, 4, 7, 8, 9)] == [None, "", short, short, "\n\n", "\n\n", "one line"]
    # A null id comes first, so that copy stays.
    assert texts[None] and not texts[6]
    assert without_repeated_lines(docs.limit(0)).count() == 0
