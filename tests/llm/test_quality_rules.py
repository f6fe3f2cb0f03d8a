"""Quality counts against plain loops, and verdicts on stored labels."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from metrolens.llm.quality_rules import judged, text_counts


def plain(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_plain_loops(spark):
    rng = random.Random(8)
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a b c a b c", "x x x x", "é|😀 <b>\n\n \x1c\nsame\nsame\n same"]
    texts += ["".join(rng.choice("ab|") + rng.choice([" ", "\n", "", "\r\n"]) for _ in range(n)) for n in range(1, 200, 7)]
    texts.append(" ".join(str(i % 7919) for i in range(50_000)))
    rows = [(i % 30, t, "x") for i, t in enumerate(texts)]
    got = text_counts(spark.createDataFrame(rows, "doc_id long, text string, n_words string")).collect()
    assert Counter(tuple(r)[:6] for r in got) == Counter((i, *plain(t)) for i, t, _ in rows)


def test_a_very_long_text_has_no_false_repeats(spark):
    docs = spark.range(1).select(F.col("id").alias("doc_id"), F.expr(
        "array_join(transform(sequence(1, 3000000), i -> CAST(i AS string)), ' ') || ' 7 8 9'").alias("text"))
    assert text_counts(docs).first().n_repeat_words == 6


def test_verdicts_agree_with_labels(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = [(labels[r.doc_id], r.kept) for r in judged(docs).filter("NOT base_failed").collect() if r.doc_id in labels]
    good = [kept for label, kept in rows if label]
    bad = [kept for label, kept in rows if not label]
    assert sum(good) >= 0.98 * len(good)
    assert sum(bad) <= 0.1 * len(bad)


def test_empty_and_all_failing(spark):
    docs = spark.createDataFrame([(None, None), (1, "too short")], "doc_id long, text string")
    assert [r.kept for r in judged(docs).collect()] == [False, False]
    assert judged(docs.limit(0)).count() == 0
