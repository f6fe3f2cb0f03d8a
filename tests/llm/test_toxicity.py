"""Toxicity scores on held-out labels and odd rows."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from metrolens.llm.toxicity import fit, posterior, score, toxicity_scores_job, without_toxic

# Made up for the test: mild insults among invented words.
INSULTS = ["clodhead", "nitwitted", "dungbrain"]


def test_held_out_labels(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity_scores_job(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    toxic = [r.predicted for r in rows if r.toxic]
    clean = [r.predicted for r in rows if not r.toxic]
    assert sum(toxic) >= 0.75 * len(toxic)
    assert sum(clean) <= 0.005 * len(clean)


def test_posterior_follows_the_lexicons():
    found, none = (1, 1, 0, 0), (0, 0, 0, -1)
    got = posterior({found: [0, 60], (1, 0, 0, 0): [1, 39], none: [845, 5], (0, 0, 1, -1): [50, 0]}, 0.1)
    assert max(got[none], got[0, 0, 1, -1]) < 0.1 < 0.9 < min(got[found], got[1, 0, 0, 0])


def test_odd_rows(spark):
    name = lambda i: chr(97 + i % 23) + chr(97 + i // 23)
    texts = [f"some words {name(i)} {INSULTS[i % 3] if i % 4 == 0 else 'nice'} and {name(i % 7)}" for i in range(200)]
    rows = [(i, t, int(i % 4 == 0), 0.5) for i, t in enumerate(texts)] + [(1000, None, 0, None), (1001, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score double")
    model = fit(docs)
    long_text = "word " * 200_000 + INSULTS[0]
    new = spark.createDataFrame([(1, None), (2, ""), (3, "plain"), (4, long_text), (5, "CLODHEAD!")], "doc_id long, text string")
    got = {r.doc_id: r.s for r in new.select("doc_id", score(F.col("text"), model).alias("s")).collect()}
    assert max(got[1], got[2], got[3]) < 0.3 < 0.7 < min(got[4], got[5])
    assert not fit(docs.limit(0)).weights
    kept = without_toxic(docs, docs.select("doc_id", "toxic"))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows if not r[2]}
