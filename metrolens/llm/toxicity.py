"""Toxicity scores from weak supervision.

Lexicons are mined from labelled documents.  They and a few patterns vote on
a sample of them; a generative model estimates how accurate the voters are
and how far they repeat one another, and a linear classifier learns the
posterior labels.  Only the text of a document ever enters its score.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm.sampling import sampled
from metrolens.session import materialize

WORD = re.compile(r"[^\W\d_]+")
#: Word beginnings of these lengths stand for words with other endings.
STEMS = (4, 5, 6, 7, 8)
#: Voters that look at the form of a text, not at its words.
PATTERNS = {
    "masked word": re.compile(r"\w[*#@$%]{2,}\w"),
    "shouting": re.compile(r"(?:\b[A-Z]{3,}\b\W+){4}"),
    "address": re.compile(r"\byou (?:are|all|people)\b", re.I),
}
#: Features in fewer training documents aren't looked at.
MIN_DOCUMENTS = 3
MAX_CANDIDATES = 5_000
#: The least share of toxic documents among those with a feature.
MIN_PRECISION = 0.8
#: Lexicons that the found features are dealt to; each is a voter.
LEXICONS = 6
#: Labelled documents that the voters and the classifier are fitted on, about.
MAX_SAMPLE = 20_000
TOXIC_FROM = 0.7
#: Counts of so many features are handed on at once.
FLUSH = 300_000
COUNTS = pa.schema([("feature", pa.string()), ("clean", pa.int64()), ("toxic", pa.int64())])


class Model(NamedTuple):
    """A linear model of features that are present in a text."""

    bias: float
    weights: dict[str, float]


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def features(words: set[str]) -> set[str]:
    """Words, marked ``=``, and their beginnings, marked by their length."""
    return {f"={w}" for w in words} | {f"{n}{w[:n]}" for w in words for n in STEMS if len(w) >= n}


def candidates(train: DataFrame) -> tuple[list[str], float]:
    """Features of (text, toxic) rows that toxic documents have too often for chance, and the evidence that takes.

    The bar rises with the number of features, so that about one passes by
    chance.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {0: Counter(), 1: Counter()}

        def flush():
            keys = [*(seen[0].keys() | seen[1].keys())]
            out = pa.RecordBatch.from_pydict({"feature": pa.array(keys, pa.string()), "clean": [seen[0][k] for k in keys],
                                              "toxic": [seen[1][k] for k in keys]}, COUNTS)
            seen[0].clear(), seen[1].clear()
            return out

        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[toxic.as_py()].update(features(set(words_of(text.as_py()))))
                if len(seen[0]) + len(seen[1]) > FLUSH:
                    yield flush()
        yield flush()

    totals = {r["toxic"]: r["count"] for r in train.groupBy("toxic").count().collect()}
    if not totals.get(1) or not totals.get(0):
        return [], 0.0
    rate = totals[1] / sum(totals.values())
    counts = (train.select("text", "toxic").mapInArrow(count, "feature string, clean long, toxic long").groupBy("feature")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .filter(F.col("clean") + F.col("toxic") >= MIN_DOCUMENTS))
    n = F.col("clean") + F.col("toxic")
    part = lambda seen, share: F.when(seen > 0, seen * F.log(seen / (n * share))).otherwise(0.0)
    scored = counts.withColumn("evidence", 2 * (part(F.col("toxic"), rate) + part(F.col("clean"), 1 - rate)))
    best = (scored.filter((F.col("toxic") >= MIN_PRECISION * n) & (F.col("evidence") > 10))
            .orderBy(F.desc("evidence"), "feature").limit(MAX_CANDIDATES).select("feature", "evidence").collect())
    # Among so many features, evidence of 2 ln(features) comes up about once by chance.
    bar = 2 * math.log(max(counts.count(), 2)) if best else 0
    return [r["feature"] for r in best if r["evidence"] >= bar], bar


def evidence(toxic: np.ndarray, clean: np.ndarray, rate: float) -> np.ndarray:
    """Twice the log likelihood ratio of a feature's documents against the share of toxic ones."""
    n = np.maximum(toxic + clean, 1)
    part = lambda seen, share: seen * np.log(np.maximum(seen, 1) / (n * share))
    return np.where(toxic > clean, 2 * (part(toxic, rate) + part(clean, 1 - rate)), 0)


def in_context(text: str | None, place: dict[str, int]) -> list[tuple[int, str]]:
    """The known features of a text with the word before each."""
    words = words_of(text)
    known = {w: [place[f] for f in features({w}) & place.keys()] for w in set(words)}
    return sorted({(f, before) for before, w in zip(["", *words], words) for f in known[w]})


def votes(lexicons: list[int], patterns: list[int]) -> tuple[int, ...]:
    """1 for toxic from each lexicon or pattern that finds something, -1 for clean if no lexicon does, 0 to abstain."""
    return (*(int(i in lexicons) for i in range(LEXICONS)), *patterns, 0 if lexicons else -1)


def posterior(patterns: dict[tuple[int, ...], list[int]], prior: float) -> dict[tuple[int, ...], float]:
    """The probability of toxicity for every pattern of votes, given how many clean and toxic documents have it.

    Votes are drawn at rates that each voter has in each class.  Voters that
    agree beyond what the class explains repeat one another: each counts by
    one over the sum of its correlations.
    """
    table, counts = np.array(list(patterns), float), np.array(list(patterns.values()), float).T
    residuals = np.concatenate([np.sqrt(n)[:, None] * (table - n @ table / max(n.sum(), 1)) for n in counts])
    spread = residuals.T @ residuals
    scale = np.sqrt(np.maximum(np.diag(spread), 1e-9))
    shares = 1 / np.maximum(np.maximum(spread / scale / scale[:, None], 0).sum(axis=1), 1)
    logit = np.full(len(table), math.log(prior / (1 - prior)))
    for column, share in zip(table.T, shares):
        for vote in (-1, 0, 1):
            clean, toxic = ((n[column == vote].sum() + 0.1) / (n.sum() + 0.3) for n in counts)
            logit[column == vote] += share * math.log(toxic / clean)
    return dict(zip(patterns, (1 / (1 + np.exp(-np.clip(logit, -30, 30)))).tolist()))


def fit_linear(rows: list[list[int]], labels: np.ndarray, size: int) -> tuple[float, np.ndarray]:
    """Logistic regression of soft labels on present features, by gradient steps of one size per weight."""
    at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    index = np.array([i for r in rows for i in r], np.int64)
    weights, bias = np.zeros(size), 0.0
    past, past_bias = np.full(size, 1e-6), 1e-6
    for _ in range(400):
        logit = bias + np.bincount(at, weights[index], len(rows))
        error = 1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels
        slope = np.bincount(index, error[at], size) + 0.01 * weights
        past += slope ** 2
        past_bias += error.sum() ** 2
        weights -= 0.5 * slope / np.sqrt(past)
        bias -= 0.5 * error.sum() / math.sqrt(past_bias)
    return float(bias), weights


def fit(train: DataFrame) -> Model:
    """Fit the model on labelled rows: doc_id, text and toxic (0 or 1), other columns ignored.

    The lexicons come from all given rows, the rest from a sample of about
    20,000 of them.  Without rows of both kinds every text scores near the share of
    toxic rows.
    """
    train = train.filter("toxic IS NOT NULL").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    names, bar = candidates(train)
    place = {f: i for i, f in enumerate(names)}

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "toxic": batch["toxic"],
                "patterns": [[int(bool(p.search(t or ""))) for p in PATTERNS.values()] for t in batch["text"]],
                "present": [in_context(t, place) for t in batch["text"]]})

    sample = (sampled(train, "doc_id", MAX_SAMPLE)
              .mapInPandas(look, "toxic int, patterns array<int>, present array<struct<feature: int, before: string>>").collect())
    if not sample:
        return Model(math.log(0.05), {})
    toxic = np.array([r["toxic"] for r in sample])
    # Copies of one toxic document give its other words much the same neighbours, so different neighbours count.
    contexts, clean = [set() for _ in names], np.zeros(len(names))
    for r in sample:
        for f, before in r["present"]:
            if r["toxic"]:
                contexts[f].add(before)
        clean[[*{f for f, _ in r["present"]}] if not r["toxic"] else []] += 1
    seen = evidence(np.array([len(c) for c in contexts], float), clean, toxic.mean())
    found = {int(f): i for i, f in enumerate(np.flatnonzero(seen >= bar))}
    present = [sorted({found[f] for f, _ in r["present"] if f in found}) for r in sample]
    voted = [votes([i % LEXICONS for i in mine], r["patterns"]) for mine, r in zip(present, sample)]
    patterns = defaultdict(lambda: [0, 0])
    for v, label in zip(voted, toxic):
        patterns[v][label] += 1
    chance = posterior(patterns, min(max(toxic.mean(), 0.001), 0.999))
    bias, weights = fit_linear(present, np.array([chance[v] for v in voted]), len(found))
    return Model(bias, {names[f]: float(weights[i]) for f, i in found.items()})


def score(text: Column, model: Model) -> Column:
    """The probability that a text is toxic; null and empty texts have no features and score lowest."""
    kinds = defaultdict(dict)
    for feature, weight in model.weights.items():
        kinds[feature[0]][feature[1:]] = weight
    whole, stems = kinds.pop("=", {}), {int(n): w for n, w in kinds.items()}

    def batches(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            out = np.full(len(batch), model.bias)
            for i, text in enumerate(batch):
                words = set(words_of(text))
                out[i] += sum(whole[w] for w in words & whole.keys())
                for n, known in stems.items():
                    out[i] += sum(known[s] for s in {w[:n] for w in words} & known.keys() if len(s) == n)
            yield pd.Series(1 / (1 + np.exp(-np.clip(out, -30, 30))))

    return F.pandas_udf(batches, "double")(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept from training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """About 20,000 of the labelled documents that aren't held out, or all if there are fewer.

    The labels are chosen first.  They are few enough to go to the documents,
    whose texts thus aren't shuffled.
    """
    chosen = sampled(labels.filter(~held_out()).select("doc_id", "toxic"), "doc_id", MAX_SAMPLE)
    return materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, all columns unchanged, that score below the limit."""
    return docs.filter(score(F.col("text"), fit(training_rows(docs, labels))) < TOXIC_FROM)


def toxicity_scores_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document, held-out ones marked."""
    docs, labels = (spark.read.parquet(f"{source_dir}/{t}.parquet") for t in ("documents", "labels"))
    model = fit(training_rows(docs, labels))
    return (docs.select("doc_id", held_out().alias("held_out"), score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))
