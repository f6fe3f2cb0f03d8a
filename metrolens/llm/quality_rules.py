"""Quality filtering by rules that vote, with accuracies estimated from their agreement.

A few base rules reject a document outright.  The others vote for or against
it, or abstain.  Expectation-maximisation over the counts of vote patterns
estimates how far each rule can be trusted, without labels, and a document
stays if its posterior probability of good quality is high enough.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm.sqltext import let, spaced_words
from metrolens.session import materialize

#: A base rule's limits: fewest words, and largest share of words in repeated windows.
MIN_WORDS, MAX_REPEATED = 50, 0.5
KEEP_PROBABILITY = 0.5
EM_ROUNDS = 200


class Rule(NamedTuple):
    """Votes against a document from ``bad`` on, for it up to ``good`` if that is given, and abstains otherwise."""

    name: str
    value: str
    bad: float
    good: float = -1.0


#: Most rules know one kind of junk: that a text has no such fault says little for it.
RULES = (
    Rule("symbols", "n_symbols / n_words", 0.2),
    Rule("capitals", "n_capitals / word_chars", 0.5),
    Rule("exclamations", "n_exclamations / n_words", 0.3),
    Rule("repeated windows", "n_repeat_words / n_words", 0.4),
    Rule("repeated lines", "n_dup_lines / n_lines", 0.4),
    Rule("few different words", "1 - n_distinct_words / n_words", 0.95),
    Rule("word length", "abs(ln(word_chars / n_words / 5.5))", 0.9),
    Rule("odd words", "1 - n_plain_words / n_words", 0.5, good=0.2),
)

#: Words of ``w`` that lie in a 3-word window found twice or more.  Each window is one number: its hash above, its
#: position below, with as many bits as the text needs; sorting brings equal windows together.  The windows ``c``
#: that this leaves are then sorted by their words, since a long text's positions leave the hash few bits.
REPEATED = let("m", "shiftleft(1L, length(bin(size(w)))) - 1", let("s", """
    sort_array(transform(sequence(0, size(w) - 3), i -> (xxhash64(w[i], w[i + 1], w[i + 2]) & ~m) | i))""", let("c", """
    sort_array(transform(
        filter(s, (x, i) -> (x & ~m) = (get(s, i - 1) & ~m) OR (x & ~m) = (get(s, i + 1) & ~m)),
        x -> struct(struct(w[x & m] AS a, w[(x & m) + 1] AS b, w[(x & m) + 2] AS c) AS words, x & m AS at)))""", """
    aggregate(array_sort(transform(
        filter(c, (x, i) -> x.words = get(c, i - 1).words OR x.words = get(c, i + 1).words), x -> x.at)),
        struct(0L AS hit, 0L AS upto), (a, x) -> struct(a.hit + x + 3 - greatest(x, a.upto) AS hit, x + 3 AS upto),
        a -> a.hit)""")))

COUNTS = let("t", "coalesce(text, '')", let("w", spaced_words("text"), let("l", """
    filter(split(t, '\\n', -1), x -> x RLIKE '[^\\\\x20\\\\x09-\\\\x0D]')""", f"""
    struct(CAST(size(w) AS long) AS n_words,
           CAST(length(array_join(w, '')) AS long) AS word_chars,
           CAST(length(t) - length(regexp_replace(t, '[#*$%&|<>]', '')) AS long) AS n_symbols,
           CAST(size(l) - size(array_distinct(l)) AS long) AS n_dup_lines,
           CASE WHEN size(w) > 3 THEN {REPEATED} ELSE 0L END AS n_repeat_words,
           size(l) AS n_lines,
           size(array_distinct(w)) AS n_distinct_words,
           size(filter(w, x -> x RLIKE '^\\\\p{{L}}+[,.]?$')) AS n_plain_words,
           length(t) - length(regexp_replace(t, '\\\\p{{Lu}}', '')) AS n_capitals,
           length(t) - length(regexp_replace(t, '!', '')) AS n_exclamations)""")))


def text_counts(docs: DataFrame) -> DataFrame:
    """doc_id and the counts that the rules judge, one row per document; null texts count as empty."""
    return docs.select("doc_id", F.expr(COUNTS).alias("c")).select("doc_id", "c.*")


def vote(rule: Rule) -> Column:
    """1 for the document, -1 against it, 0 to abstain; a text without words gets no votes."""
    return F.expr(f"""CASE WHEN n_words = 0 THEN 0 WHEN {rule.value} <= {rule.good} THEN 1
                           WHEN {rule.value} >= {rule.bad} THEN -1 ELSE 0 END""")


def label_model(patterns: dict[tuple[int, ...], int], rules: int) -> tuple[float, list[dict[int, float]]]:
    """The log odds of good quality: of any document, and added by each rule's votes.

    ``patterns`` counts documents by their votes, so its size depends on the
    number of rules alone.  Votes are independent given the quality, each
    rule with rates of its own for good and for bad documents.  The first
    guess is that a vote against a document is right, and rates start from
    one imagined document of each kind.
    """
    good = {p: 0.1 if -1 in p else 0.9 for p in patterns}
    odds, weights = 0.0, [{v: 0.0 for v in (-1, 0, 1)} for _ in range(rules)]
    for _ in range(EM_ROUNDS if patterns else 0):
        total = sum(patterns.values())
        mass = sum(n * good[p] for p, n in patterns.items())
        odds = math.log((mass + 1) / (total - mass + 1))
        for r in range(rules):
            rates = {v: [1.0, 1.0] for v in (-1, 0, 1)}
            for p, n in patterns.items():
                rates[p[r]][0] += n * good[p]
                rates[p[r]][1] += n * (1 - good[p])
            weights[r] = {v: math.log(g / (mass + 3)) - math.log(b / (total - mass + 3)) for v, (g, b) in rates.items()}
            # A vote never speaks for the opposite of what it says.
            weights[r][1], weights[r][-1] = max(0.0, weights[r][1]), min(0.0, weights[r][-1])
            weights[r][0] = 0.0
        new = {p: 1 / (1 + math.exp(-max(-500.0, odds + sum(w[v] for w, v in zip(weights, p))))) for p in patterns}
        done = max(abs(new[p] - good[p]) for p in patterns) < 1e-6
        good = new
        if done:
            break
    return odds, weights


def judged(docs: DataFrame, rules: tuple[Rule, ...] = RULES, keep: float = KEEP_PROBABILITY) -> DataFrame:
    """Counts, base_failed, quality (posterior probability) and kept for every document.

    Texts that are null or have fewer than 50 words fail the base rules.
    Repeated rows are judged alike; other columns are ignored.
    """
    counts = materialize(text_counts(docs).withColumn("votes", F.array(*[vote(r) for r in rules])))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    counts = counts.withColumn("base_failed", failed)
    patterns = {tuple(r["votes"]): r["count"]
                for r in counts.filter("NOT base_failed").groupBy("votes").count().collect()}
    odds, weights = label_model(patterns, len(rules))
    for r, weight in enumerate(weights):
        given = F.col("votes")[r]
        odds = F.when(given == 1, weight[1]).when(given == -1, weight[-1]).otherwise(0.0) + odds
    return (counts.withColumn("quality", 1 / (1 + F.exp(-odds)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= keep)))


def document_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The verdict on every document with the counts behind it."""
    return judged(spark.read.parquet(f"{source_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")
