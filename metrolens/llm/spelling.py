"""Group spelling variants: words of a corpus that differ by one letter.

Every word is cut into bigrams, ordered from rare to common.  A near word
keeps at least one of any two disjoint bigrams, moved by at most one place.
So two rare disjoint bigrams of a word, its pivots, are enough to look its
near words up among the rarest bigrams of all others.  Common bigrams would
still bring together many words that have nothing else in common, so the
lookup also asks for the letters that one edit must leave as they are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrolens.session import materialize

#: A word that may have variants: ASCII letters and those from U+00C0 to U+00FF.  With A-Z in lower case, 90 differ.
MIN_LETTERS = 7
WORD = re.compile(f"[a-zÀ-ÿ]{{{MIN_LETTERS},}}")
MIN_TIMES = 2
#: A word is another's form if it is at least this many times as frequent.
FORM_FACTOR = 10
PIVOTS = 2


def corpus_words(docs: DataFrame) -> DataFrame:
    """Every run of MIN_LETTERS letters or more in the texts, as (doc_id, word) with A-Z in lower case."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                # Bytes have no case beyond ASCII.
                found = [WORD.findall((text or b"").lower().decode()) for text in batch.column(1).to_pylist()]
                rows = np.repeat(np.arange(len(found)), [len(words) for words in found])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(list(chain.from_iterable(found)), pa.string())],
                    names=["doc_id", "word"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(split, f"doc_id {kind}, word string")


def disjoint_pivots(grams: list[tuple[int, int]]) -> list[int]:
    """Places of PIVOTS bigrams that don't overlap and have the least total weight.

    ``grams`` holds (place, weight) by ascending place.  Each step extends
    the best choices of fewer bigrams that end before the current one.
    """
    best: list[dict[int, tuple[int, list[int]]]] = [{0: (0, [])}]  # per number of pivots: first free place -> choice
    for _ in range(PIVOTS):
        last, ahead = best[-1], {}
        for place, weight in grams:
            if found := [choice for free, choice in last.items() if free <= place]:
                total, chosen = min(found)
                ahead[place + 2] = (total + weight, [*chosen, place])
        best.append(ahead)
    return min(best[-1].values())[1]


def lookup_keys(word: str, place: int) -> set[int]:
    """Hashes under which words meet that keep the bigram at ``place`` and are one edit apart.

    The edit lies on one side of the bigram, so the other side is the same
    in both words.  Of the edited side, one half is the same too; how it is
    halved follows from the length of the shorter word.
    """
    keys = set()
    for side, same, edited in ((0, word[:place + 2], word[place + 2:]), (1, word[place:], word[:place])):
        for shorter in {max(len(edited) - 1, 0), len(edited)}:
            half = shorter // 2
            for part, kept in ((2, edited[:half]), (4, edited[len(edited) - (shorter - half):])):
                keys.add(xxhash.xxh64_intdigest(f"{same} {kept}", shorter << 3 | part | side) - (1 << 63))
    return keys


def _signatures(words: DataFrame, times: dict[str, int]) -> DataFrame:
    """Rows of (key, word, n, letters, pivot): lookup keys of every word's rarest bigrams, and a set of its letters.

    The rarest bigrams are one more than the pivots, so that some of them
    are disjoint, and include all places where they stand in the word.
    """
    rank = {gram: i for i, gram in enumerate(sorted(times, key=lambda g: (times[g], g)))}

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch, rows, keys, pivot = whole.slice(at, 1000), [], [], []
                for i, word in enumerate(batch.column(0).to_pylist()):
                    order = [rank[word[p:p + 2]] for p in range(len(word) - 1)]
                    last = sorted(order)[PIVOTS]
                    rarest = [(p, times[word[p:p + 2]]) for p, r in enumerate(order) if r <= last]
                    chosen = disjoint_pivots(rarest)
                    for place, _ in rarest:
                        found = lookup_keys(word, place)
                        keys += found
                        rows += [i] * len(found)
                        pivot += [place in chosen] * len(found)
                kept = batch.take(pa.array(rows, pa.int32()))
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), *kept.columns, pa.array(pivot, pa.bool_())],
                                                 names=["key", "word", "n", "letters", "pivot"])

    letters = F.expr("aggregate(split(word, ''), 0L, (all, x) -> all | shiftleft(1L, ascii(x) % 64))")
    return words.select("word", "n", letters.alias("letters")).mapInArrow(
        sign, "key long, word string, n long, letters long, pivot boolean")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (word, n, near, near_n), word < near, that one inserted, deleted or replaced letter parts.

    ``words`` has distinct words of MIN_LETTERS letters or more and their counts n.
    """
    grams = F.expr("explode(transform(sequence(1, length(word) - 1), i -> substring(word, i, 2)))")
    # 90 letters make at most 8,100 bigrams.
    times = {r["gram"]: r["count"] for r in words.select(grams.alias("gram")).groupBy("gram").count().collect()}
    signed = _signatures(words, times)
    # Of two near words, the one whose rarest bigrams reach further holds a pivot of the other.
    # One edit changes two members of the set of letters at most, which spares most comparisons.
    near = F.expr("""a.key = b.key AND bit_count(a.letters ^ b.letters) <= 2 AND (a.pivot OR b.pivot)
                     AND a.word < b.word AND levenshtein(a.word, b.word, 1) = 1""")
    return (signed.alias("a").join(signed.alias("b"), near)
            .select("a.word", "a.n", F.col("b.word").alias("near"), F.col("b.n").alias("near_n")).distinct())


def _roots(forms: DataFrame) -> DataFrame:
    """Each word that has a form beside the last form it leads to.

    Forms grow at least FORM_FACTOR times with each step, so chains are
    short, and every pass halves them.
    """
    steps = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = materialize(steps.join(ahead, "root", "left"))
        steps = joined.select("word", F.coalesce("further", "root").alias("root"))
        if joined.filter("further IS NOT NULL").isEmpty():
            return steps


def spelling_variants(words: DataFrame, min_times: int = MIN_TIMES, factor: int = FORM_FACTOR) -> DataFrame:
    """One row per distinct word: its count, near words, form and root.

    ``words`` has one row per occurrence, in column ``word``; words below
    MIN_LETTERS letters or ``min_times`` occurrences are left out, as are
    nulls.  Near words differ by one letter.  A word's ``form`` is its most
    frequent near word (ties: the first in code-point order) if that is at
    least ``factor`` times as frequent, else null; ``root`` is the last form
    that forms lead to, or the word itself.  Returns word, form, root, n,
    n_near and form_n (the form's count).  An empty table gives an empty one.
    """
    counted = materialize(words.filter(F.length("word") >= MIN_LETTERS).groupBy("word")
                          .agg(F.count("*").alias("n")).filter(F.col("n") >= min_times))
    pairs = materialize(near_words(counted))
    counts = (pairs.select(F.explode(F.array("word", "near")).alias("word")).groupBy("word")
              .agg(F.count("*").alias("n_near")))
    rare, common = F.struct("word", "n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"))
    ordered = pairs.select(F.when(F.col("n") <= F.col("near_n"), rare).otherwise(common).alias("rare"),
                           F.when(F.col("n") <= F.col("near_n"), common).otherwise(rare).alias("common"))
    forms = (ordered.filter(F.col("common.n") >= factor * F.col("rare.n")).groupBy(F.col("rare.word").alias("word"))
             .agg(F.min(F.struct((-F.col("common.n")).alias("order"), F.col("common.word").alias("form"))).alias("most"))
             .select("word", "most.form", (-F.col("most.order")).alias("form_n")))
    formed = materialize(forms)
    return (counted.join(counts, "word", "left").join(formed.join(_roots(formed), "word"), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
