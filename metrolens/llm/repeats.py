"""Remove byte strings that occur more than once in a corpus, wherever they start.

A rolling hash of a few bytes sets triggers: the smallest hash within reach.
The text from a trigger on is its phrase.  A trigger depends only on nearby
bytes, so copies of a string have the same triggers and phrases.  All
strings that start between two triggers are judged together:

1. If the phrase of their trigger occurs once in the corpus, so do they.
2. If the phrase occurs again in the same surroundings, so do they.
3. What is left lies at the edges of repeated passages.  It is cut into
   blocks of fewer strings, once for all places with the same surroundings,
   and judged again: first by what all strings of a block share, then by all
   that they cover; at last string by string.

Most of a corpus is settled by the first two steps, on one row per trigger.
Rows are grouped by hashes, which bring equal strings together as a sorted
order of all suffixes would.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.session import materialize

#: Length of a repeated string, and of the phrase by which it is first looked up.
STRING_BYTES, PHRASE_BYTES = 200, 40
#: Bytes that the rolling hash covers.
TRIGGER_BYTES = 8
#: Positions of a long text that are looked at together, which bounds memory.
BLOCK = 1 << 20
#: Spreads the bytes of a trigger over its hash.
MIXER = np.uint64(0x9E3779B97F4A7C15)
#: How many strings the blocks hold that unsettled runs are cut into, step by step.
BLOCK_STRINGS = (16, 1)
#: Documents handled together by a task.
ROWS = 500


def digests(inner: bytes, outer: bytes) -> tuple[int, int]:
    """Hashes of both parts as signed 64-bit integers; they differ for equal parts."""
    return xxhash.xxh3_64_intdigest(inner) - (1 << 63), xxhash.xxh3_64_intdigest(outer, 1) - (1 << 63)


def triggers(text: bytes) -> np.ndarray:
    """For every start of a string the place of its trigger.

    That is the place with the smallest hash among those whose phrase lies
    within the string; of equal ones the last.
    """
    reach = STRING_BYTES - PHRASE_BYTES + 1
    grams = np.frombuffer(text, np.uint8).astype(np.uint64)
    for size in (1, 2, 4):
        grams = grams[:-size] | grams[size:] << np.uint64(8 * size)
    places = np.arange(len(grams), dtype=np.uint64)
    low = np.uint64(0xFFFFFFFF)
    smallest = (grams * MIXER) & ~low | (low - places)
    size = 1
    while 2 * size <= reach:
        smallest, size = np.minimum(smallest[:-size], smallest[size:]), 2 * size
    if reach > size:
        smallest = np.minimum(smallest[:size - reach], smallest[reach - size:])
    return (low - (smallest & low)).astype(np.int64)[:len(text) - STRING_BYTES + 1]


def merged(spans: np.ndarray) -> np.ndarray:
    """Sorted spans (start, end) without overlaps; touching ones become one."""
    if not len(spans):
        return spans.reshape(0, 2)
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    ends = np.maximum.accumulate(spans[:, 1])
    first = np.concatenate([[True], spans[1:, 0] > ends[:-1]])
    return np.column_stack([spans[first, 0], ends[np.concatenate([first[1:], [True]])]])


def surroundings(text: bytes) -> Iterator[tuple[int, int, int, int, int, int]]:
    """(phrase, around, start, end, trigger, times) for each run of starts with the same trigger.

    ``phrase`` and ``around`` are hashes of the trigger's phrase and of all
    bytes in the run's strings.  What occurs again within the text is given
    once, with ``times``; its other places follow as settled spans, which
    have 0 times and the hashes of some run that occurs again.
    """
    seen: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
    for block in range(0, len(text) - STRING_BYTES + 1, BLOCK):
        part = text[block:block + BLOCK + STRING_BYTES - 1]
        found = triggers(part)
        cuts = np.flatnonzero(np.diff(found)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(found)]):
            at = int(found[start])
            key = digests(part[at:at + PHRASE_BYTES], part[start:end + STRING_BYTES - 1])
            seen.setdefault(key, []).append((block + start, block + end, block + at))
    again = []
    for (phrase, around), runs in seen.items():
        yield phrase, around, *runs[0], len(runs)
        if len(runs) > 1:
            again += [run[:2] for run in runs[1:]]
            known = phrase, around
    for start, end in merged(np.array(again, np.int64)).tolist():
        yield *known, start, end, start, 0


def blocks(text: bytes, start: int, end: int, trigger: int, size: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """The run's strings in blocks of ``size`` starts, counted from the trigger, as ``surroundings`` gives them.

    A block's phrase is what all strings have in common that can start in it.
    """
    first = trigger + (start - trigger) // size * size
    for low in range(first, end, size):
        a, b = max(low, start), min(low + size, end)
        yield *digests(text[low + size - 1:low + STRING_BYTES], text[a:b + STRING_BYTES - 1]), a, b, trigger, 1


def _rows(texts: DataFrame, judge: Callable[..., Iterable[tuple]]) -> DataFrame:
    """What ``judge`` finds in each text, and in the runs beside it if there are any, with the document's keys."""
    names = ["phrase", "around", "start", "end", "trigger", "times"]
    kinds = [pa.int64()] * 2 + [pa.int32()] * 4

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                keys, rows, found = batch.columns[:2], [], []
                for i, values in enumerate(zip(*batch.columns[2:])):
                    mine = list(judge(*(v.as_py() for v in values)))
                    rows += [i] * len(mine)
                    found += mine
                here = pa.array(rows, pa.int32())
                columns = list(zip(*found)) or [()] * len(names)
                yield pa.RecordBatch.from_arrays([*(k.take(here) for k in keys), *map(pa.array, columns, kinds)],
                                                 names=["doc_id", "text_hash", *names])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(scan, f"doc_id {kind}, text_hash int, phrase long, around long, "
                                  "start int, end int, trigger int, times int")


def _blocks(texts: DataFrame, runs: DataFrame, size: int) -> DataFrame:
    """The runs cut into blocks of ``size`` strings."""
    wanted = runs.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "end", "trigger")).alias("runs"))
    return _rows(_joined(texts, wanted, "inner").select("t.*", "runs"),
                 lambda text, mine: (b for run in mine for b in blocks(text, size=size, **run)))


def _joined(texts: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Texts (t) beside what belongs to them; a null id is an id like any other."""
    same = F.col("t.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.col("t.text_hash") == F.col("r.text_hash"))
    return texts.alias("t").join(rows.alias("r"), same, how)


def repeated_starts(texts: DataFrame) -> DataFrame:
    """Where strings start that occur again, as (doc_id, text_hash, start, end)."""
    place = ["doc_id", "text_hash", "start", "end"]
    runs, settled = _rows(texts, surroundings), []
    for size in BLOCK_STRINGS:
        phrases = (runs.groupBy("phrase")
                   .agg(F.sum("times").alias("n"), F.min("around").alias("least"), F.max("around").alias("most"))
                   .filter("n > 1").select("phrase", (F.col("least") == F.col("most")).alias("alike")))
        again = materialize(runs.join(phrases, "phrase"))
        edges = again.filter("NOT alike AND times > 0")
        kinds = materialize(edges.groupBy("phrase", "around").agg(
            F.sum("times").alias("n"), F.min(F.struct(*place, "trigger")).alias("first")))
        settled += [again.filter("alike OR times = 0").select(place), _found_again(edges, kinds).select(place)]
        runs = _blocks(texts, kinds.select("first.*"), size)
    strings = runs.groupBy("phrase", "around").agg(F.sum("times").alias("n"))
    return reduce(DataFrame.unionByName, [*settled, _found_again(runs, strings).select(place)])


def _found_again(runs: DataFrame, kinds: DataFrame) -> DataFrame:
    """The runs whose surroundings occur more than once."""
    return runs.join(kinds.filter("n > 1").select("phrase", "around"), ["phrase", "around"])


def without_repeated_strings(docs: DataFrame) -> DataFrame:
    """One row per document: what is left of its text without repeated strings.

    Texts are UTF-8 bytes.  Each byte goes that lies in a string of
    STRING_BYTES bytes which also starts elsewhere, in the same document or
    another; no occurrence is spared.  Strings don't reach beyond a document
    and are judged on the whole input.  Returns doc_id, n_bytes, spans
    (start and end of each removed run of bytes, in order) and kept (binary:
    a cut may fall within a character).  Null and empty texts keep nothing,
    and shorter texts all; rows that repeat others count as further
    occurrences.  Other columns are ignored.
    """
    texts = docs.select("doc_id", F.hash("text").alias("text_hash"),
                        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("body"))
    starts = repeated_starts(texts).groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("start", "end")).alias("starts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                spans, kept = [], []
                for text, starts in zip(batch.column(1), batch.column(2)):
                    text, removed = text.as_py(), np.zeros((0, 2), np.int64)
                    if starts.is_valid:
                        pairs = starts.values.flatten()
                        removed = merged(np.column_stack([pairs[0], np.asarray(pairs[1]) + STRING_BYTES - 1]))
                    spans.append([{"start": a, "end": b} for a, b in removed.tolist()])
                    ends = [0, *removed[:, 1].tolist()]
                    kept.append(b"".join(text[a:b] for a, b in zip(ends, [*removed[:, 0].tolist(), len(text)])))
                pair = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array([len(t.as_py()) for t in batch.column(1)], pa.int64()),
                     pa.array(spans, pair), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (_joined(texts, starts, "left").select("t.doc_id", "body", "starts").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"))


def unrepeated_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document occurs elsewhere too, and a checksum of the rest."""
    rest = without_repeated_strings(spark.read.parquet(f"{source_dir}/documents.parquet"))
    removed = F.col("n_bytes") - F.length("kept")
    return rest.select("doc_id", "n_bytes", removed.cast("long").alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
