"""Near-duplicate documents by SimHash fingerprints that differ in at most a few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens.llm.components import components
from metrolens.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Hashes whose bits are counted at once, which bounds the memory a very long text takes.
BLOCK = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of one text; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z in lower
    case.  A bit is set if over half of the word shingles' hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED)
                          for s in map(b" ".join, zip(*(words[i:] for i in range(k))))),
                         "<u8", len(words) - k + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[at:at + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a signed 64-bit integer."""

    def batches(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            prints = np.fromiter((simhash(t, shingle_words) for t in batch), np.uint64, len(batch))
            yield pd.Series(prints.view(np.int64))

    return F.pandas_udf(batches, "long")(text)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links that join all fingerprints within ``max_bits`` (0 to 2) of one another.

    ``prints`` has one column, ``fingerprint``, of distinct values.  Each
    fingerprint enumerates the values one bit away within its upper and its
    lower 32-bit segment, and looks them up in a table keyed by that segment
    beside the untouched other one.  Two fingerprints meet at a key exactly
    when they differ in two bits or fewer, and at most 65 can meet at one,
    however large a group of near copies is.  At each key the members link
    to the smallest of them, after a check of the whole distance; no list of
    pairs is made.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    if not max_bits:
        return prints.select("fingerprint", F.col("fingerprint").alias("other")).limit(0)
    half = F.lit(0xFFFFFFFF).cast("long")
    high, low = F.shiftrightunsigned("fingerprint", 32), F.col("fingerprint").bitwiseAND(half)
    flips = F.array(*[F.lit(1 << i).cast("long") for i in range(32)])
    whole = lambda h, l: F.shiftleft(h, 32).bitwiseOR(l)
    keys = F.concat(F.array("fingerprint"),
                    F.transform(flips, lambda bit: whole(high.bitwiseXOR(bit), low)),
                    F.transform(flips, lambda bit: whole(high, low.bitwiseXOR(bit))))
    probes = prints.select("fingerprint", F.explode(keys).alias("key"))
    at_key = Window.partitionBy("key")
    if max_bits == 2:
        target = F.min("fingerprint").over(at_key)
    else:  # one bit: only a key that is itself a fingerprint is a neighbour
        target = F.max(F.when(F.col("fingerprint") == F.col("key"), F.col("key"))).over(at_key)
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    return (probes.withColumn("other", target)
            .filter((F.col("fingerprint") != F.col("other")) & (distance <= max_bits))
            .select("fingerprint", "other").distinct())


def _row_keys() -> list[Column]:
    """Two hashes that together tell a document's id and text from all others; neither is ever null."""
    return [F.xxhash64("doc_id", "text").alias("key"), F.xxhash64("text", "doc_id").alias("key2")]


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The documents' ids, row keys and fingerprints, and each fingerprint with its first id and group's root."""
    docs = materialize(docs.select("doc_id", *_row_keys(), fingerprint(F.col("text"), shingle_words).alias("fingerprint")))
    prints = docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(near_links(prints.select("fingerprint"), max_bits))
    return docs, materialize(prints.join(roots, prints["fingerprint"] == roots["node"], "left")
                             .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (long) and component_id.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; component_id is the smallest doc_id that links reach, the
    document itself included.  Null, empty and blank texts have fingerprint
    0 and link like any other.  A repeated row stays repeated, a null doc_id
    never becomes a component's id unless it has no other, and other
    columns are ignored.
    """
    docs, rooted = _grouped(docs, shingle_words, max_bits)
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (docs.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def keep_first_of_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents, all columns unchanged, with one left of each near-duplicate group.

    The document with the group's smallest doc_id stays; of different texts
    under that id, and of rows that repeat both, one.  Texts are shuffled
    once, by keys that the choice of one row shares.
    """
    keyed, rooted = _grouped(docs, shingle_words, max_bits)
    # The first of each fingerprint, then of each group; null ids come last.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key", "key2")).alias("first")
    chosen = (keyed.groupBy("fingerprint").agg(first).join(rooted.select("fingerprint", "root"), "fingerprint")
              .groupBy("root").agg(F.min("first").alias("first"))
              .select(F.col("first.key").alias("key"), F.col("first.key2").alias("key2")))
    repeats = Window.partitionBy("key", "key2").orderBy("key")
    return (docs.select(F.struct("*").alias("row"), *_row_keys())
            .join(chosen, ["key", "key2"], "left_semi")
            .withColumn("number", F.row_number().over(repeats)).filter("number = 1")
            .select("row.*"))


def near_duplicate_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint, as 16 hex digits, and near-duplicate group of every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
