"""Find benchmark passages in training documents, and remove them.

Ten consecutive words of a benchmark item make a window; a shorter item is
one window.  Every place in a document where a window occurs counts.  The
set of windows travels with the query plan, so documents are scanned where
they lie and nothing of them is shuffled to find a match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm.sqltext import let, normal_words
from metrolens.session import materialize

WINDOW_WORDS = 10
#: Windows looked for in one pass over the documents; a larger benchmark takes more passes.
WINDOWS_PER_PASS = 100_000
#: Words of a long text that are looked at together; Spark copies an array for every slice of it.
BLOCK_WORDS = 2_000


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows: text, words, grams (hashes of its runs of half its words) and item_ids (text)."""
    start = "sequence(1, greatest(size(w) - {n} + 1, 1))"
    return (
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.expr(normal_words("text")).alias("w"))
        .filter("size(w) > 0")
        .select("item_id", F.explode(F.expr(
            f"transform({start.format(n=window_words)}, i -> slice(w, i, {window_words}))")).alias("w"))
        .groupBy("w").agg(F.collect_set("item_id").alias("item_ids"))
        .select(F.array_join("w", " ").alias("window"), F.size("w").alias("words"), "item_ids",
                F.expr("transform(sequence(1, size(w) div 2 + 1), i -> xxhash64(slice(w, i, (size(w) + 1) div 2)))")
                .alias("grams")))


def spans_sql(windows: list) -> str:
    """SQL for the spans (start, end, window) of words ``w`` where any of the windows occurs.

    Any run of n words holds a gram of half its words at a position that is
    a multiple of the number of grams in a window.  Only these positions are
    looked up in the set of gram hashes; around a hit, whole windows are
    compared as text.
    """
    parts = []
    for words in sorted({r["words"] for r in windows}):
        mine = [r for r in windows if r["words"] == words]
        gram = (words + 1) // 2
        step = words - gram + 1
        grams = ",".join(f"{g}L" if g > -2 ** 63 else f"({g + 1}L - 1L)" for g in sorted({g for r in mine for g in r["grams"]}))
        texts = ",".join(f"'{r['window']}'" for r in mine)
        parts.append(f"""
            CASE WHEN size(v) >= {words} THEN
              filter(
                transform(
                  flatten(transform(
                    filter(sequence(0, size(v) - {gram}, {step}), p -> xxhash64(slice(v, p + 1, {gram})) IN ({grams})),
                    p -> sequence(greatest(p - {step - 1}, 0), least(p, size(v) - {words})))),
                  i -> struct(o + i AS start, o + i + {words} AS end, array_join(slice(v, i + 1, {words}), ' ') AS window)),
                x -> x.window IN ({texts}))
            ELSE array() END""")
    if not parts:
        return "CAST(array() AS array<struct<start: int, end: int, window: string>>)"
    reach = BLOCK_WORDS + max(r["words"] for r in windows) - 1
    block = let("v", f"slice(w, o + 1, {reach})", f"concat({','.join(parts)})")
    return f"flatten(transform(sequence(0, size(w), {BLOCK_WORDS}), o -> {block}))"


#: SQL for the number of words that lie in any of the spans ``s``.
COVERED = """aggregate(array_sort(s), struct(0L AS hit, 0 AS upto),
    (a, x) -> struct(a.hit + greatest(0, x.end - greatest(x.start, a.upto)) AS hit, greatest(a.upto, x.end) AS upto),
    a -> a.hit)"""


def _passes(benchmark: DataFrame, window_words: int) -> tuple[DataFrame, list[list]]:
    """The windows and their parts of at most WINDOWS_PER_PASS rows."""
    windows = benchmark_windows(benchmark, window_words)
    parts = -(-windows.count() // WINDOWS_PER_PASS)
    part = F.pmod(F.xxhash64("window"), F.lit(max(parts, 1)))
    rows = windows.select("window", "words", "grams")
    return windows, [rows.filter(part == i).collect() for i in range(parts)] or [[]]


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: how much of it lies in benchmark windows, and of which items.

    Returns doc_id, n_words, n_hit (words inside a window), item_ids (sorted
    text) and contaminated.  Null and empty texts have no words; repeated
    documents give repeated rows; an empty benchmark finds nothing.  Other
    columns are ignored.
    """
    windows, passes = _passes(benchmark, window_words)
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    if len(passes) > 1:
        numbered = materialize(numbered)  # the row numbers must be the same in every pass
    # Spans stay together in one row of each pass; only the windows' texts get rows of their own.
    found = let("w", normal_words("text"), "struct(size(w) AS n_words, {spans} AS s)")
    rows = """explode(concat(
        array(struct(found.n_words, transform(found.s, x -> struct(x.start, x.end)) AS spans, '' AS window)),
        transform(array_distinct(found.s.window), x -> struct(NULL AS n_words, NULL AS spans, x AS window))))"""
    matches = reduce(DataFrame.unionByName, [
        numbered.select("row", "doc_id", F.expr(found.format(spans=spans_sql(part))).alias("found"))
        .select("row", "doc_id", F.expr(rows).alias("m")).select("row", "doc_id", "m.*") for part in passes])
    # Each pass's windows fit the query plan, so their items fit a broadcast.
    items = windows.select("window", "item_ids")
    items = F.broadcast(items) if len(passes) == 1 else items
    return (matches.join(items, "window", "left").groupBy("row", "doc_id")
            .agg(F.max("n_words").cast("long").alias("n_words"),
                 F.expr(let("s", "flatten(collect_list(spans))", COVERED)).alias("n_hit"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"))
            .select("doc_id", "n_words", "n_hit", "item_ids", (F.col("n_hit") > 0).alias("contaminated")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The documents, all columns unchanged, that hold no benchmark window; null and empty texts hold none."""
    for part in _passes(benchmark, window_words)[1]:
        docs = docs.filter(F.expr(let("w", normal_words("text"), f"size({spans_sql(part)}) = 0")))
    return docs


def without_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The documents with the words of benchmark windows, and what stands before each, cut from their texts.

    All windows are found in the text as it was, then it is cut once.  Null
    and empty texts stay, repeated rows stay alike, and other columns are
    unchanged.
    """
    other = "\\\\x00-\\\\x2F\\\\x3A-\\\\x40\\\\x5B-\\\\x60\\\\x7B-\\\\x7F"
    spans = f"concat({','.join(spans_sql(part) for part in _passes(benchmark, window_words)[1])})"
    hit = "flatten(transform(s, x -> sequence(x.start, x.end - 1)))"
    places = f"array_except(sequence(0, size(w) - 1), {hit})"
    kept = f"""array_join({let("u", f"regexp_extract_all(text, '[{other}]*[^{other}]+', 0)", f"transform({places}, i -> u[i])")}, '')
        || regexp_extract(text, '[{other}]*$', 0)"""
    return docs.withColumn("text", F.expr(let("w", normal_words("text"), let(
        "s", spans, f"CASE WHEN size(s) = 0 THEN text ELSE {kept} END"))))


def contaminated_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each document repeats benchmark items; the items as a checksum of their sorted ids."""
    read = lambda name: spark.read.parquet(f"{source_dir}/{name}.parquet")
    return contamination(read("documents"), read("benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
