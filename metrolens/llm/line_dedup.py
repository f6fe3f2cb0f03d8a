"""Remove passages of whole lines that already stand in another place.

A rolling hash over neighbouring lines decides where a text is cut into
chunks, so chunk borders depend on nearby lines alone and copies of a
passage have the same chunks inside.  Chunks that occur again cover most of
what is repeated.  The rest lies at the edges of passages, or in passages
too short to hold a chunk, and is found by windows.

A window is the shortest run of lines with enough words that starts, or
that ends, at a given line.  Its borders depend on its own lines alone, so
two copies of a passage have the same windows, and each line of a passage
with enough words is in one that lies within the passage.  Windows inside a
chunk that is cut anyway are not compared.

Hashes only choose which chunks and windows to compare; their texts decide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.llm.sqltext import let, spaced_words
from metrolens.session import materialize

#: The fewest words of a repeated passage that is cut.
MIN_WORDS = 50
#: Lines that the rolling hash covers, and one in how many of its values ends a chunk.
ROLLING_LINES, BORDER_ODDS = 2, 4

#: Positions before which a chunk starts, and the end of the text, given the hashes ``h`` of the lines.
BORDERS = f"""filter(sequence(0, size(h)), i -> i = 0 OR i = size(h) OR i >= {ROLLING_LINES - 1}
    AND pmod(xxhash64(slice(h, greatest(i + {2 - ROLLING_LINES}, 1), {ROLLING_LINES})), {BORDER_ODDS}) = 0)"""
#: Chunks with enough words, without blank lines around them, given ``h`` and the number of words ``n`` of each line.
CHUNKS = let("b", BORDERS, f"""transform(
    filter(transform(sequence(1, size(b) - 1), k -> struct(b[k - 1] AS low, b[k] AS high, slice(n, b[k - 1] + 1, b[k] - b[k - 1]) AS n)),
           x -> aggregate(x.n, 0, (a, y) -> a + y) >= {MIN_WORDS}),
    x -> struct(true AS chunk, x.low + array_position(transform(x.n, y -> y > 0), true) - 1 AS start,
                x.high - array_position(reverse(transform(x.n, y -> y > 0)), true) + 1 AS end))""")

#: Windows by the line numbers ``w`` of the words: first line * 2^32 + last line.
WINDOWS = f"""array_union(
    transform(filter(sequence(0, size(w) - {MIN_WORDS}), p -> p = 0 OR w[p - 1] < w[p]),
              p -> shiftleft(CAST(w[p] AS bigint), 32) + w[p + {MIN_WORDS - 1}]),
    transform(filter(sequence({MIN_WORDS - 1}, size(w) - 1), p -> p = size(w) - 1 OR w[p] < w[p + 1]),
              p -> shiftleft(CAST(w[p - {MIN_WORDS - 1}] AS bigint), 32) + w[p]))"""
#: Chunks and windows of the lines ``l``; none if there are too few words.
PIECES = let("n", f"transform(l, x -> size({spaced_words('x')}))", let(
    "w", "flatten(transform(n, (x, i) -> array_repeat(i, x)))", f"""CASE WHEN size(w) >= {MIN_WORDS} THEN concat({CHUNKS},
        transform({WINDOWS}, x -> struct(false AS chunk, shiftright(x, 32) AS start, (x & 4294967295) + 1 AS end))) END"""))

#: For each line up to the last of the sorted, separate spans ``s`` the number of its span, or -1.
SPAN_OF_LINE = """flatten(transform(s, (x, i) -> concat(
    array_repeat(-1, x.start - coalesce(get(s, i - 1).end, 0)), array_repeat(i, x.end - x.start))))"""
#: The pieces ``again`` without windows inside a chunk that an earlier one equals.
COMPARED = let("s", "array_sort(filter(again, x -> x.chunk AND x.later))", let("c", SPAN_OF_LINE, """filter(again, x ->
    x.chunk OR coalesce(get(c, x.start) = -1 OR get(c, x.start) != get(c, x.end - 1), true))"""))


def _pieces(docs: DataFrame) -> DataFrame:
    """One row per chunk or window: doc_id, the document's text_hash, chunk (or window), start and end line, and a hash."""
    fields = f"""transform({PIECES}, x -> struct(x.chunk AS chunk, CAST(x.start AS int) AS start, CAST(x.end AS int) AS end,
        xxhash64(slice(h, CAST(x.start AS int) + 1, CAST(x.end - x.start AS int))) AS hash))"""
    sql = let("l", "split(text, '\n', -1)", let("h", "transform(l, x -> xxhash64(x))", fields))
    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(F.expr(sql)).alias("c"))
            .select("doc_id", "text_hash", "c.*"))


def _beside(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Documents (d) beside what was found in them (s); a null id is an id like any other."""
    mine = F.col("d.doc_id").eqNullSafe(F.col("s.doc_id")) & (F.col("d.text_hash") == F.col("s.text_hash"))
    return docs.alias("d").join(found.alias("s"), mine, how)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Lines to cut, as (doc_id, text_hash, spans) with spans of (start, end) line positions."""
    place = F.struct("doc_id", "text_hash", "start")
    pieces = materialize(_pieces(docs))
    repeated = (pieces.groupBy("chunk", "hash").agg(F.count("*").alias("times"), F.min(place).alias("first"))
                .filter("times > 1").drop("times"))
    again = pieces.join(repeated, ["chunk", "hash"]).groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("start", "end", "chunk", (~place.eqNullSafe(F.col("first"))).alias("later"))).alias("again"))
    lines = let("l", "split(text, '\n', -1)", f"""transform({COMPARED}, x -> struct(
        x.chunk AS chunk, x.start AS start, x.end AS end, array_join(slice(l, x.start + 1, x.end - x.start), '\n') AS lines))""")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    compared = materialize(_beside(texts, again, "inner")
                           .select("d.doc_id", "d.text_hash", F.explode(F.expr(lines)).alias("c"))
                           .select("doc_id", "text_hash", "c.*"))
    first = compared.groupBy("chunk", "lines").agg(F.count("*").alias("times"), F.min(place).alias("first")).filter("times > 1")
    # A window that overlaps its first occurrence is no second copy of it.
    return (compared.join(first, ["chunk", "lines"])
            .filter("""NOT (doc_id <=> first.doc_id AND text_hash = first.text_hash
                            AND start < first.start + end - start)""")
            .groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("start", "end")).alias("spans")))


#: SQL for the text of the lines ``l`` outside of ``spans``; empty if no word is left.
REST = let("rest", """array_join(transform(array_except(
    sequence(0, size(l) - 1), flatten(transform(spans, s -> sequence(s.start, s.end - 1)))), i -> l[i]), '\n')""",
           f"CASE WHEN size({spaced_words('rest')}) = 0 THEN '' ELSE rest END")


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents, all rows and columns, without passages that another place already has.

    Of each repeated passage the occurrence with the smallest doc_id, then
    the first in the text, stays.  A passage that is cut has 50 words or
    more, in one long line or any number of lines.  Blank lines around it
    stay, but a text without any other words becomes empty.  Null and empty
    texts stay as they are; rows that repeat both doc_id and text count as
    one document and stay alike.
    """
    spans = repeated_spans(docs)
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text", F.xxhash64("text").alias("text_hash"))
    text = F.when(F.col("spans").isNull(), F.col("text")).otherwise(F.expr(let("l", "split(text, '\n', -1)", REST)))
    return (_beside(rows, spans, "left")
            .select("row", text.alias("new_text"))
            .select(*[F.col("new_text").alias(c) if c == "text" else F.col("row").getField(c).alias(c)
                      for c in docs.columns]))


def deduplicated_lines_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without passages repeated from others."""
    return without_repeated_lines(spark.read.parquet(f"{source_dir}/documents.parquet"))
