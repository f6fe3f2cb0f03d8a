"""Record linkage for names that change between editions.

* ``substring_pairs`` finds ordered pairs sharing a long common run with a
  blocked equi-join instead of comparing every pair: a shared run of ``b``
  longer than half of ``b`` always covers ``b``'s middle character, so it
  contains one of the (at most five) 5-grams of ``b`` that cover it.  The
  join is on (block, 5-gram); the exact test then runs on the candidates.
* ``fill_from_matches``, ``drop_donors`` and ``run_links`` use the same
  matches without listing them.  A name matches all names that hold one of
  its key runs, the shortest that count as shared; so what a match needs to
  know is gathered per run first, and every name looks its own runs up.
  Rows grow with the names, also where thousands share an ending.
* ``connected_groups`` labels each node with the smallest node reachable
  through the edges, by min-label propagation with pointer jumping; each
  round's labels are checkpointed to the shared checkpoint folder so the
  lineage stays short and a lost executor only recomputes one round.
* ``fuzzy_join`` attaches the best whole-string match at or above a cutoff.
  Its candidates come from the partition filter: if the edit distance is at
  most ``k``, one of ``k + 1`` disjoint segments of the right key occurs
  verbatim in the left key, so an equi-join on segment text finds every
  pair that can reach the cutoff.
* ``closest_match`` finds the best partial-similarity match with no
  positive cutoff by lowering the cutoff level by level: at each level the
  same partition filter finds every pair reaching it, names settled there
  drop out, and only names unlike every candidate reach the last level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.functions.similarity import common_run_length, levenshtein_ratio, partial_ratio, shares_substring
from metrolens.session import materialize

GRAM = 5


def _grams(col: Column, q: int, starts: Column) -> Column:
    return F.transform(starts, lambda i: F.substring(col, i, q))


def substring_pairs(names: DataFrame, name: str = "name", block: str = "state") -> DataFrame:
    """Ordered pairs ``(a, b)`` of different names in the same block sharing a long run of ``b``.

    Blocks compare null-safely (two missing blocks are equal).
    """
    n = F.char_length(F.col(name))
    all_starts = F.sequence(F.lit(1), F.greatest(n - GRAM + 1, F.lit(1)))
    a_side = (names.filter(n >= GRAM)
              .select(F.col(name).alias("a"), F.col(block).alias("block_a"),
                      F.explode(F.array_distinct(_grams(F.col(name), GRAM, all_starts))).alias("gram")))
    middle = F.floor(n / 2).cast("int") + 1
    mid_starts = F.sequence(F.greatest(middle - GRAM + 1, F.lit(1)), F.least(middle, n - GRAM + 1))
    b_side = (names.filter(n >= GRAM)
              .select(F.col(name).alias("b"), F.col(block).alias("block_b"),
                      F.explode(F.array_distinct(_grams(F.col(name), GRAM, mid_starts))).alias("gram")))
    candidates = (a_side.join(b_side, (a_side["gram"] == b_side["gram"])
                              & a_side["block_a"].eqNullSafe(b_side["block_b"]))
                  .filter(F.col("a") != F.col("b")).select("a", "b").distinct())
    return candidates.filter(shares_substring(F.col("a"), F.col("b")))


def _key_runs(rows: DataFrame, name: str, block: str) -> DataFrame:
    """The rows, once for each run by which others match their name."""
    text, need = F.col(name), common_run_length(F.col(name))
    starts = F.sequence(F.lit(1), F.char_length(text) - need + 1)
    runs = F.array_distinct(F.transform(starts, lambda i: F.substring(text, i, need)))
    return (rows.filter(F.char_length(text) >= need)
            .select(F.struct(F.col(block)).alias("block"), F.explode(runs).alias("run"), *rows.columns))


def _held_runs(rows: DataFrame, name: str, block: str) -> DataFrame:
    """The rows, once for each run in their name that is as long as some name's key runs."""
    text = F.col(name)
    lengths = [r[0] for r in rows.select(common_run_length(text)).distinct().collect() if r[0] is not None]
    starts = lambda length: F.filter(F.sequence(F.lit(1), F.char_length(text)), lambda i: i <= F.char_length(text) - length + 1)
    runs = F.flatten(F.transform(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda length: F.transform(
        starts(length), lambda i: F.substring(text, i, length))))
    return rows.filter(F.char_length(text) > 0).select(
        F.struct(F.col(block)).alias("block"), F.explode(F.array_distinct(runs)).alias("run"), *rows.columns)


def fill_from_matches(rows: DataFrame, values: list[str], name: str = "name", block: str = "state") -> DataFrame:
    """Fill each row's missing ``values`` from its matches, one pass over original values.

    For a row and a missing value, the donor is the largest name (code-point
    order) in the same block that has the value and shares a long run of
    itself with the row's name.  Adds ``filled``.
    """
    best = [F.max(F.when(F.col(v).isNotNull(), F.struct(F.col(name).alias("donor"), F.col(v).alias("value")))).alias(f"_{v}")
            for v in values]
    donors = _key_runs(rows, name, block).groupBy("block", "run").agg(*best)
    lacking = F.exists(F.array(*[F.col(v).isNull() for v in values]), lambda missing: missing)
    found = (_held_runs(rows.filter(lacking), name, block).select("block", "run", name).join(donors, ["block", "run"])
             .groupBy(name).agg(*[F.max(f"_{v}").alias(f"_{v}") for v in values]))
    filled = F.exists(F.array(*[F.col(v).isNull() & F.col(f"_{v}").isNotNull() for v in values]), lambda gained: gained)
    return rows.join(found, name, "left").select(
        name, *[F.coalesce(F.col(v), F.col(f"_{v}.value")).alias(v) for v in values], filled.alias("filled"))


def donors(rows: DataFrame, values: list[str], name: str = "name", block: str = "state") -> DataFrame:
    """Names that have a value which some match of theirs lacks."""
    lacks = _held_runs(rows, name, block).groupBy("block", "run").agg(
        *[F.bool_or(F.col(v).isNull()).alias(f"_{v}") for v in values])
    gave = F.exists(F.array(*[F.col(v).isNotNull() & F.col(f"_{v}") for v in values]), lambda given: given)
    return _key_runs(rows, name, block).join(lacks, ["block", "run"]).filter(gave).select(name).distinct()


def drop_donors(filled: DataFrame, rows: DataFrame, values: list[str], name: str = "name",
                block: str = "state") -> DataFrame:
    """Rows of ``filled`` whose name donated nothing (donors judged on original values)."""
    return filled.join(donors(rows, values, name, block), name, "left_anti")


def run_links(rows: DataFrame, name: str = "name", block: str = "state") -> DataFrame:
    """Links (a, b) that connect the same names as all substring pairs do.

    All names that hold a name's key run are connected with it, so each
    needs one link only, to the smallest of them.
    """
    keys = _key_runs(rows, name, block).select("block", "run").distinct()
    held = _held_runs(rows, name, block).select("block", "run", F.col(name).alias("a")).join(keys, ["block", "run"], "left_semi")
    least = held.groupBy("block", "run").agg(F.min("a").alias("b"))
    return held.join(least, ["block", "run"]).filter("a != b").select("a", "b").distinct()


def connected_groups(nodes: DataFrame, edges: DataFrame, node: str = "name",
                     src: str = "a", dst: str = "b") -> DataFrame:
    """``(node, group_id)``: the smallest node connected to each node (edges undirected).

    Each round every node takes the smallest label among itself and its
    neighbours, then jumps to its label's label (still a member of its
    group), which shortens long chains quickly.  Rounds run until no label
    changes; every round is checkpointed.
    """
    undirected = materialize(edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
                             .unionByName(edges.select(F.col(dst).alias("u"), F.col(src).alias("v")))
                             .distinct())
    labels = materialize(nodes.select(F.col(node).alias("u")).distinct().withColumn("g", F.col("u")))
    while True:
        offers = undirected.join(labels, "u").select(F.col("v").alias("u"), "g")
        spread = (labels.unionByName(offers).groupBy("u").agg(F.min("g").alias("g"))
                  .join(labels.select("u"), "u", "left_semi"))
        hop = spread.select(F.col("u").alias("g"), F.col("g").alias("g2"))
        updated = materialize(spread.join(hop, "g", "left")
                              .select("u", F.least("g", F.coalesce("g2", "g")).alias("g")))
        changed = updated.join(labels.withColumnRenamed("g", "old"), "u").filter(
            F.col("g") != F.col("old")).limit(1).count()
        labels = updated
        if changed == 0:
            break
    return labels.select(F.col("u").alias(node), F.col("g").alias("group_id"))


def _segments(key: Column, pieces: Column) -> Column:
    """``pieces`` disjoint consecutive segments of ``key`` covering it."""
    n = F.char_length(key)
    return F.transform(F.sequence(F.lit(0), pieces - 1), lambda i: F.substring(
        key, F.floor(i * n / pieces).cast("int") + 1,
        (F.floor((i + 1) * n / pieces) - F.floor(i * n / pieces)).cast("int")))


def fuzzy_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
               threshold: float = 90.0, block: str | None = None) -> DataFrame:
    """Left rows with ``matched_key`` and ``score``: the best right key scoring at least ``threshold``.

    Score is ``levenshtein_ratio``; ties go to the smallest right key; many
    left rows may share a match.  With ``block``, a column of both sides,
    only keys of the same block match; a missing block matches nothing.
    Every pair reaching a positive cutoff is found: when the edit budget
    reaches the key's length the segments are single characters, and keys
    sharing no character score 0.
    """
    if threshold <= 0:
        raise ValueError("fuzzy_join needs a positive cutoff; use closest_match to rank every candidate")
    group = (F.col(block) if block else F.lit("")).alias("_b")
    lk = left.select(group, F.col(left_key).alias("_l")).dropna().distinct()
    rk = right.select(group, F.col(right_key).alias("_r")).dropna().distinct()
    # Largest edit distance any left key may have to this right key and still reach the cutoff.
    # Written as (100 - T) * n / T so whole-number cases divide exactly.
    max_edits = F.floor(F.lit(100.0 - threshold) * F.char_length("_r") / F.lit(float(threshold))).cast("int")
    pieces = F.least(max_edits + 1, F.greatest(F.char_length("_r"), F.lit(1)))
    segs = rk.select("_b", "_r", F.explode(F.array_distinct(_segments(F.col("_r"), pieces))).alias("seg"))
    segs = segs.withColumn("seg_len", F.char_length("seg")).filter(F.col("seg_len") > 0)
    lengths = segs.select(F.array_sort(F.collect_set("seg_len"))).scalar()
    staged = lk.withColumn("_lens", lengths)
    subs = (staged.select("_b", "_l", F.explode(F.filter("_lens", lambda n: n <= F.char_length("_l"))).alias("seg_len"))
            .select("*", F.explode(F.sequence(F.lit(1), F.char_length("_l") - F.col("seg_len") + 1)).alias("i"))
            .select("_b", "_l", "seg_len", F.expr("substring(_l, i, seg_len)").alias("seg")).distinct())
    exact = lk.join(rk.withColumn("_l", F.col("_r")), ["_b", "_l"])
    candidates = subs.join(segs, ["_b", "seg", "seg_len"]).select("_b", "_l", "_r").unionByName(exact).distinct()
    scored = candidates.withColumn("score", levenshtein_ratio("_l", "_r")).filter(F.col("score") >= threshold)
    best = scored.groupBy("_b", "_l").agg(F.min_by(F.struct("_r", "score"),
                                                   F.struct(-F.col("score"), F.col("_r"))).alias("m"))
    keys = [F.col("_l").alias(left_key)] + ([F.col("_b").alias(block)] if block else [])
    best = best.select(*keys, F.col("m._r").alias("matched_key"), F.col("m.score").alias("score"))
    return left.join(best, [left_key] + ([block] if block else []), "left")


def _segment_rows(names: DataFrame, key: str, edits: Column) -> DataFrame:
    """``(key, seg, seg_len)``: ``edits + 1`` disjoint segments of each key (at most one per character)."""
    pieces = F.least(edits + 1, F.greatest(F.char_length(key), F.lit(1)))
    segs = names.select(key, F.explode(F.array_distinct(_segments(F.col(key), pieces))).alias("seg"))
    segs = segs.withColumn("seg_len", F.char_length("seg"))
    return segs.filter(F.col("seg_len") > 0)


def _substring_rows(names: DataFrame, key: str, lengths: list[int]) -> DataFrame:
    """``(key, seg, seg_len)``: every substring of each key with a length in ``lengths``."""
    arr = F.array(*[F.lit(n) for n in lengths]) if lengths else F.array().cast("array<int>")
    subs = names.select(key, F.explode(F.filter(arr, lambda n: n <= F.char_length(key))).alias("seg_len"))
    subs = subs.select(key, "seg_len", F.explode(
        F.sequence(F.lit(1), F.char_length(key) - F.col("seg_len") + 1)).alias("i"))
    return subs.select(key, "seg_len", F.expr(f"substring(`{key}`, i, seg_len)").alias("seg")).distinct()


def _pairs_within(left: DataFrame, right: DataFrame, edits_of) -> DataFrame:
    """``(l, r)`` pairs whose shorter key lies within ``edits_of(shorter length)`` edits of a run of the longer.

    Partition filter: the shorter key split into ``k + 1`` segments keeps one
    segment intact inside the matching run, so it occurs verbatim in the
    longer key.  Both roles are tried, since either side may be shorter.
    """
    found = []
    for short, long_, s_key, l_key in ((left, right, "l", "r"), (right, left, "r", "l")):
        segs = _segment_rows(short, s_key, edits_of(F.char_length(s_key)))
        lengths = sorted({r[0] for r in segs.select("seg_len").distinct().collect()})
        subs = _substring_rows(long_, l_key, lengths)
        pairs = segs.join(subs, ["seg", "seg_len"]).select("l", "r")
        found.append(pairs.filter(F.char_length(s_key) <= F.char_length(l_key)))
    return found[0].unionByName(found[1]).distinct()


# Score levels tried from the top; a name whose best match is found at a
# level is settled there, the rest move down.
PARTIAL_LEVELS = (90.0, 70.0, 50.0, 30.0)


def closest_match(names: DataFrame, candidates: DataFrame, name: str = "name",
                  threshold: float = 0.0, levels: tuple[float, ...] = PARTIAL_LEVELS) -> DataFrame:
    """``(name, match, score)``: best ``partial_ratio`` candidate strictly above ``threshold``.

    Names that exist among the candidates get no match; ties go to the
    smallest candidate.  Exact without scoring every pair: at a level ``S``
    every pair scoring at least ``S`` is found by the partition filter, so a
    name with any such pair has its best match among them and is settled;
    only unsettled names go on to lower levels, and the last level (any
    score above ``threshold``) sees just the names unlike every candidate.
    """
    cands = materialize(candidates.select(F.col(name).alias("r")).where(F.col("r").isNotNull()).distinct())
    left = names.select(F.col(name).alias("l")).where(F.col("l").isNotNull()).distinct()
    exact = left.join(cands, left["l"] == cands["r"], "left_semi")
    open_names = materialize(left.join(cands, left["l"] == cands["r"], "left_anti"))
    settled = []
    for level in [lv for lv in levels if lv > threshold] + [None]:
        if open_names.isEmpty():
            break
        if level is None:
            # Strictly above the threshold: fewer than (1 - t/100) * n edits.
            edits_of = (lambda n: F.ceil(F.lit(1.0 - threshold / 100.0) * n).cast("int") - 1)
            keep = F.col("score") > threshold
        else:
            edits_of = (lambda n, lv=level: F.floor(F.lit(100.0 - lv) * n / 100.0).cast("int"))
            keep = F.col("score") >= level
        pairs = _pairs_within(open_names, cands, edits_of)
        scored = pairs.withColumn("score", partial_ratio("l", "r")).filter(keep)
        best = scored.groupBy("l").agg(F.min_by(F.struct("r", "score"),
                                                F.struct(-F.col("score"), F.col("r"))).alias("m"))
        best = materialize(best.select("l", F.col("m.r").alias("match"), F.col("m.score").alias("score")))
        settled.append(best)
        open_names = materialize(open_names.join(best, "l", "left_anti"))
    unmatched = open_names.select("l", F.lit(None).cast("string").alias("match"),
                                  F.lit(None).cast("double").alias("score"))
    exact_rows = exact.select("l", F.lit(None).cast("string").alias("match"),
                              F.lit(None).cast("double").alias("score"))
    out = exact_rows.unionByName(unmatched)
    for best in settled:
        out = out.unionByName(best)
    return out.withColumnRenamed("l", name)
