"""Past metro rankings linked across editions whose metro names change.

Cells of each edition's ranking table become (name, rank) rows; names are
merged exactly, then linked through long shared substrings within a state
(candidate renames), filled from their matches, and grouped into one row
per metro.  Fuzzy matchers compare editions directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.functions.columns import extract_state, normalize_name
from metrolens.operators import linkage
from metrolens.schemas import METRO_AREA
from metrolens.session import materialize, table_path
from metrolens.sources.rankings import EDITIONS, ranking_tables
from metrolens.sources.sinks import write_table
from metrolens.sources.tables import read_table

RANKS = [f"rank_{e}" for e in EDITIONS]


def merge_editions(tables: DataFrame, with_presence: bool = False) -> DataFrame:
    """One row per exact name with its smallest rank per edition (NULL when absent)."""
    named = tables.filter(F.col("name").isNotNull())
    aggs = [F.min(F.when(F.col("edition") == e, F.col("rank"))).alias(f"rank_{e}") for e in EDITIONS]
    if with_presence:
        aggs += [F.max(F.col("edition") == e).alias(f"in_{e}") for e in EDITIONS]
    return named.groupBy("name").agg(*aggs)


def name_states(merged: DataFrame) -> DataFrame:
    """Each name with the state after its last comma."""
    return merged.select("name", extract_state("name").alias("state"))


def name_pairs(merged: DataFrame) -> DataFrame:
    """Candidate renames: ordered same-state pairs sharing a long run."""
    return linkage.substring_pairs(name_states(merged))


def with_state(merged: DataFrame) -> DataFrame:
    """Merged names and ranks with the state, within which names are linked."""
    return merged.select("name", extract_state("name").alias("state"), *RANKS)


def filled_ranks(merged: DataFrame) -> DataFrame:
    """Merged names with missing ranks filled from their substring matches."""
    return linkage.fill_from_matches(with_state(merged), RANKS)


def unique_metros(merged: DataFrame) -> DataFrame:
    """Filled names without those that donated a rank."""
    return linkage.drop_donors(filled_ranks(merged), with_state(merged), RANKS)


def name_groups(merged: DataFrame) -> DataFrame:
    """Each name with the smallest name that substring matches connect it to."""
    return linkage.connected_groups(merged, linkage.run_links(name_states(merged)))


def ranking_history(merged: DataFrame, groups: DataFrame) -> DataFrame:
    """One row per linked group: newest-edition name, best rank per edition, members."""
    joined = merged.join(groups, "name")
    newest = F.coalesce(*[F.min(F.when(F.col(f"in_{e}"), F.col("name"))) for e in reversed(EDITIONS)])
    return joined.groupBy("group_id").agg(
        newest.alias("name"), *[F.min(r).alias(r) for r in RANKS],
        F.array_sort(F.collect_set("name")).alias("members")).drop("group_id")


def metro_codes(merged: DataFrame, population: DataFrame, threshold: float = 90.0,
                groups: DataFrame | None = None) -> DataFrame:
    """Metro code of each ranked name, matched to the population file's metro names.

    Population names read ``City-A-City-B, ST-ST Metro Area``; ranked names
    ``CityACityB,ST``.  Both are normalised the same way.  A name whose city
    part and one of whose states agree exactly is an ``exact`` match; the
    rest are matched on the city part within their state by whole-string
    similarity at or above ``threshold`` (``fuzzy``).  With ``groups`` (from
    ``name_link_groups``), a name still unmatched takes the smallest code
    matched by another member of its group (``group``), so a renamed metro
    inherits the code of its earlier or later name.
    """
    metros = population.filter(F.col("LSAD") == METRO_AREA).select(
        F.col("CBSA").alias("CBSACode"),
        F.regexp_replace("NAME", r"\s*Metro Area$", "").alias("n")).distinct()
    metros = metros.select(
        "CBSACode", normalize_name(F.substring_index("n", ",", 1)).alias("city"),
        F.explode(F.split(F.trim(F.substring_index("n", ",", -1)), "-")).alias("state"))
    ranked = merged.select("name", F.substring_index("name", ",", 1).alias("city"),
                           extract_state("name").alias("state"))
    exact = ranked.join(metros,["city", "state"]).groupBy("name").agg(F.min("CBSACode").alias("CBSACode"))
    rest = ranked.join(exact, "name", "left_anti")
    fuzzy = linkage.fuzzy_join(rest, metros, "city", "city", threshold, block="state")
    codes = metros.select("state", F.col("city").alias("matched_key"), "CBSACode")
    fuzzy = (fuzzy.join(codes, ["state", "matched_key"]).groupBy("name")
             .agg(F.min("CBSACode").alias("CBSACode"), F.max("score").alias("score")))
    matched = (exact.withColumn("match_kind", F.lit("exact")).withColumn("score", F.lit(100.0))
               .unionByName(fuzzy.withColumn("match_kind", F.lit("fuzzy"))))
    if groups is not None:
        group_codes = (matched.join(groups, "name").groupBy("group_id")
                       .agg(F.min("CBSACode").alias("CBSACode")))
        inherited = (merged.select("name").join(matched.select("name"), "name", "left_anti")
                     .join(groups, "name").join(group_codes, "group_id")
                     .select("name", "CBSACode", F.lit("group").alias("match_kind"),
                             F.lit(None).cast("double").alias("score")))
        matched = matched.unionByName(inherited)
    return merged.select("name").join(matched, "name", "left").select(
        "name", "CBSACode", "match_kind", "score")


# ---------------------------------------------------------------- jobs

def _tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return ranking_tables(read_table(spark, source_dir, "ranking_cells"))


def _merged(spark: SparkSession, source_dir: str, with_presence: bool = False) -> DataFrame:
    return merge_editions(_tables(spark, source_dir), with_presence)


def ranking_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name and rank rows of each edition's ranking table."""
    return _tables(spark, source_dir)


def merge_editions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per exact printed name with its rank in each edition."""
    return _merged(spark, source_dir)


def metro_name_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ranked name with its state part, the block used for linking."""
    return name_states(_merged(spark, source_dir))


def substring_pairs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordered same-state name pairs sharing a run longer than half of the second name."""
    return name_pairs(_merged(spark, source_dir))


def fill_from_matches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ranks filled from matching names in one pass over the original values."""
    return filled_ranks(_merged(spark, source_dir))


def drop_donors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Filled rows without the names that donated a rank."""
    return unique_metros(materialize(_merged(spark, source_dir)))


def name_link_groups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ranked name with the smallest name of its connected group."""
    return name_groups(materialize(_merged(spark, source_dir)))


def ranking_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Linked ranking table, also written as headered CSV (members joined by ``|``)."""
    merged = materialize(_merged(spark, source_dir, with_presence=True))
    groups = name_groups(merged)
    history = materialize(ranking_history(merged, groups))
    write_table(history.withColumn("members", F.array_join("members", "|")),
                table_path(spark, "ranking_history"), fmt="csv")
    return history


def closest_match_job(spark: SparkSession, source_dir: str, edition: int = 2021,
                      candidate_edition: int = 2020) -> DataFrame:
    """For each name of one edition, the best partial-similarity name of another edition, unless it exists there."""
    tables = _tables(spark, source_dir)
    names = tables.filter(F.col("edition") == edition)
    cands = tables.filter(F.col("edition") == candidate_edition)
    return linkage.closest_match(names, cands, threshold=0.0)


def fuzzy_join_editions_job(spark: SparkSession, source_dir: str, threshold: float = 90.0) -> DataFrame:
    """Each newer-edition name with the best older-edition name at or above the cutoff, and both ranks."""
    merged = _merged(spark, source_dir)
    left = merged.filter(F.col("rank_2021").isNotNull()).select("name", "rank_2021")
    right = merged.filter(F.col("rank_2020").isNotNull()).select("name", "rank_2020")
    joined = linkage.fuzzy_join(left, right, "name", "name", threshold)
    ranks = right.select(F.col("name").alias("matched_key"), "rank_2020")
    return joined.join(ranks, "matched_key", "left").select(
        "name", "rank_2021", "matched_key", "score", "rank_2020")


def ranking_metro_codes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metro code of each ranked name: exact, by similarity within its state, or from its linked group."""
    merged = materialize(_merged(spark, source_dir))
    groups = name_groups(merged)
    return metro_codes(merged, read_table(spark, source_dir, "cbsa_population"), groups=groups)
