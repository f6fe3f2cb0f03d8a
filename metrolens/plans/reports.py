"""Reports built on the indicators: the yearly ranking, the scorecard and the studies behind them.

The panel and the stored responses are aggregated to metro and year first;
joins and windows see aggregated rows, or the few dozen quarters of one
series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens.functions.columns import area_code, normalize_name, truncate_toward_zero
from metrolens.operators.timeseries import growth, quarter_index, trend_steps
from metrolens.plans import labor, metro, rankings, regional
from metrolens.plans.workforce import (
    Inputs, is_all_ages, is_all_education, is_young, latest_complete_period, national_share_trend,
    share_history, share_index_corrected,
)
from metrolens.schemas import CELL, METRO_AREA
from metrolens.session import materialize, table_path
from metrolens.sources import labor as labor_source
from metrolens.sources import regional as regional_source
from metrolens.sources.rankings import EDITIONS
from metrolens.sources.sinks import write_and_read
from metrolens.sources.workforce import latest_by, split_valid

SERIES = ["geography", "firmage_label", "education_label"]


def estimated_panel(panel: DataFrame) -> DataFrame:
    """The panel with withheld employment estimated from the nearest known quarters of its series.

    ``emp`` holds the known value or the estimate, and ``estimated`` tells
    which.  An estimate lies on the line between the known quarters around
    it, or equals the only one; without any, ``emp`` stays NULL.  Known
    cells have no ``previous_emp``, ``next_emp`` and ``estimate``.
    """
    rows = panel.select(*CELL, "emp", quarter_index(F.col("year"), F.col("quarter")).alias("at"))
    known = F.when(F.col("emp").isNotNull(), F.struct("at", "emp"))
    series = Window.partitionBy(*SERIES).orderBy("at")
    rows = (rows.withColumn("before", F.last(known, True).over(series.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("after", F.first(known, True).over(series.rowsBetween(1, Window.unboundedFollowing))))
    low, high = F.col("before.emp"), F.col("after.emp")
    line = low + (high - low) * (F.col("at") - F.col("before.at")) / (F.col("after.at") - F.col("before.at"))
    # Rounding must not carry an estimate past its neighbours.
    line = F.greatest(F.least(low, high), F.least(F.greatest(low, high), line))
    estimate = F.coalesce(F.when(low.isNotNull() & high.isNotNull(), line), low, high).cast("double")
    withheld = F.col("emp").isNull()
    return rows.select(
        *CELL, F.coalesce(F.col("emp").cast("double"), estimate).alias("emp"),
        (withheld & estimate.isNotNull()).alias("estimated"), F.when(withheld, low).alias("previous_emp"),
        F.when(withheld, high).alias("next_emp"), F.when(withheld, estimate).alias("estimate"))


def worker_flows(extract: DataFrame, sizes: DataFrame) -> DataFrame:
    """Quarterly hire and separation rates and mean earnings of young and of all firms, per metro and year."""
    valid, _ = split_valid(extract.filter(is_all_education()))
    cells = latest_by(valid, CELL, ["loaded_at", "file_name"], ["emp", "hir_a", "sep", "earn_s", "emp_s"])

    def over(where: Column, value: str, weight: str, weighted: bool = False) -> Column:
        both = where & F.col(value).isNotNull() & F.col(weight).isNotNull()
        total = F.col(value) * F.col(weight) if weighted else F.col(value)
        return F.try_divide(F.sum(F.when(both, total)).cast("double"), F.sum(F.when(both, F.col(weight))))

    yearly = cells.groupBy(area_code("geography").alias("CBSACode"), "year").agg(*[
        rate.alias(f"{firms}_{name}")
        for name, *args in (("hire_rate", "hir_a", "emp"), ("separation_rate", "sep", "emp"),
                            ("earnings", "earn_s", "emp_s", True))
        for firms, rate in (("young", over(is_young(), *args)), ("all", over(is_all_ages(), *args)))])
    gap = F.try_divide(F.col("young_earnings"), F.col("all_earnings")) - 1
    return yearly.join(sizes.select("CBSACode"), "CBSACode", "left_semi").withColumn("earnings_gap", gap)


def projection_errors(history: DataFrame, trend: DataFrame) -> DataFrame:
    """How far projected shares lie from the shares published later, by size class and years ahead.

    Every complete year of a metro predicts each later one: unchanged, by
    the trend of the years after it, and as the published index projects.
    """
    shares = materialize(history.filter((F.col("quarters") == 4) & F.col("YF_Emp_Share").isNotNull())
                         .select("CBSACode", "MetroSize", "year", F.col("YF_Emp_Share").alias("share")))
    later = shares.select("CBSACode", F.col("year").alias("later_year"), F.col("share").alias("later_share"))
    pairs = (shares.join(later, "CBSACode").filter("year < later_year")
             .withColumn("steps", trend_steps(trend)["steps"]))

    def projected(first: Column) -> Column:
        steps = F.filter("steps", lambda t: (t["year"] >= first) & (t["year"] <= F.col("later_year")))
        return F.aggregate(steps, F.col("share"), lambda value, t: value * (1 + t["rate"]))

    predictions = {"unchanged": F.col("share"), "corrected": projected(F.col("year") + 1),
                   "published": truncate_toward_zero(F.round(projected(F.col("year")), 9))}
    pairs = pairs.select("MetroSize", (F.col("later_year") - F.col("year")).alias("years_ahead"), *[
        F.abs(p - F.col("later_share")).alias(name) for name, p in predictions.items()])
    return pairs.groupBy("MetroSize", "years_ahead").agg(
        F.count("*").alias("pairs"), *[F.avg(name).alias(f"{name}_error") for name in predictions])


def ranked(indicators: DataFrame, edition: Column) -> DataFrame:
    """Metros ranked by the mean of both indicators' z-scores; ties share a rank, a missing score has none.

    Scores are ranked within narrow bands, and the counts of the higher
    bands are added, so no task sorts all metros.
    """
    score = F.round((F.col("share_z") + F.col("intensity_z")) / 2, 9)
    scored = materialize(indicators.select("CBSACode", "MetroSize", "share_z", "intensity_z", score.alias("score"),
                                           F.floor(score * 100).alias("band")))
    higher = F.sum("count").over(Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1))
    bands = (scored.filter("band IS NOT NULL").groupBy("band").count()
             .select("band", F.coalesce(higher, F.lit(0)).alias("higher")))
    place = F.rank().over(Window.partitionBy("band").orderBy(F.desc("score"))) + F.col("higher")
    return scored.join(bands, "band", "left").select(
        "CBSACode", edition.cast("int").alias("edition"), "MetroSize", "share_z", "intensity_z", "score",
        place.cast("int").alias("rank"))


def ranking_key(name: str) -> Column:
    """City and first state of a metro name, however it is spaced or broken; NULL without a comma."""
    city = normalize_name(F.regexp_replace(name, ",[^,]*$", ""))
    state = F.substring(F.ltrim(F.substring_index(name, ",", -1)), 1, 2)
    return F.when(F.instr(name, ",") > 0, F.concat(city, state))


def beside_past_editions(ranking: DataFrame, population: DataFrame, history: DataFrame) -> DataFrame:
    """The new ranking with each metro's best rank in the past editions, found by any name it had, and its move."""
    past = [f"rank_{edition}" for edition in sorted(EDITIONS, reverse=True)]
    metros = (population.filter(F.col("LSAD") == METRO_AREA)
              .select(F.col("CBSA").alias("CBSACode"), ranking_key("NAME").alias("key")).distinct())
    named = history.select(F.explode("members").alias("member"), *past).select(ranking_key("member").alias("key"), *past)
    best = metros.join(named, "key").groupBy("CBSACode").agg(*[F.min(r).cast("int").alias(r) for r in past])
    last = F.coalesce(*past)
    return ranking.select("CBSACode", "rank").join(best, "CBSACode", "left").select(
        "CBSACode", "rank", *past, last.alias("last_rank"), (last - F.col("rank")).alias("moved"))


def release_changes(extract: DataFrame, released: Column, sizes: DataFrame, trend: DataFrame) -> DataFrame:
    """Each metro's corrected young-firm share with and without the deliveries from ``released`` on.

    Both versions of a cell come from one aggregation of the extract, whose
    result is stored, so that neither side reads the deliveries again.
    ``changed_cells`` counts cells whose employment differs or that only
    one side has.
    """
    valid, _ = split_valid(extract)
    delivery = F.struct("loaded_at", "file_name", "emp")
    cells = materialize(valid.groupBy(*CELL).agg(
        F.max(delivery).alias("after"), F.max(F.when(F.col("loaded_at") < released, delivery)).alias("before"))
        .select(*CELL, F.col("after.emp").alias("after"), F.col("before.emp").alias("before"),
                F.col("before").isNotNull().alias("known")))

    def side(rows: DataFrame, name: str) -> DataFrame:
        panel = rows.select(*CELL, F.col(name).alias("emp"))
        return share_index_corrected(panel, latest_complete_period(panel), sizes, trend).select(
            "CBSACode", F.col("YF_Emp_Share").alias(f"{name}_share"), F.col("zscore").alias(f"{name}_z"))

    same = F.col("known") & F.col("before").eqNullSafe(F.col("after"))
    changed = cells.groupBy(area_code("geography").alias("CBSACode")).agg(F.count_if(~same).alias("changed_cells"))
    return (side(cells.filter("known"), "before").join(side(cells, "after"), "CBSACode", "full")
            .join(changed, "CBSACode", "left")
            .select("CBSACode", "before_share", "before_z", "after_share", "after_z",
                    F.round(F.col("after_share") - F.col("before_share"), 6).alias("share_change"), "changed_cells"))


def labor_summary(population: DataFrame, sizes: DataFrame, annual: DataFrame,
                  first: int = 2017, last: int = 2022) -> DataFrame:
    """County employment and wages summed to metros, a row for every metro and year.

    ``annual`` is ``labor.annual_summary``.  A county counts in a year for
    which it has both numbers; growth compares the counties that also had
    them the year before.
    """
    county = F.expr("substring(series_id, 4, length(series_id) - 8)").alias("STCOU")
    value = lambda suffix, name: F.max(F.when(F.col("series_id").endswith(suffix), F.col(name)))
    before = F.lag(F.struct("year", "employment", "wages")).over(Window.partitionBy("STCOU").orderBy("year"))
    years = (annual.filter(F.col("series_id").startswith("ENU")).groupBy(county, "year")
             .agg(value(labor.EMPLOYMENT_SUFFIX, "mean12").alias("employment"),
                  value(labor.WAGE_SUFFIX, "total").alias("wages"))
             .dropna().withColumn("before", before)
             .withColumn("before", F.when(F.col("before.year") == F.col("year") - 1, F.col("before"))))
    members = (population.select(F.col("CBSA").alias("CBSACode"), "STCOU").dropna().distinct()
               .join(sizes.select("CBSACode"), "CBSACode", "left_semi"))
    both = F.col("before").isNotNull()
    sums = members.join(years, "STCOU").groupBy("CBSACode", "year").agg(
        F.count("*").alias("covered"), F.sum("employment").alias("employment"), F.sum("wages").alias("wages"),
        *[growth(F.sum(F.when(both, F.col(c))), F.sum(f"before.{c}")).alias(name)
          for c, name in (("employment", "employment_growth"), ("wages", "wage_growth"))])
    spine = sizes.select("CBSACode", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("year"))
    counties = members.groupBy("CBSACode").agg(F.count("*").alias("counties"))
    return (spine.join(counties, "CBSACode", "left").join(sums, ["CBSACode", "year"], "left")
            .select("CBSACode", "year", F.coalesce("counties", F.lit(0)).alias("counties"),
                    F.coalesce("covered", F.lit(0)).alias("covered"), "employment", "wages",
                    F.try_divide("wages", "employment").alias("average_pay"), "employment_growth", "wage_growth"))


# ---------------------------------------------------------------- jobs

def estimate_withheld_cells_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Withheld cells with estimates; the whole filled panel is written as ``estimated_workforce_panel``."""
    panel = write_and_read(estimated_panel(Inputs(spark, source_dir).panel()),
                           table_path(spark, "estimated_workforce_panel"), partition_by=["year"])
    return panel.filter("estimated OR emp IS NULL").select(
        "geography", "year", "quarter", "firmage_label", "education_label", "previous_emp", "next_emp", "estimate")


def young_firm_worker_flows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hiring, separations and earnings at young firms beside all firms, per metro and year."""
    inp = Inputs(spark, source_dir)
    return worker_flows(inp.table("qwi_extract"), inp.sizes())


def projection_backtest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean error of projecting a metro's share, by size class and years ahead."""
    inp = Inputs(spark, source_dir)
    return projection_errors(share_history(inp.panel(), inp.sizes()), national_share_trend(inp.national()))


def metro_dynamism_rank_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The year's ranking of metros, written as its edition of ``metro_dynamism_rank``; other editions stay."""
    edition = national_share_trend(Inputs(spark, source_dir).national()).agg(F.max("year")).scalar()
    ranking = materialize(ranked(metro.metro_indicator_panel_job(spark, source_dir), edition))
    (ranking.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("edition")
     .parquet(table_path(spark, "metro_dynamism_rank")))
    return ranking


def ranking_with_past_editions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The year's ranking beside the published editions, written as headered CSV."""
    out = beside_past_editions(metro_dynamism_rank_job(spark, source_dir), Inputs(spark, source_dir).table("cbsa_population"),
                               rankings.ranking_history_job(spark, source_dir))
    return write_and_read(out, table_path(spark, "ranking_with_past_editions"), fmt="csv")


def index_release_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the deliveries since the start of the newest delivery's month change in the index."""
    inp = Inputs(spark, source_dir)
    extract = inp.table("qwi_extract")
    month = extract.agg(F.date_trunc("month", F.max("loaded_at")).cast("timestamp_ntz")).scalar()
    return release_changes(extract, month, inp.sizes(), national_share_trend(inp.national()))


def metro_labor_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employment, wages, average pay, growth and county coverage per metro and year, 2017 to 2022."""
    inp = Inputs(spark, source_dir)
    annual = labor.annual_summary(labor_source.observations(inp.table("labor_responses")))
    return labor_summary(inp.table("cbsa_population"), inp.sizes(), annual)


def metro_scorecard_job(spark: SparkSession, source_dir: str, year: int = 2022) -> DataFrame:
    """One row per metro with its rank and the year's labor and GDP results, written as a table."""
    inp = Inputs(spark, source_dir)
    gdp = regional.regional_growth(regional_source.observations(inp.table("regional_responses")))
    workers = regional.gdp_per_worker(gdp, metro.employment_growth(inp.panel(), inp.sizes()))
    of_year = lambda rows, *columns: rows.filter(F.col("year") == year).select("CBSACode", *columns)
    card = inp.sizes().select("CBSACode", "MetroSize")
    for part in (metro_dynamism_rank_job(spark, source_dir).select("CBSACode", "score", "rank"),
                 of_year(gdp.withColumnRenamed("GeoFips", "CBSACode"), F.col("growth").alias("gdp_growth")),
                 of_year(workers, "gdp_per_worker"),
                 of_year(metro_labor_summary_job(spark, source_dir), "employment_growth", "wage_growth", "average_pay")):
        card = card.join(part, "CBSACode", "left")
    return write_and_read(card, table_path(spark, "metro_scorecard"))
