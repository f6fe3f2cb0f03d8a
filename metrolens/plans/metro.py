"""Metro-level histories and comparisons built on the workforce panel.

All of these aggregate the panel to one row per metro (or geography) and
year before any window or join, so windows are partitioned by area over a
few dozen yearly rows and the joins see aggregated tables only.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens.functions.columns import area_code, state_code
from metrolens.operators.joins import bounded_broadcast
from metrolens.operators.reshape import pivot_first, pivot_sum
from metrolens.operators.timeseries import (
    asof_prior, compound_percent, materialize, period_change, project_by_trend,
)
from metrolens.plans.workforce import (
    Inputs, emp0, is_all_ages, is_all_education, is_young, national_share_trend, share_history,
    share_index,
)
from metrolens.plans import workforce as wf
from metrolens.schemas import EDUCATION_LABELS, FIRM_AGES, MICRO_AREA

# Output column names of the wide tables, in label order.
EDUCATION_COLUMNS = ["total", "less_than_hs", "high_school", "some_college", "bachelors"]
FIRM_AGE_COLUMNS = ["all_ages", "age_0_1", "age_2_3", "age_4_5"]


def share_change(panel: DataFrame) -> DataFrame:
    """Mean quarterly young-firm share (percent) per geography and year, and its change.

    Only education-total rows count.  A quarter with no all-ages employment
    scores 0 when it has young employment and NULL when it has none.
    """
    young = F.coalesce(F.sum(F.when(is_all_education() & is_young(), emp0())), F.lit(0))
    every = F.coalesce(F.sum(F.when(is_all_education() & is_all_ages(), emp0())), F.lit(0))
    quarterly = panel.groupBy("geography", "year", "quarter").agg(
        young.alias("young"), every.alias("all"))
    share = (F.when(F.col("all") != 0, F.lit(100.0) * F.col("young") / F.col("all"))
             .when(F.col("young") > 0, F.lit(0.0)))
    yearly = quarterly.groupBy("geography", "year").agg(F.avg(share).alias("share"))
    return period_change(yearly, ["geography"], "year", "share", "difference", "change")


def employment_growth(panel: DataFrame, sizes: DataFrame) -> DataFrame:
    """Average quarterly total employment per metro and year, with yearly growth."""
    totals = panel.filter(is_all_ages() & is_all_education())
    yearly = totals.groupBy(area_code("geography").alias("CBSACode"), "year").agg(
        (F.coalesce(F.sum(emp0()), F.lit(0)) / wf.distinct_quarters()).alias("emp"))
    metros = yearly.join(sizes.select("CBSACode"), "CBSACode", "left_semi")
    return period_change(metros, ["CBSACode"], "year", "emp", "growth", "growth")


def prior_year_share(history: DataFrame) -> DataFrame:
    """Each metro-year with the same metro's latest earlier year and its share."""
    out = asof_prior(history, "CBSACode", "year", "YF_Emp_Share", "prior_year", "prior_share")
    return out.select("CBSACode", "year", "prior_year", "prior_share")


def projected_share_history(history: DataFrame, trend: DataFrame) -> DataFrame:
    """Every metro-year share projected as the published index projects it."""
    rows = history.select("CBSACode", "year", "MetroSize",
                          F.col("YF_Emp_Share").alias("projected"))
    return project_by_trend(rows, trend, "projected", inclusive=True, truncate=True,
                            out_year="target_year")


def share_gap_to_nation(history: DataFrame, trend: DataFrame) -> DataFrame:
    """Metro share minus the national share (as a percent), per metro and year."""
    national = bounded_broadcast(trend.select("year", F.col("YF_emp_share").alias("national_share")))
    joined = history.join(national, "year")
    return joined.select(
        "CBSACode", "year", F.col("YF_Emp_Share").alias("metro_share"), "national_share",
        (F.col("YF_Emp_Share") - F.lit(100.0) * F.col("national_share")).alias("gap"))


def top_metros(index: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest shares per size class, ties to the smaller code.

    ``row_number() <= k`` lets Spark apply a per-group limit before the
    shuffle, so only ``k`` rows per class and partition move.
    """
    w = Window.partitionBy("MetroSize").orderBy(F.desc("YF_Emp_Share"), F.asc("CBSACode"))
    ranked = index.filter(F.col("YF_Emp_Share").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(
        "MetroSize", F.col("rank").cast("int").alias("rank"), "CBSACode", "YF_Emp_Share", "zscore")


def share_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of the yearly share per size class (exact count).

    ``percentile_approx`` keeps a mergeable sketch per group, so it
    aggregates partially before the shuffle; its rank error is at most
    ``n / accuracy``.
    """
    shares = history.filter(F.col("YF_Emp_Share").isNotNull())
    q = F.percentile_approx("YF_Emp_Share", [0.25, 0.5, 0.75], accuracy)
    out = shares.groupBy("MetroSize").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("MetroSize", "n", *[F.col("q")[i].alias(c) for i, c in
                                         enumerate(["q25", "q50", "q75"])])


def education_mix(panel: DataFrame, sizes: DataFrame) -> DataFrame:
    """All-ages employment per metro and year by education label, zero-filled."""
    rows = panel.filter(is_all_ages()).select(
        area_code("geography").alias("CBSACode"), "year", "education_label", emp0().alias("e"))
    wide = pivot_sum(rows, ["CBSACode", "year"], "education_label",
                     dict(zip(EDUCATION_LABELS, EDUCATION_COLUMNS)), "e", fill=0)
    return wide.join(sizes.select("CBSACode"), "CBSACode", "left_semi")


def national_firm_age_wide(national: DataFrame) -> DataFrame:
    """National employment per quarter, one column per firm age.

    Each cell takes the first non-missing value in education order: the
    total, then the four levels.
    """
    order = F.array_position(F.array(*[F.lit(x) for x in EDUCATION_LABELS]), F.col("education_label"))
    order = F.when(order > 0, order)
    return pivot_first(national, ["year", "quarter"], "firmage_label",
                       dict(zip(FIRM_AGES, FIRM_AGE_COLUMNS)), "emp", order)


def indicator_panel(share: DataFrame, intensity: DataFrame) -> DataFrame:
    """Both corrected indicators side by side, one row per metro."""
    a = share.select("CBSACode", F.col("MetroSize").alias("_sa"),
                     F.col("YF_Emp_Share").alias("share"), F.col("zscore").alias("share_z"))
    b = intensity.select("CBSACode", F.col("MetroSize").alias("_sb"),
                         F.col("YF_K_INT").alias("intensity"), F.col("zscore").alias("intensity_z"))
    joined = a.join(b, "CBSACode", "full")
    return joined.select("CBSACode", F.coalesce("_sa", "_sb").alias("MetroSize"),
                         "share", "share_z", "intensity", "intensity_z")


def rate_array(rates: DataFrame, prefix: str = "rate_") -> DataFrame:
    """``(area, rates)`` with rates an array of ``(year, pct)`` from ``rate_<year>`` columns."""
    years = sorted(int(m.group(1)) for c in rates.columns
                   if (m := re.fullmatch(re.escape(prefix) + r"(\d{4})", c)))
    arr = F.array(*[F.struct(F.lit(y).alias("year"), F.col(f"{prefix}{y}").cast("double").alias("pct"))
                    for y in years])
    return rates.select("area", arr.alias("rates"))


def roll_forward(history: DataFrame, rates: DataFrame, target_year: int = 2023) -> DataFrame:
    """Carry each metro's last share before ``target_year`` forward by its own rates."""
    obs = history.filter(F.col("YF_Emp_Share").isNotNull() & (F.col("year") < target_year))
    last = obs.groupBy("CBSACode").agg(F.max_by(F.struct("year", "YF_Emp_Share"), "year").alias("p"))
    last = last.select("CBSACode", F.col("p.year").alias("prior_year"),
                       F.col("p.YF_Emp_Share").alias("prior_value"))
    arrays = rate_array(rates).withColumnRenamed("area", "CBSACode")
    joined = last.join(arrays, "CBSACode", "left")
    value = F.coalesce(compound_percent(F.col("prior_value"), F.col("rates"),
                                        F.col("prior_year"), F.lit(target_year)),
                       F.col("prior_value"))
    return joined.select("CBSACode", "prior_year", "prior_value", value.alias("value"))


def geography_vintages(panel: DataFrame, periods: DataFrame) -> DataFrame:
    """Distinct panel geographies with metro code and their state's vintage (or NULL)."""
    geos = panel.select("geography").distinct().withColumn("state", state_code("geography"))
    return (geos.join(bounded_broadcast(periods.withColumnRenamed("year", "vintage")), "state", "left")
            .withColumn("CBSACode", area_code("geography")))


def multi_vintage_metros(panel: DataFrame, periods: DataFrame) -> DataFrame:
    """Metros whose state parts carry two or more different vintages."""
    g = geography_vintages(panel, periods)
    out = g.groupBy("CBSACode").agg(F.array_sort(F.collect_set("vintage")).alias("vintages"),
                                    F.count(F.lit(1)).alias("parts"))
    return out.filter(F.size("vintages") >= 2)


def vintage_cohorts(panel: DataFrame, periods: DataFrame) -> DataFrame:
    """Area ids grouped by their state's vintage, with the overall vintage span."""
    g = geography_vintages(panel, periods).filter(F.col("vintage").isNotNull())
    cohorts = materialize(g.groupBy("vintage").agg(
        F.array_sort(F.collect_list("geography")).alias("geo_ids"), F.count(F.lit(1)).alias("areas")))
    span = cohorts.agg(F.struct(F.min("vintage").alias("lo"), F.max("vintage").alias("hi"))).scalar()
    return cohorts.withColumn("_span", span).select(
        "vintage", "geo_ids", "areas", F.col("_span.lo").alias("first_vintage"),
        F.col("_span.hi").alias("last_vintage"))


def unmatched_geographies(panel: DataFrame, population: DataFrame, sizes: DataFrame) -> DataFrame:
    """Panel geographies the size join drops, and why."""
    geos = panel.groupBy("geography").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "CBSACode", area_code("geography"))
    dropped = geos.join(sizes.select("CBSACode"), "CBSACode", "left_anti")
    micro = (population.filter(F.col("LSAD") == MICRO_AREA)
             .select(F.col("CBSA").alias("CBSACode")).distinct().withColumn("_micro", F.lit(True)))
    flagged = dropped.join(micro, "CBSACode", "left")
    reason = F.when(F.col("_micro"), F.lit("micropolitan")).otherwise(F.lit("no population row"))
    return flagged.select("geography", "CBSACode", reason.alias("reason"), "rows")


def state_part_shares(panel: DataFrame, periods: DataFrame, sizes: DataFrame) -> DataFrame:
    """Pooled young-firm share of each metro's state part at its state's vintage year.

    The parts a metro's published index rows are pooled from: a metro whose
    parts carry different vintages shows one row per part and vintage.
    """
    sums = wf.vintage_rows(panel, periods).groupBy("geography", "year").agg(
        wf.sum0(emp0(), is_young()).alias("young_emp"), wf.sum0(emp0(), is_all_ages()).alias("all_emp"))
    rows = sums.withColumn("CBSACode", area_code("geography"))
    share = F.try_divide(F.lit(100.0) * F.col("young_emp"), F.col("all_emp"))
    return wf.with_sizes(rows, sizes).select(
        "CBSACode", "geography", F.col("year").alias("vintage"), "MetroSize", "young_emp", "all_emp",
        share.alias("YF_Emp_Share"))


# ---------------------------------------------------------------- jobs

def share_change_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean quarterly young-firm share per geography (state part) and year, and its change in points."""
    return share_change(Inputs(spark, source_dir).panel())


def metro_employment_growth_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average quarterly total employment per metro and year, with growth over the previous observed year."""
    inp = Inputs(spark, source_dir)
    return employment_growth(inp.panel(), inp.sizes())


def prior_year_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each metro-year share with the same metro's latest earlier year and its share."""
    return prior_year_share(wf.metro_share_history_job(spark, source_dir))


def projected_share_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every metro-year share projected by the national trend as the published index projects it."""
    inp = Inputs(spark, source_dir)
    return projected_share_history(share_history(inp.panel(), inp.sizes()),
                                   national_share_trend(inp.national()))


def share_gap_to_nation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metro share, national share and their gap in percentage points, per metro and year."""
    inp = Inputs(spark, source_dir)
    return share_gap_to_nation(share_history(inp.panel(), inp.sizes()),
                               national_share_trend(inp.national()))


def top_young_firm_metros_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest published young-firm shares in each size class, ranked."""
    inp = Inputs(spark, source_dir)
    panel = inp.panel()
    index = share_index(panel, inp.periods(panel), inp.sizes(), national_share_trend(inp.national()))
    return top_metros(index)


def approx_share_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles (and exact count) of the yearly young-firm share per size class."""
    return share_quantiles(wf.metro_share_history_job(spark, source_dir))


def education_mix_wide_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-ages employment per metro and year by education level, zero-filled, one column per level."""
    inp = Inputs(spark, source_dir)
    return education_mix(inp.panel(), inp.sizes())


def national_firm_age_wide_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """National employment per quarter with one column per firm age (first available education row)."""
    return national_firm_age_wide(Inputs(spark, source_dir).national())


def metro_indicator_panel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both corrected indicators and their z-scores side by side, one row per metro."""
    inp = Inputs(spark, source_dir)
    panel = inp.panel()
    # One pass over the panel feeds both indicators; the sums are small.
    sums = materialize(wf.metro_quarter_sums(panel, inp.periods(panel)))
    sizes, national = inp.sizes(), inp.national()
    share = wf.share_index_corrected_from_sums(sums, sizes, national_share_trend(national))
    intensity = wf.intensity_index_corrected_from_sums(sums, sizes, wf.national_intensity_trend(national))
    return indicator_panel(share, intensity)


def area_roll_forward_job(spark: SparkSession, source_dir: str, target_year: int = 2023) -> DataFrame:
    """Each metro's last observed share before the target year, compounded by its own yearly percent rates."""
    inp = Inputs(spark, source_dir)
    return roll_forward(share_history(inp.panel(), inp.sizes()), inp.table("area_trend_rates"),
                        target_year)


def multi_vintage_metros_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metros whose state parts carry different vintages, with those vintages and the number of parts."""
    inp = Inputs(spark, source_dir)
    panel = inp.panel()
    return multi_vintage_metros(panel, inp.periods(panel))


def vintage_cohorts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area ids grouped by their state's vintage, with the overall first and last vintage."""
    inp = Inputs(spark, source_dir)
    panel = inp.panel()
    return vintage_cohorts(panel, inp.periods(panel))


def unmatched_geographies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Panel geographies the size join drops, marked micropolitan or missing from the population file."""
    inp = Inputs(spark, source_dir)
    return unmatched_geographies(inp.panel(), inp.table("cbsa_population"), inp.sizes())


def state_part_shares_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pooled young-firm share of every metro state part at its state's vintage year."""
    inp = Inputs(spark, source_dir)
    panel = inp.panel()
    return state_part_shares(panel, inp.periods(panel), inp.sizes())
