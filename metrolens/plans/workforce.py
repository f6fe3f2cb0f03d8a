"""Workforce indicators: young-firm employment share and knowledge intensity.

The panel holds, per state part of a metro, year, quarter, firm age and
education level, the employment count; totals ("All Firm Ages", "All
Education Categories") are rows beside their parts.  Each state
contributes its latest complete year (its vintage), metros are classed by
population, stale vintages are projected to the national trend's last
year, and the values are standardised.

Plan shape at scale: the panel dedup is one partial aggregation on the
cell key; every indicator then aggregates the panel to metro-year (or
metro-year-quarter) rows *before* joining the size lookup, so joins and
windows only ever see aggregated rows.  The state-vintage table (at most
100 two-digit states) and the size lookup (checked) are broadcast; trend
tables (one row per year) enter as scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.functions.columns import area_code, state_code
from metrolens.operators.joins import bounded_broadcast
from metrolens.operators.timeseries import growth, period_change, project_by_trend, zscore
from metrolens.schemas import (
    ALL_EDUCATION, ALL_FIRM_AGES, BACHELORS, CELL, EDUCATION_LEVELS, YOUNG_FIRM_AGES,
)
from metrolens.session import table_path
from metrolens.sources import population as pop_source
from metrolens.sources import workforce as wf_source
from metrolens.sources.sinks import write_and_read, write_table
from metrolens.sources.tables import read_table


def emp0() -> Column:
    """Employment with a withheld (NULL) cell counted as 0."""
    return F.coalesce(F.col("emp"), F.lit(0))


def is_young() -> Column:
    """Rows of the three young firm-age bands."""
    return F.col("firmage_label").isin(*YOUNG_FIRM_AGES)


def is_all_ages() -> Column:
    """Rows of the all-ages total."""
    return F.col("firmage_label") == ALL_FIRM_AGES


def is_level() -> Column:
    """Rows of the four education levels."""
    return F.col("education_label").isin(*EDUCATION_LEVELS)


def is_bachelors() -> Column:
    """Rows of the bachelor's-or-higher level."""
    return F.col("education_label") == BACHELORS


def is_all_education() -> Column:
    """Rows of the education total."""
    return F.col("education_label") == ALL_EDUCATION


def sum0(value: Column, where: Column | None = None) -> Column:
    """Sum of ``value`` (over rows matching ``where``); 0 when nothing is summed."""
    v = F.when(where, value) if where is not None else value
    return F.coalesce(F.sum(v), F.lit(0))


def distinct_quarters(quarter: str = "quarter") -> Column:
    """Number of distinct quarters 1-4 in a group.

    A bitmask OR keeps this a plain hash aggregate, avoiding the extra
    expand-and-shuffle that ``count(DISTINCT)`` plans beside other
    aggregates.  Panel quarters are validated to 1-4.
    """
    return F.bit_count(F.bit_or(F.expr(f"shiftleft(1, `{quarter}`)"))).cast("int")


# ---------------------------------------------------------------- vintages

def latest_complete_period(panel: DataFrame) -> DataFrame:
    """Per state, the largest year with rows in all four quarters."""
    per_year = (panel.groupBy(state_code("geography").alias("state"), "year")
                .agg(distinct_quarters().alias("q")))
    return per_year.filter(F.col("q") == 4).groupBy("state").agg(F.max("year").alias("year"))


def vintage_rows(panel: DataFrame, periods: DataFrame) -> DataFrame:
    """Panel rows of each state's vintage year (semi-join on state and year)."""
    return (panel.withColumn("state", state_code("geography"))
            .join(bounded_broadcast(periods), ["state", "year"], "left_semi"))


def with_sizes(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """Inner-join aggregated metro rows to the size lookup; unmatched codes drop out."""
    lookup = sizes.select("CBSACode", "MetroSize")
    return rows.join(lookup, "CBSACode")


# ---------------------------------------------------------------- shares

def yearly_sums(panel: DataFrame) -> DataFrame:
    """Young-firm and total employment per area and year over every education row and quarter."""
    return panel.groupBy(area_code("geography").alias("CBSACode"), "year").agg(
        sum0(emp0(), is_young()).alias("young_emp"),
        sum0(emp0(), is_all_ages()).alias("all_emp"),
        distinct_quarters().alias("quarters"))


def pooled_shares(sums: DataFrame, sizes: DataFrame) -> DataFrame:
    """The young-firm share of each metro's ``yearly_sums``; areas without a size class drop out."""
    share = F.try_divide(F.lit(100.0) * F.col("young_emp"), F.col("all_emp"))
    return (with_sizes(sums, sizes)
            .select("CBSACode", "year", "MetroSize", "young_emp", "all_emp",
                    share.alias("YF_Emp_Share"), "quarters"))


def share_history(panel: DataFrame, sizes: DataFrame) -> DataFrame:
    """Pooled young-firm share per metro and year over every education row and quarter."""
    return pooled_shares(yearly_sums(panel), sizes)


def national_share_trend(national: DataFrame) -> DataFrame:
    """National young-firm share (a fraction) per year, its lag and growth."""
    totals = national.filter(is_all_education())
    per_quarter = totals.groupBy("year", "quarter").agg(F.try_divide(
        F.sum(F.when(is_young(), F.col("emp"))).cast("double"),
        F.sum(F.when(is_all_ages(), F.col("emp")))).alias("s"))
    yearly = per_quarter.groupBy("year").agg(F.avg("s").alias("YF_emp_share"))
    out = period_change(yearly, [], "year", "YF_emp_share", "lag", "lagged_emp_share")
    return out.withColumn("trend", growth(F.col("YF_emp_share"), F.col("lagged_emp_share")))


def national_intensity_trend(national: DataFrame) -> DataFrame:
    """National bachelor's share of young- and older-firm workers per year, lag and growth."""
    parts = national.filter(~is_all_ages() & ~is_all_education())
    cells = parts.groupBy("year", "quarter", "firmage_label").agg(F.try_divide(
        F.sum(F.when(is_bachelors(), F.col("emp"))).cast("double"),
        F.sum(F.when(is_level(), F.col("emp")))).alias("r"))
    yearly = cells.groupBy("year").agg(F.avg("r").alias("knowledge_intensity_ratio"))
    out = period_change(yearly, [], "year", "knowledge_intensity_ratio", "lag",
                        "lagged_intensity_ratio")
    return out.withColumn("trend", growth(F.col("knowledge_intensity_ratio"),
                                          F.col("lagged_intensity_ratio")))


def total_growth(national: DataFrame) -> DataFrame:
    """Growth of yearly total national employment; the first year is 0."""
    yearly = national.groupBy("year").agg(sum0(emp0()).alias("total"))
    out = period_change(yearly, [], "year", "total", "lag", "previous")
    trend = F.when(F.col("previous").isNull(), F.lit(0.0)).otherwise(
        growth(F.col("total").cast("double"), F.col("previous")))
    return out.select("year", trend.alias("trend"))


def metro_quarter_sums(panel: DataFrame, periods: DataFrame) -> DataFrame:
    """Every sum the four indexes need, per metro, vintage year and quarter, in one pass.

    Conditional sums over the vintage rows (withheld cells count 0):

    * ``young_any``, ``all_any``: young and all-ages employment over every
      education row (published share);
    * ``young_tot``, ``all_tot``: the same over education-total rows only
      (corrected share), ``all_tot`` being NULL where there are none;
    * ``bach_any``, ``level_any``: bachelor's and four-level employment over
      all four firm-age rows (published intensity);
    * ``bach_young``, ``level_young``: the same over young bands only
      (corrected intensity).

    The table has one row per metro-quarter, so every index derived from it
    avoids another scan and dedup of the panel.
    """
    young, every, tot = is_young(), is_all_ages(), is_all_education()
    return vintage_rows(panel, periods).groupBy(
        area_code("geography").alias("CBSACode"), "year", "quarter").agg(
        sum0(emp0(), young).alias("young_any"), sum0(emp0(), every).alias("all_any"),
        sum0(emp0(), young & tot).alias("young_tot"),
        F.sum(F.when(tot, F.when(every, emp0()).otherwise(0))).alias("all_tot"),
        sum0(emp0(), is_bachelors()).alias("bach_any"), sum0(emp0(), is_level()).alias("level_any"),
        sum0(emp0(), young & is_bachelors()).alias("bach_young"),
        sum0(emp0(), young & is_level()).alias("level_young"))


def share_index_from_sums(sums: DataFrame, sizes: DataFrame, trend: DataFrame) -> DataFrame:
    """Published share index from ``metro_quarter_sums`` (see ``share_index``)."""
    yearly = sums.groupBy("CBSACode", "year").agg(
        F.sum("young_any").alias("young"), F.sum("all_any").alias("all"))
    rows = with_sizes(yearly, sizes).select(
        "CBSACode", "MetroSize", "year",
        F.try_divide(F.lit(100.0) * F.col("young"), F.col("all")).alias("YF_Emp_Share"))
    projected = project_by_trend(rows, trend, "YF_Emp_Share", inclusive=True, truncate=True)
    return zscore(projected, "YF_Emp_Share").select("CBSACode", "MetroSize", "YF_Emp_Share", "zscore")


def share_index_corrected_from_sums(sums: DataFrame, sizes: DataFrame, trend: DataFrame) -> DataFrame:
    """Corrected share index from ``metro_quarter_sums`` (see ``share_index_corrected``)."""
    yearly = sums.groupBy("CBSACode", "year").agg(
        F.sum("young_tot").alias("N"), F.sum("all_tot").alias("D"))
    rows = with_sizes(yearly.filter("D IS NOT NULL"), sizes).withColumn("value", F.try_divide(F.lit(100.0) * F.col("N"), F.col("D")))
    projected = project_by_trend(rows, trend, "value", inclusive=False, truncate=False)
    merged = projected.groupBy("CBSACode", "MetroSize").agg(
        F.try_divide(F.sum(F.col("value") * F.col("D")), F.sum("D")).alias("YF_Emp_Share"))
    return zscore(merged, "YF_Emp_Share").select("CBSACode", "MetroSize", "YF_Emp_Share", "zscore")


def intensity_index_from_sums(sums: DataFrame, sizes: DataFrame, trend: DataFrame) -> DataFrame:
    """Published intensity index from ``metro_quarter_sums`` (see ``intensity_index``)."""
    r = F.try_divide(F.col("bach_any").cast("double"), F.col("level_any"))
    yearly = sums.groupBy("CBSACode", "year").agg((F.lit(100.0) * F.avg(r)).alias("YF_K_INT"))
    projected = project_by_trend(with_sizes(yearly, sizes), trend, "YF_K_INT", inclusive=True, truncate=True)
    return zscore(projected, "YF_K_INT").select("CBSACode", "MetroSize", "YF_K_INT", "zscore")


def intensity_index_corrected_from_sums(sums: DataFrame, sizes: DataFrame, trend: DataFrame) -> DataFrame:
    """Corrected intensity index from ``metro_quarter_sums`` (see ``intensity_index_corrected``)."""
    r = F.try_divide(F.col("bach_young").cast("double"), F.col("level_young"))
    yearly = sums.groupBy("CBSACode", "year").agg(
        (F.lit(100.0) * F.avg(r)).alias("value"), F.sum("level_young").alias("D"))
    projected = project_by_trend(with_sizes(yearly, sizes), trend, "value", inclusive=False, truncate=False)
    merged = projected.groupBy("CBSACode", "MetroSize").agg(F.try_divide(
        F.sum(F.when(F.col("D") != 0, F.col("value") * F.col("D"))),
        F.sum("D").cast("double")).alias("YF_K_INT"))
    return zscore(merged, "YF_K_INT").select("CBSACode", "MetroSize", "YF_K_INT", "zscore")


def share_index(panel: DataFrame, periods: DataFrame, sizes: DataFrame,
                trend: DataFrame) -> DataFrame:
    """Published young-firm employment share index.

    Per metro and vintage year: ``100 * young / all ages`` summed over every
    education row (total and levels), quarters and state parts.  Non-SMALL
    values are projected from their own year through the trend's last year
    and truncated; then standardised.  A metro whose state parts have
    different vintages keeps one row per vintage.
    """
    return share_index_from_sums(metro_quarter_sums(panel, periods), sizes, trend)


def share_index_corrected(panel: DataFrame, periods: DataFrame, sizes: DataFrame,
                          trend: DataFrame) -> DataFrame:
    """Young-firm share index with the published index's quirks fixed.

    Only education-total rows are summed; projection starts the year after
    a row's own and is not truncated; a metro's vintages are merged into one
    value weighted by their all-ages employment.  A metro without any such
    employment keeps its row, with NULL values.
    """
    return share_index_corrected_from_sums(metro_quarter_sums(panel, periods), sizes, trend)


def intensity_index(panel: DataFrame, periods: DataFrame, sizes: DataFrame,
                    trend: DataFrame) -> DataFrame:
    """Published young-firm knowledge intensity index.

    Rows of all four firm-age labels, the all-ages total included, enter the
    quarterly bachelor's share; the value is 100 times its mean over
    quarters, projected (inclusive, truncated) and standardised.
    """
    return intensity_index_from_sums(metro_quarter_sums(panel, periods), sizes, trend)


def intensity_index_corrected(panel: DataFrame, periods: DataFrame, sizes: DataFrame,
                              trend: DataFrame) -> DataFrame:
    """Knowledge intensity from young firm-age bands only, vintages merged.

    Projection starts after the row's year without truncation; a metro's
    vintages are averaged weighted by their four-level employment.
    """
    return intensity_index_corrected_from_sums(metro_quarter_sums(panel, periods), sizes, trend)


# ---------------------------------------------------------------- inputs of a run

class Inputs:
    """Lazily derived inputs shared by the jobs of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark, self.source_dir = spark, source_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def panel(self) -> DataFrame:
        return wf_source.current_panel(self.table("qwi_extract"))

    def national(self) -> DataFrame:
        return wf_source.current_national_panel(self.table("qwi_national"))

    def sizes(self) -> DataFrame:
        return pop_source.metro_size_class(self.table("cbsa_population"))

    def periods(self, panel: DataFrame | None = None) -> DataFrame:
        return latest_complete_period(panel if panel is not None else self.panel())


# ---------------------------------------------------------------- jobs

def current_workforce_panel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate extract deliveries, quarantine bad rows, write the current panel.

    The panel is written partitioned by year with ``overwrite``, so a rerun
    on the same input gives the same table; rejected rows go to
    ``workforce_quarantine`` with a reason.
    """
    extract = read_table(spark, source_dir, "qwi_extract")
    _, rejected = wf_source.split_valid(extract)
    write_table(rejected, table_path(spark, "workforce_quarantine"))
    panel = wf_source.current_panel(extract).select(*CELL, "emp", "file_name", "loaded_at")
    return write_and_read(panel, table_path(spark, "current_workforce_panel"), partition_by=["year"])


def current_national_panel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest national value per cell, written as the national panel table."""
    national = Inputs(spark, source_dir).national()
    return write_and_read(national, table_path(spark, "current_national_panel"))


def population_areas_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metropolitan and micropolitan area rows: code, 2022 population and area type."""
    return pop_source.population_areas(read_table(spark, source_dir, "cbsa_population"))


def metro_size_class_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size class of every metropolitan area from its 2022 population."""
    return Inputs(spark, source_dir).sizes()


def size_class_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metros per size class with their population range and missing populations."""
    sizes = Inputs(spark, source_dir).sizes()
    return sizes.groupBy("MetroSize").agg(
        F.count(F.lit(1)).alias("metros"),
        F.min("POPESTIMATE2022").alias("min_pop"), F.max("POPESTIMATE2022").alias("max_pop"),
        F.count(F.when(F.col("POPESTIMATE2022").isNull(), 1)).alias("null_pop"))


def metro_share_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pooled young-firm share for every metro and year, before projection or vintage selection."""
    inp = Inputs(spark, source_dir)
    return share_history(inp.panel(), inp.sizes())


def latest_complete_period_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each state's latest year with all four quarters in the panel."""
    return Inputs(spark, source_dir).periods()


def national_share_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """National share trend, written as the trend table the projections read."""
    trend = national_share_trend(Inputs(spark, source_dir).national())
    return write_and_read(trend, table_path(spark, "national_share_trend"))


def national_intensity_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """National knowledge-intensity ratio per year with lag and growth, written as a table."""
    trend = national_intensity_trend(Inputs(spark, source_dir).national())
    return write_and_read(trend, table_path(spark, "national_intensity_trend"))


def total_growth_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Growth of yearly total national employment, the first year 0."""
    return total_growth(Inputs(spark, source_dir).national())


def _index_inputs(spark: SparkSession, source_dir: str):
    inp = Inputs(spark, source_dir)
    panel = inp.panel()
    return panel, inp.periods(panel), inp.sizes(), inp.national()


def young_firm_share_index_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published share index, written (overwriting) as its indicator table."""
    panel, periods, sizes, national = _index_inputs(spark, source_dir)
    out = share_index(panel, periods, sizes, national_share_trend(national))
    return write_and_read(out, table_path(spark, "young_firm_share_index"))


def young_firm_share_index_corrected_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corrected share index, written (overwriting) as its indicator table."""
    panel, periods, sizes, national = _index_inputs(spark, source_dir)
    out = share_index_corrected(panel, periods, sizes, national_share_trend(national))
    return write_and_read(out, table_path(spark, "young_firm_share_index_corrected"))


def knowledge_intensity_index_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published knowledge-intensity index, written (overwriting) as its indicator table."""
    panel, periods, sizes, national = _index_inputs(spark, source_dir)
    out = intensity_index(panel, periods, sizes, national_intensity_trend(national))
    return write_and_read(out, table_path(spark, "knowledge_intensity_index"))


def knowledge_intensity_index_corrected_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corrected knowledge-intensity index, written (overwriting) as its indicator table."""
    panel, periods, sizes, national = _index_inputs(spark, source_dir)
    out = intensity_index_corrected(panel, periods, sizes, national_intensity_trend(national))
    return write_and_read(out, table_path(spark, "knowledge_intensity_index_corrected"))
