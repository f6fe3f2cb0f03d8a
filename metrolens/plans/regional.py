"""Metro real GDP from stored regional-accounts responses.

Observations stay text as published for the metro-by-year table; growth
and GDP per worker read them as numbers, ``(D)`` and ``(NA)`` becoming
missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.functions.columns import to_number
from metrolens.operators.reshape import pivot_strict
from metrolens.operators.timeseries import period_change
from metrolens.plans.metro import employment_growth
from metrolens.plans.workforce import Inputs
from metrolens.session import materialize, table_path
from metrolens.sources import regional as src
from metrolens.sources.sinks import write_table
from metrolens.sources.tables import read_table

TABLE_YEARS = [str(y) for y in range(2017, 2023)]


def regional_table(observations: DataFrame, years: list[str] = TABLE_YEARS) -> DataFrame:
    """One row per (GeoFips, GeoName), one text column per listed year."""
    rows = observations.filter(F.col("TimePeriod").isin(*years))
    return pivot_strict(rows, ["GeoFips", "GeoName"], "TimePeriod", years, "DataValue")


def regional_growth(observations: DataFrame) -> DataFrame:
    """Numeric value per metro and year with growth over the preceding present year."""
    rows = observations.select("GeoFips", F.col("TimePeriod").try_cast("int").alias("year"),
                               to_number("DataValue", thousands=True).alias("value"))
    return period_change(rows, ["GeoFips"], "year", "value", "growth", "growth")


def gdp_per_worker(growth_rows: DataFrame, employment: DataFrame) -> DataFrame:
    """Real GDP (thousands of chained dollars) per average worker, per metro and year."""
    gdp = growth_rows.select(F.col("GeoFips").alias("CBSACode"), "year", F.col("value").alias("gdp"))
    joined = gdp.join(employment.select("CBSACode", "year", "emp"), ["CBSACode", "year"])
    per = F.try_divide(F.lit(1000.0) * F.col("gdp"), F.col("emp"))
    return joined.select("CBSACode", "year", "gdp", "emp", per.alias("gdp_per_worker"))


# ---------------------------------------------------------------- jobs

def regional_observations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten stored responses; non-200 responses are logged to ``regional_failed_requests``."""
    responses = read_table(spark, source_dir, "regional_responses")
    write_table(src.failed_requests(responses), table_path(spark, "regional_failed_requests"))
    return src.observations(responses)


def regional_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metro-by-year GDP text table, written as headered CSV (overwriting)."""
    obs = src.observations(read_table(spark, source_dir, "regional_responses"))
    table = materialize(regional_table(obs))
    write_table(table, table_path(spark, "regional_table"), fmt="csv")
    return table


def regional_growth_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numeric real GDP per metro and year with growth over the preceding present year."""
    return regional_growth(src.observations(read_table(spark, source_dir, "regional_responses")))


def gdp_per_worker_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Real GDP per average worker for each metro and year present in both sources."""
    inp = Inputs(spark, source_dir)
    growth_rows = regional_growth(src.observations(inp.table("regional_responses")))
    return gdp_per_worker(growth_rows, employment_growth(inp.panel(), inp.sizes()))


def parameter_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allowed values (key and description) of each regional-accounts request parameter."""
    return src.parameter_values(read_table(spark, source_dir, "bea_parameter_values"))
