"""Population estimates: area rows and the metro size-class lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.functions.columns import size_class
from metrolens.schemas import METRO_AREA, MICRO_AREA, POPULATION
from metrolens.sources.tables import scan_csv


def scan_population(spark: SparkSession, path: str) -> DataFrame:
    """Read the published Latin-1 population estimates CSV, which has more columns than are used."""
    return scan_csv(spark, path, POPULATION, encoding="ISO-8859-1").drop("_metadata")


def population_areas(population: DataFrame) -> DataFrame:
    """Metropolitan and micropolitan area rows: code, 2022 population, area type.

    Division and county rows are dropped; repeated rows stay repeated.
    """
    return (population.filter(F.col("LSAD").isin(METRO_AREA, MICRO_AREA))
            .select(F.col("CBSA").alias("CBSACode"), "POPESTIMATE2022", "LSAD"))


def metro_size_class(population: DataFrame) -> DataFrame:
    """One row per metropolitan area code with its 2022 population and size class.

    A code listed several times keeps its largest population (a missing
    population only when no row has one).
    """
    metros = (population.filter(F.col("LSAD") == METRO_AREA)
              .groupBy(F.col("CBSA").alias("CBSACode"))
              .agg(F.max("POPESTIMATE2022").alias("POPESTIMATE2022")))
    return metros.withColumn("MetroSize", size_class("POPESTIMATE2022"))
