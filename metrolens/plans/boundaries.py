"""Employment growth of metropolitan areas, told apart from counties that join or leave them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.plans import labor
from metrolens.sources import labor as labor_source
from metrolens.sources.tables import read_table

FIRST_YEAR, LAST_YEAR = 2018, 2022


def growth_with_fixed_boundaries(area_counties: DataFrame, annual: DataFrame,
                                 first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Per area and year: counties that joined and departed, and growth with each year's and with fixed boundaries.

    A year's boundaries are the newest that apply by then, the fixed ones the
    newest of all.  Growth is that of counties whose employment is known in
    both years; without any on a side it is NULL.
    """
    # Boundaries are redrawn every few years, so their years are a handful.
    drawn = sorted(r[0] for r in area_counties.select("delineation").distinct().collect())

    def member(year: int | None) -> Column:
        valid = [d for d in drawn if year is None or d <= year]
        return F.array_contains("drawn", valid[-1]) if valid else F.lit(False)

    years = F.array(*[F.struct(F.lit(y).alias("year"), member(y).alias("now"), member(y - 1).alias("before"))
                      for y in range(first, last + 1)])
    places = (area_counties.groupBy("cbsa", "county").agg(F.collect_set("delineation").alias("drawn"))
              .select("cbsa", "county", member(None).alias("fixed"), F.inline(years)))
    employment = (annual.filter(F.col("mean12").isNotNull() & F.col("year").between(first - 1, last))
                  .select("series_id", F.inline(F.array(*[
                      F.struct((F.col("year") + ahead).alias("year"), F.when(F.lit(ahead == 0), F.col("mean12")).alias("emp"),
                               F.when(F.lit(ahead == 1), F.col("mean12")).alias("emp_before")) for ahead in (0, 1)])))
                  .groupBy("series_id", "year").agg(F.max("emp").alias("emp"), F.max("emp_before").alias("emp_before"))
                  .filter("emp IS NOT NULL AND emp_before IS NOT NULL"))
    growth = lambda now, before: F.try_divide(F.sum(F.when(now, F.col("emp"))), F.sum(F.when(before, F.col("emp_before")))) - 1
    now, before, fixed = F.col("now"), F.col("before"), F.col("fixed")
    return (places.withColumn("series_id", F.concat(F.lit("ENU"), "county", F.lit(labor.EMPLOYMENT_SUFFIX)))
            .join(employment, ["series_id", "year"], "left").groupBy("cbsa", "year")
            .agg(F.count_if(now & ~before).alias("joined"), F.count_if(before & ~now).alias("departed"),
                 growth(now, before).alias("reported"), growth(fixed, fixed).alias("same"))
            .select("cbsa", "year", "joined", "departed", F.round("reported", 9).alias("reported_growth"),
                    F.round("same", 9).alias("fixed_growth"), F.round(F.col("reported") - F.col("same"), 9).alias("boundary_effect")))


def metro_growth_fixed_boundaries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employment growth of every area with the boundaries of each year and with the newest."""
    observations = labor_source.observations(read_table(spark, source_dir, "labor_responses"))
    return growth_with_fixed_boundaries(read_table(spark, source_dir, "area_counties"), labor.annual_summary(observations))
