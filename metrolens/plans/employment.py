"""Employment studies on the current panel: release summaries, seasonal adjustment and what new firms keep.

All use the rows that total over education levels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens.functions.columns import area_code, state_code
from metrolens.operators.joins import bounded_broadcast
from metrolens.operators.timeseries import quarter_index
from metrolens.plans.workforce import (
    Inputs, distinct_quarters, emp0, is_all_ages, is_all_education, is_young, sum0, with_sizes,
)
from metrolens.schemas import YOUNG_FIRM_AGES

EVERY = "All"


def summary_by_state(panel: DataFrame, sizes: DataFrame) -> DataFrame:
    """Young-firm employment per year, state and size class with all subtotals, marked "All".

    Employment is the mean of four quarters, withheld cells counting as 0; a
    geography counts only in years in which it has all four.
    """
    areas = (panel.filter(is_all_education()).groupBy("geography", "year")
             .agg(sum0(emp0(), is_young()).alias("young"), sum0(emp0(), is_all_ages()).alias("every"),
                  distinct_quarters().alias("quarters"))
             .filter("quarters = 4")
             .select("year", state_code("geography").alias("state"), area_code("geography").alias("CBSACode"), "young", "every"))
    year, state, size = F.col("year"), F.col("state"), F.col("MetroSize")
    label = lambda column: F.when(F.grouping(column) == 1, EVERY).otherwise(F.col(column))
    return (with_sizes(areas, sizes)
            .groupingSets([[year, state, size], [year, state], [year, size], [year]], year, state, size)
            .agg(label("state").alias("state_label"), label("MetroSize").alias("size_label"),
                 F.count_distinct("CBSACode").alias("metros"),
                 (F.sum("young") / 4).alias("young_emp"), (F.sum("every") / 4).alias("all_emp"))
            .select("year", F.col("state_label").alias("state"), F.col("size_label").alias("MetroSize"), "metros",
                    "young_emp", "all_emp", F.try_divide(100 * F.col("young_emp"), F.col("all_emp")).alias("young_share")))


def seasonally_adjusted(panel: DataFrame) -> DataFrame:
    """Quarterly employment without its seasonal pattern, per geography and firm age.

    The trend is a centred mean over a year, the factor a quarter's mean
    ratio to it, scaled so that the four factors average 1.  Absent quarters
    are missing values, never neighbours of what lies behind them.
    """
    rows = (panel.filter(is_all_education())
            .select("geography", "firmage_label", "year", "quarter", "emp",
                    quarter_index(F.col("year"), F.col("quarter")).alias("at")))
    series = Window.partitionBy("geography", "firmage_label")
    near = lambda column, shift: F.max(column).over(series.orderBy("at").rangeBetween(shift, shift))
    trend = (near("emp", -2) / 2 + near("emp", -1) + F.col("emp") + near("emp", 1) + near("emp", 2) / 2) / 4
    means = [F.avg(F.when(F.col("quarter") == q, F.col("ratio"))).over(series) for q in range(1, 5)]
    own = F.element_at("means", F.col("quarter").cast("int"))
    overall = sum((F.col("means")[q] for q in range(1, 4)), F.col("means")[0]) / 4
    return (rows.withColumn("ratio", F.try_divide(F.col("emp").cast("double"), trend))
            .withColumn("means", F.array(*means))
            .withColumn("factor", F.try_divide(own, overall))
            .withColumn("adjusted", F.try_divide(F.col("emp").cast("double"), F.col("factor")))
            .withColumn("growth", F.round(F.try_divide(F.col("adjusted"), near("adjusted", -1)) - 1, 9))
            .select("geography", "firmage_label", "year", "quarter", "emp", "factor", "adjusted", "growth"))


def retained_jobs(cells: DataFrame, area: Column, group: Column) -> DataFrame:
    """Share of the jobs of firms founded by ``year`` that they still have two and four years later.

    Firms of one age band are those of the next band two years on.  Jobs of
    an ``area`` are the mean of four known quarters; a ``group`` adds up the
    areas that are known at both ends.
    """
    later = F.create_map(*[F.lit(x) for i, age in enumerate(YOUNG_FIRM_AGES) for x in (age, 2 * i)])
    jobs = (cells.filter(is_all_education() & is_young())
            .groupBy(area.alias("area"), group.alias("group"), "year", "firmage_label")
            .agg(F.avg("emp").alias("jobs"), F.count("emp").alias("known")).filter("known = 4")
            .withColumn("later", later[F.col("firmage_label")]))
    cohorts = (jobs.groupBy("area", "group", (F.col("year") - F.col("later")).alias("year"))
               .agg(*[F.max(F.when(F.col("later") == n, F.col("jobs"))).alias(f"after_{n}") for n in (0, 2, 4)]))
    both = lambda value, other: F.sum(F.when(F.col(other).isNotNull(), F.col(value)))
    return (cohorts.filter("after_0 IS NOT NULL").groupBy("group", "year")
            .agg(*[F.try_divide(F.sum(f"after_{n}"), both("after_0", f"after_{n}")).alias(f"retained_{n}") for n in (2, 4)]))


def job_retention(panel: DataFrame, national: DataFrame, sizes: DataFrame) -> DataFrame:
    """Jobs that each metro's new firms keep, beside the nation's; metros and years with neither figure have no row."""
    metros = (retained_jobs(panel, F.col("geography"), area_code("geography")).withColumnRenamed("group", "CBSACode")
              .filter("retained_2 IS NOT NULL OR retained_4 IS NOT NULL")
              .join(sizes.select("CBSACode"), "CBSACode", "left_semi"))
    nation = (retained_jobs(national, F.lit("US"), F.lit("US"))
              .select("year", F.col("retained_2").alias("nation_2"), F.col("retained_4").alias("nation_4")))
    return (metros.join(bounded_broadcast(nation), "year", "left")
            .select("CBSACode", "year", "retained_2", "retained_4", "nation_2", "nation_4"))


def young_firm_summary_by_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary tables of a release: young-firm employment by year, state and size class, with subtotals."""
    inputs = Inputs(spark, source_dir)
    return summary_by_state(inputs.panel(), inputs.sizes())


def seasonally_adjusted_employment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seasonally adjusted quarterly employment of every geography and firm age."""
    return seasonally_adjusted(Inputs(spark, source_dir).panel())


def young_firm_job_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many of their jobs new firms keep two and four years later, per metro and in the nation."""
    inputs = Inputs(spark, source_dir)
    return job_retention(inputs.panel(), inputs.national(), inputs.sizes())
