"""The workforce panel through time: every value a cell has had, and the panel of any past moment."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens.schemas import CELL
from metrolens.session import table_path
from metrolens.sources.sinks import write_and_read, write_table
from metrolens.sources.tables import read_table
from metrolens.sources.workforce import latest_by, split_valid


def panel_history(valid: DataFrame) -> DataFrame:
    """One row per cell and unbroken span of one value: the cell, valid_from, valid_to and emp.

    A withheld value (NULL) is a value like any other.  The last span has no
    ``valid_to``.  Deliveries without a load time belong to no moment and
    are left out.
    """
    # One shuffle on the cell key serves both the choice per moment and the spans.
    moments = latest_by(valid.filter(F.col("loaded_at").isNotNull()).repartition(*CELL),
                        [*CELL, "loaded_at"], ["file_name"], ["emp"])
    cell = Window.partitionBy(*CELL).orderBy("loaded_at")
    same = F.lag(F.struct("emp")).over(cell).eqNullSafe(F.struct("emp"))
    return (moments.withColumn("same", same).filter(~F.col("same"))
            .select(*CELL, F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(cell).alias("valid_to"), "emp"))


def panel_as_of(history: DataFrame, moment: datetime | Column) -> DataFrame:
    """The panel's cells and values as they were at ``moment``."""
    at = moment if isinstance(moment, Column) else F.lit(moment)
    return (history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
            .select(*CELL, "emp"))


def workforce_panel_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the panel's history by year, and rows that can't enter it to a quarantine with a reason."""
    valid, rejected = split_valid(read_table(spark, source_dir, "qwi_extract"))
    write_table(rejected, table_path(spark, "workforce_panel_history_quarantine"))
    return write_and_read(panel_history(valid), table_path(spark, "workforce_panel_history"), partition_by=["year"])
