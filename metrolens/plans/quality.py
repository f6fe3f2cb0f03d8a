"""Data-quality views over the raw extract deliveries and the panel.

These reports read every delivery, so each starts with an aggregation
that collapses repeated rows (map-side partial aggregation) before any
shuffle; the one window (delivery order per cell) is partitioned by the
full cell key, never by a coarse key that one hot geography could own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metrolens.functions.columns import state_code
from metrolens.operators.timeseries import quarter_index
from metrolens.plans.workforce import Inputs
from metrolens.schemas import CELL
from metrolens.sources.manifests import parse_manifests
from metrolens.sources.tables import extract_file_included, read_table

#: Deliveries that one task sorts by cell.
ROWS_PER_TASK = 1_000_000


def conflicting_deliveries(extract: DataFrame) -> DataFrame:
    """Cells loaded at the same time with two or more distinct values (NULL counts)."""
    groups = extract.groupBy(*CELL, "loaded_at").agg(
        F.array_sort(F.collect_set("emp")).alias("values"),
        F.bool_or(F.col("emp").isNull()).alias("has_null"),
        F.size(F.collect_set("file_name")).cast("long").alias("files"))
    distinct_values = F.size("values") + F.when(F.col("has_null"), 1).otherwise(0)
    return groups.filter(distinct_values >= 2)


def delivery_revisions(extract: DataFrame) -> DataFrame:
    """Cells whose value changed between consecutive deliveries.

    A delivery is a (load time, file) of the cell; repeated rows of one
    delivery count once.  A NULL next to a number is a change, two NULLs
    are not.
    """
    # One shuffle and one sort by cell serve all steps.  Tasks get a bounded
    # number of rows, so that their memory doesn't grow with the table.
    tasks = max(int(extract.sparkSession.conf.get("spark.sql.shuffle.partitions")), extract.count() // ROWS_PER_TASK + 1)
    w = Window.partitionBy(*CELL).orderBy("loaded_at", "file_name", F.col("emp").desc_nulls_last())
    repeats = F.lag(F.struct("loaded_at", "file_name")).over(w).eqNullSafe(F.struct("loaded_at", "file_name"))
    deliveries = (extract.select(*CELL, "loaded_at", "file_name", "emp").repartition(tasks, *CELL)
                  .withColumn("_repeats", repeats).filter(~F.col("_repeats")))
    flagged = deliveries.withColumn("_prev_exists", F.lag(F.lit(True)).over(w)).withColumn(
        "_changed", F.col("_prev_exists") & ~F.lag("emp").over(w).eqNullSafe(F.col("emp")))
    order = F.struct("loaded_at", "file_name")
    out = flagged.groupBy(*CELL).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count(F.when(F.col("_changed"), 1)).alias("changes"),
        F.min_by(F.struct("emp"), order).getField("emp").alias("first_emp"),
        F.max_by(F.struct("emp"), order).getField("emp").alias("last_emp"))
    return out.filter(F.col("changes") > 0)


def file_inventory(extract: DataFrame) -> DataFrame:
    """Per extract file: deliveries, load times, rows, areas, vintage and inclusion.

    Rows first collapse to (file, load time, geography) counts, so the two
    distinct counts run on a table far smaller than the deliveries.
    """
    slim = extract.groupBy("file_name", "loaded_at", "geography").agg(F.count(F.lit(1)).alias("n"))
    out = slim.groupBy("file_name").agg(
        F.count_distinct("loaded_at").alias("deliveries"),
        F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"),
        F.sum("n").alias("rows"), F.count_distinct("geography").alias("areas"))
    vintage = F.nullif(F.regexp_extract("file_name", r"QWI_([0-9]{4})", 1), F.lit("")).cast("int")
    return out.select("file_name", "deliveries", "first_loaded", "last_loaded", "rows", "areas",
                      vintage.alias("vintage"), extract_file_included("file_name").alias("included"))


def areas_by_state(extract: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Exact rows and approximate distinct geographies per state (HyperLogLog++)."""
    return extract.groupBy(state_code("geography").alias("state")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("geography", relative_sd).alias("areas"))


def withheld_share(panel: DataFrame) -> DataFrame:
    """Share of panel cells with withheld or unavailable employment, per state and year."""
    out = panel.groupBy(state_code("geography").alias("state"), "year").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count(F.when(F.col("emp").isNull(), 1)).alias("withheld"))
    return out.withColumn("share", F.col("withheld") / F.col("cells"))


def quarter_gaps(panel: DataFrame) -> DataFrame:
    """Quarters inside each geography's observed span with no panel row.

    The distinct (geography, quarter) pairs are combined map-side, so even a
    geography present in every file shuffles one row per quarter; a lag over
    each geography's quarters then yields only the missing runs, with no
    full calendar spine to build and anti-join.
    """
    idx = quarter_index(F.col("year"), F.col("quarter"))
    present = panel.select("geography", idx.alias("q")).distinct()
    prev = F.lag("q").over(Window.partitionBy("geography").orderBy("q"))
    runs = present.withColumn("prev", prev).filter(F.col("q") - F.col("prev") > 1)
    missing = runs.select("geography", F.explode(F.sequence(F.col("prev") + 1, F.col("q") - 1)).alias("q"))
    return missing.select("geography", F.floor(F.col("q") / 4).cast("int").alias("year"),
                          (F.col("q") % 4 + 1).cast("int").alias("quarter"))


def requested_not_delivered(manifests: DataFrame, panel: DataFrame) -> DataFrame:
    """Area-quarters requested by saved manifests that the panel lacks."""
    saved = parse_manifests(manifests.filter(F.col("folder") == "current"))
    pairs = (saved.select("file_name", F.explode("geo_ids").alias("geo_id"), "quarters")
             .select("file_name", "geo_id", F.explode("quarters").alias("q")))
    requests = pairs.select(
        "file_name", "geo_id",
        F.substring_index("q", ".", 1).try_cast("int").alias("year"),
        F.substring_index("q", ".", -1).try_cast("int").alias("quarter")).distinct()
    present = panel.select(F.col("geography").alias("geo_id"), "year", "quarter").distinct()
    return requests.join(present, ["geo_id", "year", "quarter"], "left_anti").select(
        "file_name", "geo_id", "year", "quarter")


# ---------------------------------------------------------------- jobs

def conflicting_deliveries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cells loaded at the same time with two or more distinct values."""
    return conflicting_deliveries(read_table(spark, source_dir, "qwi_extract"))


def delivery_revisions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cells whose value changed between consecutive deliveries, with counts and first and latest values."""
    return delivery_revisions(read_table(spark, source_dir, "qwi_extract"))


def extract_file_inventory_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract file: deliveries, load times, rows, areas, vintage in the name and whether it is used."""
    return file_inventory(read_table(spark, source_dir, "qwi_extract"))


def approx_areas_by_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact rows and approximate distinct areas per state over all deliveries."""
    return areas_by_state(read_table(spark, source_dir, "qwi_extract"))


def withheld_share_by_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of panel cells with withheld or unavailable employment per state and year."""
    return withheld_share(Inputs(spark, source_dir).panel())


def quarter_gaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarters inside each geography's observed span that have no panel row."""
    return quarter_gaps(Inputs(spark, source_dir).panel())


def requested_not_delivered_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area-quarters requested by saved manifests that the panel does not hold."""
    inp = Inputs(spark, source_dir)
    return requested_not_delivered(inp.table("qwi_manifests"), inp.panel())
