"""Import of files as agencies publish them: a folder of extract CSVs and the wide population CSV.

Nothing else is needed to start from scratch: the import gives the coded
panel, with each row's metro, size class, and short names for the labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.functions.columns import area_code, recode
from metrolens.plans.workforce import with_sizes
from metrolens.schemas import CODED_EDUCATION, CODED_FIRM_AGES
from metrolens.session import table_path
from metrolens.sources.population import metro_size_class, scan_population
from metrolens.sources.sinks import write_and_read
from metrolens.sources.tables import scan_extracts


#: The columns of an extract that the coded panel is made from.
CODED_FROM = ["file_name", "geography", "year", "quarter", "firmage_label", "education_label", "emp"]


def coded_panel(extract: DataFrame, sizes: DataFrame) -> DataFrame:
    """Extract rows of metropolitan areas, with their size class and coded labels.

    Exact copies within a file count once; files are not compared with one
    another.  Areas without a size class drop out.
    """
    others = [c for c in extract.columns if c not in (*CODED_FROM, "loaded_at")]
    # A hash stands for the other columns, which would be most of the shuffle. It passes over nulls, so their places go in too.
    rest = F.xxhash64(*others, *[F.col(c).isNull() for c in others])
    rows = extract.select(*CODED_FROM, rest.alias("rest")).distinct()
    return with_sizes(rows.withColumn("CBSACode", area_code("geography")), sizes).select(
        "file_name", "geography", "CBSACode", "MetroSize", "year", "quarter",
        recode("firmage_label", CODED_FIRM_AGES).alias("firm_age"),
        recode("education_label", CODED_EDUCATION).alias("education"), "emp")


def import_published_files(spark: SparkSession, extract_folder: str, population_file: str) -> DataFrame:
    """Read both sources by column name and write the coded panel, partitioned by year."""
    sizes = metro_size_class(scan_population(spark, population_file))
    panel = coded_panel(scan_extracts(spark, extract_folder), sizes)
    return write_and_read(panel, table_path(spark, "coded_workforce_panel"), partition_by=["year"])
