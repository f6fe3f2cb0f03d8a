"""Table writers.

Every job writes with ``mode('overwrite')`` so a rerun replaces its table
instead of appending to it.  Panels are partitioned by year so readers
prune to the years they need.  Partitioned writes go through a
``rebalance`` on the partition columns: adaptive execution then sizes the
write tasks, splitting a large year over several tasks and merging small
ones, instead of every shuffle partition writing a small file per year.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

#: Text comes back as written: outer spaces stay, and quotes inside a value are doubled.
CSV = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with ``df`` as Parquet, or as headered CSV."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**CSV).csv(path)
    else:
        writer.format(fmt).save(path)


def read_written(spark: SparkSession, path: str, like: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Read back a table written by ``write_table`` in the column order of ``like``."""
    if fmt == "csv":
        df = spark.read.schema(like.schema).options(**CSV, multiLine=True).csv(path)
    else:
        df = spark.read.schema(like.schema).format(fmt).load(path)
    return df.select(*like.columns)


def write_and_read(df: DataFrame, path: str, fmt: str = "parquet",
                   partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and return the written table, cutting the plan's lineage."""
    write_table(df, path, fmt, partition_by)
    return read_written(df.sparkSession, path, df, fmt)


def write_named_files(df: DataFrame, folder: str, name: str = "file_name", fmt: str = "text", **options) -> None:
    """Write one file per value of column ``name``, called by that value, with the other columns.

    Spark writes and commits the files in a staging folder of this call, so
    a task that runs twice leaves no second copy.  They then move to
    ``folder``, where they replace files of the same name; others stay.  A
    name may not hold a slash.  Without rows the folder is made all the same.
    """
    spark = df.sparkSession
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    staged = hadoop.Path(staging)
    system = staged.getFileSystem(conf)
    replace = spark._sc._gateway.new_array(hadoop.Options.Rename, 1)
    replace[0] = hadoop.Options.Rename.OVERWRITE
    files = hadoop.FileContext.getFileContext(system.makeQualified(staged).toUri(), conf)
    try:
        df.repartition(name).write.partitionBy(name).format(fmt).options(**options).save(staging)
        for part in system.globStatus(hadoop.Path(staged, f"{name}=*/part-*")):
            value = unquote(part.getPath().getParent().getName().removeprefix(f"{name}="))
            if "/" in value:
                raise ValueError(f"not a file name: {value}")
            files.rename(part.getPath(), hadoop.Path(hadoop.Path(folder), value), replace)
    finally:
        system.delete(staged, True)
