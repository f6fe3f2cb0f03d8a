"""Declared-schema scans of the raw input tables.

Inputs are stored as one Parquet dataset per table below a source folder.
Each scan names its schema, so column pruning and predicate pushdown reach
the Parquet reader and a drifted layout fails at the scan.
"""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metrolens.schemas import TABLES, WORKFORCE_EXTRACT

#: The columns of an extract file; its name and load time come from the file itself.
PUBLISHED_EXTRACT = T.StructType([f for f in WORKFORCE_EXTRACT if f.name not in ("file_name", "loaded_at")])
FILE_METADATA = "struct<file_name: string, file_modification_time: timestamp>"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Scan ``<source_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def file_name() -> Column:
    """The name of the file that a row comes from."""
    # Spark gives it as it stands in a URL, where a plus sign is just that.
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))


def _first_line(spark: SparkSession, path: str, encoding: str) -> str | None:
    """The first line of one file, of which no more is read than a buffer."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(conf).open(file)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(file)
        text = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, encoding)
        return jvm.java.io.BufferedReader(text).readLine()
    finally:
        stream.close()


def _layouts(spark: SparkSession, path: str, encoding: str, included: Column | None) -> dict[str, list[str]]:
    """The files below ``path`` by their header line; empty files have none."""
    listed = spark.read.format("binaryFile").load(path)  # only the listing: no content is asked for
    if included is not None:
        listed = listed.filter(included)
    files = sorted(r["path"] for r in listed.select("path").collect())
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda file: _first_line(spark, file, encoding), files))
    return {h: [f for f, mine in zip(files, headers) if mine == h] for h in dict.fromkeys(headers) if h is not None}


def scan_csv(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "UTF-8",
             included: Column | None = None) -> DataFrame:
    """Read the columns of ``schema`` by name from headered CSV files.

    Files may hold further columns and order them differently; those of one
    layout are read in one scan.  A file that lacks a column fails.
    ``included`` is a condition on ``_metadata`` that chooses files.  Latin-1
    files take ``encoding='ISO-8859-1'``.  The result keeps ``_metadata``.
    """
    wanted = [F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema]
    scans = []
    for header, files in _layouts(spark, path, encoding, included).items():
        names = next(csv.reader([header.removeprefix("\ufeff")]))
        texts = T.StructType([T.StructField(name, T.StringType()) for name in names])
        scans.append(spark.read.schema(texts).option("header", True).option("encoding", encoding)
                     .option("escape", '"').option("mode", "FAILFAST").csv(files).select(*wanted, "_metadata"))
    if not scans:
        return spark.createDataFrame([], schema).withColumn("_metadata", F.lit(None).cast(FILE_METADATA))
    return reduce(DataFrame.unionByName, scans)


def extract_file_included(file_name) -> Column:
    """Whether an extract file feeds the metro indicators.

    Metro extracts are ``.csv`` files without ``YF`` in the name; national
    and all-state files (``QWI_USA``, ``QWI_AllStates``, ``USA`` prefixes)
    are excluded.  Case-sensitive.
    """
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    return (name.endswith(".csv") & ~name.contains("YF")
            & ~name.startswith("QWI_USA") & ~name.startswith("QWI_AllStates")
            & ~name.startswith("USA"))


def scan_extracts(spark: SparkSession, folder: str, schema: T.StructType = PUBLISHED_EXTRACT) -> DataFrame:
    """Stack every metro extract CSV of a folder, tagged with file name and load time.

    ``extract_file_included`` chooses the files, so others are never parsed.
    The load time is the file's modification time.  With the default schema
    the result has all columns that the workforce panel is built from.
    """
    rows = scan_csv(spark, folder, schema, included=extract_file_included(F.col("_metadata.file_name")))
    return rows.select(file_name().alias("file_name"),
                       F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("loaded_at"),
                       *schema.names)
