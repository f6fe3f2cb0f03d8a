"""Extract request manifests: typed records and content fingerprints.

A manifest is a JSON request file listing area ids, quarters, indicators
and firm/worker attributes.  Files are compared by content: key order does
not matter, list order does, and the education total code is spelled both
``EO`` and ``E0``.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metrolens.sources.tables import file_name

_S = T.StringType()
_A = T.ArrayType(_S)
MANIFEST_BODY = T.StructType([
    T.StructField("selected_areas", T.StructType([T.StructField("geo_ids", _A)])),
    T.StructField("firm_attributes", T.StructType([
        T.StructField("naics_level", _S), T.StructField("selected_naics", _A),
        T.StructField("ownership", _S), T.StructField("fas", _S),
        T.StructField("firm_age", _A), T.StructField("firm_size", _A),
    ])),
    T.StructField("worker_attributes", T.StructType([
        T.StructField("group", _S), T.StructField("attr1", _A), T.StructField("attr2", _A),
    ])),
    T.StructField("indicators", _A),
    T.StructField("quarters", _A),
    T.StructField("export_labels", T.BooleanType()),
    T.StructField("worker_xing", _S),
])

# The education total code appears as the letter O and as the digit 0.
EDUCATION_TOTAL_SPELLINGS = ("EO", "E0")


def _normalised_body(body: Column) -> Column:
    letter, digit = EDUCATION_TOTAL_SPELLINGS
    return F.regexp_replace(body, f'"{letter}"', f'"{digit}"')


def content_fingerprint(body: Column) -> Column:
    """Canonical JSON text of a manifest: keys sorted, lists in order, ``EO`` as ``E0``.

    Spark's variant encoding stores object keys sorted, so rendering the
    parsed variant back to JSON gives the same text for the same content.
    NULL when the body is not JSON.
    """
    return F.to_json(F.try_parse_json(_normalised_body(body)))


def parse_manifests(files: DataFrame) -> DataFrame:
    """Typed manifest records for every file whose body parses as JSON."""
    parsed = files.filter(F.try_parse_json("body").isNotNull()).withColumn(
        "m", F.from_json(_normalised_body(F.col("body")), MANIFEST_BODY))
    years = F.array_sort(F.array_distinct(F.transform(
        "m.quarters", lambda q: F.substring_index(q, ".", 1).try_cast("int"))))
    return parsed.select(
        "folder", "file_name",
        F.col("m.selected_areas.geo_ids").alias("geo_ids"),
        F.col("m.quarters").alias("quarters"),
        F.col("m.indicators").alias("indicators"),
        F.col("m.firm_attributes.firm_age").alias("firm_ages"),
        F.col("m.worker_attributes.attr2").alias("education"),
        years.alias("years"),
    )


def scan_manifests(spark: SparkSession, folder: str, folder_name: str = "current",
                   skip_prefix: str | None = "USA") -> DataFrame:
    """Read request files of a folder as ``(folder, file_name, saved_at, body)`` rows.

    Each file is one pretty-printed JSON document, read whole; the national
    request (files starting with ``skip_prefix``) is skipped.
    """
    files = spark.read.text(folder, wholetext=True).select(
        F.lit(folder_name).alias("folder"), file_name().alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("saved_at"),
        F.col("value").alias("body"))
    return files.filter(~F.col("file_name").startswith(skip_prefix)) if skip_prefix else files


#: What every request asks for besides its areas and quarters: employment by firm age and education.
REQUEST_SETTINGS = {
    "firm_attributes": {"naics_level": "naics2", "selected_naics": ["00"], "ownership": "op", "fas": "fa",
                        "firm_age": ["0", "1", "2", "3"], "firm_size": ["0"]},
    "worker_attributes": {"group": "se", "attr1": ["0"], "attr2": ["E0", "E1", "E2", "E3", "E4"]},
    "indicators": ["Emp"],
    "export_labels": True,
    "worker_xing": "se",
}


def request_body(geo_ids: Column, quarters: Column) -> Column:
    """The JSON text of a request file for some areas and quarters."""
    settings = F.from_json(F.lit(json.dumps(REQUEST_SETTINGS)), MANIFEST_BODY)
    areas = F.struct(geo_ids.alias("geo_ids"))
    return F.to_json(settings.withField("selected_areas", areas).withField("quarters", quarters), {"pretty": "true"})
