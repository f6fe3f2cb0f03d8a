"""Regional-accounts API responses: observations and parameter lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metrolens.sources.workforce import latest_by

_S = T.StringType()
DATA_BODY = T.StructType([T.StructField("BEAAPI", T.StructType([
    T.StructField("Results", T.StructType([
        T.StructField("Data", T.ArrayType(T.StructType([
            T.StructField("GeoFips", _S), T.StructField("GeoName", _S),
            T.StructField("TimePeriod", _S), T.StructField("DataValue", _S),
        ]))),
    ])),
]))])

PARAMETER_BODY = T.StructType([T.StructField("BEAAPI", T.StructType([
    T.StructField("Results", T.StructType([
        T.StructField("ParamValue", T.ArrayType(T.StructType([
            T.StructField("Key", _S), T.StructField("Desc", _S),
        ]))),
    ])),
]))])


def failed_requests(responses: DataFrame) -> DataFrame:
    """Responses that were not HTTP 200, kept as a request log."""
    return (responses.filter(F.col("http_status") != 200)
            .select("request_id", "requested_at", "table_name", "http_status"))


def observations(responses: DataFrame) -> DataFrame:
    """One row per (GeoFips, TimePeriod), from the latest usable response.

    Values stay text as published: ``(D)``, ``(NA)`` and separators kept.
    """
    ok = (responses.filter(F.col("http_status") == 200)
          .withColumn("parsed", F.from_json("body", DATA_BODY))
          .filter(F.try_parse_json("body").isNotNull()
                  & F.col("parsed.BEAAPI.Results.Data").isNotNull()))
    rows = ok.select("request_id", "requested_at",
                     F.inline("parsed.BEAAPI.Results.Data"))
    latest = latest_by(rows, ["GeoFips", "TimePeriod"], ["requested_at", "request_id"],
                       ["GeoName", "DataValue"])
    return latest.select("GeoFips", "GeoName", "TimePeriod", "DataValue")


def parameter_values(lookups: DataFrame) -> DataFrame:
    """Allowed values per request parameter; ``description`` is NULL for years."""
    parsed = lookups.withColumn("parsed", F.from_json("body", PARAMETER_BODY))
    rows = parsed.filter(F.try_parse_json("body").isNotNull()).select(
        "request_id", "parameter_name", F.explode("parsed.BEAAPI.Results.ParamValue").alias("v"))
    return rows.select("request_id", "parameter_name",
                       F.col("v.Key").alias("key"), F.col("v.Desc").alias("description"))
