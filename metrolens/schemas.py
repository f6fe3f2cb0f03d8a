"""Declared schemas of every input table and the label vocabularies.

Sources are read with these schemas instead of inference, so a file whose
layout drifts fails at the scan rather than silently shifting columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, TS = T.StringType(), T.IntegerType(), T.LongType(), T.TimestampNTZType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_MEASURES = ["emp", "emp_end", "emp_s", "hir_a", "sep", "earn_s"]

WORKFORCE_EXTRACT = _struct(
    ("file_name", S), ("loaded_at", TS),
    ("periodicity", S), ("seasonadj", S), ("geo_level", S), ("geography", S),
    ("ind_level", S), ("industry", S), ("ownercode", S), ("sex", S),
    ("education", S), ("firmage", S), ("year", I), ("quarter", I),
    *[f for m in _MEASURES for f in ((m, L), (m + "_status", I))],
    ("geography_label", S), ("education_label", S), ("firmage_label", S),
)

POPULATION = _struct(
    ("CBSA", S), ("MDIV", S), ("STCOU", S), ("NAME", S), ("LSAD", S),
    ("POPESTIMATE2020", L), ("POPESTIMATE2021", L), ("POPESTIMATE2022", L),
)

COUNTY_LIST = _struct(("fips", I), ("county_name", S), ("state_abbr", S))

LABOR_RESPONSES = T.StructType([
    T.StructField("request_id", L), T.StructField("requested_at", TS),
    T.StructField("measure", S), T.StructField("series_ids", T.ArrayType(S)),
    T.StructField("start_year", I), T.StructField("end_year", I),
    T.StructField("http_status", I), T.StructField("body", S),
])

REGIONAL_RESPONSES = _struct(
    ("request_id", L), ("requested_at", TS), ("table_name", S), ("line_code", I),
    ("years", S), ("http_status", I), ("body", S),
)

PARAMETER_VALUES = _struct(("request_id", L), ("parameter_name", S), ("body", S))

MANIFEST_FILES = _struct(("folder", S), ("file_name", S), ("saved_at", TS), ("body", S))

RANKING_CELLS = T.StructType([
    T.StructField("doc", S), T.StructField("edition", I), T.StructField("page_no", I),
    T.StructField("table_no", I), T.StructField("row_no", I),
    T.StructField("cells", T.ArrayType(S)),
])

AREA_COUNTIES = T.StructType([
    T.StructField("county", S), T.StructField("delineation", I), T.StructField("cbsa", S),
    T.StructField("cbsa_title", S), T.StructField("county_role", S),
])

TREND_RATE_YEARS = list(range(2017, 2024))
AREA_TREND_RATES = _struct(("area", S), *[(f"rate_{y}", T.DoubleType()) for y in TREND_RATE_YEARS])

TABLES = {
    "qwi_extract": WORKFORCE_EXTRACT,
    "qwi_national": WORKFORCE_EXTRACT,
    "cbsa_population": POPULATION,
    "county_list": COUNTY_LIST,
    "labor_responses": LABOR_RESPONSES,
    "regional_responses": REGIONAL_RESPONSES,
    "bea_parameter_values": PARAMETER_VALUES,
    "qwi_manifests": MANIFEST_FILES,
    "ranking_cells": RANKING_CELLS,
    "area_trend_rates": AREA_TREND_RATES,
    "area_counties": AREA_COUNTIES,
}

# Firm-age labels of the workforce extracts: the all-ages total, then the
# three young-firm bands in extract order.
ALL_FIRM_AGES = "All Firm Ages"
YOUNG_FIRM_AGES = ["0-1 Years", "2-3 Years", "4-5 Years"]
FIRM_AGES = [ALL_FIRM_AGES, *YOUNG_FIRM_AGES]

# Education labels: the total, then the four levels in extract order.
ALL_EDUCATION = "All Education Categories"
EDUCATION_LEVELS = [
    "Less than high school",
    "High school or equivalent, no college",
    "Some college or Associate degree",
    "Bachelor's degree or advanced degree",
]
BACHELORS = EDUCATION_LEVELS[3]
EDUCATION_LABELS = [ALL_EDUCATION, *EDUCATION_LEVELS]

# Area types of the population estimates file.
METRO_AREA = "Metropolitan Statistical Area"
MICRO_AREA = "Micropolitan Statistical Area"

# Size-class edges on 2022 population: below 500,000 is SMALL, below
# 1,000,000 MEDIUM, anything else (a missing population included) LARGE.
SMALL_LIMIT = 500_000
MEDIUM_LIMIT = 1_000_000

# Cell key of the workforce panel.
CELL = ["geography", "year", "quarter", "firmage_label", "education_label"]
NATIONAL_CELL = ["year", "quarter", "firmage_label", "education_label"]

# Codes behind the labels, as they appear side by side in the extracts.
FIRM_AGE_CODES = {"All Firm Ages": "0", "0-1 Years": "1", "2-3 Years": "2", "4-5 Years": "3"}
EDUCATION_CODES = {
    "All Education Categories": "E0",
    "Less than high school": "E1",
    "High school or equivalent, no college": "E2",
    "Some college or Associate degree": "E3",
    "Bachelor's degree or advanced degree": "E4",
}

# Names of the labels in the coded panel; the education total and unknown labels have none.
CODED_FIRM_AGES = {"0-1 Years": "Emp_0_1_years", "2-3 Years": "Emp_2_3_years", "4-5 Years": "Emp_4_5_years",
                   "All Firm Ages": "Emp_all_years"}
CODED_EDUCATION = {"Less than high school": "_less_high", "High school or equivalent, no college": "_high_school",
                   "Some college or Associate degree": "_associate",
                   "Bachelor's degree or advanced degree": "_bachelors"}
