"""CSV sources and sinks round-trip exactly; metro codes attach to ranked names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from metrolens.plans import rankings
from metrolens.sources.population import scan_population
from metrolens.sources.sinks import read_written, write_table
from metrolens.sources.tables import scan_csv, scan_extracts


def test_csv_round_trip_keeps_codes_as_text(spark, tmp_path):
    schema = T.StructType([T.StructField("CBSACode", T.StringType()), T.StructField("year", T.IntegerType()),
                           T.StructField("value", T.DoubleType())])
    df = spark.createDataFrame([("01234", 2020, 1.5), ("99999", None, None)], schema)
    write_table(df, str(tmp_path / "t"), fmt="csv")
    back = read_written(spark, str(tmp_path / "t"), df, fmt="csv")
    assert sorted(back.collect()) == sorted(df.collect())
    subset = scan_csv(spark, str(tmp_path / "t"), T.StructType(schema.fields[:1]))
    assert sorted(r[0] for r in subset.collect()) == ["01234", "99999"]


def test_scan_extracts_applies_the_file_rule(spark, tmp_path):
    header = "geography,year,quarter,emp\n"
    (tmp_path / "QWI_2020_a.csv").write_text(header + "0110000,2020,1,5\n")
    (tmp_path / "QWI_USA.csv").write_text(header + "00,2020,1,9\n")
    (tmp_path / "QWI_2020_YF.csv").write_text(header + "0110000,2020,1,7\n")
    schema = T.StructType([T.StructField("geography", T.StringType()), T.StructField("year", T.IntegerType()),
                           T.StructField("quarter", T.IntegerType()), T.StructField("emp", T.LongType())])
    rows = scan_extracts(spark, str(tmp_path), schema).collect()
    assert [(r["file_name"], r["geography"], r["emp"]) for r in rows] == [("QWI_2020_a.csv", "0110000", 5)]
    assert isinstance(rows[0]["loaded_at"], dt.datetime)


def test_scan_population_reads_latin1(spark, tmp_path):
    text = ("CBSA,MDIV,STCOU,NAME,LSAD,POPESTIMATE2020,POPESTIMATE2021,POPESTIMATE2022\n"
            "10040,,,\"Cañon-Élan, UT Metro Area\",Metropolitan Statistical Area,1,2,3\n")
    (tmp_path / "pop.csv").write_bytes(text.encode("latin-1"))
    row = scan_population(spark, str(tmp_path / "pop.csv")).collect()[0]
    assert row["NAME"] == "Cañon-Élan, UT Metro Area" and row["POPESTIMATE2022"] == 3


def test_published_files_are_read_by_column_name(spark, tmp_path):
    from metrolens.sources.population import metro_size_class
    from metrolens.sources.tables import PUBLISHED_EXTRACT
    from metrolens.sources.workforce import current_panel
    values = dict.fromkeys(PUBLISHED_EXTRACT.names, "") | {
        "periodicity": "Q", "seasonadj": "U", "geo_level": "M", "geography": "0110040", "year": "2020", "quarter": "1",
        "emp_status": "1", "firmage_label": "0-1 Years", "education_label": "All Education Categories",
        "geography_label": 'Town "A", ZZ', "extra": "x"}
    names = list(values)
    for file, order, emp in [("first part.csv", names, "5"), ("second.csv", names[::-1], "7"), ("USA.csv", ["year"], "")]:
        row = values | {"emp": emp, "quarter": "1" if emp == "5" else "2"}
        cells = ['"' + row[n].replace('"', '""') + '"' if row[n] else "" for n in order]
        (tmp_path / file).write_text(",".join(order) + "\n" + ",".join(cells) + "\n")
    extract = scan_extracts(spark, str(tmp_path))
    assert {r["geography_label"] for r in extract.collect()} == {'Town "A", ZZ'}
    assert sorted((r["file_name"], r["geography"], r["quarter"], r["emp"]) for r in current_panel(extract).collect()) == [
        ("first part.csv", "0110040", 1, 5), ("second.csv", "0110040", 2, 7)]
    (tmp_path / "none").mkdir()
    assert scan_extracts(spark, str(tmp_path / "none")).count() == 0

    (tmp_path / "pop").mkdir()
    (tmp_path / "pop" / "pop.csv").write_bytes((
        "SUMLEV,POPESTIMATE2022,LSAD,NAME,STCOU,MDIV,CBSA,POPESTIMATE2020,POPESTIMATE2021\n"
        "310,600000,Metropolitan Statistical Area,\"Cañon, ZZ\",,,01040,1,2\n").encode("latin-1"))
    sizes = metro_size_class(scan_population(spark, str(tmp_path / "pop"))).collect()
    assert [(r["CBSACode"], r["POPESTIMATE2022"]) for r in sizes] == [("01040", 600000)]


def test_ranked_names_get_metro_codes(spark):
    population = spark.createDataFrame([
        ("10000", "Northfield-Lakeside, ZZ-YY Metro Area", "Metropolitan Statistical Area"),
        ("10001", "Riverton, ZZ Metro Area", "Metropolitan Statistical Area"),
        ("10002", "Oakdale, ZZ Micro Area", "Micropolitan Statistical Area"),
    ], "CBSA string, NAME string, LSAD string")
    merged = spark.createDataFrame([("NorthfieldLakeside,YY",), ("Rivertown,ZZ",), ("Oakdale,ZZ",)], "name string")
    got = {r["name"]: (r["CBSACode"], r["match_kind"]) for r in rankings.metro_codes(merged, population, 80.0).collect()}
    assert got == {"NorthfieldLakeside,YY": ("10000", "exact"), "Rivertown,ZZ": ("10001", "fuzzy"),
                   "Oakdale,ZZ": (None, None)}


def test_renamed_metros_inherit_codes_from_their_group(spark):
    population = spark.createDataFrame([
        ("10001", "Riverton, ZZ Metro Area", "Metropolitan Statistical Area")],
        "CBSA string, NAME string, LSAD string")
    merged = spark.createDataFrame([("Riverton,ZZ",), ("RivertonLakeside,ZZ",), ("Elsewhere,ZZ",)], "name string")
    groups = spark.createDataFrame([("Riverton,ZZ", "Riverton,ZZ"), ("RivertonLakeside,ZZ", "Riverton,ZZ"),
                                    ("Elsewhere,ZZ", "Elsewhere,ZZ")], "name string, group_id string")
    got = {r["name"]: (r["CBSACode"], r["match_kind"])
           for r in rankings.metro_codes(merged, population, 95.0, groups).collect()}
    assert got == {"Riverton,ZZ": ("10001", "exact"), "RivertonLakeside,ZZ": ("10001", "group"),
                   "Elsewhere,ZZ": (None, None)}


def test_csv_keeps_text_unchanged(spark, tmp_path):
    from metrolens.sources.sinks import write_and_read
    rows = [(1, " (D) "), (2, 'a "quoted", word'), (3, "two\nlines"), (4, None), (5, "1,234")]
    back = write_and_read(spark.createDataFrame(rows, "id int, value string"), f"{tmp_path}/t", fmt="csv")
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_only_plain_notation_is_a_number(spark):
    from metrolens.functions.columns import to_number
    texts = {"12": 12.0, " -1.5e3 ": -1500.0, ".5": 0.5, "12D": None, "1f": None, "NaN": None, "Infinity": None, "-": None, "": None}
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.n for r in frame.select("t", to_number("t").alias("n")).collect()} == texts
