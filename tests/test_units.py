"""Hand-worked cases on small invented rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from metrolens.functions import shares_substring, size_class
from metrolens.operators import linkage
from metrolens.operators.reshape import pivot_first
from metrolens.operators.timeseries import period_change, project_by_trend, zscore
from metrolens.plans import metro, quality, rankings, workforce
from metrolens.schemas import WORKFORCE_EXTRACT
from metrolens.sources.manifests import content_fingerprint
from metrolens.sources.workforce import current_panel, split_valid

T0 = dt.datetime(2023, 1, 1)
ALL, TOT = "All Firm Ages", "All Education Categories"
BACH = "Bachelor's degree or advanced degree"
LEVELS = ["Less than high school", "High school or equivalent, no college",
          "Some college or Associate degree", BACH]


def extract_rows(spark, rows):
    """Workforce rows from dicts; unspecified columns are NULL."""
    names = WORKFORCE_EXTRACT.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, WORKFORCE_EXTRACT)


def cell(geo, year, q, age, edu, emp, loaded=T0, file="QWI_2020_a.csv"):
    return dict(geography=geo, year=year, quarter=q, firmage_label=age, education_label=edu,
                emp=emp, loaded_at=loaded, file_name=file)


def sizes_of(spark, rows):
    return spark.createDataFrame(rows, "CBSACode string, POPESTIMATE2022 bigint, MetroSize string")


def test_size_class_edges(spark):
    df = spark.createDataFrame([(499_999,), (500_000,), (999_999,), (1_000_000,), (None,)], "p bigint")
    got = [r[0] for r in df.select(size_class("p")).collect()]
    assert got == ["SMALL", "MEDIUM", "MEDIUM", "LARGE", "LARGE"]


def test_pooled_share_over_quarters(spark):
    rows = [cell("0110000", 2020, 1, "0-1 Years", TOT, 10), cell("0110000", 2020, 1, ALL, TOT, 100),
            cell("0110000", 2020, 2, "0-1 Years", TOT, 60), cell("0110000", 2020, 2, ALL, TOT, 300)]
    panel = current_panel(extract_rows(spark, rows))
    out = workforce.share_history(panel, sizes_of(spark, [("10000", 100, "SMALL")])).collect()
    assert out[0]["YF_Emp_Share"] == pytest.approx(17.5)
    assert out[0]["quarters"] == 2


def test_national_share_is_mean_of_quarters(spark):
    rows = [cell("00", 2020, 1, "0-1 Years", TOT, 10), cell("00", 2020, 1, ALL, TOT, 100),
            cell("00", 2020, 2, "0-1 Years", TOT, 60), cell("00", 2020, 2, ALL, TOT, 300)]
    trend = workforce.national_share_trend(extract_rows(spark, rows)).collect()
    assert trend[0]["YF_emp_share"] == pytest.approx(0.15)
    assert trend[0]["trend"] is None


def _four_quarters(rows):
    return [dict(r, quarter=q) for r in rows for q in (1, 2, 3, 4)]


def _flat_trend(spark):
    return spark.createDataFrame([(2020, None)], "year int, trend double")


def test_share_index_sums_totals_and_parts_unless_corrected(spark):
    rows = _four_quarters([
        cell("0110000", 2020, 1, "0-1 Years", TOT, 12), cell("0110000", 2020, 1, "0-1 Years", LEVELS[0], 8),
        cell("0110000", 2020, 1, ALL, TOT, 100), cell("0110000", 2020, 1, ALL, LEVELS[0], 80)])
    panel = current_panel(extract_rows(spark, rows))
    periods = workforce.latest_complete_period(panel)
    sizes = sizes_of(spark, [("10000", 100, "SMALL")])
    ref = workforce.share_index(panel, periods, sizes, _flat_trend(spark)).collect()[0]
    fixed = workforce.share_index_corrected(panel, periods, sizes, _flat_trend(spark)).collect()[0]
    assert ref["YF_Emp_Share"] == pytest.approx(100 * 20 / 180)
    assert fixed["YF_Emp_Share"] == pytest.approx(12.0)
    assert ref["zscore"] is None


def test_intensity_includes_all_ages_unless_corrected(spark):
    rows = _four_quarters([
        cell("0110000", 2020, 1, "0-1 Years", BACH, 10), cell("0110000", 2020, 1, "0-1 Years", LEVELS[0], 30),
        cell("0110000", 2020, 1, ALL, BACH, 100), cell("0110000", 2020, 1, ALL, LEVELS[1], 100)])
    panel = current_panel(extract_rows(spark, rows))
    periods = workforce.latest_complete_period(panel)
    sizes = sizes_of(spark, [("10000", 100, "SMALL")])
    ref = workforce.intensity_index(panel, periods, sizes, _flat_trend(spark)).collect()[0]
    fixed = workforce.intensity_index_corrected(panel, periods, sizes, _flat_trend(spark)).collect()[0]
    assert ref["YF_K_INT"] == pytest.approx(45.833333, abs=1e-6)
    assert fixed["YF_K_INT"] == pytest.approx(25.0)


@pytest.mark.parametrize("size,year,published,corrected,ref_year", [
    ("LARGE", 2021, 13.0, 12.6, 2022),
    ("LARGE", 2022, 12.0, 10.5, 2022),
    ("LARGE", 2020, 13.0, 13.86, 2022),
    ("SMALL", 2021, 10.5, 10.5, 2021),
    ("LARGE", 2023, 10.5, 10.5, 2023),
])
def test_projection_cases(spark, size, year, published, corrected, ref_year):
    trend = spark.createDataFrame([(2020, None), (2021, 0.1), (2022, 0.2)], "year int, trend double")
    row = spark.createDataFrame([(size, year, 10.5)], "MetroSize string, year int, v double")
    ref = project_by_trend(row, trend, "v", inclusive=True, truncate=True).collect()[0]
    fix = project_by_trend(row, trend, "v", inclusive=False, truncate=False).collect()[0]
    assert ref["v"] == pytest.approx(published) and ref["year"] == ref_year
    assert fix["v"] == pytest.approx(corrected)


def test_projection_keeps_null_values(spark):
    trend = spark.createDataFrame([(2021, 0.1)], "year int, trend double")
    row = spark.createDataFrame([("LARGE", 2021, None)], "MetroSize string, year int, v double")
    assert project_by_trend(row, trend, "v").collect()[0]["v"] is None


def test_vintages_merge_weighted_by_denominator(spark):
    # One metro in two states with different vintages: 10 % of 300 and 14 % of 100.
    rows = _four_quarters([
        cell("0110000", 2020, 1, "0-1 Years", TOT, 30), cell("0110000", 2020, 1, ALL, TOT, 300),
        cell("0210000", 2021, 1, "0-1 Years", TOT, 14), cell("0210000", 2021, 1, ALL, TOT, 100)])
    panel = current_panel(extract_rows(spark, rows))
    periods = workforce.latest_complete_period(panel)
    sizes = sizes_of(spark, [("10000", 100, "SMALL")])
    ref = workforce.share_index(panel, periods, sizes, _flat_trend(spark)).collect()
    fixed = workforce.share_index_corrected(panel, periods, sizes, _flat_trend(spark)).collect()
    assert len(ref) == 2
    assert len(fixed) == 1 and fixed[0]["YF_Emp_Share"] == pytest.approx(11.0)


def test_zscore_sample_deviation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "v double")
    assert sorted(r["zscore"] for r in zscore(df, "v").collect()) == pytest.approx([-1.0, 0.0, 1.0])
    one = spark.createDataFrame([(1.0,)], "v double")
    assert zscore(one, "v").collect()[0]["zscore"] is None


def test_growth_uses_previous_row_across_gaps(spark):
    df = spark.createDataFrame([("a", 2018, 100.0), ("a", 2019, 110.0), ("a", 2021, 99.0)],
                               "k string, year int, v double")
    got = [r["g"] for r in period_change(df, ["k"], "year", "v", "growth", "g").orderBy("year").collect()]
    assert got[0] is None and got[1] == pytest.approx(0.1) and got[2] == pytest.approx(-0.1)


def test_pivot_first_skips_missing(spark):
    df = spark.createDataFrame([("k", "a", None, 1), ("k", "a", 5, 2), ("k", "a", 7, 3)],
                               "id string, c string, v int, o int")
    assert pivot_first(df, ["id"], "c", ["a"], "v", F.col("o")).collect()[0]["a"] == 5


def labor_response(request_id, series, values, status="REQUEST_SUCCEEDED", at=T0):
    """A made-up API response row for the test, not a real stored response."""
    months = ["January", "February", "March", "April", "May", "June", "July", "August",
              "September", "October", "November", "December"]
    data = [{"year": "2019", "period": f"M{m + 1:02d}", "periodName": months[m], "value": v}
            for m, v in values]
    body = json.dumps({"status": status, "Results": {"series": [{"seriesID": series, "data": data}]}})
    return (request_id, at, "employment", [series], 2017, 2023, 200, body)


LABOR_SCHEMA = ("request_id bigint, requested_at timestamp_ntz, measure string, series_ids array<string>, "
                "start_year int, end_year int, http_status int, body string")


def test_share_change_zero_denominators(spark):
    rows = [cell("0110000", 2020, 1, "0-1 Years", TOT, 5), cell("0110000", 2020, 1, ALL, TOT, 0),
            cell("0110000", 2020, 2, "0-1 Years", TOT, 0), cell("0110000", 2020, 2, ALL, TOT, 0),
            cell("0110000", 2020, 3, "0-1 Years", TOT, 10), cell("0110000", 2020, 3, ALL, TOT, 100)]
    out = metro.share_change(current_panel(extract_rows(spark, rows))).collect()[0]
    assert out["share"] == pytest.approx(5.0) and out["change"] is None


def test_roll_forward_compounds_percent_rates(spark):
    history = spark.createDataFrame([("10000", 2019, 100.0), ("10001", 2019, 50.0)],
                                    "CBSACode string, year int, YF_Emp_Share double")
    rates = spark.createDataFrame([("10000", 10.0, 20.0)], "area string, rate_2020 double, rate_2021 double")
    out = {r["CBSACode"]: r for r in metro.roll_forward(history, rates, 2021).collect()}
    assert out["10000"]["value"] == pytest.approx(132.0) and out["10000"]["prior_year"] == 2019
    assert out["10001"]["value"] == pytest.approx(50.0)


def test_shares_substring_is_asymmetric(spark):
    df = spark.createDataFrame([("NorthfieldLakeCity,ZZ", "Northfield,ZZ")], "a string, b string")
    row = df.select(shares_substring("a", "b").alias("ab"), shares_substring("b", "a").alias("ba")).collect()[0]
    assert row["ab"] is True and row["ba"] is False


def test_fill_drop_and_history_of_a_renamed_metro(spark):
    merged = spark.createDataFrame(
        [("RivertonLakesideOak,ZZ", 5, None, None, True, False, False),
         ("RivertonLakesideElm,ZZ", None, 3, None, False, True, False)],
        "name string, rank_2019 int, rank_2020 int, rank_2021 int, in_2019 boolean, in_2020 boolean, in_2021 boolean")
    pairs = rankings.name_pairs(merged)
    assert pairs.count() == 2
    filled = rankings.filled_ranks(merged)
    assert {(r["name"], r["rank_2019"], r["rank_2020"], r["filled"]) for r in filled.collect()} == {
        ("RivertonLakesideOak,ZZ", 5, 3, True), ("RivertonLakesideElm,ZZ", 5, 3, True)}
    assert rankings.unique_metros(merged).count() == 0
    history = rankings.ranking_history(merged, linkage.connected_groups(merged, pairs)).collect()
    assert [(r["name"], r["rank_2019"], r["rank_2020"]) for r in history] == [("RivertonLakesideElm,ZZ", 5, 3)]


def test_latest_delivery_and_quarantine(spark):
    later = T0 + dt.timedelta(days=30)
    rows = [cell("0110000", 2020, 1, ALL, TOT, 10, T0, "QWI_2020_a.csv"),
            cell("0110000", 2020, 1, ALL, TOT, 11, later, "QWI_2020_a.csv"),
            cell("0110000", 2020, 1, ALL, TOT, 12, later, "QWI_2020_b.csv"),
            cell("0110000", 2020, 2, ALL, TOT, None, T0),
            cell("011000", 2020, 1, ALL, TOT, 1), cell("0110000", 2020, 5, ALL, TOT, 1),
            cell("0110000", 2020, 1, "Old Firms", TOT, 1), cell(None, 2020, 1, ALL, TOT, 1)]
    extract = extract_rows(spark, rows)
    panel = {r["quarter"]: r for r in current_panel(extract).collect()}
    assert panel[1]["emp"] == 12 and panel[1]["file_name"] == "QWI_2020_b.csv"
    assert panel[2]["emp"] is None
    assert split_valid(extract)[1].count() == 4


def test_conflicting_deliveries_and_revisions(spark):
    t1, t2, t3 = T0, T0 + dt.timedelta(days=1), T0 + dt.timedelta(days=2)
    rows = [cell("0110000", 2020, 1, ALL, TOT, 5, t1, "f1"), cell("0110000", 2020, 1, ALL, TOT, 7, t1, "f2"),
            cell("0110000", 2020, 1, ALL, TOT, None, t1, "f3"),
            cell("0110000", 2020, 2, ALL, TOT, 10, t1, "f1"), cell("0110000", 2020, 2, ALL, TOT, 10, t1, "f1"),
            cell("0110000", 2020, 2, ALL, TOT, None, t2, "f1"), cell("0110000", 2020, 2, ALL, TOT, None, t3, "f1"),
            cell("0110000", 2020, 2, ALL, TOT, 12, t3, "f2")]
    extract = extract_rows(spark, rows)
    conflicts = {(r["quarter"], r["loaded_at"]): r for r in quality.conflicting_deliveries(extract).collect()}
    assert set(conflicts) == {(1, t1), (2, t3)}
    q1 = conflicts[(1, t1)]
    assert list(q1["values"]) == [5, 7] and q1["has_null"] and q1["files"] == 3
    assert list(conflicts[(2, t3)]["values"]) == [12] and conflicts[(2, t3)]["has_null"]
    rev = {r["quarter"]: r for r in quality.delivery_revisions(extract).collect()}
    assert (rev[2]["deliveries"], rev[2]["changes"], rev[2]["first_emp"], rev[2]["last_emp"]) == (4, 2, 10, 12)


def test_quarter_gaps(spark):
    rows = [cell("0110000", 2020, 1, ALL, TOT, 1), cell("0110000", 2020, 3, ALL, TOT, 1),
            cell("0110000", 2021, 1, ALL, TOT, 1)]
    gaps = quality.quarter_gaps(current_panel(extract_rows(spark, rows))).orderBy("year", "quarter").collect()
    assert [(r["year"], r["quarter"]) for r in gaps] == [(2020, 2), (2020, 4)]


def test_manifest_fingerprint_ignores_key_order_and_total_spelling(spark):
    a = '{"quarters": ["2020.1"], "worker_attributes": {"attr2": ["EO", "E1"]}}'
    b = '{"worker_attributes": {"attr2": ["E0", "E1"]}, "quarters": ["2020.1"]}'
    c = '{"worker_attributes": {"attr2": ["E1", "E0"]}, "quarters": ["2020.1"]}'
    df = spark.createDataFrame([(a,), (b,), (c,), ("not json",)], "body string")
    fp = [r[0] for r in df.select(content_fingerprint(F.col("body"))).collect()]
    assert fp[0] == fp[1] and fp[1] != fp[2] and fp[3] is None


def test_small_reshaping_helpers(spark, tmp_path):
    from metrolens.functions import recode
    from metrolens.operators.reshape import (
        conform_columns, distinct_keys, filter_members, group_mean, group_sum, select_matching, sort_rows,
    )
    from metrolens.schemas import FIRM_AGE_CODES
    df = spark.createDataFrame([("a", "0-1 Years", 1.0, 2), ("a", None, float("nan"), None),
                                (None, "Old", 3.0, 4)], "k string, label string, v double, n int")
    codes = [r[0] for r in df.select(recode("label", FIRM_AGE_CODES)).collect()]
    kept = [r[0] for r in df.select(recode("label", FIRM_AGE_CODES, keep_unmapped=True)).collect()]
    assert codes == ["1", None, None] and kept == ["1", None, "Old"]
    assert conform_columns(df, ["k", "v"], {"v": "value"}, ["value", "k"]).columns == ["value", "k"]
    assert select_matching(df, "^[vn]$", keep=["k"]).columns == ["k", "v", "n"]
    assert filter_members(df, "label", exclude=["Old"]).count() == 2
    assert group_sum(df, ["k"], ["n"]).collect()[0]["n"] == 2
    assert group_mean(df, ["k"], "v").filter("k = 'a'").collect()[0]["v"] == pytest.approx(1.0)
    assert [r["k"] for r in sort_rows(df, ["k"], 2).collect()] == ["a", "a"]
    assert distinct_keys(df, ["k"]).count() == 2


def test_scan_manifests_reads_whole_files(spark, tmp_path):
    from metrolens.sources.manifests import parse_manifests, scan_manifests
    (tmp_path / "output_2020.qwi").write_text('{\n "quarters": ["2020.1", "2020.2"],\n "worker_attributes": {"attr2": ["EO"]}\n}')
    (tmp_path / "USA_DATA.qwi").write_text('{"quarters": ["1995.1"]}')
    files = scan_manifests(spark, str(tmp_path))
    rows = parse_manifests(files).collect()
    assert [r["file_name"] for r in rows] == ["output_2020.qwi"]
    assert list(rows[0]["education"]) == ["E0"] and list(rows[0]["years"]) == [2020]


def test_quarter_spine_spans_each_entity(spark):
    from metrolens.operators.timeseries import quarter_spine
    df = spark.createDataFrame([("a", 2020, 3), ("a", 2021, 2), ("b", 2019, 4)], "g string, year int, quarter int")
    got = sorted((r["g"], r["year"], r["quarter"]) for r in quarter_spine(df, ["g"]).collect())
    assert got == [("a", 2020, 3), ("a", 2020, 4), ("a", 2021, 1), ("a", 2021, 2), ("b", 2019, 4)]


def test_manifest_sync_statuses(spark):
    from metrolens.plans.manifests import sync_status, synced_current_set
    a = '{"quarters": ["2020.1"], "worker_attributes": {"attr2": ["E0"]}}'
    a_reordered = '{"worker_attributes": {"attr2": ["EO"]}, "quarters": ["2020.1"]}'
    b = '{"quarters": ["2021.1"]}'
    c = '{"quarters": ["2022.1"]}'
    t = [T0 + dt.timedelta(days=i) for i in range(5)]
    files = spark.createDataFrame([
        ("current", "one.qwi", t[0], a), ("current", "two.qwi", t[0], b),
        ("incoming", "copy_of_one.qwi", t[1], a_reordered),   # same content, another name
        ("incoming", "two.qwi", t[1], b), ("incoming", "two.qwi", t[2], c),   # latest copy changes it
        ("incoming", "three.qwi", t[3], c),
    ], "folder string, file_name string, saved_at timestamp_ntz, body string")
    status = sync_status(files)
    got = {r["file_name"]: (r["status"], r["all_matched"]) for r in status.collect()}
    assert got == {"copy_of_one.qwi": ("duplicate", False), "two.qwi": ("updated", False),
                   "three.qwi": ("new", False)}
    saved = {r["file_name"]: r["body"] for r in synced_current_set(files, status).collect()}
    assert saved == {"one.qwi": a, "two.qwi": c, "three.qwi": c}
    only_copies = files.filter(~F.col("file_name").isin("two.qwi", "three.qwi"))
    assert {r["all_matched"] for r in sync_status(only_copies).collect()} == {True}


def test_regional_values_and_parameter_lookups(spark):
    from metrolens.plans.regional import regional_growth, regional_table
    from metrolens.sources import regional as regional_src

    def body(rows):
        return json.dumps({"BEAAPI": {"Results": {"Data": [
            {"GeoFips": g, "GeoName": "A, ZZ", "TimePeriod": y, "DataValue": v} for g, y, v in rows]}}})
    responses = spark.createDataFrame([
        (1, T0, "CAGDP9", 1, "2017,2018", 200, body([("10000", "2017", "1,000"), ("10000", "2018", "(D)")])),
        (2, T0 + dt.timedelta(hours=1), "CAGDP9", 1, "2017,2018", 200,
         body([("10000", "2019", "1,100"), ("10000", "2017", "900")])),
        # Made-up failed call for the test.
        (3, T0, "CAGDP9", 1, "2017", 503, "<html>Service Unavailable</html>"),
    ], "request_id bigint, requested_at timestamp_ntz, table_name string, line_code int, years string, "
       "http_status int, body string")
    obs = regional_src.observations(responses)
    growth_rows = {r["year"]: (r["value"], r["growth"]) for r in regional_growth(obs).collect()}
    assert growth_rows[2017] == (900.0, None) and growth_rows[2018] == (None, None)
    assert growth_rows[2019][0] == 1100.0 and growth_rows[2019][1] is None
    table = regional_table(obs).collect()[0]
    assert (table["2017"], table["2018"], table["2019"]) == ("900", "(D)", "1,100")
    assert [r["request_id"] for r in regional_src.failed_requests(responses).collect()] == [3]

    lookups = spark.createDataFrame([
        (1, "Year", json.dumps({"BEAAPI": {"Results": {"ParamValue": [{"Key": "2017"}, {"Key": "2017"}]}}})),
        (2, "LineCode", json.dumps({"BEAAPI": {"Results": {"Error": {"APIErrorCode": "40"}}}}))],
        "request_id bigint, parameter_name string, body string")
    values = [(r["key"], r["description"]) for r in regional_src.parameter_values(lookups).collect()]
    assert values == [("2017", None), ("2017", None)]


def test_column_helpers_edge_cases(spark):
    from metrolens.functions import (
        extract_state, normalize_name, period_date, period_label, series_id, to_number,
    )
    df = spark.createDataFrame([
        (2017, "March", "12,345", "Port-\nSmith, ZZ ", 1001),
        (2017, "Annual", "(D)", "NoComma", 99),
        (None, None, None, None, None),
    ], "year int, month string, value string, name string, fips int")
    rows = df.select(
        period_label("year", "month").alias("label"),
        period_date(period_label("year", "month")).alias("date"),
        to_number("value", thousands=True).alias("n"),
        normalize_name("name").alias("norm"),
        extract_state("name").alias("state"),
        series_id("fips", "10010").alias("sid")).collect()
    assert rows[0]["label"] == "2017-March" and str(rows[0]["date"]) == "2017-03-01"
    assert rows[0]["n"] == 12345.0 and rows[0]["norm"] == "PortSmith,ZZ" and rows[0]["state"] == "ZZ"
    assert rows[0]["sid"] == "ENU0100110010"
    assert rows[1]["date"] is None and rows[1]["n"] is None and rows[1]["state"] is None
    assert rows[2]["n"] is None and rows[2]["state"] is None and rows[2]["norm"] is None


def test_pivot_strict_and_union_aligned(spark):
    from metrolens.operators.reshape import pivot_strict, union_aligned
    rows = spark.createDataFrame([("g", "2017", "1"), ("g", "2018", "2")], "k string, p string, v string")
    wide = pivot_strict(rows, ["k"], "p", ["2017", "2018", "2019"], "v").collect()[0]
    assert (wide["2017"], wide["2018"], wide["2019"]) == ("1", "2", None)
    doubled = rows.unionByName(spark.createDataFrame([("g", "2017", "9")], rows.schema))
    with pytest.raises(Exception, match="duplicate cell"):
        pivot_strict(doubled, ["k"], "p", ["2017"], "v").collect()
    a = spark.createDataFrame([(1, "x")], "id int, a string")
    b = spark.createDataFrame([(2, 3.5)], "id int, b double")
    out = sorted(union_aligned(a, b).collect(), key=lambda r: r["id"])
    assert [tuple(r) for r in out] == [(1, "x", None), (2, None, 3.5)]


def test_asof_prior_skips_same_time_rows_and_null_rates_count_zero(spark):
    from metrolens.operators.timeseries import asof_prior, compound_percent
    df = spark.createDataFrame([("a", 2018, 1.0), ("a", 2020, 2.0), ("a", 2020, 3.0), ("a", 2021, None)],
                               "k string, t int, v double")
    got = sorted((r["t"], r["v"], r["prior_time"], r["prior_value"]) for r in
                 asof_prior(df, "k", "t", "v").collect() if r["v"] != 1.0)
    assert [(t, pt) for t, _, pt, _ in got] == [(2020, 2018), (2020, 2018), (2021, 2020)]
    rates = spark.createDataFrame([(100.0,)], "start double").select(
        "start", F.array(F.struct(F.lit(2020).alias("year"), F.lit(None).cast("double").alias("pct")),
                         F.struct(F.lit(2021).alias("year"), F.lit(10.0).alias("pct"))).alias("rates"))
    value = rates.select(compound_percent(F.col("start"), F.col("rates"), F.lit(2019), F.lit(2021))).collect()[0][0]
    assert value == pytest.approx(110.0)


def test_revision_tasks_grow_in_number_not_in_size(spark, monkeypatch):
    """Deliveries are made up for the test; one is repeated, once without a value."""
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 10)
    cells = [(f"{i:07}", 2020, 1, "All Firm Ages", "All Education Categories") for i in range(50)]
    rows = [(*c, at, "f.csv", emp) for c in cells for at, emp in ((1, 5), (2, None), (2, 7), (3, 7))]
    extract = spark.createDataFrame(rows, "geography string, year int, quarter int, firmage_label string, "
                                          "education_label string, loaded_at int, file_name string, emp long")
    out = quality.delivery_revisions(extract)
    assert out.rdd.getNumPartitions() > 20
    assert {(r.deliveries, r.changes, r.first_emp, r.last_emp) for r in out.collect()} == {(3, 1, 5, 7)}
    assert out.count() == len(cells)
