"""Hand-worked cases for the reports; all rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from metrolens.plans import rankings, reports, workforce

TOTAL = ("All Firm Ages", "All Education Categories")


def test_withheld_cells_lie_on_the_line_between_their_neighbours(spark):
    quarters = [(2020, 1, None), (2020, 2, 100), (2020, 3, None), (2021, 2, 200), (2021, 3, None)]
    rows = [("0110000", y, q, *TOTAL, emp) for y, q, emp in quarters] + [("0120000", 2020, 1, *TOTAL, None)]
    panel = spark.createDataFrame(
        rows, "geography string, year int, quarter int, firmage_label string, education_label string, emp long")
    got = {(r.geography, r.year, r.quarter): (r.emp, r.estimated, r.previous_emp, r.next_emp)
           for r in reports.estimated_panel(panel).collect()}
    assert got == {
        ("0110000", 2020, 1): (100.0, True, None, 100), ("0110000", 2020, 2): (100.0, False, None, None),
        ("0110000", 2020, 3): (125.0, True, 100, 200), ("0110000", 2021, 2): (200.0, False, None, None),
        ("0110000", 2021, 3): (200.0, True, 200, None), ("0120000", 2020, 1): (None, False, None, None)}


def test_ranks_are_shared_by_ties_and_skip_missing_scores(spark):
    rows = [("a", 1.0, 1.0), ("b", 0.5, 1.5), ("c", 1.001, 1.001), ("d", -2.0, 0.0), ("e", None, 9.0)]
    indicators = spark.createDataFrame([(c, "LARGE", s, i) for c, s, i in rows],
                                       "CBSACode string, MetroSize string, share_z double, intensity_z double")
    got = {r.CBSACode: r["rank"] for r in reports.ranked(indicators, F.lit(2024)).collect()}
    assert got == {"c": 1, "a": 2, "b": 2, "d": 4, "e": None}


def test_projection_errors_compare_every_later_year(spark):
    history = spark.createDataFrame(
        [("a", "LARGE", 2020, 10.0, 4), ("a", "LARGE", 2021, 12.0, 4), ("a", "LARGE", 2022, 50.0, 3)],
        "CBSACode string, MetroSize string, year int, YF_Emp_Share double, quarters int")
    trend = spark.createDataFrame([(2020, 0.1), (2021, 0.5)], "year int, trend double")
    row, = reports.projection_errors(history, trend).collect()
    assert (row.years_ahead, row.pairs) == (1, 1)
    # 10 stays 10; 10 * 1.5 = 15; 10 * 1.1 * 1.5 = 16.5, cut to 16.
    assert (row.unchanged_error, row.corrected_error, row.published_error) == pytest.approx((2.0, 3.0, 4.0))


def test_labor_summary_grows_over_counties_known_in_both_years(spark):
    population = spark.createDataFrame([("10000", None), ("10000", "01001"), ("10000", "01003"), ("10000", "01003")],
                                       "CBSA string, STCOU string")
    sizes = spark.createDataFrame([("10000",), ("20000",)], "CBSACode string")
    values = [("01001", 2017, 10.0, 100.0), ("01001", 2018, 15.0, 300.0), ("01003", 2017, None, 50.0),
              ("01003", 2018, 5.0, 100.0)]
    annual = spark.createDataFrame(
        [row for c, y, e, w in values for row in ((f"ENU{c}10010", y, None, e), (f"ENU{c}50010", y, w, None))],
        "series_id string, year int, total double, mean12 double")
    got = {(r.CBSACode, r.year): tuple(r)[2:] for r in reports.labor_summary(population, sizes, annual, 2017, 2018).collect()}
    assert got == {("10000", 2017): (2, 1, 10.0, 100.0, 10.0, None, None),
                   ("10000", 2018): (2, 2, 20.0, 400.0, 20.0, 0.5, 2.0),
                   ("20000", 2017): (0, 0, None, None, None, None, None),
                   ("20000", 2018): (0, 0, None, None, None, None, None)}


def test_worker_flows_leave_out_rows_without_both_numbers(spark):
    schema = ("geography string, year int, quarter int, firmage_label string, education_label string, loaded_at timestamp_ntz,"
              "file_name string, emp long, hir_a long, sep long, earn_s long, emp_s long")
    rows = [("0110000", 2020, 1, "0-1 Years", 100, 30, None, 2000, 10), ("0110000", 2020, 2, "0-1 Years", None, 99, 5, 4000, 30),
            ("0110000", 2020, 1, "All Firm Ages", 200, 20, 10, 7000, 50)]
    extract = spark.createDataFrame([(g, y, q, a, TOTAL[1], None, "f", *v) for g, y, q, a, *v in rows], schema)
    row, = reports.worker_flows(extract, spark.createDataFrame([("10000",)], "CBSACode string")).collect()
    assert row.asDict() == {
        "CBSACode": "10000", "year": 2020, "young_hire_rate": 0.3, "all_hire_rate": 0.1, "young_separation_rate": None,
        "all_separation_rate": 0.05, "young_earnings": 3500.0, "all_earnings": 7000.0, "earnings_gap": -0.5}


def test_metro_without_employment_keeps_its_row_in_the_corrected_index(spark):
    sums = spark.createDataFrame([("a", 2020, 1, 10), ("b", 2020, 3, 10), ("c", 2020, 0, 0), ("d", 2020, 0, None)],
                                 "CBSACode string, year int, young_tot long, all_tot long")
    sizes = spark.createDataFrame([(c, "SMALL") for c in "abcd"], "CBSACode string, MetroSize string")
    trend = spark.createDataFrame([(2020, 0.0)], "year int, trend double")
    got = {r.CBSACode: r.YF_Emp_Share for r in workforce.share_index_corrected_from_sums(sums, sizes, trend).collect()}
    assert got == {"a": 10.0, "b": 30.0, "c": None}


def test_scorecard_keeps_every_metro_once(spark, tiny):
    card = reports.metro_scorecard_job(spark, tiny)
    metros = reports.Inputs(spark, tiny).sizes().count()
    assert card.count() == card.select("CBSACode").distinct().count() == metros
    assert card.filter("rank IS NOT NULL AND gdp_growth IS NOT NULL").count() > 0


def test_closer_name_in_another_state_does_not_hide_a_match(spark):
    merged = spark.createDataFrame([("Springfields,AA",)], "name string")
    population = spark.createDataFrame(
        [("10000", "Springfield, AA Metro Area"), ("20000", "Springfields, BB Metro Area")], "CBSA string, NAME string"
    ).withColumn("LSAD", F.lit("Metropolitan Statistical Area"))
    row, = rankings.metro_codes(merged, population).collect()
    assert (row.CBSACode, row.match_kind) == ("10000", "fuzzy")
