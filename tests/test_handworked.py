"""Values worked out by hand for the plans; all rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest

from metrolens.operators.reshape import pivot_sum
from metrolens.plans import boundaries, employment, history, metro, rankings, workforce
from metrolens.schemas import ALL_EDUCATION, ALL_FIRM_AGES, BACHELORS, EDUCATION_LEVELS
from metrolens.sources.rankings import ranking_tables

PANEL = "geography string, year int, quarter int, firmage_label string, education_label string, emp long"
NATION = "year int, quarter int, firmage_label string, education_label string, emp long"
SIZES = "CBSACode string, MetroSize string"


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_history_gives_the_panel_of_any_moment(spark):
    day = lambda d: datetime(2024, 1, d)
    cell = ("0110000", 2020, 1, ALL_FIRM_AGES, ALL_EDUCATION)
    other = ("0110000", 2020, 2, ALL_FIRM_AGES, ALL_EDUCATION)
    deliveries = [(*cell, day(1), "a", 5), (*cell, day(1), "b", 7), (*cell, day(1), "b", 7), (*cell, day(2), "a", 7),
                  (*cell, day(3), "a", None), (*cell, day(4), "a", None), (*cell, day(6), "a", 7), (*cell, None, "z", 1),
                  (*other, day(5), "a", None)]
    frame = spark.createDataFrame(deliveries, PANEL.replace("emp long", "loaded_at timestamp, file_name string, emp long"))
    spans = history.panel_history(frame)
    assert rows(spans) == rows(spark.createDataFrame(
        [(*cell, day(1), day(3), 7), (*cell, day(3), day(6), None), (*cell, day(6), None, 7), (*other, day(5), None, None)],
        PANEL.replace("emp long", "valid_from timestamp, valid_to timestamp, emp long")))
    at = lambda moment: {r.quarter: r.emp for r in history.panel_as_of(spans, moment).collect()}
    assert [at(datetime(2023, 1, 1)), at(day(2)), at(day(3)), at(day(5)), at(day(9))] == [
        {}, {1: 7}, {1: None}, {1: None, 2: None}, {1: 7, 2: None}]


def test_summary_counts_a_metro_of_two_states_once_in_subtotals(spark):
    cells = [(g, 2020, q, age, ALL_EDUCATION, emp) for g, young, every in (("0110000", 4, 40), ("0210000", 8, 0), ("0220000", None, 60))
             for q in range(1, 5) for age, emp in (("0-1 Years", young), (ALL_FIRM_AGES, every))]
    cells += [("0120000", 2020, 1, ALL_FIRM_AGES, ALL_EDUCATION, 999)]
    sizes = spark.createDataFrame([("10000", "SMALL"), ("20000", "LARGE")], SIZES)
    got = {tuple(r)[1:3]: tuple(r)[3:] for r in employment.summary_by_state(spark.createDataFrame(cells, PANEL), sizes).collect()}
    assert got == {
        ("01", "SMALL"): (1, 4.0, 40.0, 10.0), ("02", "SMALL"): (1, 8.0, 0.0, None), ("02", "LARGE"): (1, 0.0, 60.0, 0.0),
        ("01", "All"): (1, 4.0, 40.0, 10.0), ("02", "All"): (2, 8.0, 60.0, pytest.approx(40 / 3)),
        ("All", "SMALL"): (1, 12.0, 40.0, 30.0), ("All", "LARGE"): (1, 0.0, 60.0, 0.0), ("All", "All"): (2, 12.0, 100.0, 12.0)}


def test_a_repeated_season_is_taken_out_whole(spark):
    season = [50, 100, 150, 100]
    cells = [("0110000", y, q, ALL_FIRM_AGES, ALL_EDUCATION, season[q - 1]) for y in (2019, 2020, 2021) for q in range(1, 5)]
    cells += [("0110000", 2022, 2, ALL_FIRM_AGES, ALL_EDUCATION, 200), ("0120000", 2020, 1, ALL_FIRM_AGES, ALL_EDUCATION, 5)]
    got = {(r.geography, r.year, r.quarter): r for r in employment.seasonally_adjusted(spark.createDataFrame(cells, PANEL)).collect()}
    for y in (2019, 2020, 2021):
        for q in range(1, 5):
            row = got["0110000", y, q]
            assert (row.factor, row.adjusted) == pytest.approx((season[q - 1] / 100, 100.0))
            assert row.growth == (None if (y, q) == (2019, 1) else pytest.approx(0))
    assert (got["0110000", 2022, 2].adjusted, got["0110000", 2022, 2].growth) == (pytest.approx(200.0), None)
    assert tuple(got["0120000", 2020, 1])[4:] == (5, None, None, None)


def test_new_firms_jobs_are_followed_into_the_next_age_bands(spark):
    def jobs(geography, year, age, *emp):
        return [(geography, year, q + 1, age, ALL_EDUCATION, e) for q, e in enumerate(emp)]

    cells = (jobs("0110000", 2016, "0-1 Years", 10, 10, 20, 20) + jobs("0110000", 2018, "2-3 Years", 9, 9, 9, 9)
             + jobs("0110000", 2020, "4-5 Years", 6, 6, 6, 6)
             # Known at the start only, so it counts for neither side.
             + jobs("0210000", 2016, "0-1 Years", 99, 99, 99, 99) + jobs("0210000", 2018, "2-3 Years", 9, 9, 9, None)
             + jobs("0230000", 2016, "0-1 Years", 1, 1, 1, 1) + jobs("0230000", 2018, "2-3 Years", 1, 1, 1, 1))
    national = spark.createDataFrame(
        [r[1:] for r in jobs("", 2016, "0-1 Years", 100, 100, 100, 100) + jobs("", 2018, "2-3 Years", 80, 80, 80, 80)], NATION)
    sizes = spark.createDataFrame([("10000", "SMALL")], SIZES)
    assert rows(employment.job_retention(spark.createDataFrame(cells, PANEL), national, sizes)) == [
        ("10000", 2016, 0.6, 0.4, 0.8, None)]


def test_growth_from_joining_counties_is_the_boundary_effect(spark):
    areas = [("01001", 2015, "10000"), ("01001", 2018, "10000"), ("01003", 2018, "10000"), ("01005", 2015, "10000"),
             ("01007", 2015, "20000")]
    counties = spark.createDataFrame([(*a, "title", "Central") for a in areas],
                                     "county string, delineation int, cbsa string, cbsa_title string, county_role string")
    emp = {"01001": (100.0, 110.0), "01003": (50.0, 60.0), "01005": (25.0, None), "01007": (10.0, 20.0)}
    annual = spark.createDataFrame([(f"ENU{c}10010", y, e) for c, pair in emp.items() for y, e in zip((2017, 2018), pair)],
                                   "series_id string, year int, mean12 double")
    # 170 / 100 with each year's counties, 170 / 150 with the newest in both years.
    assert rows(boundaries.growth_with_fixed_boundaries(counties, annual, 2018, 2019)) == [
        ("10000", 2018, 1, 1, 0.7, 0.133333333, 0.566666667), ("10000", 2019, 0, 0, None, None, None),
        ("20000", 2018, 0, 1, None, None, None), ("20000", 2019, 0, 0, None, None, None)]


def test_national_trends(spark):
    less, bachelors = EDUCATION_LEVELS[0], BACHELORS
    cells = [(2020, 1, "0-1 Years", less, 75), (2020, 1, "0-1 Years", bachelors, 25), (2020, 1, "2-3 Years", less, 25),
             (2020, 1, "2-3 Years", bachelors, 75), (2021, 1, "0-1 Years", less, 40), (2021, 1, "0-1 Years", bachelors, 60),
             (2021, 1, ALL_FIRM_AGES, less, 900), (2021, 2, "0-1 Years", ALL_EDUCATION, None)]
    national = spark.createDataFrame(cells, NATION)
    # 2020: the mean of 0.25 and 0.75; 2021: 0.6 alone.
    first, second = workforce.national_intensity_trend(national).orderBy("year").collect()
    assert (first.knowledge_intensity_ratio, first.lagged_intensity_ratio) == (0.5, None)
    assert (second.knowledge_intensity_ratio, second.lagged_intensity_ratio, second.trend) == pytest.approx((0.6, 0.5, 0.2))
    # Totals of 200 and 1000.
    assert rows(workforce.total_growth(national)) == [(2020, 0.0), (2021, 4.0)]


def test_vintages_group_areas_by_their_states_year(spark):
    panel = spark.createDataFrame([(g, 2020, 1, ALL_FIRM_AGES, ALL_EDUCATION, 1) for g in ("0110000", "0210000", "0220000", "0310000")], PANEL)
    periods = spark.createDataFrame([("01", 2019), ("02", 2021)], "state string, year int")
    assert rows(metro.vintage_cohorts(panel, periods)) == [
        (2019, ["0110000"], 1, 2019, 2021), (2021, ["0210000", "0220000"], 2, 2019, 2021)]
    assert rows(metro.multi_vintage_metros(panel, periods)) == [("10000", [2019, 2021], 3)]


def test_ranking_tables_are_assembled_and_merged_by_name(spark):
    cells = [("d", 2019, 134, 0, 0, ["Metro", "Rank"]), ("d", 2019, 134, 0, 1, ["Ax, AL", "3"]), ("d", 2019, 135, 0, 1, ["Ax, AL", "2"]),
             ("d", 2019, 133, 0, 1, ["Outside, AL", "1"]), ("e", 2020, 23, 0, 1, ["Ax, AL", "9"]), ("e", 2020, 33, 0, 2, ["By, AK"]),
             ("e", 2020, 34, 0, 1, ["Outside, AK", "1"])]
    tables = ranking_tables(spark.createDataFrame(
        cells, "doc string, edition int, page_no int, table_no int, row_no int, cells array<string>"))
    assert tables.count() == 4
    merged = {tuple(r)[1:] for r in rankings.merge_editions(tables).collect()}
    assert merged == {(2, 9, None), (None, None, None)}


def test_pivot_sums_listed_values_only(spark):
    frame = spark.createDataFrame([("a", "x", 1), ("a", "x", 2), ("a", "z", 9), ("b", "y", None)], "k string, c string, v int")
    assert rows(pivot_sum(frame, ["k"], "c", {"x": "ex", "y": "why"}, "v")) == [("a", 3, None), ("b", None, None)]
    assert rows(pivot_sum(frame, ["k"], "c", ["x", "y"], "v", fill=0)) == [("a", 3, 0), ("b", 0, 0)]
