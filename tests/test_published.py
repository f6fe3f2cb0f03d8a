"""Published files, request files and reports between editions; all rows are made up for the tests."""

from __future__ import annotations

import datetime
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from metrolens.functions.columns import recode
from metrolens.plans import manifests, published, reports, workforce
from metrolens.schemas import CODED_EDUCATION, WORKFORCE_EXTRACT
from metrolens.sources.manifests import MANIFEST_BODY, scan_manifests
from metrolens.sources.sinks import write_named_files
from metrolens.sources.tables import PUBLISHED_EXTRACT, read_table, scan_csv

EXTRACT = {"geography": "0110000", "year": "2020", "quarter": "1", "industry": "00", "emp": "7",
           "firmage_label": "0-1 Years", "education_label": "Bachelor's degree or advanced degree"}


def write_csv(path: Path, rows: list[dict], names: list[str], encoding: str = "utf-8") -> None:
    quote = lambda v: '"' + v.replace('"', '""') + '"' if v else ""
    lines = [",".join(names), *(",".join(quote(r.get(n, "")) for n in names) for r in rows)]
    path.write_text("\n".join(lines) + "\n", encoding=encoding)


def test_named_files_come_back_equal_and_replace_their_namesakes(spark, tmp_path):
    folder = f"{tmp_path}/files"
    rows = [("a b+c%20=ü.qwi", '{\n  "x": 1\n}'), ("USA.qwi", "one"), ("empty", "")]
    frame = lambda r: spark.createDataFrame(r, "file_name string, body string")
    write_named_files(frame(rows), folder)
    write_named_files(frame([("USA.qwi", "two")]), folder)
    write_named_files(frame([]), folder)
    found = {p.name: p.read_text() for p in Path(folder).iterdir() if not p.name.endswith(".crc")}
    assert found == {"a b+c%20=ü.qwi": rows[0][1] + "\n", "USA.qwi": "two\n", "empty": "\n"}
    read = {r.file_name: r.body for r in scan_manifests(spark, folder, skip_prefix=None).collect()}
    assert read == found
    assert {r.file_name for r in scan_manifests(spark, folder).collect()} == found.keys() - {"USA.qwi"}
    with pytest.raises(ValueError, match="not a file name"):
        write_named_files(frame([("../outside", "x")]), folder)


def test_a_repeated_task_leaves_one_file(spark, tmp_path):
    """The first attempt of each task fails after it has written its rows."""
    marks = tmp_path / "attempts"
    marks.mkdir()

    def fail_once(rows):
        for row in rows:
            yield row
        from pyspark import TaskContext

        mark = marks / str(TaskContext.get().partitionId())
        if not mark.exists():
            mark.write_text("")
            raise RuntimeError("made-up failure")

    # Local sessions give a task one attempt, so the whole write is repeated.
    names = spark.createDataFrame([(f"{i}.txt", str(i)) for i in range(5)], "file_name string, body string").coalesce(1)
    flaky = names.mapInArrow(lambda batches: fail_once(batches), names.schema)
    folder = f"{tmp_path}/files"
    with pytest.raises(Exception, match="made-up failure"):
        write_named_files(flaky, folder)
    write_named_files(flaky, folder)
    found = {p.name: p.read_text() for p in Path(folder).glob("*.txt")}
    assert found == {f"{i}.txt": f"{i}\n" for i in range(5)}


def test_import_reads_every_layout_by_name(spark, tmp_path):
    names = [*PUBLISHED_EXTRACT.names, "loaded_at"]
    folder = tmp_path / "extracts"
    folder.mkdir()
    other = EXTRACT | {"firmage_label": "All Firm Ages", "education_label": "All Education Categories", "emp": ""}
    small = EXTRACT | {"geography": "0199999"}
    write_csv(folder / "QWI_a.csv", [EXTRACT, EXTRACT, other, small], names)
    write_csv(folder / "QWI_b.csv", [EXTRACT | {"emp": "8"}], names[::-1])
    for skipped in ("QWI_USA.csv", "USA.csv", "QWI_AllStates_1.csv", "QWI_YF.csv", "QWI_a.txt"):
        (folder / skipped).write_text("not,a table\n")
    (folder / "QWI_empty.csv").write_text("")
    people = tmp_path / "population.csv"
    write_csv(people, [{"CBSA": "10000", "LSAD": "Metropolitan Statistical Area", "NAME": "Cañon, XX",
                        "POPESTIMATE2022": "500000"}],
              ["EXTRA", "POPESTIMATE2022", "NAME", "LSAD", "CBSA", "MDIV", "STCOU", "POPESTIMATE2020", "POPESTIMATE2021"],
              "latin-1")
    panel = published.import_published_files(spark, str(folder), str(people))
    assert sorted(tuple(r) for r in panel.select(
        "file_name", "geography", "CBSACode", "MetroSize", "year", "firm_age", "education", "emp").collect()) == [
        ("QWI_a.csv", "0110000", "10000", "MEDIUM", 2020, "Emp_0_1_years", "_bachelors", 7),
        ("QWI_a.csv", "0110000", "10000", "MEDIUM", 2020, "Emp_all_years", None, None),
        ("QWI_b.csv", "0110000", "10000", "MEDIUM", 2020, "Emp_0_1_years", "_bachelors", 8)]


def test_copies_are_found_by_all_columns_without_shuffling_them(spark):
    """Rows are made up for the test."""
    row = {"file_name": "a.csv", "geography": "0110000", "year": 2020, "quarter": 1, "emp": 7}
    rows = [row | {"sep": 5}, row | {"sep": 5}, row | {"hir_a": 5}, row, row | {"sep": 5, "file_name": "b.csv"}]
    extract = spark.createDataFrame([tuple(r.get(n) for n in WORKFORCE_EXTRACT.names) for r in rows], WORKFORCE_EXTRACT)
    sizes = spark.createDataFrame([("10000", "SMALL")], "CBSACode string, MetroSize string")
    panel = published.coded_panel(extract, sizes)
    assert sorted(r.file_name for r in panel.collect()) == ["a.csv", "a.csv", "a.csv", "b.csv"]
    grouped = [line for line in panel._jdf.queryExecution().executedPlan().toString().splitlines() if "Aggregate(" in line]
    assert grouped and not any("geography_label" in line for line in grouped)


def test_a_file_without_a_column_fails(spark, tmp_path):
    write_csv(tmp_path / "x.csv", [{"emp": "1"}], ["emp"])
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        scan_csv(spark, str(tmp_path), PUBLISHED_EXTRACT)


def test_next_requests_tell_what_is_saved(spark, tmp_path, monkeypatch):
    quarters = lambda *years: [f"{y}.{q}" for y in years for q in range(1, 5)]
    body = lambda ids, when: json.dumps({"quarters": when, "selected_areas": {"geo_ids": ids}})
    saved = {"other_name.qwi": body(["1", "2"], quarters(2019)), "output_2020.qwi": body(["4", "3"], quarters(2020)),
             "output_2021.qwi": "not json", "USA_DATA.qwi": body(["00"], quarters(2019, 2020, 2021)),
             "USA_old.qwi": body(["5"], quarters(2021))}
    folder = f"{tmp_path}/saved"
    write_named_files(spark.createDataFrame(list(saved.items()), "file_name string, body string"), folder)
    cohorts = spark.createDataFrame([(2019, ["1", "2"], 2019, 2021), (2020, ["3", "4"], 2019, 2021), (2021, ["5"], 2019, 2021)],
                                    "vintage int, geo_ids array<string>, first_vintage int, last_vintage int")
    monkeypatch.setattr(manifests, "table_path", lambda spark, name: f"{tmp_path}/{name}")
    found = {r.file_name: (r.geo_ids, r.quarters, r.status)
             for r in manifests.prepare_next_requests(cohorts, folder).collect()}
    assert found == {"output_2019.qwi": (["1", "2"], quarters(2019), "saved"),
                     "output_2020.qwi": (["3", "4"], quarters(2020), "changed"),
                     "output_2021.qwi": (["5"], quarters(2021), "new"),
                     "USA_DATA.qwi": (["00"], quarters(2019, 2020, 2021), "changed")}
    written = {p.name: json.loads(p.read_text()) for p in Path(f"{tmp_path}/next_extract_requests").glob("*.qwi")}
    assert written.keys() == {"output_2020.qwi", "output_2021.qwi", "USA_DATA.qwi"}
    for name, request in written.items():
        assert request.keys() == set(MANIFEST_BODY.names)
        assert (request["selected_areas"]["geo_ids"], request["quarters"]) == found[name][:2]
    assert manifests.prepare_next_requests(cohorts.filter("false"), folder).collect() == []


def test_release_changes_equal_two_runs_of_the_index(spark, sf001):
    extract = read_table(spark, sf001, "qwi_extract")
    inputs = workforce.Inputs(spark, sf001)
    trend, sizes = workforce.national_share_trend(inputs.national()), inputs.sizes()
    middle = extract.agg(F.percentile_approx(F.unix_timestamp(F.col("loaded_at").cast("timestamp")), 0.6)).first()[0]
    released = datetime.datetime.fromtimestamp(middle, datetime.UTC).replace(tzinfo=None)
    found = {r.CBSACode: r for r in reports.release_changes(extract, F.lit(released), sizes, trend).collect()}

    def run(rows):
        panel = workforce.wf_source.current_panel(rows)
        index = workforce.share_index_corrected(panel, workforce.latest_complete_period(panel), sizes, trend)
        cells = {tuple(r)[:5]: r.emp for r in panel.collect()}
        return {r.CBSACode: (r.YF_Emp_Share, r.zscore) for r in index.collect()}, cells

    (before, old), (after, new) = run(extract.filter(F.col("loaded_at") < F.lit(released))), run(extract)
    assert found.keys() == before.keys() | after.keys()
    missing = object()
    changed = [cell[0][2:] for cell in old.keys() | new.keys() if old.get(cell, missing) != new.get(cell, missing)]
    assert changed
    for code, r in found.items():
        sides = (*before.get(code, (None, None)), *after.get(code, (None, None)))
        assert (r.before_share, r.before_z, r.after_share, r.after_z) == pytest.approx(sides)
        assert r.changed_cells == changed.count(code)
        if None not in sides:
            assert r.share_change == pytest.approx(r.after_share - r.before_share, abs=1e-6)


def test_past_ranks_are_found_by_any_earlier_name(spark):
    area = "Metropolitan Statistical Area"
    people = spark.createDataFrame(
        [("1", "Ash-Birch, XX-YY Metro Area", area), ("1", "Ash County, XX", "County or equivalent"),
         ("2", "Cedar, XX Metro Area", area), ("3", "Elm, ZZ Metro Area", area)], "CBSA string, NAME string, LSAD string")
    history = spark.createDataFrame(
        [(["Ash-\nBirch,XX-YY", "Ash,XX"], 5, None, 9), (["Cedar,XX"], 2, 3, None), (["AshBirch, XX"], 4, None, None),
         (["Oak,XX", "Elm"], 1, 1, 1)], "members array<string>, rank_2019 int, rank_2020 int, rank_2021 int")
    ranking = spark.createDataFrame([("1", 3), ("2", None), ("3", 1)], "CBSACode string, rank int")
    assert {tuple(r) for r in reports.beside_past_editions(ranking, people, history).collect()} == {
        ("1", 3, 9, None, 4, 9, 6), ("2", None, None, 3, 2, 3, None), ("3", 1, None, None, None, None, None)}


def test_unknown_labels_have_no_code(spark):
    rows = spark.createDataFrame([("Less than high school",), ("All Education Categories",), (None,)], "label string")
    assert [r[0] for r in rows.select(recode("label", CODED_EDUCATION)).collect()] == ["_less_high", None, None]
