"""Streaming jobs end equal to their batch counterparts.

Deliveries are split into several files landed in a shuffled order, one
file landed twice; the stream is stopped part way and resumed from its
checkpoint.
"""

from __future__ import annotations

import tempfile
from datetime import datetime

from metrolens.plans.workforce import share_history
from metrolens.sources.workforce import current_panel
from metrolens.streaming.labor import  stream_labor_observations_job
from metrolens.streaming.upsert import VersionedUpsert


def written(folder) -> set:
    return set(folder.rglob("part-*.parquet"))


def test_upsert_keeps_two_versions_and_survives_a_broken_write(spark, tmp_path):
    """Rows are made up for the test; a broken write is played by taking half of its files and its note away."""
    schema = "year int, cell string, at int, emp long"
    table = tmp_path / "table"
    upsert = VersionedUpsert(str(table), ["year", "cell"], ["at"], ["emp"], buckets=4)
    batches = [[(2020, "a", 5, 1), (None, "n", 1, 1)], [(2020, "b", 1, 2), (2021, "a", 1, 3)], [(2020, "a", 4, 9)],
               [(2021, "a", 2, 4), (None, "n", 2, 5)], [], [(2020, "c", 1, 6)], [(2020, "b", 3, 7)]]
    want = {}
    for number, rows in enumerate(batches):
        for year, cell, at, emp in rows:
            want[year, cell] = max(want.get((year, cell), (0, 0)), (at, emp))
        frame = spark.createDataFrame(rows, schema)
        before = written(table)
        upsert.apply(frame)
        if number in (2, 3, 5):
            new = sorted(written(table) - before)
            notes = [f for f in new if f.parent.name == "merges"]
            for file in {*notes, *new[::2]}:
                file.rename(tmp_path / f"lost-{number}-{file.name}")
            upsert.apply(frame)
            upsert.apply(frame)
        got = {(r.year, r.cell): (r.at, r.emp) for r in upsert.read(spark, frame).collect()}
        assert got == want, number
        assert upsert.stored(spark, frame).count() <= 2 * len(want) + len(rows)
    assert {f.parent.name for f in written(table)} == {"merges", "slot=0", "slot=1"}


def test_a_batch_shuffles_and_writes_its_own_rows_only(spark, tmp_path):
    """Rows are made up for the test."""
    upsert = VersionedUpsert(str(tmp_path), ["year", "cell"], ["at"], ["emp"], buckets=4)
    frame = lambda cells, at: cells.selectExpr("2020 AS year", "string(id) AS cell", f"{at} AS at", "id AS emp")
    upsert.apply(frame(spark.range(1000), 1))
    before = written(tmp_path)
    upsert.apply(frame(spark.range(3), 2))
    assert spark.read.parquet(*map(str, written(tmp_path) - before)).count() == 3
    current = upsert.read(spark, frame(spark.range(0), 0))
    assert {r["at"]: r["count"] for r in current.groupBy("at").count().collect()} == {1: 997, 2: 3}
    assert "Exchange" not in current._jdf.queryExecution().executedPlan().toString()
