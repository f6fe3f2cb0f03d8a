"""Refresh every published table: regional, labor, then workforce jobs.

Each job writes its table (overwriting) and is isolated from the others:
a failing job is recorded with a NULL row count and the later jobs still
run.  The workforce panel is deduplicated once, written, and read back; one
pass over it builds the metro-quarter sums both indicator jobs derive
from, so the largest table is scanned and shuffled once.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from metrolens.operators.timeseries import materialize
from metrolens.plans import labor, regional, workforce
from metrolens.schemas import CELL
from metrolens.session import table_path
from metrolens.sources import labor as labor_src
from metrolens.sources import regional as regional_src
from metrolens.sources import workforce as wf_source
from metrolens.sources.sinks import write_and_read, write_table
from metrolens.sources.tables import read_table

log = logging.getLogger(__name__)

OUTCOME = T.StructType([T.StructField("job", T.StringType()), T.StructField("rows", T.LongType())])


class Refresh:
    """The published jobs of one source folder, sharing their derived inputs."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark, self.source_dir = spark, source_dir
        self._cache: dict[str, DataFrame] = {}

    def _shared(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)

    def labor_observations(self) -> DataFrame:
        return self._shared("obs", lambda: labor_src.observations(self.table("labor_responses")))

    def panel(self) -> DataFrame:
        return self._shared("panel", lambda: write_and_read(
            wf_source.current_panel(self.table("qwi_extract")).select(*CELL, "emp", "file_name", "loaded_at"),
            table_path(self.spark, "current_workforce_panel"), partition_by=["year"]))

    def national(self) -> DataFrame:
        return self._shared("national", lambda: wf_source.current_national_panel(self.table("qwi_national")))

    def index_inputs(self):
        """Metro-quarter sums of the written panel (one pass feeds both indexes) and sizes."""
        def build():
            panel = self.panel()
            return materialize(workforce.metro_quarter_sums(panel, workforce.latest_complete_period(panel)))
        sums = self._shared("sums", build)
        return sums, workforce.Inputs(self.spark, self.source_dir).sizes()

    def jobs(self) -> list[tuple[str, Callable[[], DataFrame]]]:
        def regional_table():
            obs = regional_src.observations(self.table("regional_responses"))
            return write_and_read(regional.regional_table(obs), table_path(self.spark, "regional_table"), fmt="csv")

        def employment_table():
            return write_and_read(labor.employment_table(self.labor_observations()),
                                  table_path(self.spark, "employment_table"), fmt="csv")

        def wage_table():
            return write_and_read(labor.wage_table(self.labor_observations()),
                                  table_path(self.spark, "wage_table"), fmt="csv")

        def share_trend():
            return self._shared("share_trend", lambda: write_and_read(
                workforce.national_share_trend(self.national()), table_path(self.spark, "national_share_trend")))

        def intensity_trend():
            return self._shared("intensity_trend", lambda: write_and_read(
                workforce.national_intensity_trend(self.national()),
                table_path(self.spark, "national_intensity_trend")))

        def share_index():
            sums, sizes = self.index_inputs()
            return write_and_read(workforce.share_index_from_sums(sums, sizes, share_trend()),
                                  table_path(self.spark, "young_firm_share_index"))

        def intensity_index():
            sums, sizes = self.index_inputs()
            return write_and_read(workforce.intensity_index_from_sums(sums, sizes, intensity_trend()),
                                  table_path(self.spark, "knowledge_intensity_index"))

        return [("regional_table", regional_table), ("employment_table", employment_table),
                ("wage_table", wage_table), ("national_share_trend", share_trend),
                ("national_intensity_trend", intensity_trend),
                ("young_firm_share_index", share_index), ("knowledge_intensity_index", intensity_index)]

    def run(self) -> list[tuple[str, int | None]]:
        outcomes = []
        for name, job in self.jobs():
            try:
                outcomes.append((name, job().count()))
            except Exception:
                log.exception("job %s failed; continuing with the next job", name)
                outcomes.append((name, None))
        return outcomes


def refresh_all_outputs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run every published job in turn; one row per job with the rows it wrote (NULL if it failed).

    The outcome is also written as the ``refresh_outcomes`` table.
    """
    outcome = spark.createDataFrame(Refresh(spark, source_dir).run(), OUTCOME)
    write_table(outcome, table_path(spark, "refresh_outcomes"))
    return outcome
