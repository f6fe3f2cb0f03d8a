"""Streaming flattening of labor-statistics responses.

Responses (first tries, retries and late answers) arrive in any order.
Usable ones are flattened to observations and upserted by the latest
response per (series, year, period); failed or unparsable ones go to a
rejects folder per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.schemas import LABOR_RESPONSES
from metrolens.session import progress_path, stream_name, table_path
from metrolens.sources import labor as src
from metrolens.streaming.upsert import BATCH, VersionedUpsert, write_partitions


class LaborStream:
    def __init__(self, output_dir: str):
        self.output_dir = output_dir
        self.table = VersionedUpsert(f"{output_dir}/observations", src.OBSERVATION_KEY,
                                     ["requested_at", "request_id"], ["period_name", "value"], buckets=16)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            write_partitions(src.rejected_responses(batch).withColumn(BATCH, F.lit(batch_id)),
                             f"{self.output_dir}/rejects", [BATCH])
            self.table.apply(src.observation_rows(batch))
        finally:
            batch.unpersist()

    def run(self, stream: DataFrame, checkpoint: str) -> None:
        query = (stream.writeStream.foreachBatch(self.process)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()

    def read(self, spark: SparkSession) -> DataFrame:
        """The observation table (empty before any response has landed)."""
        empty = src.observation_rows(spark.createDataFrame([], LABOR_RESPONSES))
        return self.table.read(spark, empty).select(*src.OBSERVATION_KEY, "period_name", "value", "request_id")


def response_stream(spark: SparkSession, landing_dir: str, glob: str = "labor_responses*.parquet",
                    files_per_batch: int = 50) -> DataFrame:
    """Stored labor responses landing in ``landing_dir`` as a stream, a few files per micro-batch."""
    return (spark.readStream.schema(LABOR_RESPONSES)
            .option("maxFilesPerTrigger", files_per_batch).parquet(f"{landing_dir.rstrip('/')}/{glob}"))


def stream_labor_observations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the stored responses of ``source_dir`` into the observation table."""
    name = stream_name("stream_labor_observations", source_dir)
    job = LaborStream(table_path(spark, name))
    job.run(response_stream(spark, source_dir), progress_path(spark, name))
    return job.read(spark)
