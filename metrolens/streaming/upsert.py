"""Replay-safe upsert of micro-batches into a table whose rows stay grouped by key."""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.sources.workforce import latest_by

BATCH, MERGED = "batch_id", "merged"


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Overwrite only the partitions present in ``df``, with adaptively sized write tasks."""
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def read_or_empty(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The table at ``path`` with the columns of ``like``; an empty one before anything has been written."""
    try:
        return spark.read.schema(like.schema).parquet(path).select(*like.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return like.limit(0)


class VersionedUpsert:
    """A table that holds the latest row per key over every batch so far.

    ``keys`` identify a row, ``order`` picks the latest, ``values`` are
    carried.  A batch's rows are added beside the older ones, in buckets by key
    (or by the keys in ``bucket_by``), and a reader takes the latest of each
    bucket without a shuffle.  So a batch shuffles and writes its own rows
    only, however large the table is.  A replayed batch adds rows that change
    nothing.

    Once more rows were added than the last merge left, they are merged into
    the other of two slots.  The stored rows thus stay in proportion to the
    table, and each row is rewritten a few times at most.  ``merges`` notes the
    merges that ended; one that breaks off is done again.

    A table keeps its number of ``buckets``; each is sorted by one task.
    """

    def __init__(self, path: str, keys: list[str], order: list[str], values: list[str],
                 bucket_by: list[str] | None = None, buckets: int = 128):
        self.path, self.keys, self.order, self.values = path, keys, order, values
        self.bucket_by, self.buckets = bucket_by or keys, buckets

    def columns(self) -> list[str]:
        return [*self.keys, *self.values, *self.order]

    def _merges(self, spark: SparkSession) -> int:
        return read_or_empty(spark, f"{self.path}/merges", spark.range(0)).agg(F.max("id")).first()[0] or 0

    def _slot(self, like: DataFrame, merges: int) -> str:
        """The catalog's name for the slot that the given merge wrote; only tables of the catalog have buckets."""
        spark, place = like.sparkSession, f"{self.path}/slot={merges % 2}"
        name = f"spark_catalog.default.upsert_{hashlib.sha1(place.encode()).hexdigest()}"
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.select(*self.columns()).schema)
        keys, location = ", ".join(f"`{k}`" for k in self.bucket_by), place.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({fields}, {MERGED} boolean) USING parquet "
                  f"CLUSTERED BY ({keys}) INTO {self.buckets} BUCKETS LOCATION '{location}'")
        spark.catalog.refreshTable(name)  # another session may have written to it
        return name

    def latest(self, rows: DataFrame) -> DataFrame:
        return latest_by(rows, self.keys, self.order, self.values).select(*self.columns())

    def apply(self, rows: DataFrame) -> None:
        """Add the latest row per key of a batch, after a merge if one is due."""
        spark = rows.sparkSession
        merges = self._merges(spark)
        slot = self._slot(rows, merges)
        merged, added = spark.table(slot).agg(F.count_if(MERGED), F.count_if(~F.col(MERGED))).first()
        if added > merged:
            following = self._slot(rows, merges + 1)
            self.latest(spark.table(slot)).withColumn(MERGED, F.lit(True)).write.insertInto(following, overwrite=True)
            spark.range(merges + 1, merges + 2, 1, 1).write.mode("append").parquet(f"{self.path}/merges")
            slot = following
        batch = self.latest(rows).repartition(self.buckets, *self.bucket_by)  # one file per bucket
        batch.withColumn(MERGED, F.lit(merged == 0)).write.insertInto(slot)

    def stored(self, spark: SparkSession, like: DataFrame) -> DataFrame:
        """All stored rows, older ones of a key included; none before any batch has landed."""
        return spark.table(self._slot(like, self._merges(spark))).select(*self.columns())

    def read(self, spark: SparkSession, like: DataFrame) -> DataFrame:
        """The table, or an empty one shaped like ``like`` before any batch has landed."""
        return self.latest(self.stored(spark, like))
