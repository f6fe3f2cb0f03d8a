"""Session helpers and the shared folders jobs write to.

Published tables and quarantines are written below ``spark.metrolens.output.dir``
when set, else below the session's warehouse folder
(``spark.sql.warehouse.dir``), where managed tables live.  Streaming
jobs note their progress beside their tables.  Lineage cuts go below the folder named by
``spark.checkpoint.dir``, or below the output root when the cluster names
none.  Both must be visible to every executor; the library never invents a
machine-local temporary folder.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "spark.metrolens.output.dir"
#: Spark's setting (from 4.1 on) that removes a query's shuffle files when it ends.
FREE_SHUFFLES_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "metrolens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create or reuse a session configured for these jobs.

    Adaptive execution re-plans joins and coalesces shuffle partitions at
    run time, and splits skewed join partitions; the session time zone is
    pinned so timestamp-free outputs do not depend on the host.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        # Remove checkpoint files (lineage cuts of this run) once nothing references them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from the running context first (``setCheckpointDir``), then from
    ``spark.checkpoint.dir``.  When neither is set, the session's output
    root (the warehouse, shared by every executor) gets a ``_checkpoints``
    folder, which becomes the context's checkpoint folder.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None) or f"{output_root(spark)}/_checkpoints"
        spark.sparkContext.setCheckpointDir(found)
        found = spark.sparkContext.getCheckpointDir()
    return found.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder below which jobs write their tables."""
    explicit = spark.conf.get(OUTPUT_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/metrolens"


def table_path(spark: SparkSession, name: str) -> str:
    """Location of the named output table."""
    return f"{output_root(spark)}/{name}"


def progress_path(spark: SparkSession, name: str) -> str:
    """Where the named streaming job notes which files it has done.

    It lies beside the job's tables: Spark gives every application a new
    checkpoint folder, and a restart has to find the old notes.
    """
    return f"{table_path(spark, name)}/progress"


def stream_name(name: str, source: str) -> str:
    """Per-source name of a streaming job, so each landing folder keeps its own state."""
    return f"{name}-{hashlib.sha1(source.rstrip('/').encode()).hexdigest()[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where a result is read more than once or a loop would otherwise
    grow its lineage: the plan that produced it runs once, and a lost
    executor recomputes from the written copy.  The shuffle files behind it
    are of no more use then and are removed, where Spark can do so.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    if not spark.conf.isModifiable(FREE_SHUFFLES_KEY):
        return df.checkpoint()
    before = spark.conf.get(FREE_SHUFFLES_KEY)
    spark.conf.set(FREE_SHUFFLES_KEY, "true")
    try:
        return df.select("*").checkpoint()  # a new query, which takes the setting on
    finally:
        spark.conf.set(FREE_SHUFFLES_KEY, before)
