"""Extract request manifests: typed records and sync of incoming requests.

Incoming requests are compared with the saved set by content: one whose
content is already saved under any name is a duplicate; otherwise it
updates the saved file of the same name or is new.  The sync writes the
new saved set (saved files replaced or added by updated and new ones).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrolens.session import materialize, table_path
from metrolens.sources.manifests import content_fingerprint, parse_manifests, request_body, scan_manifests
from metrolens.sources.sinks import write_named_files, write_table
from metrolens.sources.tables import read_table


def latest_per_name(files: DataFrame) -> DataFrame:
    """One file per name: the latest saved version."""
    latest = files.groupBy("file_name").agg(F.max_by(F.struct(*files.columns), "saved_at").alias("f"))
    return latest.select("f.*")


def sync_status(files: DataFrame) -> DataFrame:
    """Status of each incoming file (duplicate, updated or new) and whether all matched."""
    incoming = latest_per_name(files.filter(F.col("folder") == "incoming")).withColumn(
        "fp", content_fingerprint(F.col("body")))
    current = files.filter(F.col("folder") == "current")
    saved_content = current.select(content_fingerprint(F.col("body")).alias("fp")).distinct()
    saved_names = current.select("file_name").distinct().withColumn("_saved", F.lit(True))
    flagged = (incoming.join(saved_content.withColumn("_dup", F.lit(True)), "fp", "left")
               .join(saved_names, "file_name", "left"))
    status = (F.when(F.col("_dup"), F.lit("duplicate"))
              .when(F.col("_saved"), F.lit("updated")).otherwise(F.lit("new")))
    out = flagged.select("file_name", status.alias("status"), "folder", "saved_at", "body")
    all_matched = out.agg(F.coalesce(F.bool_and(F.col("status") == "duplicate"), F.lit(True))).scalar()
    return out.withColumn("all_matched", all_matched)


def synced_current_set(files: DataFrame, status: DataFrame) -> DataFrame:
    """Saved files after the sync: updated and new incoming files replace or join them."""
    changes = status.filter(F.col("status").isin("updated", "new")).select(
        F.lit("current").alias("folder"), "file_name", "saved_at", "body")
    kept = files.filter(F.col("folder") == "current").join(
        changes.select("file_name"), "file_name", "left_anti").select("folder", "file_name", "saved_at", "body")
    return kept.unionByName(changes)


def next_requests(cohorts: DataFrame, saved: DataFrame) -> DataFrame:
    """One request per vintage and one for the nation, each with its status against the saved ones.

    ``cohorts`` has a row per vintage with its geo_ids and the span of all
    vintages; ``saved`` has request files, of which those that don't parse
    are ignored.  A request is ``saved`` if a saved one, the national aside,
    lists the same areas and quarters in the same order; else ``changed`` if
    its name is taken, or ``new``.
    """
    quarters = lambda first, last: F.flatten(F.transform(F.sequence(first, last), lambda y: F.transform(
        F.sequence(F.lit(1), F.lit(4)), lambda q: F.concat_ws(".", y.cast("string"), q.cast("string")))))
    vintage = F.col("vintage")
    metros = cohorts.select(F.concat(F.lit("output_"), vintage.cast("string"), F.lit(".qwi")).alias("file_name"),
                            "geo_ids", quarters(vintage, vintage).alias("quarters"))
    nation = cohorts.filter(vintage == F.col("first_vintage")).select(
        F.lit("USA_DATA.qwi").alias("file_name"), F.array(F.lit("00")).alias("geo_ids"),
        quarters(F.col("first_vintage"), F.col("last_vintage")).alias("quarters"))
    parsed = parse_manifests(saved)
    contents = (parsed.filter(~F.col("file_name").startswith("USA")).select("geo_ids", "quarters").distinct()
                .withColumn("same", F.lit(True)))
    names = parsed.select("file_name").distinct().withColumn("named", F.lit(True))
    status = F.when(F.col("same"), "saved").when(F.col("named"), "changed").otherwise("new")
    return (metros.unionByName(nation).join(contents, ["geo_ids", "quarters"], "left").join(names, "file_name", "left")
            .select("file_name", "geo_ids", "quarters", status.alias("status")))


def prepare_next_requests(cohorts: DataFrame, saved_folder: str) -> DataFrame:
    """The next requests; new and changed ones are written as JSON files below ``next_extract_requests``."""
    spark = cohorts.sparkSession
    requests = materialize(next_requests(cohorts, scan_manifests(spark, saved_folder, skip_prefix=None)))
    files = requests.filter("status != 'saved'").select(
        "file_name", request_body(F.col("geo_ids"), F.col("quarters")).alias("value"))
    write_named_files(files, table_path(spark, "next_extract_requests"))
    return requests


# ---------------------------------------------------------------- jobs

def extract_manifests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed records of every stored request file whose body is JSON."""
    return parse_manifests(read_table(spark, source_dir, "qwi_manifests"))


def manifest_sync_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify incoming requests and write the new saved set to ``saved_manifests``."""
    files = read_table(spark, source_dir, "qwi_manifests")
    status = sync_status(files)
    write_table(synced_current_set(files, status), table_path(spark, "saved_manifests"))
    return status.select("file_name", "status", "all_matched")
