"""Workforce extract loading: validation, quarantine and latest delivery.

Extract files are delivered repeatedly: a later delivery may revise a cell,
land months late, or be loaded twice.  The current panel keeps, per cell,
the row with the latest ``loaded_at`` (ties to the largest ``file_name``).

The dedup is one hash-partitioned aggregation on the full cell key with a
map-side partial ``max(struct(...))``: repeated deliveries collapse before
the shuffle, and because the key is the whole cell, a geography that
appears in every file (a hot key) is still spread over many partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.schemas import CELL, EDUCATION_LABELS, FIRM_AGES, NATIONAL_CELL


def latest_by(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row that is largest in ``order``.

    Ties on ``order`` are settled by the values themselves, so the result is
    deterministic when tied rows are copies.
    """
    packed = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in values])).alias("_latest")
    return (df.groupBy(*keys).agg(packed)
            .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values + order]))


def rejection_reason(df: DataFrame) -> Column:
    """Why a workforce row cannot enter the panel, or NULL for a valid row."""
    return (F.when(F.col("geography").isNull() | ~F.col("geography").rlike("^[0-9]{7}$"),
                   F.lit("geography is not 7 digits"))
            .when(F.col("year").isNull(), F.lit("missing year"))
            .when(F.col("quarter").isNull() | ~F.col("quarter").between(1, 4),
                  F.lit("quarter outside 1-4"))
            .when(F.col("firmage_label").isNull() | ~F.col("firmage_label").isin(*FIRM_AGES),
                  F.lit("unknown firm-age label"))
            .when(F.col("education_label").isNull() | ~F.col("education_label").isin(*EDUCATION_LABELS),
                  F.lit("unknown education label")))


def is_valid_row() -> Column:
    """Validity as a plain conjunction, so the simple terms reach the Parquet reader."""
    return (F.col("geography").isNotNull() & (F.length("geography") == 7)
            & F.col("geography").rlike("^[0-9]{7}$")
            & F.col("year").isNotNull()
            & (F.col("quarter") >= 1) & (F.col("quarter") <= 4)
            & F.col("firmage_label").isin(*FIRM_AGES)
            & F.col("education_label").isin(*EDUCATION_LABELS))


def split_valid(extract: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``reason`` column)."""
    rejected = extract.filter(~F.coalesce(is_valid_row(), F.lit(False)))
    return (extract.filter(is_valid_row()),
            rejected.withColumn("reason", rejection_reason(rejected)))


def current_panel(extract: DataFrame) -> DataFrame:
    """Latest delivered value of every valid workforce cell.

    Columns: the cell key, ``emp`` (NULL when withheld), ``file_name`` and
    ``loaded_at`` of the delivery that supplied it.
    """
    valid, _ = split_valid(extract)
    return latest_by(valid, CELL, ["loaded_at", "file_name"], ["emp"])


def current_national_panel(national: DataFrame) -> DataFrame:
    """Latest delivered national value per (year, quarter, firm age, education)."""
    latest = latest_by(national, NATIONAL_CELL, ["loaded_at", "file_name"], ["emp"])
    return latest.select(*NATIONAL_CELL, "emp")
