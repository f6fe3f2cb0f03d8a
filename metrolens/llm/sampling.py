"""Samples of bounded size that don't depend on how rows are laid out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sampled(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows, chosen by a hash of their key; all rows if there are no more."""
    share = min(1.0, most / max(rows.count(), 1))
    return rows.filter(F.shiftrightunsigned(F.xxhash64(key), 11) < share * 2.0 ** 53)
