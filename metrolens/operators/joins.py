"""Join hints for sides whose size cannot grow with the data.

Other joins carry no hint: adaptive execution picks the strategy from the
sizes it measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame) -> DataFrame:
    """Broadcast hint for a side whose size is bounded by its key domain.

    For tables keyed by a two-digit state code or by year, whose row count
    cannot grow with the data.
    """
    return F.broadcast(df)
