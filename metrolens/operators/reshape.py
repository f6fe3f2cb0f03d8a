"""Long-to-wide reshaping with explicit value lists.

Pivots take the list of output values up front, so Spark does not run a
separate job to discover them and the output schema is fixed.  Each pivot
is one hash aggregation with conditional aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_sum(df: DataFrame, index: list[str], column: str, values: dict[str, str] | list,
              value: str, fill=None) -> DataFrame:
    """Sum ``value`` per ``index`` into one column per listed pivot value.

    ``values`` maps pivot values to output names (or lists them as names).
    ``fill`` replaces empty cells (for example 0).
    """
    names = values if isinstance(values, dict) else {v: str(v) for v in values}
    aggs = []
    for v, name in names.items():
        total = F.sum(F.when(F.col(column) == F.lit(v), F.col(value)))
        if fill is not None:
            total = F.coalesce(total, F.lit(fill))
        aggs.append(total.alias(name))
    return df.groupBy(*index).agg(*aggs)


def pivot_first(df: DataFrame, index: list[str], column: str, values: dict[str, str] | list,
                value: str, order: Column) -> DataFrame:
    """Per pivot value, the first non-missing ``value`` in ``order``.

    ``min_by`` skips rows whose ordering is NULL, so the order is nulled
    wherever the value is missing.
    """
    names = values if isinstance(values, dict) else {v: str(v) for v in values}
    aggs = [F.min_by(F.col(value), F.when((F.col(column) == F.lit(v)) & F.col(value).isNotNull(),
                                          order)).alias(name)
            for v, name in names.items()]
    return df.groupBy(*index).agg(*aggs)


def pivot_strict(df: DataFrame, index: list[str], column: str, values: list, value: str) -> DataFrame:
    """Pivot without aggregation: a cell filled twice raises an error."""
    aggs = []
    for v in values:
        hit = F.col(column) == F.lit(v)
        n = F.count(F.when(hit, F.lit(1)))
        aggs.append(F.when(n > 1, F.raise_error(F.lit(f"duplicate cell for {v}")))
                    .otherwise(F.first(F.when(hit, F.col(value)), ignorenulls=True)).alias(str(v)))
    return df.groupBy(*index).agg(*aggs)


def union_aligned(*frames: DataFrame) -> DataFrame:
    """Union by column name; columns absent from a frame become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def conform_columns(df: DataFrame, keep: list[str] | None = None, rename: dict[str, str] | None = None,
                    order: list[str] | None = None) -> DataFrame:
    """Keep, rename and reorder columns by name."""
    out = df.select(*keep) if keep else df
    if rename:
        out = out.withColumnsRenamed(rename)
    return out.select(*order) if order else out


def select_matching(df: DataFrame, pattern: str, keep: list[str] | None = None,
                    last: bool = False) -> DataFrame:
    """The ``keep`` columns, every column whose name matches ``pattern`` and optionally the last one."""
    import re
    rx = re.compile(pattern)
    names = [c for c in df.columns if rx.search(c) and c not in (keep or [])]
    if last and df.columns[-1] not in names and df.columns[-1] not in (keep or []):
        names.append(df.columns[-1])
    return df.select(*[F.col(f"`{c}`") for c in (keep or []) + names])


def filter_members(df: DataFrame, column: str, include: list | None = None,
                   exclude: list | None = None) -> DataFrame:
    """Rows whose ``column`` is in ``include``; rows equal to an ``exclude`` value are dropped.

    Missing values survive an exclusion, as a not-equal test keeps them.
    """
    out = df
    if include is not None:
        out = out.filter(F.col(column).isin(*include))
    for value in exclude or []:
        out = out.filter(~F.col(column).eqNullSafe(F.lit(value)))
    return out


def group_sum(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """Per-group sums; rows with a missing key are dropped and an all-missing sum is 0."""
    keyed = df
    for k in keys:
        keyed = keyed.filter(F.col(k).isNotNull())
    return keyed.groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns])


def group_mean(df: DataFrame, keys: list[str], column: str) -> DataFrame:
    """Unweighted per-group mean that skips missing and NaN values."""
    v = F.when(~F.isnan(F.col(column)), F.col(column))
    return df.groupBy(*keys).agg(F.avg(v).alias(column))


def sort_rows(df: DataFrame, by: list[str], limit: int | None = None) -> DataFrame:
    """Rows ordered by ``by`` ascending with missing values last, optionally the first ``limit``."""
    out = df.orderBy(*[F.asc_nulls_last(c) for c in by])
    return out.limit(limit) if limit else out


def distinct_keys(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct values of ``columns``."""
    return df.select(*columns).distinct()
