"""Windows and time-series operators over aggregated (entity, period) rows.

Windows here are partitioned by an entity key and run on rows that are
already aggregated to one per entity and period, so no window partition
grows with the raw data.  Trend tables (one row per year) enter as
scalar subqueries evaluated once per query, not as joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrolens.functions.columns import truncate_toward_zero
from metrolens.session import materialize


def growth(current: Column, previous: Column) -> Column:
    """``(x - previous) / previous``; NULL for a NULL operand or a zero previous."""
    return F.try_divide(current - previous, previous)


def period_change(df: DataFrame, keys: list[str], time: str, value: str,
                  kind: str = "growth", out: str | None = None) -> DataFrame:
    """Change of ``value`` from the previous row of the same ``keys`` in ``time`` order.

    The previous row is used even across a gap in ``time``; the first row of
    each entity gets NULL.  ``kind`` is ``lag``, ``difference`` or ``growth``.
    """
    w = Window.partitionBy(*keys).orderBy(time) if keys else Window.orderBy(time)
    prev = F.lag(value).over(w)
    cur = F.col(value)
    expr = {"lag": prev, "difference": cur - prev, "growth": growth(cur, prev)}[kind]
    return df.withColumn(out or f"{value}_{kind}", expr)


def zscore(df: DataFrame, value: str, out: str = "zscore", materialized: bool = False) -> DataFrame:
    """``(x - mean) / sample standard deviation`` over all rows of ``df``.

    The moments come from one global partial aggregation, read back as a
    single scalar subquery staged into a column; no single-partition window
    over the rows is needed.  ``df`` is materialised first (unless the
    caller already did), so its plan is not recomputed for the moments.  A
    single row (no deviation) or a zero deviation gives NULL.
    """
    rows = df if materialized else materialize(df)
    moments = rows.agg(F.struct(F.avg(value).alias("mean"),
                                F.stddev_samp(value).alias("sd")).alias("m")).scalar()
    staged = rows.withColumn("_moments", moments)
    return staged.withColumn(out, F.try_divide(F.col(value) - F.col("_moments.mean"),
                                               F.col("_moments.sd"))).drop("_moments")


def trend_steps(trend: DataFrame, year: str = "year", rate: str = "trend") -> Column:
    """Scalar subquery of a yearly trend table: ``steps`` (year-sorted ``(year, rate)``) and ``last``.

    A NULL rate counts as no growth.  The trend table has one row per year,
    so the array is small by construction.
    """
    return trend.select(F.struct(
        F.array_sort(F.collect_list(F.struct(
            F.col(year).alias("year"), F.coalesce(F.col(rate), F.lit(0.0)).alias("rate")))).alias("steps"),
        F.max(year).alias("last"))).scalar()


def project_by_trend(df: DataFrame, trend: DataFrame, value: str, year: str = "year",
                     size: str = "MetroSize", inclusive: bool = True, truncate: bool = True,
                     rate: str = "trend", out_year: str | None = None) -> DataFrame:
    """Carry stale values forward to the trend's last year.

    Rows not in the SMALL class dated up to the last trend year are
    multiplied by ``1 + rate`` for each trend year from their own year
    (``inclusive``) or the year after, through the last, folding in year
    order; absent years are skipped.  With ``truncate`` the product is
    rounded to 9 decimals and cut toward zero.  Projected rows are restamped
    with the last trend year (into ``out_year`` if given).  Other rows and
    NULL values pass unchanged.
    """
    # One subquery, staged into a column: subqueries may not appear inside a lambda.
    staged = df.withColumn("_trend", trend_steps(trend, rate=rate))
    y, last_year = F.col(year), F.col("_trend.last")
    eligible = (F.col(size) != F.lit("SMALL")) & ((y <= last_year) if inclusive else (y < last_year))
    applicable = F.filter("_trend.steps", (lambda t: t["year"] >= y) if inclusive else (lambda t: t["year"] > y))
    projected = F.aggregate(applicable, F.col(value).cast("double"),
                            lambda acc, t: acc * (F.lit(1.0) + t["rate"]))
    if truncate:
        projected = truncate_toward_zero(F.round(projected, 9))
    return (staged.withColumn(value, F.when(eligible, projected).otherwise(F.col(value)))
            .withColumn(out_year or year, F.when(eligible, last_year).otherwise(y))
            .drop("_trend"))


def asof_prior(df: DataFrame, key: str, time: str, value: str,
               prior_time: str = "prior_time", prior_value: str = "prior_value") -> DataFrame:
    """Attach the same key's latest strictly earlier ``(time, value)``.

    A window frame ending one unit before the current ``time`` finds the
    latest earlier row even when several rows share a time.
    """
    w = Window.partitionBy(key).orderBy(time).rangeBetween(Window.unboundedPreceding, -1)
    prior = F.last(F.struct(F.col(time).alias("t"), F.col(value).alias("v"))).over(w)
    return (df.withColumn("_prior", prior)
            .withColumn(prior_time, F.col("_prior.t"))
            .withColumn(prior_value, F.col("_prior.v")).drop("_prior"))


def compound_percent(start: Column, rates: Column, after: Column, through: Column) -> Column:
    """``start`` times ``1 + pct/100`` for each ``(year, pct)`` of ``rates`` in ``(after, through]``.

    ``rates`` is an array of structs sorted by year; NULL percents count as 0.
    """
    window = F.filter(rates, lambda r: (r["year"] > after) & (r["year"] <= through))
    return F.aggregate(window, start.cast("double"),
                       lambda acc, r: acc * (F.lit(1.0) + F.coalesce(r["pct"], F.lit(0.0)) / 100.0))


def quarter_index(year: Column, quarter: Column) -> Column:
    """Quarters since year 0, so consecutive quarters differ by one."""
    return year * 4 + quarter - 1


def quarter_spine(df: DataFrame, keys: list[str], year: str = "year",
                  quarter: str = "quarter") -> DataFrame:
    """Every (year, quarter) between each entity's first and last, ends included."""
    idx = quarter_index(F.col(year), F.col(quarter))
    spans = df.groupBy(*keys).agg(F.min(idx).alias("_lo"), F.max(idx).alias("_hi"))
    q = F.explode(F.sequence("_lo", "_hi")).alias("_q")
    return (spans.select(*keys, q)
            .select(*keys, F.floor(F.col("_q") / 4).cast("int").alias(year),
                    (F.col("_q") % 4 + 1).cast("int").alias(quarter)))
