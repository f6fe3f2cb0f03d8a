"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

SQL_TABLES = [
    "qwi_extract", "qwi_national", "cbsa_population", "county_list", "labor_responses",
    "regional_responses", "bea_parameter_values", "qwi_manifests", "ranking_cells",
    "area_trend_rates", "area_counties",
]


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in SQL_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def _key(row):
    return tuple((x is None, str(type(x)) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, float) else (x is None, "f", round(x, 6)) for x in row)


def same(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, int)) and isinstance(b, (float, int)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel=1e-9) -> None:
    """Order-insensitive comparison of a Spark DataFrame with expected rows."""
    got = rows_of(spark_df.toPandas())
    want = rows_of(expected)
    assert list(spark_df.columns) == list(expected.columns), (spark_df.columns, list(expected.columns))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert same(g, w, rel), f"row {g} != expected {w}"
