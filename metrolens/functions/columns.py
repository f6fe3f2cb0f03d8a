"""Scalar column expressions used across the jobs.

Everything here returns a ``Column`` built from Spark SQL functions, so it
runs inside whole-stage code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.schemas import MEDIUM_LIMIT, SMALL_LIMIT

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def area_code(geography: ColumnOrName) -> Column:
    """Metro (CBSA) code of a workforce geography: its last five characters."""
    return F.right(_col(geography).cast("string"), F.lit(5))


def state_code(geography: ColumnOrName) -> Column:
    """Two-digit state code that prefixes a workforce geography."""
    return F.left(_col(geography).cast("string"), F.lit(2))


def size_class(population: ColumnOrName, small_limit: int = SMALL_LIMIT,
               medium_limit: int = MEDIUM_LIMIT) -> Column:
    """SMALL below ``small_limit``, MEDIUM below ``medium_limit``, else LARGE.

    A missing population falls through to LARGE, as the published index does.
    """
    pop = _col(population)
    return (F.when(pop < small_limit, F.lit("SMALL"))
            .when(pop < medium_limit, F.lit("MEDIUM"))
            .otherwise(F.lit("LARGE")))


def series_id(fips: ColumnOrName, suffix: str) -> Column:
    """Labor-statistics series id: ``ENU`` + 5-digit county code + measure suffix.

    ``10010`` is monthly employment and ``50010`` quarterly wages.
    ``format_string`` pads without cutting longer codes, unlike ``lpad``.
    """
    return F.format_string(f"ENU%05d{suffix}", _col(fips))


def to_number(text: ColumnOrName, thousands: bool = False) -> Column:
    """Text in plain decimal or exponent notation to double; other text (``-``, ``(D)``, ``NaN``, ``12D``) gives NULL."""
    c = _col(text)
    if thousands:
        c = F.regexp_replace(c, ",", "")
    return F.when(c.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"), c.try_cast("double"))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName, scale: float = 1.0) -> Column:
    """``scale * num / den``; a zero or missing denominator gives NULL."""
    value = F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))
    if scale != 1.0:
        value = value * F.lit(scale)
    return value


def row_sum(*cols: ColumnOrName) -> Column:
    """Horizontal sum that counts a missing cell as 0."""
    total = F.lit(0)
    for c in cols:
        total = total + F.coalesce(_col(c), F.lit(0))
    return total


def fill_missing(df: DataFrame, columns: list[str], value=0) -> DataFrame:
    """Set missing cells of ``columns`` to ``value``; add absent columns as ``value``."""
    present = set(df.columns)
    out = df
    for name in columns:
        if name in present:
            out = out.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
        else:
            out = out.withColumn(name, F.lit(value))
    return out


def truncate_toward_zero(value: ColumnOrName) -> Column:
    """Drop the fraction, rounding toward zero as an integer cast does."""
    v = _col(value)
    return F.when(v >= 0, F.floor(v)).otherwise(F.ceil(v)).cast("double")


def normalize_name(text: ColumnOrName) -> Column:
    """Remove line breaks, spaces and hyphens; case and other punctuation stay."""
    return F.regexp_replace(_col(text), "[\\r\\n -]", "")


def extract_state(name: ColumnOrName) -> Column:
    """Text after the last comma, trimmed; NULL when the name has no comma."""
    n = _col(name)
    return F.when(F.instr(n, ",") > 0, F.trim(F.substring_index(n, ",", -1)))


def period_label(year: ColumnOrName, period_name: ColumnOrName) -> Column:
    """``<year>-<period name>``, e.g. ``2017-March``."""
    return F.concat_ws("-", _col(year).cast("string"), _col(period_name))


def period_date(label: ColumnOrName) -> Column:
    """Parse a ``2017-March`` label to the first day of that month (NULL if not a month)."""
    return F.try_to_timestamp(_col(label), F.lit("yyyy-MMMM")).cast("date")


def recode(column: ColumnOrName, mapping: dict, keep_unmapped: bool = False) -> Column:
    """Map values through ``mapping``; unmapped values become NULL, or stay with ``keep_unmapped``."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    mapped = F.try_element_at(lookup, _col(column))
    return F.coalesce(mapped, _col(column)) if keep_unmapped else mapped
