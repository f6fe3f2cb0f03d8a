"""Column -> Column helpers; all are built-in Spark expressions."""

from metrolens.functions.columns import (
    area_code, extract_state, fill_missing, normalize_name, period_date,
    period_label, ratio, recode, row_sum, series_id, size_class, state_code, to_number,
    truncate_toward_zero,
)
from metrolens.functions.similarity import levenshtein_ratio, partial_ratio, shares_substring

__all__ = [
    "area_code", "extract_state", "fill_missing", "normalize_name", "period_date",
    "period_label", "ratio", "recode", "row_sum", "series_id", "size_class", "state_code",
    "to_number", "truncate_toward_zero", "levenshtein_ratio", "partial_ratio",
    "shares_substring",
]
