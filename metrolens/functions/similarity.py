"""String similarity on Spark built-ins, for linking renamed metros.

``levenshtein_ratio`` and ``partial_ratio`` score 0-100 from the edit
distance (insertions, deletions and substitutions of single characters);
``shares_substring`` tests for a long common run.  All three are array
lambdas over Spark's JVM ``levenshtein``, with no Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def levenshtein_ratio(a, b) -> Column:
    """``100 * (1 - distance / longer length)``; two empty strings score 100."""
    a, b = _col(a), _col(b)
    longer = F.greatest(F.char_length(a), F.char_length(b))
    return (F.when(longer == 0, F.lit(100.0))
            .otherwise(F.lit(100.0) * (F.lit(1.0) - F.levenshtein(a, b) / longer)))


def partial_ratio(a, b) -> Column:
    """Best ratio of the shorter string against any same-length run of the longer."""
    a, b = _col(a), _col(b)
    a_is_short = F.char_length(a) <= F.char_length(b)
    short = F.when(a_is_short, a).otherwise(b)
    long_ = F.when(a_is_short, b).otherwise(a)
    n = F.char_length(short)
    starts = F.sequence(F.lit(1), F.char_length(long_) - n + 1)
    best_distance = F.array_min(F.transform(
        starts, lambda i: F.levenshtein(short, F.substring(long_, i, n))))
    return (F.when(n == 0, F.when(F.char_length(long_) == 0, F.lit(100.0)).otherwise(F.lit(0.0)))
            .otherwise(F.lit(100.0) * (F.lit(1.0) - best_distance / n)))


def common_run_length(b) -> Column:
    """Shortest run of ``b`` that counts as shared: ``max(5, len(b) div 2 + 1)``."""
    return F.greatest(F.lit(5), F.floor(F.char_length(_col(b)) / 2).cast("int") + 1)


def shares_substring(a, b) -> Column:
    """True when a run of ``b`` of at least ``common_run_length(b)`` characters occurs in ``a``.

    Asymmetric and case-sensitive.  Testing runs of exactly that length is
    enough, since a longer shared run contains one.
    """
    a, b = _col(a), _col(b)
    need = common_run_length(b)
    last_start = F.char_length(b) - need + 1
    return F.when(last_start < 1, F.lit(False)).otherwise(F.exists(
        F.sequence(F.lit(1), F.greatest(last_start, F.lit(1))),
        lambda i: F.contains(a, F.substring(b, i, need))))
