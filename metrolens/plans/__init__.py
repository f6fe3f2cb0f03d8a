"""Published tables and reports, each a lazy plan over the source tables.

Every module holds DataFrame-level functions (inputs in, table out) and,
at the bottom, jobs named after the table they produce that take
``(spark, source_dir)``, read the raw tables and return the result.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what the named table holds, over the raw tables as views.

    Kept beside the plans as an independent statement of each result, used
    to test the Spark plans.
    """
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the tables that have a reference SQL statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
