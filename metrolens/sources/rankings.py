"""Cells of published ranking tables, assembled into name and rank rows.

Cells were extracted from the ranking documents one table row at a time;
row 0 of each table is its header.  Each edition prints its ranking table
on a known page range, and pages just outside carry unrelated tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrolens.functions.columns import normalize_name

# Pages (1-based, both ends included) holding each edition's ranking table.
EDITION_PAGES = {2019: (134, 148), 2020: (23, 33), 2021: (31, 40)}
EDITIONS = sorted(EDITION_PAGES)


def in_ranking_pages(page_ranges: dict[int, tuple[int, int]] = EDITION_PAGES) -> Column:
    """Predicate keeping rows on their edition's ranking pages."""
    terms = [(F.col("edition") == e) & F.col("page_no").between(lo, hi)
             for e, (lo, hi) in page_ranges.items()]
    return reduce(lambda a, b: a | b, terms)


def whole_number(text: Column) -> Column:
    """INT of a text holding only an optionally signed run of digits, else NULL."""
    return F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("int"))


def ranking_tables(cells: DataFrame,
                   page_ranges: dict[int, tuple[int, int]] = EDITION_PAGES) -> DataFrame:
    """One row per data row of a ranking table: cleaned name and rank."""
    rows = cells.filter(in_ranking_pages(page_ranges) & (F.col("row_no") > 0))
    name = normalize_name(F.try_element_at("cells", F.lit(1)))
    rank = whole_number(normalize_name(F.try_element_at("cells", F.lit(2))))
    return rows.select("edition", "doc", "page_no", "table_no", "row_no",
                       name.alias("name"), rank.alias("rank"))
