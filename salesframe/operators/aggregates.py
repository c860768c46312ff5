"""Grouping helpers: bands, year columns, pivots into maps, totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Discount bands of the discount-impact analysis: label, lowest and highest
# percent, bounds inclusive. Anything else, NULL included, falls in the last.
DISCOUNT_BANDS = [("0%", 0, 0), ("1-2%", 1, 2), ("3-4%", 3, 4)]
OTHER_BAND = "5%+"


def discount_band(percent: Column) -> Column:
    """Band label of a discount percent."""
    expr = None
    for label, lo, hi in DISCOUNT_BANDS:
        test = percent.between(lo, hi)
        expr = F.when(test, label) if expr is None else expr.when(test, label)
    return expr.otherwise(OTHER_BAND)


def year_sum(value: Column, year_col: Column, year: int, fill_zero: bool) -> Column:
    """Sum of ``value`` over rows of one year.

    ``fill_zero`` gives 0 when the group has no such rows (SQL conditional
    aggregation); otherwise the sum stays NULL (measure filtered by year).
    """
    if fill_zero:
        return F.sum(F.when(year_col == year, value).otherwise(F.lit(0)))
    return F.sum(F.when(year_col == year, value))


def value_combinations(df: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Each combination of ``fields`` that a non-NULL ``key`` occurs with, and its number of ``lines``.

    The lowest or highest text of a group takes a sort, and grouping by text only a
    hash table. So lines are combined first, and only combinations need sorting.
    """
    return df.where(F.col(key).isNotNull()).groupBy(key, *fields).agg(F.count(F.lit(1)).alias("lines"))


def pivot_to_map(df: DataFrame, row_keys: list[str], column_key: Column,
                 value: Column, map_name: str) -> DataFrame:
    """Cross-tab as one map column per row: {column key -> aggregated value}.

    ``value`` is an aggregate. Cells with no value are absent from the map,
    while every row key present keeps its row. No discovery pass over the
    column values is needed, and a row holds one entry per column value, so
    it stays small however many lines feed it.
    """
    cells = df.groupBy(*row_keys, column_key.alias("_ck")).agg(value.alias("_cv"))
    entries = F.filter(F.collect_list(F.struct("_ck", "_cv")), lambda e: e["_cv"].isNotNull())
    return (cells.groupBy(*row_keys)
                 .agg(F.map_from_entries(F.array_sort(entries)).alias(map_name)))
