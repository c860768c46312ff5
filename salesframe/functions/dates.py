"""Calendar attributes of the order date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_of(date: Column) -> Column:
    return F.year(date)


def month_of(date: Column) -> Column:
    return F.month(date)


def year_month_label(date: Column) -> Column:
    """Sortable 'yyyy-MM' label, NULL for a NULL date."""
    return F.date_format(date, "yyyy-MM")


def month_name(date: Column) -> Column:
    """English three-letter month name ('Jan' to 'Dec')."""
    return F.date_format(date, "MMM")


def month_index(date: Column) -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def in_year(date: Column, year: int) -> Column:
    """Date-range test for one calendar year.

    Written as a range rather than year(date) = y so that Parquet row groups
    and year partitions can be skipped.
    """
    return (date >= F.lit(dt.date(year, 1, 1))) & (date < F.lit(dt.date(year + 1, 1, 1)))
