"""The named dashboard measures as aggregate Columns.

Each measure is an aggregate expression usable under any grouping, so a
summary over several measures is a single aggregation pass. Ratios are
computed from the group's sums, never averaged from row ratios, and the
distinct order count is never re-added across groups.

``where`` restricts a measure to rows matching a predicate while the rest of
the aggregation sees every row; the year measures use it so that a year
selection elsewhere does not hide the base year.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesframe.functions.dates import in_year
from salesframe.functions.money import null_aware_difference, safe_divide
from salesframe.schema import BASE_YEAR, COMPARE_YEAR


def _only(value: Column, where: Column | None) -> Column:
    return value if where is None else F.when(where, value)


def total_sales(where: Column | None = None) -> Column:
    """SUM(sale_price); NULL when nothing is added."""
    return F.sum(_only(F.col("sale_price"), where))


def total_profit(where: Column | None = None) -> Column:
    return F.sum(_only(F.col("profit"), where))


def total_quantity(where: Column | None = None) -> Column:
    return F.sum(_only(F.col("quantity"), where)).cast("bigint")


def distinct_count_null_once(column: Column, where: Column | None = None) -> Column:
    """Distinct values, with all NULLs together counting as one more value."""
    if where is None:
        return F.count_distinct(column) + (F.count_if(column.isNull()) > 0).cast("bigint")
    return (F.count_distinct(F.when(where, column))
            + (F.count_if(where & column.isNull()) > 0).cast("bigint"))


def total_orders(where: Column | None = None) -> Column:
    """Distinct order ids; a NULL order id counts once."""
    return distinct_count_null_once(F.col("order_id"), where)


def profit_margin(where: Column | None = None) -> Column:
    """Profit over sales as a fraction; NULL on zero or missing sales."""
    return safe_divide(total_profit(where), total_sales(where))


def avg_order_value(where: Column | None = None) -> Column:
    return safe_divide(total_sales(where), total_orders(where))


def sales_in_year(year: int) -> Column:
    """Sales over lines dated in ``year``; NULL when there are none."""
    return total_sales(in_year(F.col("order_date"), year))


def yoy_growth(base_year: int = BASE_YEAR, compare_year: int = COMPARE_YEAR) -> Column:
    """(compare - base) / base, one missing side counting as 0."""
    base = sales_in_year(base_year)
    return safe_divide(null_aware_difference(sales_in_year(compare_year), base), base)


def growth_ratio(compare: Column, base: Column) -> Column:
    """Growth of already aggregated sales, with the same NULL rules as yoy_growth."""
    return safe_divide(null_aware_difference(compare, base), base)


def all_measures(base_year: int = BASE_YEAR, compare_year: int = COMPARE_YEAR) -> list[Column]:
    """The nine named measures, in dashboard order, named as output columns."""
    return [
        total_sales().alias("total_sales"),
        total_profit().alias("total_profit"),
        total_orders().alias("total_orders"),
        total_quantity().alias("total_quantity"),
        profit_margin().alias("profit_margin"),
        avg_order_value().alias("avg_order_value"),
        sales_in_year(base_year).alias(f"sales_{base_year}"),
        sales_in_year(compare_year).alias(f"sales_{compare_year}"),
        yoy_growth(base_year, compare_year).alias("yoy_growth"),
    ]
