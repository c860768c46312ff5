"""Exact decimal money arithmetic.

Discount, sale price and profit are derived from the unrounded amounts and
only then rounded; deriving from a rounded discount would shift sale prices
by a cent. Everything stays decimal, so no float error creeps in.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

CENT = Decimal("0.01")
MONEY_TYPE = "decimal(10,2)"


def discount_amount(list_price: Column, discount_percent: Column) -> Column:
    """list_price * discount_percent / 100, exact and unrounded."""
    return list_price * discount_percent.cast("decimal(10,0)") * F.lit(CENT)


def sale_price(list_price: Column, discount_percent: Column) -> Column:
    """List price less the unrounded discount."""
    return list_price - discount_amount(list_price, discount_percent)


def profit(list_price: Column, discount_percent: Column, cost_price: Column) -> Column:
    """Unrounded sale price less cost; negative for a loss."""
    return sale_price(list_price, discount_percent) - cost_price


def round_money(amount: Column) -> Column:
    """Round to cents, half to even, and store as decimal(10,2).

    The cast runs in ANSI mode, so an amount that does not fit fails the job.
    """
    return F.bround(amount, 2).cast(MONEY_TYPE)


def rounded_amounts(list_price: Column, discount_percent: Column, cost_price: Column) -> dict[str, Column]:
    """The three derived amounts, each rounded independently, whatever their size."""
    return {
        "discount": F.bround(discount_amount(list_price, discount_percent), 2),
        "sale_price": F.bround(sale_price(list_price, discount_percent), 2),
        "profit": F.bround(profit(list_price, discount_percent, cost_price), 2),
    }


def derived_amounts(list_price: Column, discount_percent: Column, cost_price: Column,
                    strict: bool = True) -> dict[str, Column]:
    """The three stored derived columns. One too large to store fails the job, or is NULL if not ``strict``."""
    amounts = rounded_amounts(list_price, discount_percent, cost_price)
    return {name: a.cast(MONEY_TYPE) if strict else a.try_cast(MONEY_TYPE) for name, a in amounts.items()}


def oversized_amounts(list_price: Column, discount_percent: Column, cost_price: Column) -> dict[str, Column]:
    """For each derived column, whether its amount is too large to store."""
    amounts = rounded_amounts(list_price, discount_percent, cost_price)
    return {name: a.isNotNull() & a.try_cast(MONEY_TYPE).isNull() for name, a in amounts.items()}


def round_report(value: Column, places: int = 2) -> Column:
    """Round a reported figure half away from zero, as SQL ROUND does."""
    return F.round(value, places)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def null_aware_difference(a: Column, b: Column) -> Column:
    """a - b, counting one missing side as 0; NULL when both are missing."""
    return F.coalesce(a - b, a, -b)
