"""Typing rules for raw text cells.

The same rules decide whether a raw cell types (feed quarantine, file
rejection) and what it becomes (cleaning), so a line that passes validation
always loads and a line that fails is always set aside.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesframe.functions.money import oversized_amounts
from salesframe.schema import (DATE_COLUMNS, INT_COLUMNS, MISSING_TOKENS,
                               PRICE_COLUMNS, RAW_COLUMNS, TEXT_LIMITS)

_INT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
_DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def null_if_token(cell: Column, tokens: list[str] = MISSING_TOKENS) -> Column:
    """NULL when the whole cell equals a missing-value token, else the cell."""
    return F.when(cell.isin(tokens), F.lit(None).cast("string")).otherwise(cell)


def parse_int(cell: Column) -> Column:
    """Whole number in the int range, leading zeros allowed; NULL otherwise."""
    return F.when(cell.rlike(_INT_PATTERN), F.trim(cell).try_cast("int"))


def parse_price(cell: Column) -> Column:
    """Plain decimal number that fits decimal(10,2); NULL otherwise."""
    return F.when(cell.rlike(_DECIMAL_PATTERN),
                  F.trim(cell).try_cast("decimal(10,2)"))


def parse_date(cell: Column) -> Column:
    """A real date written year-month-day, zero padding optional."""
    return F.when(cell.rlike(_DATE_PATTERN), F.try_to_date(cell, "yyyy-M-d"))


def parse_cell(name: str, cell: Column) -> Column:
    """Typed value of a raw column, NULL when it does not type."""
    if name in INT_COLUMNS:
        return parse_int(cell)
    if name in PRICE_COLUMNS:
        return parse_price(cell)
    if name in DATE_COLUMNS:
        return parse_date(cell)
    return cell


def cell_fails(name: str, cell: Column) -> Column:
    """True when a non-NULL cell does not type or is too long. NULL never fails."""
    if name in INT_COLUMNS or name in PRICE_COLUMNS or name in DATE_COLUMNS:
        return cell.isNotNull() & parse_cell(name, cell).isNull()
    if name in TEXT_LIMITS:
        return F.coalesce(F.length(cell) > TEXT_LIMITS[name], F.lit(False))
    return F.lit(False)


def failing_columns(cells: dict[str, Column]) -> Column:
    """Names of the failing cells, in the extract's column order, then of derived amounts too large to store.

    ``cells`` maps raw column names to already token-nulled cells.
    """
    flags = [F.when(cell_fails(name, cells[name]), F.lit(name))
             for name in RAW_COLUMNS if name in cells]
    priced = ("list_price", "discount_percent", "cost_price")
    if all(name in cells for name in priced):
        oversized = oversized_amounts(*(parse_cell(name, cells[name]) for name in priced))
        flags += [F.when(too_large, F.lit(name)) for name, too_large in oversized.items()]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def typed_or_fail(name: str, cell: Column) -> Column:
    """Typed value of a cell, raising an error that fails the job if it does not type."""
    message = F.concat(F.lit(f"cannot load {name} value '"), cell, F.lit("'"))
    return F.when(cell_fails(name, cell), F.raise_error(message)).otherwise(
        parse_cell(name, cell))
