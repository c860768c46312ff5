"""What the text operators share: white space, words and lower case as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def whole(text: Column) -> Column:
    """The text, with a missing one as the empty text."""
    return F.coalesce(text, F.lit(""))


def strip(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other letter stays as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column) -> Column:
    """Runs of anything but white space; none in a blank text."""
    bare = strip(text)
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, "[ \\t-\\r]+"))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it, inside lambdas too."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def with_settled(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Add a column whose parts can be filtered on at no extra cost.

    Spark moves a filter below the column it tests by repeating what computes
    that column, at every place where it is used. It leaves filters on
    exploded values where they are, so the column passes through an array of one.
    """
    return df.select("*", F.explode_outer(F.array(column)).alias(name))
