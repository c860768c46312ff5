"""Opt-in loose comparison of label columns.

Every job compares text exactly, so 'Texas', 'TEXAS' and 'Texas ' are three
states. Where a report should treat such variants as one, collate the label
columns first: grouping, joining and ranking then ignore case and trailing
spaces, in the JVM, with no extra pass over the data. Inner spacing
differences ('Home  Office') are not merged; ``text_variant_groups`` lists
every variant group so they can be fixed at the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOOSE_COLLATION = "UTF8_LCASE_RTRIM"


def loose(column: Column | str) -> Column:
    """The label compared without regard to case or trailing spaces."""
    return F.collate(F.col(column) if isinstance(column, str) else column, LOOSE_COLLATION)


def with_loose_labels(df: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with the named label columns collated loosely."""
    return df.withColumns({c: loose(c) for c in columns})
