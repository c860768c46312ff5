"""Top-k and ranking.

Ranking always runs after aggregation, on one row per ranked member. The
per-group forms filter on the rank right after the window, which Spark turns
into a partial WindowGroupLimit before the shuffle, so only k rows per group
and input partition cross the network, however large a group is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def top_n(df: DataFrame, value: str, n: int, tiebreak: list[str] = ()) -> DataFrame:
    """At most ``n`` rows with the highest ``value``; NULL ranks lowest.

    ``tiebreak`` columns, ascending, make the choice among equal values
    repeatable. Planned as a TakeOrderedAndProject: each partition keeps its
    own top n, then one task merges them.
    """
    order = [F.col(value).desc_nulls_last()] + [c.asc_nulls_first() for c in _cols(tiebreak)]
    return df.orderBy(*order).limit(n)


def top_n_per_group(df: DataFrame, group: list[str], value: str, n: int,
                    tiebreak: list[str] = (), rank_name: str = "rn") -> DataFrame:
    """At most ``n`` rows per group, numbered 1..n by ``value`` descending."""
    order = [F.col(value).desc_nulls_last()] + [c.asc_nulls_first() for c in _cols(tiebreak)]
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def rank_per_group(df: DataFrame, group: list[str], value: str, max_rank: int,
                   rank_name: str = "rn") -> DataFrame:
    """Rows whose rank is at most ``max_rank``, ties all kept.

    A member's rank is 1 plus the number of members of its group with a
    strictly greater value, where a NULL value compares as 0.
    """
    key = F.coalesce(F.col(value), F.lit(0))
    w = Window.partitionBy(*group).orderBy(key.desc()) if group else Window.orderBy(key.desc())
    return df.withColumn(rank_name, F.rank().over(w)).where(F.col(rank_name) <= max_rank)


def top_n_with_ties(df: DataFrame, value: str, n: int, rank_name: str = "rn") -> DataFrame:
    """Members ranked n or better overall, keeping every tie at the boundary."""
    return rank_per_group(df, [], value, n, rank_name)
