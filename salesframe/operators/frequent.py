"""Joins to a lookup table that stay balanced when a few keys hold most rows.

A shuffle sends all rows of a key to one task. Here the lookup says how often
each key occurs. Keys that hold more than a thousandth of all rows, of which
there are fewer than a thousand, are sent to every task; their rows are then
spread evenly, and only rare keys meet the lookup in a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_by_frequency(rows: DataFrame, lookup: DataFrame, keys: list[str], count: str,
                      share: int = 1_000) -> DataFrame:
    """``rows`` with the other columns of ``lookup``, or NULLs where it lacks the key.

    ``lookup`` has each combination of ``keys`` once, and in ``count`` how many
    rows hold it; that column is not returned. Both sides have the keys in the
    same types, and NULL keys match nothing. The lookup is kept in the checkpoint
    folder, since it is read more than once.
    """
    lookup = lookup.checkpoint()
    total = lookup.agg(F.sum(count)).first()[0] or 0
    frequent = F.col(count) * share > total
    found = F.struct(*(c for c in lookup.columns if c not in (*keys, count)))

    def keyed(part: DataFrame, name: str) -> DataFrame:
        return part.select(*(F.col(k).alias(f"{name}_{k}") for k in keys), found.alias(name))

    known = rows.join(F.broadcast(keyed(lookup.where(frequent), "_often")),
                      [F.col(k) == F.col(f"_often_{k}") for k in keys], "left")
    # Rows that are served already, or have no key, go wherever their own hash sends them.
    unserved = F.col("_often").isNull()
    for k in keys:
        unserved &= F.col(k).isNotNull()
    known = known.withColumn("_place", F.when(unserved, F.xxhash64(*keys)).otherwise(F.xxhash64(*rows.columns)))
    rare = keyed(lookup.where(~frequent), "_rare").withColumn("_rare_place", F.xxhash64(*(f"_rare_{k}" for k in keys)))
    joined = known.join(rare, [*(F.col(k) == F.col(f"_rare_{k}") for k in keys),
                               F.col("_place") == F.col("_rare_place"), F.col("_often").isNull()], "left")
    return joined.withColumn("_found", F.coalesce("_often", "_rare")).select(*rows.columns, "_found.*")
