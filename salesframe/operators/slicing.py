"""Saved slicer selections applied to many views at once.

A view selects order years, regions and categories; an empty or NULL list
leaves that field unfiltered, and a line passes when each filtered field's
value is in its list. Instead of pairing every view with every line, each
view is exploded into the value combinations it accepts, with a wildcard for
an unfiltered field, and each line emits one key per filter pattern (which of
the three fields are filtered). A hash join on those keys then matches every
line with exactly the views it passes. Jobs first sum up the lines per cell (a
year, region and category), so views only ever meet cells; orders, which may lie
in several cells, are counted per set of cells (``orders_by_cells``).
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ["year", "region", "category"]
_LISTS = {"year": "years", "region": "regions", "category": "categories"}


def slice_orders(fact: DataFrame, years: list[int] | None = None, regions: list[str] | None = None,
                 categories: list[str] | None = None) -> DataFrame:
    """Lines passing one slicer selection: any of the values within a field, all fields.

    An empty or missing list leaves the field unfiltered. Years become date
    ranges on order_date, so Parquet statistics and year partitions prune.
    """
    out = fact
    if years:
        d = F.col("order_date")
        ranges = [(d >= F.lit(f"{y:04d}-01-01").cast("date")) & (d < F.lit(f"{y + 1:04d}-01-01").cast("date"))
                  for y in sorted(set(years))]
        cond = ranges[0]
        for r in ranges[1:]:
            cond = cond | r
        out = out.where(cond)
    if regions:
        out = out.where(F.col("region").isin(list(regions)))
    if categories:
        out = out.where(F.col("category").isin(list(categories)))
    return out


def _filtered(views: DataFrame, field: str) -> Column:
    lst = F.col(_LISTS[field])
    return lst.isNotNull() & (F.size(lst) > 0)


def view_keys(views: DataFrame, fields: list[str] = FIELDS) -> DataFrame:
    """(view_id, pattern, key per field) rows: every combination a view accepts.

    ``pattern`` is a bit mask of the filtered fields; an unfiltered field's
    key is NULL. Duplicate list entries are removed first, so a line matches
    a view at most once. NULL list entries match nothing.
    """
    pattern = sum((F.when(_filtered(views, f), F.lit(1 << i)).otherwise(F.lit(0))
                   for i, f in enumerate(fields)), F.lit(0))
    out = views.select("view_id", pattern.alias("pattern"),
                       *[F.col(_LISTS[f]) for f in fields])
    for f in fields:
        values = F.array_distinct(F.filter(F.col(_LISTS[f]), lambda x: x.isNotNull()))
        out = out.withColumn(
            f"k_{f}", F.explode_outer(F.when(F.size(values) > 0, values)))
        out = out.where(F.col(_LISTS[f]).isNull() | (F.size(F.col(_LISTS[f])) == 0)
                        | F.col(f"k_{f}").isNotNull())
    return out.select("view_id", "pattern", *[F.col(f"k_{f}").cast(_key_type(f)).alias(f"k_{f}")
                                              for f in fields])


def _key_type(field: str) -> str:
    return "int" if field == "year" else "string"


def line_keys(lines: DataFrame, fields: list[str] = FIELDS) -> DataFrame:
    """Each line once per filter pattern, with the filtered fields' values as keys."""
    patterns = []
    for bits in product([0, 1], repeat=len(fields)):
        mask = sum(b << i for i, b in enumerate(bits))
        keys = [F.col(f) if b else F.lit(None) for f, b in zip(fields, bits)]
        patterns.append(F.struct(F.lit(mask).alias("pattern"),
                                 *[k.cast(_key_type(f)).alias(f"k_{f}") for f, k in zip(fields, keys)]))
    return lines.withColumn("_pk", F.explode(F.array(*patterns))).select("*", "_pk.*").drop("_pk")


def match_views(lines: DataFrame, views: DataFrame, fields: list[str] = FIELDS) -> DataFrame:
    """Lines joined to every view they pass; adds ``view_id``.

    ``lines`` must carry the columns named in ``fields`` (``year``,
    ``region``, ``category``). A NULL field value never matches a filtered
    field.
    """
    keys = ["pattern"] + [f"k_{f}" for f in fields]
    vk = view_keys(views, fields)
    lk = line_keys(lines, fields)
    cond = [lk[k].eqNullSafe(vk[k]) for k in keys]
    joined = lk.join(vk, cond)
    return joined.drop(*[vk[k] for k in keys]).drop(*keys)


def orders_by_cells(lines: DataFrame, fields: list[str] = FIELDS) -> DataFrame:
    """(cells, orders): how many orders have lines in exactly this set of cells.

    Lines without an order id count as one order. A cell is a struct of
    ``fields``; there are few of them, so a set stays small however long the
    order, and far fewer sets than orders.
    """
    sets = lines.groupBy("order_id").agg(F.array_sort(F.collect_set(F.struct(*fields))).alias("cells"))
    return sets.groupBy("cells").agg(F.count(F.lit(1)).alias("orders"))


def drop_filter(views: DataFrame, field: str) -> DataFrame:
    """The same views with one field left unfiltered."""
    return views.withColumn(_LISTS[field], F.lit(None).cast(views.schema[_LISTS[field]].dataType))
