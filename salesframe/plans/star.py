"""The wide order-line table as products, places and lines, linked by keys.

A combination of product or place columns gets a number when it first appears and
keeps it in every later load; NULL is a value like any other. Only the two small
tables are read to look keys up, and the wide table is never grouped.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.operators.ordering import global_order
from salesframe.plans.loads import retail_location
from salesframe.schema import FACT_COLUMNS
from salesframe.session import data_key, work_dir
from salesframe.sources.sinks import replace_table, table_exists
from salesframe.sources.tables import read_table

PRODUCT_COLUMNS = ["product_id", "category", "sub_category"]
PLACE_COLUMNS = ["country", "city", "state", "postal_code", "region"]
LINE_COLUMNS = [c for c in FACT_COLUMNS if c not in PRODUCT_COLUMNS + PLACE_COLUMNS]


@dataclass
class StarTables:
    """The catalog names of the three tables."""
    products: str
    places: str
    lines: str


def _same(a: DataFrame, b: DataFrame, columns: list[str]):
    return reduce(lambda x, y: x & y, (a[c].eqNullSafe(b[c]) for c in columns))


def extend_dimension(fact: DataFrame, table: str, columns: list[str], key: str, location: str,
                     database_location: str | None = None) -> DataFrame:
    """Add the combinations of ``columns`` that ``table`` lacks, numbered on from its last key; returns the table."""
    spark = fact.sparkSession
    found = fact.select(*columns).distinct()
    if table_exists(spark, table):
        known = spark.table(table)
        found = found.join(known, _same(found, known, columns), "left_anti").checkpoint()
        if found.isEmpty():
            return known
        last = known.agg(F.max(key)).first()[0] or 0
    else:
        known, last = None, 0
    new = global_order(found, [F.col(c) for c in columns]).select(
        (F.col("g_row_number") + last).cast("bigint").alias(key), *columns)
    replace_table(new if known is None else known.unionByName(new), table, f"{location}/{key}",
                  database_location=database_location)
    return spark.table(table)


def load_star(fact: DataFrame, tables: StarTables, location: str, database_location: str | None = None) -> DataFrame:
    """Load all three tables from the wide one; returns the lines joined back to both others.

    A rerun with the same lines leaves all keys and row counts as they are. A
    failed run may leave new products or places behind, which the next one uses.
    """
    products = extend_dimension(fact, tables.products, PRODUCT_COLUMNS, "product_key", location, database_location)
    places = extend_dimension(fact, tables.places, PLACE_COLUMNS, "place_key", location, database_location)
    lines = (fact.join(products, _same(fact, products, PRODUCT_COLUMNS)).join(places, _same(fact, places, PLACE_COLUMNS))
             .select(*[fact[c] for c in LINE_COLUMNS], "product_key", "place_key"))
    replace_table(lines, tables.lines, f"{location}/lines", database_location=database_location)
    return read_star(fact.sparkSession, tables)


def read_star(spark: SparkSession, tables: StarTables) -> DataFrame:
    """The wide table again, with the keys at its end."""
    return (spark.table(tables.lines).join(spark.table(tables.products), "product_key")
            .join(spark.table(tables.places), "place_key").select(*FACT_COLUMNS, "product_key", "place_key"))


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split ``order_fact`` of a data folder; return its lines with their keys."""
    names = StarTables(*(f"retail.{t}_{data_key(data_dir)}" for t in ("products", "places", "lines")))
    return load_star(read_table(spark, data_dir, "order_fact"), names, work_dir(spark, "star", data_key(data_dir)),
                     retail_location(spark))
