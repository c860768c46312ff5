"""Repairs of the loaded order-line table: one spelling per label, and missing values that other lines know."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salesframe.operators.aggregates import value_combinations
from salesframe.plans.loads import retail_location
from salesframe.plans.quality import label_values, normal_form
from salesframe.schema import FACT_COLUMNS, LABEL_COLUMNS, ORDER_LEVEL_FIELDS
from salesframe.session import data_key, work_dir
from salesframe.sources.sinks import LoadReport, replace_table
from salesframe.sources.tables import read_table, store_lookup

PRODUCT_LEVEL_FIELDS = ["category", "sub_category"]
log = logging.getLogger("salesframe.upkeep")


def standardize_labels(fact: DataFrame, scratch: str, columns: list[str] = LABEL_COLUMNS) -> DataFrame:
    """Replace each label by the most frequent spelling among those that differ only in case or spacing.

    Of equally frequent spellings the first in code-point order wins. Only the
    spellings that lose are looked up, from a small table kept under ``scratch``.
    """
    values = label_values(fact, columns)
    elected = values.withColumn("form", normal_form(F.col("value"))).groupBy("column_name", "form").agg(
        F.min(F.struct((-F.col("lines")).alias("rarity"), F.col("value"))).alias("best"),
        F.collect_list("value").alias("spellings"))
    replaced = store_lookup(elected.where(F.size("spellings") > 1).select(
        "column_name", F.explode("spellings").alias("spelling"), F.col("best.value").alias("standard"))
        .where("spelling <> standard"), scratch)
    out = fact
    for c in columns:
        own = replaced.where(F.col("column_name") == c).select(F.col("spelling").alias(c), "standard")
        out = out.join(own, c, "left").withColumn(c, F.coalesce("standard", c)).drop("standard")
    return out.select(*fact.columns)


LABEL_STANDARDIZATION_SQL = "WITH " + ", ".join(
    f"{c}_n AS (SELECT {c} AS v, COUNT(*) AS n, regexp_replace(regexp_replace(lower({c}), '^\\s+|\\s+$', '', 'g'), "
    f"'\\s+', ' ', 'g') AS form FROM order_fact WHERE {c} IS NOT NULL GROUP BY 1), "
    f"{c}_s AS (SELECT v, FIRST_VALUE(v) OVER (PARTITION BY form ORDER BY n DESC, v) AS s FROM {c}_n)"
    for c in LABEL_COLUMNS) + " SELECT " + ", ".join(
    f"{c}_s.s AS {c}" if c in LABEL_COLUMNS else f"f.{c}" for c in FACT_COLUMNS) + " FROM order_fact f " + " ".join(
    f"LEFT JOIN {c}_s ON {c}_s.v = f.{c}" for c in LABEL_COLUMNS)


def _agreed(fact: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Per key, the value of each field that some line lacks and all others agree on."""
    def known(c: str) -> Column:
        return F.when((F.min(c) == F.max(c)) & (F.count(c) < F.count(F.lit(1))), F.min(c)).alias(f"known_{c}")

    return (value_combinations(fact, key, fields).groupBy(key).agg(*map(known, fields))
            .where(F.coalesce(*(F.col(f"known_{c}").cast("string") for c in fields)).isNotNull()))


def recover_missing(fact: DataFrame) -> DataFrame:
    """Fill missing order and product fields from other lines of the same order or product, where these agree.

    Adds ``recovered``, the names of the fields filled. Only lines that lack
    something take part in the joins.
    """
    fields = ORDER_LEVEL_FIELDS + PRODUCT_LEVEL_FIELDS
    lacks = F.greatest(*(F.col(c).isNull() for c in fields))
    found = (fact.where(lacks).join(_agreed(fact, "order_id", ORDER_LEVEL_FIELDS), "order_id", "left")
             .join(_agreed(fact, "product_id", PRODUCT_LEVEL_FIELDS), "product_id", "left"))
    recovered = F.array_compact(F.array(*(
        F.when(F.col(c).isNull() & F.col(f"known_{c}").isNotNull(), F.lit(c)) for c in fields)))
    filled = found.select(*[F.coalesce(c, f"known_{c}").alias(c) if c in fields else F.col(c) for c in fact.columns],
                          recovered.alias("recovered"))
    return fact.where(~lacks).withColumn("recovered", F.array().cast("array<string>")).unionByName(filled)


MISSING_VALUE_RECOVERY_SQL = (
    "WITH o AS (SELECT order_id, " + ", ".join(
        f"CASE WHEN COUNT(DISTINCT {c}) = 1 THEN MIN({c}) END AS {c}" for c in ORDER_LEVEL_FIELDS)
    + " FROM order_fact GROUP BY 1), p AS (SELECT product_id, " + ", ".join(
        f"CASE WHEN COUNT(DISTINCT {c}) = 1 THEN MIN({c}) END AS {c}" for c in PRODUCT_LEVEL_FIELDS)
    + " FROM order_fact GROUP BY 1) SELECT " + ", ".join(
        f"COALESCE(f.{c}, o.{c})" if c in ORDER_LEVEL_FIELDS else f"COALESCE(f.{c}, p.{c})"
        if c in PRODUCT_LEVEL_FIELDS else f"f.{c}" for c in FACT_COLUMNS)
    + " FROM order_fact f LEFT JOIN o ON o.order_id = f.order_id LEFT JOIN p ON p.product_id = f.product_id")


def load_recovered(fact: DataFrame, table: str, location: str, database_location: str | None = None) -> LoadReport:
    """Replace ``table`` by ``fact`` with missing values recovered.

    The report's metrics say for each field how many values were ``filled_``
    and how many stay ``missing_``.
    """
    fields, seen = ORDER_LEVEL_FIELDS + PRODUCT_LEVEL_FIELDS, Observation("recovered")
    filled = recover_missing(fact).observe(
        seen, *[F.count_if(F.array_contains("recovered", c)).alias(f"filled_{c}") for c in fields],
        *[F.count_if(F.col(c).isNull()).alias(f"missing_{c}") for c in fields])
    report = replace_table(filled.select(*fact.columns), table, location, database_location=database_location)
    report.metrics |= seen.get
    log.info("recovered values in %s: %s", table, report.metrics)
    return report


def label_standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the loaded table by itself with one spelling per label; return it."""
    table = f"retail.orders_standardized_{data_key(data_dir)}"
    location = work_dir(spark, "tables", table)
    fact = read_table(spark, data_dir, "order_fact")
    replace_table(standardize_labels(fact, f"{location}_spellings"), table, location,
                  database_location=retail_location(spark))
    return spark.table(table)


def missing_value_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the loaded table by itself with missing values recovered; return it."""
    table = f"retail.orders_recovered_{data_key(data_dir)}"
    load_recovered(read_table(spark, data_dir, "order_fact"), table, work_dir(spark, "tables", table),
                   retail_location(spark))
    return spark.table(table)
