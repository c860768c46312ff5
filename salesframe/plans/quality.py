"""Data-quality profiles of the raw extract and the loaded table.

Each profile is a single aggregation (or a distinct step and then one small
aggregation), so it reads its table once and shuffles only partial results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.functions.money import rounded_amounts
from salesframe.operators.aggregates import value_combinations
from salesframe.operators.cleaning import bind_raw_columns
from salesframe.schema import (FACT_COLUMNS, LABEL_COLUMNS, MISSING_TOKENS,
                               ORDER_LEVEL_FIELDS, RAW_COLUMNS)
from salesframe.sources.tables import table_job

NULL_TOKEN_LABEL = "(null)"


def _melt(df: DataFrame, columns: list[str], value: str = "value") -> DataFrame:
    """One row per (row, column): column_name and the cell as text."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", value)


def placeholder_profile(extract: DataFrame) -> DataFrame:
    """Cells per raw column holding each missing-value token; NULL cells as '(null)'."""
    cells = _melt(bind_raw_columns(extract), RAW_COLUMNS)
    v = F.col("value")
    tokens = cells.where(v.isNull() | v.isin(MISSING_TOKENS))
    return (tokens.groupBy("column_name", F.coalesce(v, F.lit(NULL_TOKEN_LABEL)).alias("token"))
                  .agg(F.count(F.lit(1)).alias("cells")))


def _tokens_sql() -> str:
    return ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


PLACEHOLDER_PROFILE_SQL = (
    "WITH m AS (" + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS v FROM order_extract"
                                       for c in RAW_COLUMNS) + ") "
    "SELECT column_name, COALESCE(v, '(null)') AS token, COUNT(*) AS cells FROM m "
    f"WHERE v IS NULL OR v IN ({_tokens_sql()}) GROUP BY 1, 2"
)


def duplicate_extract_lines(extract: DataFrame) -> DataFrame:
    """Raw lines occurring more than once (exact text, NULL equal to NULL), with their count."""
    raw = bind_raw_columns(extract)
    return (raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
               .where(F.col("copies") > 1))


DUPLICATE_EXTRACT_LINES_SQL = (
    f"SELECT {', '.join(RAW_COLUMNS)}, COUNT(*) AS copies FROM order_extract "
    f"GROUP BY ALL HAVING COUNT(*) > 1"
)


def null_profile(fact: DataFrame) -> DataFrame:
    """Row count and NULL count for every column of the fact table, one row per column."""
    counts = fact.agg(F.count(F.lit(1)).alias("rows"),
                      *[F.count_if(F.col(c).isNull()).alias(c) for c in FACT_COLUMNS])
    return counts.unpivot(["rows"], FACT_COLUMNS, "column_name", "nulls").select(
        "column_name", "rows", "nulls")


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT({c}) AS nulls FROM order_fact"
    for c in FACT_COLUMNS)


def _conflicts(fact: DataFrame, key: str, value: str) -> DataFrame:
    """Keys with at least two distinct values, from the distinct (key, value) pairs."""
    pairs = (fact.where(F.col(key).isNotNull() & F.col(value).isNotNull())
                 .groupBy(key, value).agg(F.count(F.lit(1)).alias("_n")))
    return (pairs.groupBy(key)
                 .agg(F.count(F.lit(1)).alias("_pairs"),
                      F.array_sort(F.collect_list(value)).alias("_values"),
                      F.sum("_n").alias("lines"))
                 .where(F.col("_pairs") > 1))


def state_region_conflicts(fact: DataFrame) -> DataFrame:
    """States filed under more than one region."""
    return _conflicts(fact, "state", "region").select(
        "state", F.col("_values").alias("regions"), "lines")


STATE_REGION_CONFLICTS_SQL = """
SELECT state, list_sort(list(DISTINCT region)) AS regions, COUNT(*) AS lines
FROM order_fact WHERE state IS NOT NULL AND region IS NOT NULL
GROUP BY state HAVING COUNT(DISTINCT region) > 1
"""


def product_category_conflicts(fact: DataFrame) -> DataFrame:
    """Products filed under more than one (category, sub-category) pair."""
    rows = fact.where(F.col("product_id").isNotNull() & F.col("category").isNotNull()
                      & F.col("sub_category").isNotNull())
    pairs = rows.groupBy("product_id", "category", "sub_category").agg(F.count(F.lit(1)).alias("_n"))
    return (pairs.groupBy("product_id")
                 .agg(F.count(F.lit(1)).alias("pairs"),
                      F.array_sort(F.array_distinct(F.collect_list("sub_category"))).alias("sub_categories"),
                      F.sum("_n").alias("lines"))
                 .where(F.col("pairs") > 1))


PRODUCT_CATEGORY_CONFLICTS_SQL = """
SELECT product_id, COUNT(DISTINCT (category, sub_category)) AS pairs,
       list_sort(list(DISTINCT sub_category)) AS sub_categories, COUNT(*) AS lines
FROM order_fact WHERE product_id IS NOT NULL AND category IS NOT NULL AND sub_category IS NOT NULL
GROUP BY product_id HAVING COUNT(DISTINCT (category, sub_category)) > 1
"""


def order_header_conflicts(fact: DataFrame) -> DataFrame:
    """Orders whose lines disagree on an order-level field; NULL counts as a value.

    A field disagrees when its non-NULL values differ (min < max) or when it
    has both NULL and non-NULL lines.
    """
    aggs = [F.sum("lines").alias("lines")]
    for f in ORDER_LEVEL_FIELDS:
        c = F.col(f)
        differ = (F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count(F.lit(1))))
        aggs.append(F.coalesce(differ, F.lit(False)).alias(f"_d_{f}"))
    per_order = value_combinations(fact, "order_id", ORDER_LEVEL_FIELDS).groupBy("order_id").agg(*aggs)
    fields = F.filter(F.array(*[F.when(F.col(f"_d_{f}"), F.lit(f)) for f in ORDER_LEVEL_FIELDS]),
                      lambda x: x.isNotNull())
    return (per_order.select("order_id", "lines", fields.alias("fields"))
                     .where(F.size("fields") > 0))


ORDER_HEADER_CONFLICTS_SQL = (
    "WITH g AS (SELECT order_id, COUNT(*) AS lines, "
    + ", ".join(f"COUNT(DISTINCT {f}) + CASE WHEN COUNT(*) > COUNT({f}) THEN 1 ELSE 0 END > 1 AS d_{f}"
                for f in ORDER_LEVEL_FIELDS)
    + " FROM order_fact WHERE order_id IS NOT NULL GROUP BY order_id), "
    "h AS (SELECT order_id, lines, list_filter(["
    + ", ".join(f"CASE WHEN d_{f} THEN '{f}' END" for f in ORDER_LEVEL_FIELDS)
    + "], lambda x: x IS NOT NULL) AS fields FROM g) SELECT * FROM h WHERE len(fields) > 0"
)


def derived_value_audit(fact: DataFrame) -> DataFrame:
    """Rows whose stored discount, sale price or profit disagree with a recomputation."""
    redo = rounded_amounts(F.col("list_price"), F.col("discount_percent"), F.col("cost_price"))
    return fact.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count_if(~F.col(c).eqNullSafe(redo[c])).alias(f"{c}_mismatch")
                      for c in ["discount", "sale_price", "profit"]])


DERIVED_VALUE_AUDIT_SQL = """
WITH r AS (SELECT *, round_even(list_price * discount_percent * 0.01, 2) AS d2,
                  round_even(list_price - list_price * discount_percent * 0.01, 2) AS s2,
                  round_even(list_price - list_price * discount_percent * 0.01 - cost_price, 2) AS p2
           FROM order_fact)
SELECT COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE discount IS DISTINCT FROM d2) AS discount_mismatch,
       COUNT(*) FILTER (WHERE sale_price IS DISTINCT FROM s2) AS sale_price_mismatch,
       COUNT(*) FILTER (WHERE profit IS DISTINCT FROM p2) AS profit_mismatch
FROM r
"""


def normal_form(value) -> F.Column:
    """Lower-cased letter by letter, trimmed, inner white-space runs made one space."""
    lowered = F.lower(F.translate(value, "Σİ", "σi"))
    return F.regexp_replace(F.regexp_replace(lowered, r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")


def label_values(fact: DataFrame, columns: list[str] = LABEL_COLUMNS) -> DataFrame:
    """(column_name, value, lines) for every value of the label columns."""
    cells = _melt(fact, columns).where(F.col("value").isNotNull())
    return cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("lines"))


def text_variant_groups(fact: DataFrame, columns: list[str] = LABEL_COLUMNS) -> DataFrame:
    """Label values that differ only in case or spacing, grouped by their normal form."""
    groups = label_values(fact, columns).groupBy("column_name", normal_form(F.col("value")).alias("normal_form")).agg(
        F.array_sort(F.collect_list("value")).alias("variants"),
        F.sum("lines").alias("lines"))
    return groups.where(F.size("variants") > 1)


TEXT_VARIANT_GROUPS_SQL = (
    "WITH m AS (UNPIVOT (SELECT " + ", ".join(LABEL_COLUMNS) + " FROM order_fact) ON COLUMNS(*) "
    "INTO NAME column_name VALUE v), "
    "n AS (SELECT column_name, v, regexp_replace(regexp_replace(lower(v), '^\\s+|\\s+$', '', 'g'), "
    "'\\s+', ' ', 'g') AS normal_form FROM m) "
    "SELECT column_name, normal_form, list_sort(list(DISTINCT v)) AS variants, COUNT(*) AS lines "
    "FROM n GROUP BY 1, 2 HAVING COUNT(DISTINCT v) > 1"
)

placeholder_profile_job = table_job(placeholder_profile, "order_extract")
duplicate_extract_lines_job = table_job(duplicate_extract_lines, "order_extract")
null_profile_job = table_job(null_profile, "order_fact")
state_region_conflicts_job = table_job(state_region_conflicts, "order_fact")
product_category_conflicts_job = table_job(product_category_conflicts, "order_fact")
order_header_conflicts_job = table_job(order_header_conflicts, "order_fact")
derived_value_audit_job = table_job(derived_value_audit, "order_fact")
text_variant_groups_job = table_job(text_variant_groups, "order_fact")
