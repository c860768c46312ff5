"""Approximate aggregates for dashboards over very large tables.

Each uses a mergeable sketch that Spark combines map-side, so the shuffle
carries one small sketch per group and partition instead of the raw values:
HyperLogLog++ for distinct counts and the Greenwald-Khanna summary behind
percentile_approx for quantiles. Counts reported as exact are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.sources.tables import table_job

# Relative standard deviation of the distinct-count sketch: 1%, so a 5%
# error is five standard deviations away.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_orders_by_state(fact: DataFrame) -> DataFrame:
    """Approximate distinct non-NULL orders per state."""
    return fact.groupBy("state").agg(
        F.approx_count_distinct("order_id", DISTINCT_RSD).alias("approx_orders"))


APPROX_DISTINCT_ORDERS_BY_STATE_SQL = """
SELECT state, COUNT(DISTINCT order_id) AS approx_orders FROM order_fact GROUP BY state
"""


def approx_profit_quantiles(fact: DataFrame) -> DataFrame:
    """Approximate quartiles and 95th percentile of line profit per category."""
    q = F.percentile_approx("profit", [0.25, 0.5, 0.75, 0.95], QUANTILE_ACCURACY)
    agg = (fact.where(F.col("profit").isNotNull())
               .groupBy("category")
               .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return agg.select("category", "n", *[F.col("_q")[i].cast("decimal(10,2)").alias(name)
                                         for i, name in enumerate(["p25", "p50", "p75", "p95"])])


def approx_median_order_value(fact: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of order value across orders."""
    orders = (fact.where(F.col("order_id").isNotNull())
                  .groupBy("order_id").agg(F.sum("sale_price").alias("value"))
                  .where(F.col("value").isNotNull()))
    q = F.percentile_approx("value", [0.5, 0.9], QUANTILE_ACCURACY)
    agg = orders.agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("n", F.col("_q")[0].cast("decimal(20,2)").alias("median_value"),
                      F.col("_q")[1].cast("decimal(20,2)").alias("p90_value"))


def approx_top_products(fact: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Products holding at least ``min_share`` of all sales.

    Per-product sums are combined map-side before the shuffle, so the
    exchange carries one partial sum per product and partition; the grand
    total is a scalar subquery.
    """
    sales = fact.groupBy("product_id").agg(F.sum("sale_price").alias("s"))
    grand = fact.agg(F.sum("sale_price")).scalar()
    heavy = sales.where(F.col("product_id").isNotNull() & (F.col("s") >= grand * F.lit(min_share)))
    return heavy.select("product_id", F.col("s").cast("double").alias("approx_sales"))


APPROX_TOP_PRODUCTS_SQL = """
WITH s AS (SELECT product_id, SUM(sale_price) AS s FROM order_fact WHERE product_id IS NOT NULL GROUP BY 1)
SELECT product_id, CAST(s AS DOUBLE) AS approx_sales FROM s
WHERE s >= 0.02 * (SELECT SUM(sale_price) FROM order_fact)
"""

approx_distinct_orders_by_state_job = table_job(approx_distinct_orders_by_state, "order_fact")
approx_profit_quantiles_job = table_job(approx_profit_quantiles, "order_fact")
approx_median_order_value_job = table_job(approx_median_order_value, "order_fact")
approx_top_products_job = table_job(approx_top_products, "order_fact")
