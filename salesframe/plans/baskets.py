"""Products that are bought together.

Pairs are only worth counting among products that are frequent themselves, so
rare ones go first: at most a few thousand products can each be in one of a
thousand orders. Pairs are then formed inside orders, among frequent products
only, which keeps even an order with very many products small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.sources.tables import table_job

MIN_ORDERS_PER_THOUSAND = 1


def products_bought_together(fact: DataFrame, min_per_thousand: int = MIN_ORDERS_PER_THOUSAND) -> DataFrame:
    """Pairs of products in at least ``min_per_thousand`` of 1,000 orders, both ways round.

    ``confidence`` is the share of the first product's orders that hold the
    second too; ``lift`` is how many times more than if the two were
    independent. An order counts a product once, whatever its lines say; lines
    without an order or a product don't count.
    """
    baskets = (fact.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
               .select("order_id", "product_id").distinct().checkpoint())
    n = baskets.select("order_id").distinct().count()
    frequent = (baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
                .where(F.col("orders") * 1000 >= n * min_per_thousand))
    bought = baskets.join(frequent, "product_id")
    left = bought.select("order_id", F.col("product_id").alias("a"), F.col("orders").alias("n_a"))
    right = bought.select("order_id", F.col("product_id").alias("b"), F.col("orders").alias("n_b"))
    pairs = (left.join(right, "order_id").where("a < b").groupBy("a", "b", "n_a", "n_b")
             .agg(F.count(F.lit(1)).alias("together")).where(F.col("together") * 1000 >= n * min_per_thousand))
    both = F.array(F.struct(F.col("a").alias("p"), F.col("b").alias("q"), F.col("n_a").alias("n")),
                   F.struct(F.col("b").alias("p"), F.col("a").alias("q"), F.col("n_b").alias("n")))
    expected = F.col("n_a").cast("double") * F.col("n_b").cast("double")
    return pairs.select("together", (F.col("together") * F.lit(float(n)) / expected).alias("lift"),
                        F.explode(both).alias("pair")).select(
        F.col("pair.p").alias("product_id"), F.col("pair.q").alias("other_product_id"),
        F.col("together").alias("orders_together"), (F.col("together") / F.col("pair.n")).alias("confidence"), "lift")


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_fact WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT COUNT(DISTINCT order_id) AS n FROM b),
s AS (SELECT product_id, COUNT(*) AS orders FROM b GROUP BY 1),
p AS (SELECT x.product_id AS p, y.product_id AS q, COUNT(*) AS together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY 1, 2)
SELECT p, q, together, CAST(together AS DOUBLE) / s.orders, CAST(together AS DOUBLE) / s.orders / (o.orders / n.n)
FROM p JOIN s ON s.product_id = p JOIN s o ON o.product_id = q, n WHERE 1000 * together >= n.n
"""

products_bought_together_job = table_job(products_bought_together, "order_fact")
