"""Summary tables of the named measures at several groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.functions import measures as M
from salesframe.functions.dates import month_of, year_of
from salesframe.sources.tables import table_job

_MEASURES_SELECT = """
  SUM(sale_price) AS total_sales, SUM(profit) AS total_profit,
  COUNT(DISTINCT order_id) + CASE WHEN COUNT(*) FILTER (WHERE order_id IS NULL) > 0 THEN 1 ELSE 0 END AS total_orders,
  SUM(quantity) AS total_quantity,
  CAST(SUM(profit) AS DOUBLE) / NULLIF(CAST(SUM(sale_price) AS DOUBLE), 0) AS profit_margin,
  CAST(SUM(sale_price) AS DOUBLE) / NULLIF(COUNT(DISTINCT order_id)
      + CASE WHEN COUNT(*) FILTER (WHERE order_id IS NULL) > 0 THEN 1 ELSE 0 END, 0) AS avg_order_value
"""
_YEARS_SELECT = """
  SUM(sale_price) FILTER (WHERE year(order_date) = 2022) AS sales_2022,
  SUM(sale_price) FILTER (WHERE year(order_date) = 2023) AS sales_2023,
  CAST(COALESCE(SUM(sale_price) FILTER (WHERE year(order_date) = 2023)
                - SUM(sale_price) FILTER (WHERE year(order_date) = 2022),
                SUM(sale_price) FILTER (WHERE year(order_date) = 2023),
                -SUM(sale_price) FILTER (WHERE year(order_date) = 2022)) AS DOUBLE)
    / NULLIF(CAST(SUM(sale_price) FILTER (WHERE year(order_date) = 2022) AS DOUBLE), 0) AS yoy_growth
"""


def kpi_measures(fact: DataFrame) -> DataFrame:
    """All nine named measures over the whole table, in one row."""
    return fact.agg(*M.all_measures())


KPI_MEASURES_SQL = "SELECT " + _MEASURES_SELECT + "," + _YEARS_SELECT + " FROM order_fact"


def measures_by_region_category(fact: DataFrame) -> DataFrame:
    """The nine measures for every region and category pair present."""
    return fact.groupBy("region", "category").agg(*M.all_measures())


MEASURES_BY_REGION_CATEGORY_SQL = ("SELECT region, category, " + _MEASURES_SELECT + "," + _YEARS_SELECT
                                   + " FROM order_fact GROUP BY region, category")


def monthly_kpis(fact: DataFrame) -> DataFrame:
    """Sales, profit, orders, quantity, margin and order value per year and month."""
    d = F.col("order_date")
    return fact.groupBy(year_of(d).alias("order_year"), month_of(d).alias("month_number")).agg(
        M.total_sales().alias("total_sales"), M.total_profit().alias("total_profit"),
        M.total_orders().alias("total_orders"), M.total_quantity().alias("total_quantity"),
        M.profit_margin().alias("profit_margin"), M.avg_order_value().alias("avg_order_value"))


MONTHLY_KPIS_SQL = ("SELECT CAST(year(order_date) AS INTEGER) AS order_year, "
                    "CAST(month(order_date) AS INTEGER) AS month_number, "
                    + _MEASURES_SELECT + " FROM order_fact GROUP BY 1, 2")


def order_totals(fact: DataFrame) -> DataFrame:
    """One summary row per order; all NULL-id lines together form one row."""
    return fact.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("sale_price").alias("sales"),
        F.sum("profit").alias("profit"),
        F.count_distinct("product_id").alias("products"),
        F.min("order_date").alias("first_order_date"))


ORDER_TOTALS_SQL = """
SELECT order_id, COUNT(*) AS lines, SUM(quantity) AS quantity, SUM(sale_price) AS sales,
       SUM(profit) AS profit, COUNT(DISTINCT product_id) AS products, MIN(order_date) AS first_order_date
FROM order_fact GROUP BY order_id
"""


def order_count_by_region(fact: DataFrame) -> DataFrame:
    """Distinct orders per region, skipping a NULL order id and counting it once."""
    return fact.groupBy("region").agg(
        F.count_distinct("order_id").alias("orders_skip_null"),
        M.total_orders().alias("orders_null_once"))


ORDER_COUNT_BY_REGION_SQL = """
SELECT region, COUNT(DISTINCT order_id) AS orders_skip_null,
       COUNT(DISTINCT order_id) + CASE WHEN COUNT(*) FILTER (WHERE order_id IS NULL) > 0 THEN 1 ELSE 0 END
         AS orders_null_once
FROM order_fact GROUP BY region
"""


def yoy_by_state(fact: DataFrame) -> DataFrame:
    """Base- and compare-year sales per state, their difference and growth ratio."""
    sums = fact.groupBy("state").agg(M.sales_in_year(2022).alias("sales_2022"),
                                     M.sales_in_year(2023).alias("sales_2023"))
    growth = F.coalesce(F.col("sales_2023") - F.col("sales_2022"), F.col("sales_2023"),
                        -F.col("sales_2022"))
    return sums.select("state", "sales_2022", "sales_2023",
                       growth.cast("decimal(21,2)").alias("growth"),
                       M.growth_ratio(F.col("sales_2023"), F.col("sales_2022")).alias("yoy_growth"))


YOY_BY_STATE_SQL = """
WITH s AS (
  SELECT state,
         SUM(sale_price) FILTER (WHERE year(order_date) = 2022) AS sales_2022,
         SUM(sale_price) FILTER (WHERE year(order_date) = 2023) AS sales_2023
  FROM order_fact GROUP BY state)
SELECT state, sales_2022, sales_2023, COALESCE(sales_2023 - sales_2022, sales_2023, -sales_2022) AS growth,
       CAST(COALESCE(sales_2023 - sales_2022, sales_2023, -sales_2022) AS DOUBLE)
         / NULLIF(CAST(sales_2022 AS DOUBLE), 0) AS yoy_growth
FROM s
"""

kpi_measures_job = table_job(kpi_measures, "order_fact")
measures_by_region_category_job = table_job(measures_by_region_category, "order_fact")
monthly_kpis_job = table_job(monthly_kpis, "order_fact")
order_totals_job = table_job(order_totals, "order_fact")
order_count_by_region_job = table_job(order_count_by_region, "order_fact")
yoy_by_state_job = table_job(yoy_by_state, "order_fact")
