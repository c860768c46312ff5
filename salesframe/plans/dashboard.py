"""Dashboard datasets: the calculated tables and the data behind each visual.

Nothing here is rounded. Rankings follow the dashboard's rule: a member's
rank is 1 plus the number of members with strictly greater sales, so ties
share a rank and all of them are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesframe.functions import measures as M
from salesframe.functions.dates import month_name, month_of, year_of
from salesframe.functions.money import null_aware_difference, safe_divide
from salesframe.operators.aggregates import pivot_to_map
from salesframe.operators.ranking import rank_per_group, top_n_with_ties
from salesframe.operators.slicing import FIELDS, drop_filter, match_views, orders_by_cells
from salesframe.schema import BASE_YEAR, COMPARE_YEAR
from salesframe.sources.tables import table_job

BLANK_LABEL = "(Blank)"
# Type of a sum of sale prices: what SUM gives over decimal(10,2) lines.
SALES_TYPE = "decimal(20,2)"


def ranked_products_per_region(fact: DataFrame, max_rank: int = 5) -> DataFrame:
    """Products ranked ``max_rank`` or better by sales within each region."""
    sales = fact.groupBy("region", "product_id").agg(F.sum("sale_price").alias("sales"))
    ranked = rank_per_group(sales, ["region"], "sales", max_rank)
    return ranked.select("region", "product_id", "sales", F.col("rn").cast("int"))


RANKED_PRODUCTS_PER_REGION_SQL = """
WITH s AS (SELECT region, product_id, SUM(sale_price) AS sales FROM order_fact GROUP BY 1, 2),
r AS (SELECT *, RANK() OVER (PARTITION BY region ORDER BY COALESCE(sales, 0) DESC) AS rn FROM s)
SELECT region, product_id, sales, CAST(rn AS INTEGER) AS rn FROM r WHERE rn <= 5
"""


def peak_months_per_category(fact: DataFrame) -> DataFrame:
    """Every year and month tied for a category's highest monthly sales."""
    d = F.col("order_date")
    monthly = (fact.groupBy("category", year_of(d).alias("order_year"), month_name(d).alias("month"))
                   .agg(F.sum("sale_price").alias("month_sales")))
    peaks = rank_per_group(monthly, ["category"], "month_sales", 1)
    return peaks.select("category", "order_year", "month", "month_sales", F.col("rn").cast("int"))


PEAK_MONTHS_PER_CATEGORY_SQL = """
WITH s AS (SELECT category, CAST(year(order_date) AS INTEGER) AS order_year,
                  strftime(order_date, '%b') AS month, SUM(sale_price) AS month_sales
           FROM order_fact GROUP BY 1, 2, 3),
r AS (SELECT *, RANK() OVER (PARTITION BY category ORDER BY COALESCE(month_sales, 0) DESC) AS rn FROM s)
SELECT category, order_year, month, month_sales, CAST(rn AS INTEGER) AS rn FROM r WHERE rn = 1
"""


def subcategory_growth_table(fact: DataFrame, base_year: int = BASE_YEAR,
                             compare_year: int = COMPARE_YEAR) -> DataFrame:
    """Base- and compare-year sales per sub-category; an absent year stays NULL."""
    base, comp = f"sales_{base_year}", f"sales_{compare_year}"
    sums = fact.groupBy("sub_category").agg(M.sales_in_year(base_year).alias(base),
                                            M.sales_in_year(compare_year).alias(comp))
    growth = null_aware_difference(F.col(comp), F.col(base)).cast("decimal(21,2)")
    return (sums.select("sub_category", base, comp, growth.alias("growth"))
                .orderBy(F.col("growth").desc_nulls_last(), F.col("sub_category").asc_nulls_first()))


SUBCATEGORY_GROWTH_TABLE_SQL = """
WITH s AS (
  SELECT sub_category,
         SUM(sale_price) FILTER (WHERE year(order_date) = 2022) AS sales_2022,
         SUM(sale_price) FILTER (WHERE year(order_date) = 2023) AS sales_2023
  FROM order_fact GROUP BY sub_category)
SELECT sub_category, sales_2022, sales_2023,
       COALESCE(sales_2023 - sales_2022, sales_2023, -sales_2022) AS growth
FROM s ORDER BY growth DESC NULLS LAST, sub_category NULLS FIRST
"""


def top_products_with_ties(fact: DataFrame, n: int = 10) -> DataFrame:
    """Top n products by sales, keeping every product tied at the boundary."""
    sales = (fact.groupBy("product_id").agg(F.sum("sale_price").alias("total_sales"))
                 .where(F.col("total_sales").isNotNull()))
    return top_n_with_ties(sales, "total_sales", n).select("product_id", "total_sales")


TOP_PRODUCTS_WITH_TIES_SQL = """
WITH s AS (SELECT product_id, SUM(sale_price) AS total_sales FROM order_fact
           GROUP BY product_id HAVING SUM(sale_price) IS NOT NULL)
SELECT product_id, total_sales FROM s
WHERE (SELECT COUNT(*) FROM s AS g WHERE g.total_sales > s.total_sales) < 10
"""


def month_year_matrix(fact: DataFrame) -> DataFrame:
    """Sales by calendar month in rows and order year in a map, empty cells absent."""
    d = F.col("order_date")
    dated = (fact.where(d.isNotNull())
                 .withColumn("month", month_name(d))
                 .withColumn("month_number", month_of(d)))
    return (pivot_to_map(dated, ["month", "month_number"], year_of(d), F.sum("sale_price"), "sales_by_year")
            .orderBy("month_number"))


MONTH_YEAR_MATRIX_SQL = """
WITH c AS (SELECT strftime(order_date, '%b') AS month, CAST(month(order_date) AS INTEGER) AS month_number,
                  CAST(year(order_date) AS INTEGER) AS y, SUM(sale_price) AS s
           FROM order_fact WHERE order_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT month, month_number,
       map_from_entries(list({'k': y, 'v': s} ORDER BY y) FILTER (WHERE s IS NOT NULL)) AS sales_by_year
FROM c GROUP BY 1, 2 ORDER BY month_number
"""


def segment_ship_mode_matrix(fact: DataFrame) -> DataFrame:
    """Sales by segment in rows and ship mode in a map; a NULL ship mode is '(Blank)'."""
    key = F.coalesce(F.col("ship_mode"), F.lit(BLANK_LABEL))
    return pivot_to_map(fact, ["segment"], key, F.sum("sale_price"), "sales_by_ship_mode")


SEGMENT_SHIP_MODE_MATRIX_SQL = """
WITH c AS (SELECT segment, COALESCE(ship_mode, '(Blank)') AS k, SUM(sale_price) AS s
           FROM order_fact GROUP BY 1, 2)
SELECT segment, map_from_entries(list({'k': k, 'v': s} ORDER BY k) FILTER (WHERE s IS NOT NULL))
       AS sales_by_ship_mode
FROM c GROUP BY 1
"""


def segment_ship_mode_totals(fact: DataFrame) -> DataFrame:
    """Segment by ship mode cells with row, column and grand totals, in long form.

    The cells are aggregated first; the totals roll up from the cells, so the
    raw lines are read once and never multiplied.
    """
    cells = fact.groupBy("segment", "ship_mode").agg(F.sum("sale_price").alias("s"))
    cube = cells.cube("segment", "ship_mode").agg(F.sum("s").cast(SALES_TYPE).alias("total_sales"),
                                                 F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, "cell").when(F.col("gid") == 1, "segment")
              .when(F.col("gid") == 2, "ship_mode").otherwise("total"))
    return cube.select(level.alias("level"), "segment", "ship_mode", "total_sales")


SEGMENT_SHIP_MODE_TOTALS_SQL = """
SELECT CASE GROUPING(segment, ship_mode) WHEN 0 THEN 'cell' WHEN 1 THEN 'segment'
            WHEN 2 THEN 'ship_mode' ELSE 'total' END AS level,
       segment, ship_mode, SUM(sale_price) AS total_sales
FROM order_fact GROUP BY CUBE (segment, ship_mode)
"""


def kpi_summary(fact: DataFrame) -> DataFrame:
    """One row of headline figures over the whole table."""
    return fact.agg(M.total_sales().alias("total_sales"),
                    M.total_profit().alias("total_profit"),
                    M.profit_margin().alias("profit_margin"),
                    M.total_orders().alias("total_orders"),
                    M.yoy_growth().alias("yoy_growth"))


KPI_SUMMARY_SQL = """
WITH t AS (
  SELECT SUM(sale_price) AS ts, SUM(profit) AS tp,
         COUNT(DISTINCT order_id) + CASE WHEN COUNT(*) FILTER (WHERE order_id IS NULL) > 0 THEN 1 ELSE 0 END AS o,
         SUM(sale_price) FILTER (WHERE year(order_date) = 2022) AS s22,
         SUM(sale_price) FILTER (WHERE year(order_date) = 2023) AS s23
  FROM order_fact)
SELECT ts AS total_sales, tp AS total_profit, CAST(tp AS DOUBLE) / NULLIF(CAST(ts AS DOUBLE), 0) AS profit_margin,
       o AS total_orders,
       CAST(COALESCE(s23 - s22, s23, -s22) AS DOUBLE) / NULLIF(CAST(s22 AS DOUBLE), 0) AS yoy_growth
FROM t
"""


def _slicer_lines(fact: DataFrame) -> DataFrame:
    return fact.withColumn("year", year_of(F.col("order_date")))


def kpi_by_view(fact: DataFrame, views: DataFrame) -> DataFrame:
    """Headline figures under every saved slicer selection.

    Sales, profit, margin and orders see all three filters. Growth sees the
    region and category filters only, so the year selection does not hide
    its base year. Every view keeps its row, even when nothing matches.
    """
    lines, cell = _slicer_lines(fact), F.struct(*FIELDS).alias("cell")
    cells = lines.groupBy(*FIELDS).agg(
        F.sum("sale_price").alias("s"), F.sum("profit").alias("p"),
        M.sales_in_year(BASE_YEAR).alias("s22"), M.sales_in_year(COMPARE_YEAR).alias("s23")).checkpoint()
    seen = match_views(cells, views).select("view_id", "s", "p", cell)
    figures = seen.groupBy("view_id").agg(
        F.sum("s").cast(SALES_TYPE).alias("total_sales"), F.sum("p").cast(SALES_TYPE).alias("total_profit"))
    # A set of cells counts once for a view, however many of its cells the view shows.
    sets = orders_by_cells(lines).withColumn("cell", F.explode("cells"))
    orders = (seen.join(sets, "cell").select("view_id", "cells", "orders").distinct()
              .groupBy("view_id").agg(F.sum("orders").alias("total_orders")))
    growth = (match_views(cells, drop_filter(views, "year"))
              .groupBy("view_id")
              .agg(M.growth_ratio(F.sum("s23").cast(SALES_TYPE), F.sum("s22").cast(SALES_TYPE)).alias("yoy_growth")))
    return (views.select("view_id")
                 .join(figures, "view_id", "left")
                 .join(orders, "view_id", "left")
                 .join(growth, "view_id", "left")
                 .select("view_id", "total_sales", "total_profit",
                         safe_divide(F.col("total_profit"), F.col("total_sales")).alias("profit_margin"),
                         F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
                         "yoy_growth"))


_VIEW_FILTER_SQL = """
    (v.years IS NULL OR len(v.years) = 0 OR list_contains(v.years, year(f.order_date)))
    AND (v.regions IS NULL OR len(v.regions) = 0 OR list_contains(v.regions, f.region))
    AND (v.categories IS NULL OR len(v.categories) = 0 OR list_contains(v.categories, f.category))
"""

KPI_BY_VIEW_SQL = """
WITH m AS (
  SELECT v.view_id, SUM(f.sale_price) AS ts, SUM(f.profit) AS tp,
         COUNT(DISTINCT f.order_id) + CASE WHEN COUNT(*) FILTER (WHERE f.order_id IS NULL) > 0 THEN 1 ELSE 0 END AS o
  FROM dashboard_views v JOIN order_fact f ON """ + _VIEW_FILTER_SQL + """
  GROUP BY v.view_id),
g AS (
  SELECT v.view_id,
         SUM(f.sale_price) FILTER (WHERE year(f.order_date) = 2022) AS s22,
         SUM(f.sale_price) FILTER (WHERE year(f.order_date) = 2023) AS s23
  FROM dashboard_views v JOIN order_fact f ON
    (v.regions IS NULL OR len(v.regions) = 0 OR list_contains(v.regions, f.region))
    AND (v.categories IS NULL OR len(v.categories) = 0 OR list_contains(v.categories, f.category))
  GROUP BY v.view_id)
SELECT v.view_id, m.ts AS total_sales, m.tp AS total_profit,
       CAST(m.tp AS DOUBLE) / NULLIF(CAST(m.ts AS DOUBLE), 0) AS profit_margin,
       COALESCE(m.o, 0) AS total_orders,
       CAST(COALESCE(g.s23 - g.s22, g.s23, -g.s22) AS DOUBLE) / NULLIF(CAST(g.s22 AS DOUBLE), 0) AS yoy_growth
FROM dashboard_views v LEFT JOIN m USING (view_id) LEFT JOIN g USING (view_id)
"""


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Sales per year and calendar month, months ordered by number."""
    d = F.col("order_date")
    return (fact.groupBy(year_of(d).alias("order_year"), month_of(d).alias("month_number"),
                         month_name(d).alias("month"))
                .agg(F.sum("sale_price").alias("total_sales"))
                .where(F.col("total_sales").isNotNull())
                .orderBy(F.col("order_year").asc_nulls_first(), F.col("month_number").asc_nulls_first()))


MONTHLY_TREND_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS month_number,
       strftime(order_date, '%b') AS month, SUM(sale_price) AS total_sales
FROM order_fact GROUP BY 1, 2, 3 HAVING SUM(sale_price) IS NOT NULL
ORDER BY order_year NULLS FIRST, month_number NULLS FIRST
"""


def sliced_monthly_trend(fact: DataFrame, views: DataFrame) -> DataFrame:
    """The monthly sales trend under every saved slicer selection, year filter applied."""
    d = F.col("order_date")
    grain = (_slicer_lines(fact)
             .groupBy("year", month_of(d).alias("month_number"), "region", "category")
             .agg(F.sum("sale_price").alias("s")))
    return (match_views(grain, views)
            .groupBy("view_id", F.col("year").alias("order_year"), "month_number")
            .agg(F.sum("s").cast(SALES_TYPE).alias("total_sales"))
            .where(F.col("total_sales").isNotNull()))


SLICED_MONTHLY_TREND_SQL = """
SELECT v.view_id, CAST(year(f.order_date) AS INTEGER) AS order_year,
       CAST(month(f.order_date) AS INTEGER) AS month_number, SUM(f.sale_price) AS total_sales
FROM dashboard_views v JOIN order_fact f ON """ + _VIEW_FILTER_SQL + """
GROUP BY 1, 2, 3 HAVING SUM(f.sale_price) IS NOT NULL
"""


def _sales_by(fact: DataFrame, key: str) -> DataFrame:
    return (fact.groupBy(key).agg(F.sum("sale_price").alias("total_sales"))
                .where(F.col("total_sales").isNotNull()))


def sales_by_category(fact: DataFrame) -> DataFrame:
    """Total sales per category; categories with no sales value are left out."""
    return _sales_by(fact, "category")


def sales_by_state(fact: DataFrame) -> DataFrame:
    """Total sales for every state."""
    return _sales_by(fact, "state")


def sales_by_region(fact: DataFrame) -> DataFrame:
    """Total sales per region."""
    return _sales_by(fact, "region")


def _sales_by_sql(key: str) -> str:
    return (f"SELECT {key}, SUM(sale_price) AS total_sales FROM order_fact "
            f"GROUP BY {key} HAVING SUM(sale_price) IS NOT NULL")


SALES_BY_CATEGORY_SQL = _sales_by_sql("category")
SALES_BY_STATE_SQL = _sales_by_sql("state")
SALES_BY_REGION_SQL = _sales_by_sql("region")


def sales_by_segment(fact: DataFrame) -> DataFrame:
    """Sales per segment and each segment's share of all sales.

    The share's denominator is a window over the aggregated segments, one
    row per segment, never over the lines.
    """
    seg = fact.groupBy("segment").agg(F.sum("sale_price").alias("total_sales"))
    grand = F.sum("total_sales").over(Window.partitionBy())
    return (seg.withColumn("share", safe_divide(F.col("total_sales"), grand))
               .where(F.col("total_sales").isNotNull()))


SALES_BY_SEGMENT_SQL = """
WITH s AS (SELECT segment, SUM(sale_price) AS total_sales FROM order_fact GROUP BY segment)
SELECT segment, total_sales,
       CAST(total_sales AS DOUBLE) / NULLIF(CAST((SELECT SUM(sale_price) FROM order_fact) AS DOUBLE), 0) AS share
FROM s WHERE total_sales IS NOT NULL
"""


def segment_share_by_region(fact: DataFrame) -> DataFrame:
    """Each segment's share of sales within its region."""
    pairs = fact.groupBy("region", "segment").agg(F.sum("sale_price").alias("total_sales"))
    region_total = F.sum("total_sales").over(Window.partitionBy("region"))
    return pairs.withColumn("share", safe_divide(F.col("total_sales"), region_total))


SEGMENT_SHARE_BY_REGION_SQL = """
WITH p AS (SELECT region, segment, SUM(sale_price) AS total_sales FROM order_fact GROUP BY 1, 2)
SELECT region, segment, total_sales,
       CAST(total_sales AS DOUBLE) / NULLIF(CAST(SUM(total_sales) OVER (PARTITION BY region) AS DOUBLE), 0) AS share
FROM p
"""


def profit_by_subcategory(fact: DataFrame) -> DataFrame:
    """Total profit per sub-category; may be negative."""
    return (fact.groupBy("sub_category").agg(F.sum("profit").alias("total_profit"))
                .where(F.col("total_profit").isNotNull()))


PROFIT_BY_SUBCATEGORY_SQL = """
SELECT sub_category, SUM(profit) AS total_profit FROM order_fact
GROUP BY sub_category HAVING SUM(profit) IS NOT NULL
"""


def ship_mode_performance(fact: DataFrame) -> DataFrame:
    """Sales and profit per ship mode, lines without a ship mode included."""
    return (fact.groupBy("ship_mode")
                .agg(F.sum("sale_price").alias("total_sales"), F.sum("profit").alias("total_profit"))
                .where(F.col("total_sales").isNotNull() | F.col("total_profit").isNotNull()))


SHIP_MODE_PERFORMANCE_SQL = """
SELECT ship_mode, SUM(sale_price) AS total_sales, SUM(profit) AS total_profit FROM order_fact
GROUP BY ship_mode HAVING SUM(sale_price) IS NOT NULL OR SUM(profit) IS NOT NULL
"""


def discount_profit_points(fact: DataFrame) -> DataFrame:
    """Distinct (category, discount, profit) scatter points weighted by line count."""
    return (fact.where(F.col("discount").isNotNull() & F.col("profit").isNotNull())
                .groupBy("category", "discount", "profit")
                .agg(F.count(F.lit(1)).alias("order_lines")))


DISCOUNT_PROFIT_POINTS_SQL = """
SELECT category, discount, profit, COUNT(*) AS order_lines FROM order_fact
WHERE discount IS NOT NULL AND profit IS NOT NULL GROUP BY 1, 2, 3
"""

DATASETS = {
    "ranked_products_per_region": ranked_products_per_region,
    "peak_months_per_category": peak_months_per_category,
    "subcategory_growth_table": subcategory_growth_table,
    "top_products_with_ties": top_products_with_ties,
    "month_year_matrix": month_year_matrix,
    "segment_ship_mode_matrix": segment_ship_mode_matrix,
    "segment_ship_mode_totals": segment_ship_mode_totals,
    "kpi_summary": kpi_summary,
    "monthly_trend": monthly_trend,
    "sales_by_category": sales_by_category,
    "sales_by_state": sales_by_state,
    "sales_by_segment": sales_by_segment,
    "sales_by_region": sales_by_region,
    "profit_by_subcategory": profit_by_subcategory,
    "ship_mode_performance": ship_mode_performance,
    "discount_profit_points": discount_profit_points,
    "segment_share_by_region": segment_share_by_region,
}

ranked_products_per_region_job = table_job(ranked_products_per_region, "order_fact")
peak_months_per_category_job = table_job(peak_months_per_category, "order_fact")
subcategory_growth_table_job = table_job(subcategory_growth_table, "order_fact")
top_products_with_ties_job = table_job(top_products_with_ties, "order_fact")
month_year_matrix_job = table_job(month_year_matrix, "order_fact")
segment_ship_mode_matrix_job = table_job(segment_ship_mode_matrix, "order_fact")
segment_ship_mode_totals_job = table_job(segment_ship_mode_totals, "order_fact")
kpi_summary_job = table_job(kpi_summary, "order_fact")
kpi_by_view_job = table_job(kpi_by_view, "order_fact", "dashboard_views")
monthly_trend_job = table_job(monthly_trend, "order_fact")
sliced_monthly_trend_job = table_job(sliced_monthly_trend, "order_fact", "dashboard_views")
sales_by_category_job = table_job(sales_by_category, "order_fact")
sales_by_state_job = table_job(sales_by_state, "order_fact")
sales_by_segment_job = table_job(sales_by_segment, "order_fact")
sales_by_region_job = table_job(sales_by_region, "order_fact")
profit_by_subcategory_job = table_job(profit_by_subcategory, "order_fact")
ship_mode_performance_job = table_job(ship_mode_performance, "order_fact")
discount_profit_points_job = table_job(discount_profit_points, "order_fact")
segment_share_by_region_job = table_job(segment_share_by_region, "order_fact")
