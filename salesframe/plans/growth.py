"""What drove the change from one year's sales to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.functions.measures import sales_in_year
from salesframe.functions.money import null_aware_difference
from salesframe.schema import BASE_YEAR, COMPARE_YEAR
from salesframe.sources.tables import table_job

# A state is looked at only within its region, a sub-category only within its category.
DRIVER_FIELDS = ["region", "state", "category", "sub_category", "segment", "ship_mode"]
_LEVELS = "ROLLUP(region, state), ROLLUP(category, sub_category), CUBE(segment, ship_mode)"


def growth_drivers(fact: DataFrame, min_percent: int = 1) -> DataFrame:
    """Every slice whose sales moved, up or down, by at least ``min_percent`` of all sales of the base year.

    The lines are summed up once per finest slice; all 35 coarser levels come
    from those sums. ``fixed_fields`` says which fields a slice fixes, since a
    fixed field may hold NULL as its value.
    """
    names = [f"sales_{BASE_YEAR}", f"sales_{COMPARE_YEAR}"]
    finest = fact.groupBy(*DRIVER_FIELDS).agg(
        sales_in_year(BASE_YEAR).alias(names[0]), sales_in_year(COMPARE_YEAR).alias(names[1]))
    fixed = ", ".join(f"IF(GROUPING({f}) = 0, '{f}', NULL)" for f in DRIVER_FIELDS)
    slices = fact.sparkSession.sql(
        f"SELECT concat_ws(',', {fixed}) AS fixed_fields, {', '.join(DRIVER_FIELDS)}, "
        f"{', '.join(f'CAST(SUM({n}) AS DECIMAL(20,2)) AS {n}' for n in names)} "
        f"FROM {{finest}} GROUP BY {_LEVELS}", finest=finest)
    change = null_aware_difference(F.col(names[1]), F.col(names[0])).cast("decimal(21,2)")
    # The slice that fixes nothing is the whole table: one row to measure the others by.
    whole = slices.where("fixed_fields = ''").select(names[0])
    return slices.where("fixed_fields <> ''").withColumn("sales_change", change).where(
        F.abs("sales_change") * 100 >= whole.scalar() * min_percent)


GROWTH_DRIVERS_SQL = """
WITH s AS (
  SELECT concat_ws(',', CASE WHEN GROUPING(region) = 0 THEN 'region' END, CASE WHEN GROUPING(state) = 0 THEN 'state' END,
           CASE WHEN GROUPING(category) = 0 THEN 'category' END,
           CASE WHEN GROUPING(sub_category) = 0 THEN 'sub_category' END,
           CASE WHEN GROUPING(segment) = 0 THEN 'segment' END,
           CASE WHEN GROUPING(ship_mode) = 0 THEN 'ship_mode' END) AS fixed_fields,
         region, state, category, sub_category, segment, ship_mode,
         SUM(sale_price) FILTER (WHERE year(order_date) = 2022) AS a,
         SUM(sale_price) FILTER (WHERE year(order_date) = 2023) AS b
  FROM order_fact GROUP BY ROLLUP (region, state), ROLLUP (category, sub_category), CUBE (segment, ship_mode))
SELECT *, COALESCE(b - a, b, -a) AS c FROM s
WHERE fixed_fields <> '' AND 100 * abs(COALESCE(b - a, b, -a)) >=
  (SELECT SUM(sale_price) FROM order_fact WHERE year(order_date) = 2022)
"""

growth_drivers_job = table_job(growth_drivers, "order_fact")
