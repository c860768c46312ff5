"""Monthly sales forecasts per sub-category.

Each sub-category has a level of its own; the yearly growth and the shape of the
year are shared by all, since a single series of two or three years says too
little about them. Months that are not fully loaded are left out, and medians
keep single large orders from moving a forecast. All sub-categories are fitted in
the same few aggregations over monthly totals.
"""

from __future__ import annotations

from statistics import median

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesframe.functions.dates import month_index
from salesframe.sources.tables import table_job

# Fewer pairs of equal months in neighbouring years than this say nothing about growth.
MIN_YEAR_PAIRS = 6
# A month with less than this share of a usual month's sales is not fully loaded.
FULL_MONTH = 0.5


def sales_forecast(fact: DataFrame, months: int = 12) -> DataFrame:
    """Sales per sub-category for the ``months`` after the last month of the table.

    Lines without a date don't count. Sub-categories without any positive
    sales have no forecast; a missing sub-category is one of its own.
    """
    monthly = (fact.where(F.col("order_date").isNotNull())
               .groupBy("sub_category", month_index(F.col("order_date")).alias("month"))
               .agg(F.sum("sale_price").cast("double").alias("sales")).where("sales > 0").checkpoint())
    totals = dict(monthly.groupBy("month").agg(F.sum("sales")).collect())  # one row for each month
    if not totals:
        return monthly.selectExpr("sub_category", "0 as order_year", "0 as month_number",
                                  "cast(0 as decimal(20,2)) as forecast_sales")
    last, usual = max(totals), median(totals.values())
    full = {m: total for m, total in totals.items() if total >= usual * FULL_MONTH}
    ratios = [total / full[m - 12] for m, total in full.items() if m - 12 in full]
    growth = median(ratios) if len(ratios) >= MIN_YEAR_PAIRS else 1.0
    # All months as if they had the size of the last one's year.
    sized = monthly.where(F.col("month").isin(list(full))).select(
        "sub_category", (F.col("month") % 12).alias("calendar"),
        (F.col("sales") * F.pow(F.lit(growth), (F.lit(last) - F.col("month")) / 12)).alias("sized"))
    shaped = sized.withColumn("shape", F.col("sized") / F.avg("sized").over(Window.partitionBy("sub_category")))
    seasons = shaped.groupBy("calendar").agg(F.median("shape").alias("season"))
    levels = shaped.join(seasons, "calendar").groupBy("sub_category").agg(
        F.median(F.col("sized") / F.col("season")).alias("level"))
    ahead = levels.select("*", F.explode(F.sequence(F.lit(1), F.lit(months))).alias("ahead")).withColumn(
        "calendar", (F.lit(last) + F.col("ahead")) % 12)
    # A calendar month that no series has yet counts as an average one.
    sales = F.col("level") * F.coalesce("season", F.lit(1.0)) * F.pow(F.lit(growth), F.col("ahead") / 12)
    return ahead.join(seasons, "calendar", "left").select(
        "sub_category", F.floor((F.lit(last) + F.col("ahead")) / 12).cast("int").alias("order_year"),
        (F.col("calendar") + 1).cast("int").alias("month_number"), sales.cast("decimal(20,2)").alias("forecast_sales"))


sales_forecast_job = table_job(sales_forecast, "order_fact")
