"""Running sales and profit per order month over the feed, latest versions only.

A second stream reads the intake table, where every source line appears
exactly once. Each micro-batch is summed up per order, version and month before it
is stored, so what is kept grows with orders, not lines, and nothing runs in
Python. Which version of an order counts is decided when the totals are read: the
latest, whatever order the versions arrived in. Lines without an order id always
count. Nothing is dropped for lateness.

A micro-batch that is replayed after a failure is stored once more under its own
number; readers take one copy of each.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesframe.sources.tables import read_or_empty
from salesframe.streaming.feed import version_key
from salesframe.streaming.intake import INTAKE_SCHEMA

TOTALS_SCHEMA = T.StructType([
    T.StructField("order_id", T.IntegerType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("order_year", T.IntegerType()),
    T.StructField("order_month", T.IntegerType()),
    T.StructField("extracted_at", T.TimestampType()),
    T.StructField("lines", T.LongType()),
    T.StructField("total_sales", T.DecimalType(20, 2)),
    T.StructField("total_profit", T.DecimalType(20, 2)),
    T.StructField("micro_batch", T.LongType()),
    T.StructField("attempt", T.StringType()),
])


def version_totals(good: DataFrame) -> DataFrame:
    """Lines, sales and profit of each order's versions per order month; lines without an order id are one order."""
    date, known = F.col("order_date"), F.col("order_id").isNotNull()
    return good.groupBy("order_id", F.when(known, F.col("batch_id")).alias("batch_id"),
                        F.year(date).alias("order_year"), F.month(date).alias("order_month")).agg(
        F.max("extracted_at").alias("extracted_at"), F.count(F.lit(1)).alias("lines"),
        F.sum("sale_price").alias("total_sales"), F.sum("profit").alias("total_profit"))


def start_monthly_sales(spark: SparkSession, intake_path: str, totals_path: str, checkpoint: str,
                        available_now: bool = True):
    """Start the running totals over the intake table; returns the StreamingQuery."""
    def store(batch: DataFrame, number: int) -> None:
        (version_totals(batch).withColumns({"micro_batch": F.lit(number).cast("bigint"), "attempt": F.lit(uuid.uuid4().hex)})
         .write.mode("append").parquet(totals_path))

    stream = spark.readStream.schema(INTAKE_SCHEMA).parquet(intake_path)
    writer = stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_monthly_sales(spark: SparkSession, totals_path: str) -> DataFrame:
    """Current totals per order month, from the latest version of every order."""
    stored = read_or_empty(spark, totals_path, TOTALS_SCHEMA)
    one_each = stored.groupBy("micro_batch").agg(F.max("attempt").alias("attempt"))
    totals = stored.join(one_each, ["micro_batch", "attempt"], "left_semi")
    keyed = totals.where(F.col("order_id").isNotNull())
    # A version may arrive in several micro-batches; its batch id is what holds it together.
    latest = F.max(version_key()).over(Window.partitionBy("order_id"))["batch_id"]
    counted = keyed.withColumn("latest", latest).where("batch_id = latest").drop("latest").union(
        totals.where(F.col("order_id").isNull()))
    return counted.groupBy("order_year", "order_month").agg(
        F.sum("lines").alias("lines"), F.sum("total_sales").cast("decimal(20,2)").alias("total_sales"),
        F.sum("total_profit").cast("decimal(20,2)").alias("total_profit"))
