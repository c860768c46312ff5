"""What the feed changes in the loaded table: month by month, and line by line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesframe.functions.dates import month_of, year_of
from salesframe.functions.money import null_aware_difference
from salesframe.plans.feed import CLASSIFIED_FEED_SQL
from salesframe.schema import FACT_COLUMNS, FACT_SCHEMA
from salesframe.session import data_key, work_dir
from salesframe.sources.tables import read_or_empty, read_table, store_lookup
from salesframe.streaming.feed import counted_lines, feed_good_lines

LOG_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), *FACT_SCHEMA.fields,
                           T.StructField("line_change", T.LongType())])
_MONTH = ["order_year", "month_number"]


def monthly_restatement(fact: DataFrame, good: DataFrame, scratch: str) -> DataFrame:
    """Lines, sales and profit of each order month before and after the feed's orders replace the loaded ones.

    ``good`` are the feed's good lines. Orders that the feed doesn't hold only
    enter the monthly sums: they are read once and never shuffled, as long as
    the ids of the fed orders, kept under ``scratch``, are few enough to be sent
    to every task.
    """
    fed = store_lookup(good.where(F.col("order_id").isNotNull()).select("order_id").distinct()
                       .withColumn("fed", F.lit(True)), scratch)
    date, stays = F.col("order_date"), F.col("fed").isNull()
    month = [year_of(date).alias(_MONTH[0]), month_of(date).alias(_MONTH[1])]
    loaded = fact.join(fed, "order_id", "left").groupBy(*month).agg(
        F.count(F.lit(1)).alias("lines_before"), F.count_if(stays).alias("lines_after"),
        *[a.cast("decimal(20,2)").alias(n) for v, name in (("sale_price", "sales"), ("profit", "profit"))
          for n, a in ((f"{name}_before", F.sum(v)), (f"{name}_after", F.sum(F.when(stays, F.col(v)))))])
    arrived = counted_lines(good).groupBy(*month).agg(
        F.count(F.lit(1)).alias("lines_after"), F.sum("sale_price").alias("sales_after"),
        F.sum("profit").alias("profit_after"))
    both = loaded.unionByName(arrived, allowMissingColumns=True).groupBy(*_MONTH).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("lines_before", "lines_after")],
        *[F.sum(f"{n}_{when}").cast("decimal(20,2)").alias(f"{n}_{when}")
          for n in ("sales", "profit") for when in ("before", "after")])

    def change(name: str) -> list:
        before, after = F.col(f"{name}_before"), F.col(f"{name}_after")
        return [before, after, null_aware_difference(after, before).cast("decimal(21,2)").alias(f"{name}_change")]

    # A month whose every line moved elsewhere is still one that was published.
    return both.select(*_MONTH, "lines_before", "lines_after", *change("sales"), *change("profit"))


_MONTH_SQL = """SELECT CAST(year(order_date) AS INTEGER) AS y, CAST(month(order_date) AS INTEGER) AS m,
  COUNT(*) AS n, SUM(sale_price) AS s, SUM(profit) AS p FROM """
MONTHLY_RESTATEMENT_SQL = (
    "WITH " + CLASSIFIED_FEED_SQL + ", merged AS (SELECT order_date, sale_price, profit FROM order_fact "
    "WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM good_lines WHERE order_id IS NOT NULL) "
    "UNION ALL SELECT order_date, sale_price, profit FROM counted), "
    f"b AS ({_MONTH_SQL} order_fact GROUP BY 1, 2), a AS ({_MONTH_SQL} merged GROUP BY 1, 2) "
    "SELECT COALESCE(b.y, a.y), COALESCE(b.m, a.m), COALESCE(b.n, 0), COALESCE(a.n, 0), b.s, a.s, "
    "COALESCE(a.s - b.s, a.s, -b.s), b.p, a.p, COALESCE(a.p - b.p, a.p, -b.p) "
    "FROM b FULL JOIN a ON b.y IS NOT DISTINCT FROM a.y AND b.m IS NOT DISTINCT FROM a.m")


def order_changes(fact: DataFrame, good: DataFrame) -> DataFrame:
    """(batch_id, the 19 columns, line_change): how many copies of a line each batch adds or removes.

    Every line is added by the batch that brings it and removed by the one that
    brings the order's next version, so comparing two versions is a sum over
    lines, and an order with very many lines is never gathered in one place.
    """
    keyed = good.where(F.col("order_id").isNotNull())
    arrival = Window.partitionBy("order_id").orderBy("extracted_at", "batch_id")
    versions = (keyed.groupBy("order_id", "batch_id").agg(F.max("extracted_at").alias("extracted_at"))
                .select("order_id", "batch_id", F.lead("batch_id").over(arrival).alias("next_batch"),
                        (F.row_number().over(arrival) == 1).alias("first")).checkpoint())
    brought = keyed.join(versions, ["order_id", "batch_id"]).select(*FACT_COLUMNS, F.explode(F.array(
        F.struct(F.col("batch_id").alias("batch"), F.lit(1).alias("n")),
        F.struct(F.col("next_batch").alias("batch"), F.lit(-1).alias("n")))).alias("change"))
    replaced = fact.join(versions.where("first").select("order_id", "batch_id"), "order_id").select(
        *FACT_COLUMNS, F.struct(F.col("batch_id").alias("batch"), F.lit(-1).alias("n")).alias("change"))
    loose = good.where(F.col("order_id").isNull()).select(
        *FACT_COLUMNS, F.struct(F.col("batch_id").alias("batch"), F.lit(1).alias("n")).alias("change"))
    return (brought.union(replaced).union(loose).where(F.col("change.batch").isNotNull())
            .groupBy(F.col("change.batch").alias("batch_id"), *FACT_COLUMNS)
            .agg(F.sum("change.n").alias("line_change")).where("line_change <> 0"))


def publish_changes(changes: DataFrame, path: str) -> None:
    """Append the changes of batches that the log at ``path`` lacks, one folder for each batch."""
    published = read_change_log(changes.sparkSession, path).select("batch_id").distinct()
    (changes.join(published, "batch_id", "left_anti").hint("rebalance", "batch_id")
     .write.mode("append").partitionBy("batch_id").parquet(path))


def read_change_log(spark: SparkSession, path: str) -> DataFrame:
    return read_or_empty(spark, path, LOG_SCHEMA).select(*LOG_SCHEMA.names)


ORDER_CHANGE_LOG_SQL = (
    "WITH " + CLASSIFIED_FEED_SQL + ", v AS (SELECT order_id, batch_id, "
    "LAG(batch_id) OVER (PARTITION BY order_id ORDER BY extracted_at, batch_id) AS earlier "
    "FROM (SELECT order_id, batch_id, MAX(extracted_at) AS extracted_at FROM good_lines "
    "WHERE order_id IS NOT NULL GROUP BY 1, 2)), c AS ("
    f"SELECT batch_id AS batch, {', '.join(FACT_COLUMNS)}, 1 AS n FROM good_lines UNION ALL "
    f"SELECT v.batch_id, {', '.join('g.' + c for c in FACT_COLUMNS)}, -1 FROM v JOIN good_lines g "
    "ON g.order_id = v.order_id AND g.batch_id = v.earlier UNION ALL "
    f"SELECT v.batch_id, {', '.join('f.' + c for c in FACT_COLUMNS)}, -1 FROM v JOIN order_fact f "
    "ON f.order_id = v.order_id AND v.earlier IS NULL) "
    f"SELECT batch, {', '.join(FACT_COLUMNS)}, SUM(n) FROM c GROUP BY ALL HAVING SUM(n) <> 0")


def monthly_restatement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_restatement(read_table(spark, data_dir, "order_fact"),
                               feed_good_lines(read_table(spark, data_dir, "order_feed")),
                               work_dir(spark, "restatement", data_key(data_dir)))


def order_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the changes of every batch on the feed that the log doesn't hold yet; return the log.

    The feed's good lines are typed once and stored, as versions and changes both come from them.
    """
    path = work_dir(spark, "order_changes", data_key(data_dir))
    good = store_lookup(feed_good_lines(read_table(spark, data_dir, "order_feed")), work_dir(spark, "fed_lines"))
    publish_changes(order_changes(read_table(spark, data_dir, "order_fact"), good), path)
    return read_change_log(spark, path)
