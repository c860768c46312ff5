"""The order-line table rebuilt from every delivery still kept: raw extract, landed files and feed."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.operators.cleaning import clean_orders
from salesframe.plans.files import classify_file_lines, file_reasons
from salesframe.plans.loads import retail_location
from salesframe.schema import FACT_COLUMNS
from salesframe.session import data_key, work_dir
from salesframe.sources.csv_text import parse_csv_files
from salesframe.sources.sinks import LoadReport, replace_table
from salesframe.sources.tables import read_table, store_lookup
from salesframe.streaming.feed import classify, first_copies, good_lines, malformed_lines


def _delivery(at: Column, from_feed: int, number: Column) -> Column:
    """What orders deliveries: when they were made, then feed batches after files, then their number."""
    return F.struct(F.unix_micros(at).alias("at"), F.lit(from_feed).alias("from_feed"),
                    number.cast("bigint").alias("number")).alias("delivery")


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """The lines of each order's latest ``delivery``, and all lines without an order id."""
    keyed = lines.where(F.col("order_id").isNotNull())
    latest = keyed.groupBy("order_id").agg(F.max("delivery").alias("delivery"))
    return keyed.join(latest, ["order_id", "delivery"], "left_semi").select(*FACT_COLUMNS).union(
        lines.where(F.col("order_id").isNull()).select(*FACT_COLUMNS))


def rebuild_orders(extract: DataFrame, files: DataFrame, feed: DataFrame, table: str, location: str,
                   database_location: str | None = None) -> LoadReport:
    """Replace ``table`` by the latest version of every order among all deliveries.

    ``extract`` is the oldest delivery; ``files`` (file_id, landed_at, content)
    are accepted or rejected whole; ``feed`` brings a delivery with each batch.
    Rejected files and malformed feed lines are set aside under ``location``
    with their reasons, in a new folder for each run. Everything is read and
    typed once, and kept in the shared working folder.
    """
    scratch = work_dir(extract.sparkSession, "rebuild")
    aside = f"{location}/set_aside/{uuid.uuid4().hex}"
    parsed, missing = classify_file_lines(store_lookup(parse_csv_files(files), scratch))
    parsed = store_lookup(parsed, scratch)
    file_reasons(parsed, missing).write.parquet(f"{aside}/rejected_files")
    accepted = parsed.where(F.col("file_reason").isNull()).join(files.select("file_id", "landed_at"), "file_id")
    fed = store_lookup(classify(first_copies(feed)), scratch)
    malformed_lines(fed).write.parquet(f"{aside}/malformed_lines")
    first = F.lit("0001-01-01").cast("timestamp")
    lines = (clean_orders(extract).select("*", _delivery(first, 0, F.lit(0)))
             .union(accepted.select(*FACT_COLUMNS, _delivery(F.col("landed_at"), 0, F.col("file_id"))))
             .union(good_lines(fed).select(*FACT_COLUMNS, _delivery(F.col("extracted_at"), 1, F.col("batch_id")))))
    lines = store_lookup(lines, scratch)
    return replace_table(latest_deliveries(lines), table, f"{location}/versions", database_location=database_location)


def order_table_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the order-line table from all raw tables of a data folder; return it."""
    table = f"retail.orders_rebuilt_{data_key(data_dir)}"
    files = [read_table(spark, data_dir, t).select("file_id", "landed_at", "content")
             for t in ("extract_files", "resaved_files")]
    rebuild_orders(read_table(spark, data_dir, "order_extract"), files[0].union(files[1]),
                   read_table(spark, data_dir, "order_feed"), table, work_dir(spark, "tables", table),
                   retail_location(spark))
    return spark.table(table)
