"""Feed jobs over a data folder's ``order_feed`` (and ``order_fact``).

The intake, upsert and running monthly totals run the streaming jobs of
``salesframe.streaming`` in a fresh working folder and return what they
stored. The audits and listings are whole-feed batch jobs built from the
same line functions, so they agree with the stream line for line.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from salesframe.plans.loads import retail_location
from salesframe.schema import MISSING_TOKENS, RAW_COLUMNS, TEXT_LIMITS
from salesframe.session import data_key, work_dir
from salesframe.sources.sinks import replace_table
from salesframe.sources.tables import read_table
from salesframe.streaming import feed as FD
from salesframe.streaming.intake import FeedPaths, read_intake, run_feed_intake
from salesframe.streaming.monthly import read_monthly_sales, start_monthly_sales

FEED_FILE = "order_feed.parquet"


def _paths(spark: SparkSession, data_dir: str, job: str) -> tuple[str, FeedPaths]:
    root = work_dir(spark, job, data_key(data_dir), uuid.uuid4().hex[:8])
    return root, FeedPaths(f"{root}/intake", f"{root}/quarantine", f"{root}/_checkpoints/intake")


def _ingest(spark: SparkSession, data_dir: str, job: str) -> tuple[str, FeedPaths]:
    root, paths = _paths(spark, data_dir, job)
    run_feed_intake(spark, data_dir, paths, FEED_FILE)
    return root, paths


def feed_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the intake table; return the good lines stored."""
    _, paths = _ingest(spark, data_dir, "feed_intake")
    return read_intake(spark, paths)


def feed_order_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed in, then replace the order-line table with the merged lines."""
    root, paths = _ingest(spark, data_dir, "feed_upsert")
    merged = FD.upsert_orders(read_table(spark, data_dir, "order_fact"), read_intake(spark, paths))
    table = f"retail.order_lines_merged_{data_key(data_dir)}"
    replace_table(merged, table, f"{root}/merged", database_location=retail_location(spark))
    return spark.table(table)


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed in, run the running monthly totals over the intake, return them."""
    root, paths = _ingest(spark, data_dir, "feed_monthly")
    query = start_monthly_sales(spark, paths.intake, f"{root}/monthly_changes",
                                f"{root}/_checkpoints/monthly")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_monthly_sales(spark, f"{root}/monthly_changes")


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_feed")


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.feed_quarantine(_feed(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.late_lines(FD.feed_good_lines(_feed(spark, data_dir)))


def feed_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = _feed(spark, data_dir)
    return FD.batch_audit(feed, FD.classify(FD.first_copies(feed)))


def feed_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.daily_intake(FD.feed_good_lines(_feed(spark, data_dir)))


def order_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return FD.order_revisions(FD.feed_good_lines(_feed(spark, data_dir)),
                              read_table(spark, data_dir, "order_fact"))


# --- SQL statements of the feed results, for DuckDB over the same tables ---

def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_TOKENS = ", ".join(_q(t) for t in MISSING_TOKENS)
_INT_RE = r"'\s*[+-]?[0-9]+\s*'"
_DEC_RE = r"'\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*'"
_DATE_RE = "'[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'"


def _bad(c: str) -> str:
    if c in ("order_id", "quantity", "discount_percent"):
        ok = f"regexp_full_match({c}, {_INT_RE}) AND TRY_CAST(trim({c}) AS INTEGER) IS NOT NULL"
    elif c in ("cost_price", "list_price"):
        ok = f"regexp_full_match({c}, {_DEC_RE}) AND TRY_CAST(trim({c}) AS DECIMAL(10,2)) IS NOT NULL"
    elif c == "order_date":
        ok = f"regexp_full_match({c}, {_DATE_RE}) AND TRY_CAST({c} AS DATE) IS NOT NULL"
    else:
        ok = f"length({c}) <= {TEXT_LIMITS[c]}"
    return f"CASE WHEN {c} IS NOT NULL AND NOT ({ok}) THEN '{c}' END"


CLASSIFIED_FEED_SQL = (
    "first AS (SELECT * FROM order_feed QUALIFY ROW_NUMBER() OVER "
    "(PARTITION BY file_name, row_in_file ORDER BY feed_offset) = 1), "
    "nulled AS (SELECT feed_offset, batch_id, file_name, row_in_file, extracted_at, received_at, "
    + ", ".join(f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in RAW_COLUMNS)
    + " FROM first), classified AS (SELECT *, list_filter(["
    + ", ".join(_bad(c) for c in RAW_COLUMNS)
    + "], lambda x: x IS NOT NULL) AS bad_columns FROM nulled), "
    "good AS (SELECT batch_id, file_name, row_in_file, extracted_at, CAST(order_id AS INTEGER) AS order_id, "
    "CAST(order_date AS DATE) AS order_date, ship_mode, segment, country, city, state, postal_code, region, "
    "category, sub_category, product_id, CAST(quantity AS INTEGER) AS quantity, "
    "CAST(cost_price AS DECIMAL(10,2)) AS cost_price, CAST(list_price AS DECIMAL(10,2)) AS list_price, "
    "CAST(discount_percent AS INTEGER) AS discount_percent FROM classified WHERE len(bad_columns) = 0), "
    "good_lines AS (SELECT *, round_even(list_price * discount_percent * 0.01, 2) AS discount, "
    "round_even(list_price - list_price * discount_percent * 0.01, 2) AS sale_price, "
    "round_even(list_price - list_price * discount_percent * 0.01 - cost_price, 2) AS profit FROM good), "
    "best AS (SELECT order_id, arg_max(batch_id, (extracted_at, batch_id)) AS batch_id FROM good_lines "
    "WHERE order_id IS NOT NULL GROUP BY order_id), "
    "latest AS (SELECT g.* FROM good_lines g JOIN best b USING (order_id, batch_id)), "
    "counted AS (SELECT * FROM latest UNION ALL SELECT * FROM good_lines WHERE order_id IS NULL)"
)

_FACT_COLS = ("order_id, order_date, ship_mode, segment, country, city, state, postal_code, region, category, "
              "sub_category, product_id, quantity, cost_price, list_price, discount_percent, discount, "
              "sale_price, profit")

FEED_STREAM_INGEST_SQL = "WITH " + CLASSIFIED_FEED_SQL + " SELECT * FROM good_lines"
FEED_QUARANTINE_SQL = ("WITH " + CLASSIFIED_FEED_SQL + " SELECT feed_offset, file_name, row_in_file, bad_columns "
                       "FROM classified WHERE len(bad_columns) > 0")
LATE_ARRIVALS_SQL = ("WITH " + CLASSIFIED_FEED_SQL + " SELECT * FROM (SELECT file_name, row_in_file, order_id, "
                     "order_date, extracted_at, CAST(CAST(timezone('UTC', extracted_at) AS DATE) - order_date AS INTEGER) "
                     "AS days_late FROM good_lines WHERE order_date IS NOT NULL) WHERE days_late > 30")
FEED_BATCH_AUDIT_SQL = (
    "WITH " + CLASSIFIED_FEED_SQL + ", r AS (SELECT batch_id, MIN(file_name) AS file_name, "
    "MIN(extracted_at) AS extracted_at, MIN(received_at) AS first_received_at, COUNT(*) AS rows_received, "
    "COUNT(DISTINCT row_in_file) AS source_lines FROM order_feed GROUP BY batch_id), "
    "v AS (SELECT batch_id, COUNT(*) FILTER (WHERE len(bad_columns) > 0) AS malformed, "
    "COUNT(*) FILTER (WHERE len(bad_columns) = 0) AS loaded FROM classified GROUP BY batch_id) "
    "SELECT r.batch_id, file_name, extracted_at, first_received_at, rows_received, source_lines, "
    "rows_received - source_lines AS redelivered, COALESCE(malformed, 0) AS malformed, "
    "COALESCE(loaded, 0) AS loaded, "
    "CAST(floor(epoch_us(first_received_at) / 1000000.0) - floor(epoch_us(extracted_at) / 1000000.0) "
    "- CASE WHEN epoch_us(first_received_at) % 1000000 < epoch_us(extracted_at) % 1000000 THEN 1 ELSE 0 END "
    "AS BIGINT) AS arrival_delay_seconds FROM r LEFT JOIN v USING (batch_id)")
FEED_DAILY_INTAKE_SQL = (
    "WITH " + CLASSIFIED_FEED_SQL + " SELECT CAST(timezone('UTC', extracted_at) AS DATE) AS extract_date, "
    "COUNT(*) AS lines, SUM(sale_price) AS total_sales, SUM(profit) AS total_profit, "
    "COUNT(DISTINCT order_id) AS orders FROM good_lines GROUP BY 1")
FEED_ORDER_UPSERT_SQL = (
    "WITH " + CLASSIFIED_FEED_SQL + " SELECT " + _FACT_COLS + " FROM order_fact f WHERE order_id IS NULL "
    "OR order_id NOT IN (SELECT order_id FROM good_lines WHERE order_id IS NOT NULL) "
    "UNION ALL SELECT " + _FACT_COLS + " FROM counted")
ORDER_REVISIONS_SQL = (
    "WITH " + CLASSIFIED_FEED_SQL + ", p AS (SELECT order_id, COUNT(DISTINCT batch_id) AS versions, "
    "MIN(extracted_at) AS first_extracted_at, MAX(extracted_at) AS last_extracted_at FROM good_lines "
    "WHERE order_id IS NOT NULL GROUP BY order_id), l AS (SELECT order_id, COUNT(*) AS latest_lines, "
    "SUM(sale_price) AS latest_sales FROM latest GROUP BY order_id) "
    "SELECT p.*, latest_lines, latest_sales, "
    "p.order_id IN (SELECT order_id FROM order_fact WHERE order_id IS NOT NULL) AS was_loaded "
    "FROM p LEFT JOIN l USING (order_id)")
STREAM_MONTHLY_SALES_SQL = (
    "WITH " + CLASSIFIED_FEED_SQL + " SELECT CAST(year(order_date) AS INTEGER) AS order_year, "
    "CAST(month(order_date) AS INTEGER) AS order_month, COUNT(*) AS lines, SUM(sale_price) AS total_sales, "
    "SUM(profit) AS total_profit FROM counted GROUP BY 1, 2")
