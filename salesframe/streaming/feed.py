"""Feed lines: first copies, validation, typing and versions.

A source line is a (file_name, row_in_file) pair; re-deliveries of it count
once, as the copy with the lowest feed_offset. A line is malformed when any
cell fails the load's typing or length rules; good lines are typed exactly
as the load types them. An order's latest version is the set of its good
lines from the batch with the greatest extracted_at, the greatest batch_id
breaking ties, whatever order the batches arrive in.

Everything here is a plain DataFrame function, used both by the streaming
intake on each micro-batch and by batch jobs over a whole feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesframe.functions.cells import failing_columns, null_if_token, parse_cell
from salesframe.functions.money import derived_amounts
from salesframe.schema import FACT_COLUMNS, RAW_COLUMNS
from salesframe.session import work_dir
from salesframe.sources.tables import store_lookup

LINE_KEY = ["file_name", "row_in_file"]
FEED_META = ["feed_offset", "batch_id", "file_name", "row_in_file", "extracted_at", "received_at"]
INTAKE_COLUMNS = ["batch_id", "file_name", "row_in_file", "extracted_at", *FACT_COLUMNS]


def first_copies(feed: DataFrame) -> DataFrame:
    """One row per source line: the copy with the lowest feed_offset.

    An aggregation with map-side partial results, not a window, so a line
    delivered many times never gathers its copies in one place.
    """
    cols = [c for c in feed.columns if c not in LINE_KEY]
    first = F.min_by(F.struct(*cols), F.col("feed_offset"))
    return feed.groupBy(*LINE_KEY).agg(first.alias("_first")).select(*LINE_KEY, "_first.*")


def classify(lines: DataFrame) -> DataFrame:
    """Source lines with ``bad_columns`` and the typed fact columns.

    Missing-value tokens become NULL first; NULL never fails. The typed
    columns are meaningful only where ``bad_columns`` is empty.
    """
    nulled = lines.withColumns({c: null_if_token(F.col(c)) for c in RAW_COLUMNS})
    bad = failing_columns({c: F.col(c) for c in RAW_COLUMNS})
    typed = nulled.withColumn("bad_columns", bad).withColumns(
        {c: parse_cell(c, F.col(c)) for c in RAW_COLUMNS})
    typed = typed.withColumns(derived_amounts(F.col("list_price"), F.col("discount_percent"),
                                              F.col("cost_price"), strict=False))
    return typed.select(*[c for c in FEED_META if c in lines.columns], "bad_columns", *FACT_COLUMNS)


def is_good() -> Column:
    return F.size("bad_columns") == 0


def good_lines(classified: DataFrame) -> DataFrame:
    """Good source lines in the intake layout: batch and file, then the 19 fact columns."""
    return classified.where(is_good()).select(*INTAKE_COLUMNS)


def malformed_lines(classified: DataFrame) -> DataFrame:
    """Malformed source lines with the failing columns, in the extract's order."""
    return classified.where(~is_good()).select("feed_offset", "file_name", "row_in_file", "bad_columns")


def feed_good_lines(feed: DataFrame) -> DataFrame:
    """Whole-feed result of the intake: every good source line once."""
    return good_lines(classify(first_copies(feed)))


def feed_quarantine(feed: DataFrame) -> DataFrame:
    """Whole-feed quarantine: every malformed source line once, with its failing columns."""
    return malformed_lines(classify(first_copies(feed)))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def version_key() -> Column:
    """Ordering of an order's versions: later extraction first, then greater batch id."""
    return F.struct(F.col("extracted_at"), F.col("batch_id"))


def latest_versions(good: DataFrame) -> DataFrame:
    """Lines of each non-NULL order's latest version.

    Versions are aggregated to one row per (order, batch) before the best is
    picked, and the lines are then joined back on (order, batch); an order
    with very many lines is spread over the join, not gathered in one task.
    """
    keyed = good.where(F.col("order_id").isNotNull())
    versions = keyed.groupBy("order_id", "batch_id").agg(F.max("extracted_at").alias("extracted_at"))
    best = (versions.groupBy("order_id").agg(F.max(version_key()).alias("_v"))
                    .select("order_id", F.col("_v.batch_id").alias("batch_id")))
    return keyed.join(best, ["order_id", "batch_id"], "left_semi")


def counted_lines(good: DataFrame) -> DataFrame:
    """Lines that count after re-sends: latest versions plus lines without an order id."""
    return latest_versions(good).unionByName(good.where(F.col("order_id").isNull()))


def upsert_orders(fact: DataFrame, good: DataFrame) -> DataFrame:
    """The loaded table with every re-sent order replaced by its latest feed version.

    Order-fact rows whose order_id is NULL or absent from the good feed lines
    are kept as stored, repeats included; then the latest version of every
    order on the feed; then every good feed line without an order id.
    """
    spark, has_id = fact.sparkSession, F.col("order_id").isNotNull()
    fed_orders = store_lookup(good.where(has_id).select("order_id").distinct(), work_dir(spark, "fed_orders"))
    # Lines without an order id match nothing, so they stay out of the join.
    kept = fact.where(has_id).join(fed_orders, "order_id", "left_anti").unionByName(fact.where(~has_id))
    return kept.select(*FACT_COLUMNS).unionByName(counted_lines(good).select(*FACT_COLUMNS))


def late_lines(good: DataFrame, days: int = 30) -> DataFrame:
    """Good lines dated more than ``days`` before their file's extraction day (UTC)."""
    days_late = F.datediff(utc_date(F.col("extracted_at")), F.col("order_date"))
    return (good.where(F.col("order_date").isNotNull())
                .select("file_name", "row_in_file", "order_id", "order_date", "extracted_at",
                        days_late.cast("int").alias("days_late"))
                .where(F.col("days_late") > days))


def batch_audit(feed: DataFrame, classified: DataFrame) -> DataFrame:
    """Per batch: rows received, re-deliveries, malformed and loaded lines, arrival delay.

    ``classified`` is ``classify(first_copies(feed))``.
    """
    received = feed.groupBy("batch_id").agg(
        F.min("file_name").alias("file_name"),
        F.min("extracted_at").alias("extracted_at"),
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("rows_received"),
        F.count_distinct("row_in_file").alias("source_lines"))
    verdicts = classified.groupBy("batch_id").agg(
        F.count_if(~is_good()).alias("malformed"), F.count_if(is_good()).alias("loaded"))
    delay_us = F.unix_micros(F.col("first_received_at")) - F.unix_micros(F.col("extracted_at"))
    delay_s = (delay_us - F.pmod(delay_us, F.lit(1_000_000))) / F.lit(1_000_000)
    return (received.join(verdicts, "batch_id", "left")
                    .select("batch_id", "file_name", "extracted_at", "first_received_at",
                            "rows_received", "source_lines",
                            (F.col("rows_received") - F.col("source_lines")).alias("redelivered"),
                            F.coalesce("malformed", F.lit(0)).alias("malformed"),
                            F.coalesce("loaded", F.lit(0)).alias("loaded"),
                            delay_s.cast("bigint").alias("arrival_delay_seconds")))


def daily_intake(good: DataFrame) -> DataFrame:
    """Per UTC extraction day: good lines taken in, their sales, profit and distinct orders."""
    return good.groupBy(utc_date(F.col("extracted_at")).alias("extract_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sale_price").alias("total_sales"),
        F.sum("profit").alias("total_profit"),
        F.count_distinct("order_id").alias("orders"))


def order_revisions(good: DataFrame, fact: DataFrame) -> DataFrame:
    """Per order on the feed: versions, first and last extraction, latest version, and whether loaded."""
    keyed = good.where(F.col("order_id").isNotNull())
    per_order = keyed.groupBy("order_id").agg(
        F.count_distinct("batch_id").alias("versions"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"))
    latest = latest_versions(good).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("latest_lines"), F.sum("sale_price").alias("latest_sales"))
    loaded = fact.where(F.col("order_id").isNotNull()).select("order_id").distinct() \
                 .withColumn("was_loaded", F.lit(True))
    return (per_order.join(latest, "order_id", "left").join(loaded, "order_id", "left")
                     .select("order_id", "versions", "first_extracted_at", "last_extracted_at",
                             "latest_lines", "latest_sales",
                             F.coalesce("was_loaded", F.lit(False)).alias("was_loaded")))
