"""Feed jobs against SQL on DuckDB, and the stream's restart and replay behaviour."""

from __future__ import annotations

import datetime as dt

import pytest

from salesframe.plans import feed
from salesframe.streaming import feed as FD
from salesframe.streaming.intake import (FEED_SCHEMA, FeedPaths, read_intake, read_quarantine,
                                         run_feed_intake)
from salesframe.streaming.monthly import read_monthly_sales, start_monthly_sales
from tests.compare import assert_same, check_against_sql, spark_rows

BATCH_CASES = [
    ("feed_quarantine", feed.feed_quarantine, feed.FEED_QUARANTINE_SQL),
    ("late_arrivals", feed.late_arrivals, feed.LATE_ARRIVALS_SQL),
    ("feed_batch_audit", feed.feed_batch_audit, feed.FEED_BATCH_AUDIT_SQL),
    ("feed_daily_intake", feed.feed_daily_intake, feed.FEED_DAILY_INTAKE_SQL),
    ("order_revisions", feed.order_revisions, feed.ORDER_REVISIONS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", BATCH_CASES, ids=[c[0] for c in BATCH_CASES])
def test_feed_batch_jobs_match_sql(spark, data_dir, name, fn, sql):
    check_against_sql(fn(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("name,fn,sql", [
    ("feed_stream_ingest", feed.feed_stream_ingest, feed.FEED_STREAM_INGEST_SQL),
    ("feed_order_upsert", feed.feed_order_upsert, feed.FEED_ORDER_UPSERT_SQL),
    ("stream_monthly_sales", feed.stream_monthly_sales, feed.STREAM_MONTHLY_SALES_SQL),
])
def test_feed_streams_match_sql(spark, small_dir, name, fn, sql):
    check_against_sql(fn(spark, small_dir), small_dir, sql)


def test_batch_audit_law(spark, small_dir):
    out = feed.feed_batch_audit(spark, small_dir).collect()
    assert all(r.loaded + r.malformed == r.source_lines for r in out)


# Made-up feed rows: two files, a re-delivered line, a malformed line, and an
# order re-sent in a later file with changed lines.
def _row(offset, batch, fname, line, extracted, order_id, price, date="2023-03-01", qty="1"):
    ts = dt.datetime(2023, 3, extracted, 2, 0, 0)
    return (offset, batch, fname, line, ts, ts + dt.timedelta(minutes=offset),
            order_id, date, "Same Day", "Consumer", "United States", "Austin", "Texas", "73301",
            "South", "Furniture", "Chairs", "P1", "5", price, qty, "0")


def _write_feed(spark, rows, folder):
    """Land one more feed file in the folder."""
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_stream_resumes_and_replays_without_duplicates(spark, tmp_path):
    src = tmp_path / "feed"
    paths = FeedPaths(str(tmp_path / "intake"), str(tmp_path / "quarantine"), str(tmp_path / "ck"))
    _write_feed(spark, [_row(1, 10, "a.csv", 1, 2, "100", "10"),
                        _row(2, 10, "a.csv", 2, 2, "100", "20"),
                        _row(3, 10, "a.csv", 3, 2, "101", "5%", qty="2.5"),
                        _row(4, 10, "a.csv", 1, 2, "100", "10")], str(src))
    run_feed_intake(spark, str(src), paths)
    assert read_intake(spark, paths).count() == 2
    bad = read_quarantine(spark, paths).collect()
    assert [(r.row_in_file, r.bad_columns) for r in bad] == [(3, ["list_price", "quantity"])]
    # A later file re-sends order 100 with one line, and re-delivers a line of the first file.
    _write_feed(spark, [_row(5, 11, "b.csv", 1, 5, "100", "30"),
                        _row(6, 10, "a.csv", 2, 2, "100", "20")], str(src))
    run_feed_intake(spark, str(src), paths)
    run_feed_intake(spark, str(src), paths)
    intake = read_intake(spark, paths)
    assert sorted((r.file_name, r.row_in_file) for r in intake.collect()) == [
        ("a.csv", 1), ("a.csv", 2), ("b.csv", 1)]
    latest = FD.latest_versions(intake).collect()
    assert [(r.file_name, float(r.sale_price)) for r in latest] == [("b.csv", 30.0)]

    changes = str(tmp_path / "changes")
    q = start_monthly_sales(spark, paths.intake, changes, str(tmp_path / "ck2"))
    q.awaitTermination()
    monthly = read_monthly_sales(spark, changes).collect()
    assert [(r.order_year, r.order_month, r.lines, float(r.total_sales)) for r in monthly] == [(2023, 3, 1, 30.0)]


def test_late_older_version_does_not_replace_newer(spark, tmp_path):
    src = tmp_path / "feed"
    paths = FeedPaths(str(tmp_path / "intake"), str(tmp_path / "quarantine"), str(tmp_path / "ck"))
    # The newer extraction arrives first; the older file arrives later and must not win.
    _write_feed(spark, [_row(1, 21, "new.csv", 1, 9, "200", "40")], str(src))
    run_feed_intake(spark, str(src), paths)
    changes = str(tmp_path / "changes")
    start_monthly_sales(spark, paths.intake, changes, str(tmp_path / "ck2")).awaitTermination()
    _write_feed(spark, [_row(2, 20, "old.csv", 1, 3, "200", "15"),
                        _row(3, 20, "old.csv", 2, 3, "200", "15")], str(src))
    run_feed_intake(spark, str(src), paths)
    start_monthly_sales(spark, paths.intake, changes, str(tmp_path / "ck2")).awaitTermination()
    monthly = read_monthly_sales(spark, changes).collect()
    assert [(r.lines, float(r.total_sales)) for r in monthly] == [(1, 40.0)]
    merged = FD.upsert_orders(spark.createDataFrame([], read_intake(spark, paths).drop(
        "batch_id", "file_name", "row_in_file", "extracted_at").schema), read_intake(spark, paths))
    assert [float(r.sale_price) for r in merged.collect()] == [40.0]


def test_extraction_days_do_not_depend_on_session_time_zone(spark, small_dir):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        daily = spark_rows(feed.feed_daily_intake(spark, small_dir))
        late = spark_rows(feed.late_arrivals(spark, small_dir).select("file_name", "row_in_file", "days_late"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same(daily, spark_rows(feed.feed_daily_intake(spark, small_dir)))
    assert_same(late, spark_rows(feed.late_arrivals(spark, small_dir).select("file_name", "row_in_file", "days_late")))
