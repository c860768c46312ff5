"""Jobs over whole orders: baskets, star schema, repairs, restatements, rebuild, forecast and growth."""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesframe.functions.dates import month_index
from salesframe.plans import baskets, feed, forecast, growth, rebuild, restatement, star, upkeep
from salesframe.schema import FACT_COLUMNS, FACT_SCHEMA, LABEL_COLUMNS, RAW_COLUMNS
from salesframe.sources.tables import read_table
from salesframe.streaming.feed import feed_good_lines
from tests.compare import check_against_sql

# An invented order line.
LINE = dict(zip(FACT_COLUMNS, [
    1, dt.date(2023, 1, 2), "First Class", "Consumer", "United States", "Arvale", "Ohio", "43001", "East", "Furniture",
    "Chairs", "FU-CH-1", 1, Decimal("10.00"), Decimal("20.00"), 5, Decimal("1.00"), Decimal("19.00"), Decimal("9.00")],
    strict=True))


def fact_of(spark, *changes):
    return spark.createDataFrame([tuple((LINE | c).values()) for c in changes], FACT_SCHEMA)


def rows(df):
    return Counter(map(tuple, df.select(*FACT_COLUMNS).collect()))


@pytest.mark.parametrize("job,sql", [
    (baskets.products_bought_together_job, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (growth.growth_drivers_job, growth.GROWTH_DRIVERS_SQL),
    (restatement.monthly_restatement_job, restatement.MONTHLY_RESTATEMENT_SQL),
    (upkeep.label_standardization, upkeep.LABEL_STANDARDIZATION_SQL),
    (upkeep.missing_value_recovery, upkeep.MISSING_VALUE_RECOVERY_SQL),
])
def test_job_equals_its_sql(spark, data_dir, job, sql):
    check_against_sql(job(spark, data_dir), data_dir, sql)


def test_an_order_with_very_many_products_only_pairs_frequent_ones(spark):
    # Made-up orders: 3,000 of two products, and one that also holds 20,000 products found nowhere else.
    usual = spark.range(3_000).selectExpr("id as order_id", "explode(array('a', 'b')) as product_id")
    huge = spark.range(20_000).selectExpr("0L as order_id", "concat('p', id) as product_id")
    found = baskets.products_bought_together(usual.union(huge)).collect()
    assert sorted(map(tuple, found)) == [("a", "b", 3_000, 1.0, 1.0), ("b", "a", 3_000, 1.0, 1.0)]


def test_star_keys_stay_the_same_across_loads(spark, data_dir, tmp_path):
    fact = read_table(spark, data_dir, "order_fact")
    tables = star.StarTables(*(f"{t}_{uuid.uuid4().hex}" for t in ("products", "places", "lines")))
    half = star.load_star(fact.where("order_id % 2 = 0"), tables, str(tmp_path))
    early = {tuple(r[c] for c in star.PRODUCT_COLUMNS): r["product_key"] for r in half.collect()}
    for _ in range(2):
        whole = star.load_star(fact, tables, str(tmp_path))
        assert rows(whole) == rows(fact)
        sizes = [spark.table(t).count() for t in (tables.products, tables.places, tables.lines)]
        assert sizes == [fact.select(*star.PRODUCT_COLUMNS).distinct().count(),
                         fact.select(*star.PLACE_COLUMNS).distinct().count(), fact.count()]
        products = whole.select(*star.PRODUCT_COLUMNS, "product_key").distinct().collect()
        assert len(products) == len({r["product_key"] for r in products}) == sizes[0]
        assert early.items() <= {tuple(r)[:3]: r["product_key"] for r in products}.items()


def test_one_spelling_per_label(spark, tmp_path):
    fact = fact_of(spark, *[{"state": s} for s in ["TEXAS", "Texas", "Texas", " texas", "Ohio ", "Ohio", None]])
    once = upkeep.standardize_labels(fact, str(tmp_path))
    assert Counter(r["state"] for r in once.collect()) == {"Texas": 4, "Ohio": 2, None: 1}
    assert rows(upkeep.standardize_labels(once, str(tmp_path))) == rows(once)
    assert set(LABEL_COLUMNS) <= set(once.columns)


def test_missing_values_come_from_lines_that_agree(spark, tmp_path):
    fact = fact_of(spark, {"ship_mode": None}, {}, {"order_id": 2, "ship_mode": None, "category": None},
                   {"order_id": 2, "ship_mode": "Same Day"}, {"order_id": 2}, {"order_id": None, "city": None},
                   {"order_id": None}, {"order_id": 3, "product_id": None, "category": None})
    name = f"t_{uuid.uuid4().hex}"
    report = upkeep.load_recovered(fact, name, str(tmp_path))
    assert {k: v for k, v in report.metrics.items() if v} == {
        "filled_ship_mode": 1, "missing_ship_mode": 1, "filled_category": 1, "missing_category": 1, "missing_city": 1}
    again = upkeep.recover_missing(spark.table(name))
    assert rows(again) == rows(spark.table(name)) and again.where(F.size("recovered") > 0).count() == 0


def test_restatement_does_not_shuffle_loaded_orders(spark, small_dir, tmp_path):
    fact = read_table(spark, small_dir, "order_fact")
    good = feed_good_lines(read_table(spark, small_dir, "order_feed"))
    plan = restatement.monthly_restatement(fact, good, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    loaded = plan[:plan.index("order_fact")]
    assert "BroadcastHashJoin" in loaded and "hashpartitioning(order_id" not in loaded


def test_change_log_leads_from_the_loaded_table_to_the_merged_one(spark, data_dir):
    log = restatement.order_change_log(spark, data_dir)
    check_against_sql(log, data_dir, restatement.ORDER_CHANGE_LOG_SQL)
    published = log.count()
    assert restatement.order_change_log(spark, data_dir).count() == published
    lines = rows(read_table(spark, data_dir, "order_fact"))
    for row in log.collect():
        lines[tuple(row)[1:-1]] += row["line_change"]
    assert +lines == rows(feed.feed_order_upsert(spark, data_dir)) and min(lines.values()) >= 0


def test_rebuild_takes_each_order_from_its_latest_delivery(spark, tmp_path):
    def raw(order, city, **more):  # an invented raw line
        own = {c: str(LINE[c]) for c in RAW_COLUMNS} | {"order_id": order, "city": city, "cost_price": "10", "list_price": "20"}
        return own | more

    def content(*lines, header=RAW_COLUMNS):
        return "\n".join([",".join(header), *(",".join(x[c] for c in header) for x in lines)])

    text = ", ".join(f"{c} string" for c in RAW_COLUMNS)
    day = lambda d: dt.datetime(2024, 1, d)
    extract = spark.createDataFrame([tuple(raw(o, "extract").values()) for o in ("1", "2", "3", "4", "NA", "NA")], text)
    files = spark.createDataFrame([
        (1, day(2), content(raw("2", "file 1"), raw("3", "file 1"), raw("3", "file 1"))),
        (2, day(2), content(raw("3", "file 2"))),
        (3, day(9), content(raw("1", "bad date", order_date="2023-02-30"))),
        (4, day(9), content(raw("1", "no state"), header=[c for c in RAW_COLUMNS if c != "state"]))],
        "file_id long, landed_at timestamp, content string")
    fed = [(0, 1, "f", 1, day(2), day(2), *raw("2", "feed").values()), (1, 1, "f", 1, day(2), day(3), *raw("2", "again").values()),
           (2, 1, "f", 2, day(2), day(2), *raw("4", "bad", quantity="many").values())]
    feed_table = spark.createDataFrame(fed, "feed_offset long, batch_id long, file_name string, row_in_file int, "
                                            f"extracted_at timestamp, received_at timestamp, {text}")
    name = f"t_{uuid.uuid4().hex}"
    for _ in range(2):
        rebuild.rebuild_orders(extract, files, feed_table, name, str(tmp_path))
        assert Counter((r["order_id"], r["city"]) for r in spark.table(name).collect()) == {
            (1, "extract"): 1, (2, "feed"): 1, (3, "file 2"): 1, (4, "extract"): 1, (None, "extract"): 2}
    reasons = spark.read.parquet(f"{tmp_path}/set_aside/*/rejected_files").distinct().collect()
    assert {r["file_id"] for r in reasons} == {3, 4}
    assert spark.read.parquet(f"{tmp_path}/set_aside/*/malformed_lines").first()["bad_columns"] == ["quantity"]


@pytest.mark.parametrize("cut", [dt.date(2023, 1, 1), dt.date(2023, 7, 1)])
def test_forecast_beats_repeating_last_year(spark, data_dir, cut):
    fact = read_table(spark, data_dir, "order_fact").where("order_date < '2024-01-01'")
    month = month_index(F.col("order_date"))
    sold = {(r[0], r[1]): float(r[2]) for r in fact.groupBy("sub_category", month).agg(
        F.sum("sale_price")).where(F.col("sum(sale_price)").isNotNull()).collect()}
    ahead = forecast.sales_forecast(fact.where(F.col("order_date") < F.lit(cut))).collect()
    assert Counter(r["sub_category"] for r in ahead) == {k: 12 for k in {r["sub_category"] for r in ahead}}
    pairs = [(sold.get((r["sub_category"], 12 * r["order_year"] + r["month_number"] - 1)), float(r["forecast_sales"]),
              sold.get((r["sub_category"], 12 * r["order_year"] + r["month_number"] - 13), 0.0)) for r in ahead]
    pairs = [p for p in pairs if p[0] is not None]
    assert len(pairs) > 50
    assert sum(abs(a - f) for a, f, _ in pairs) < sum(abs(a - y) for a, _, y in pairs)
