"""Laws the results must keep, checked on the data set with NULLs and repeats."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesframe.plans import dashboard as D
from salesframe.plans import measures as M
from salesframe.plans import quality as Q
from salesframe.sources.tables import read_table


@pytest.fixture(scope="module")
def fact(spark, odd_dir):
    return read_table(spark, odd_dir, "order_fact")


def total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_group_totals_add_up(fact):
    grand = D.kpi_summary(fact).first().total_sales
    for df in [D.sales_by_state(fact), D.sales_by_category(fact), D.sales_by_region(fact)]:
        assert total(df, "total_sales") == grand


def test_shares_add_up_to_one(fact):
    assert total(D.sales_by_segment(fact), "share") == pytest.approx(1.0)
    per_region = (D.segment_share_by_region(fact).groupBy("region").agg(F.sum("share").alias("s"))
                  .where(F.col("s").isNotNull()).collect())
    assert all(r.s == pytest.approx(1.0) for r in per_region)


def test_matrix_totals(fact):
    rows = D.segment_ship_mode_totals(fact).collect()
    grand = [r.total_sales for r in rows if r.level == "total"]
    seg = sum(r.total_sales for r in rows if r.level == "segment" and r.total_sales is not None)
    assert grand == [seg]


def test_scatter_weights(fact):
    pts = D.discount_profit_points(fact)
    counted = fact.where(F.col("discount").isNotNull() & F.col("profit").isNotNull())
    assert total(pts, "order_lines") == counted.count()
    assert total(pts.withColumn("w", F.col("order_lines") * F.col("profit")), "w") == total(counted, "profit")


def test_distinct_counts_differ_by_at_most_one(fact):
    rows = M.order_count_by_region(fact).collect()
    assert all(0 <= r.orders_null_once - r.orders_skip_null <= 1 for r in rows)


def test_null_profile_covers_every_column(fact):
    rows = Q.null_profile(fact).collect()
    assert len(rows) == 19 and len({r.rows for r in rows}) == 1


def test_results_do_not_depend_on_partitioning(spark, fact):
    a = sorted(map(repr, D.ranked_products_per_region(fact).collect()))
    b = sorted(map(repr, D.ranked_products_per_region(fact.repartition(37)).collect()))
    assert a == b


def test_loose_labels_merge_case_and_trailing_space_variants(spark):
    from salesframe.functions.text import with_loose_labels
    # Made-up lines: one state spelled three ways.
    df = spark.createDataFrame([("Texas", 1.0), ("TEXAS", 2.0), ("Texas ", 3.0), ("Ohio", 4.0)],
                               "state string, sale_price double")
    exact = D.sales_by_state(df).count()
    merged = {r.state.strip().lower(): r.total_sales
              for r in D.sales_by_state(with_loose_labels(df, ["state"])).collect()}
    assert exact == 4 and merged == {"texas": 6.0, "ohio": 4.0}
