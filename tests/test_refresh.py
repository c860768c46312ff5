"""Saved batch results equal the jobs computed directly (exact round trip)."""

from __future__ import annotations
from salesframe.plans import dashboard as D
from salesframe.plans.refresh import refresh_dashboard
from salesframe.sources.tables import read_table
from tests.compare import assert_same, spark_rows


def test_dashboard_refresh_saves_every_dataset(spark, small_dir, tmp_path):
    fact = read_table(spark, small_dir, "order_fact")
    views = read_table(spark, small_dir, "dashboard_views")
    summary = {r.result: r for r in refresh_dashboard(fact, views, str(tmp_path)).collect()}
    assert set(summary) == set(D.DATASETS) | {"kpi_by_view", "sliced_monthly_trend"}
    for name, fn in D.DATASETS.items():
        assert_same(spark_rows(spark.read.parquet(summary[name].path)), spark_rows(fn(fact)))
    assert_same(spark_rows(spark.read.parquet(summary["kpi_by_view"].path)),
                spark_rows(D.kpi_by_view(fact, views)))
