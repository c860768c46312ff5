"""Dashboard datasets, measure tables and trend analyses against SQL on DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesframe.plans import dashboard as D
from salesframe.sources.tables import read_table
from tests.compare import check_against_sql


@pytest.mark.parametrize("name,fn,sql", [
    ("kpi_by_view", D.kpi_by_view, D.KPI_BY_VIEW_SQL),
    ("sliced_monthly_trend", D.sliced_monthly_trend, D.SLICED_MONTHLY_TREND_SQL),
])
def test_view_datasets(spark, data_dir, name, fn, sql):
    fact = read_table(spark, data_dir, "order_fact")
    views = read_table(spark, data_dir, "dashboard_views")
    check_against_sql(fn(fact, views), data_dir, sql)


def test_view_datasets_without_broadcast(spark, data_dir):
    """View keys too large to be sent to every task are shuffle-joined, with the same result."""
    from salesframe.operators import slicing
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = read_table(spark, data_dir, "order_fact")
        views = read_table(spark, data_dir, "dashboard_views")
        matched = slicing.match_views(fact.withColumn("year", F.year("order_date")), views)
        assert "BroadcastHashJoin" not in matched._jdf.queryExecution().sparkPlan().toString()
        check_against_sql(D.kpi_by_view(fact, views), data_dir, D.KPI_BY_VIEW_SQL)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
