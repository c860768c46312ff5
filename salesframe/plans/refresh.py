"""Batch jobs that run many results at once and save each one.

``run_analysis_report`` runs the nine analyses against the loaded table and
saves every result set. ``refresh_dashboard`` builds every dashboard dataset
and calculated table from one read of the loaded table: the columns the
dashboard uses are copied once into the shared folder, from where each dataset
reads only its own. The copy survives the loss of an executor.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesframe.plans.analyses import ANALYSES
from salesframe.plans.dashboard import DATASETS, kpi_by_view, sliced_monthly_trend
from salesframe.session import data_key, work_dir
from salesframe.sources.tables import read_table, store_lookup

SUMMARY_SCHEMA = T.StructType([T.StructField("result", T.StringType()),
                               T.StructField("path", T.StringType()),
                               T.StructField("rows", T.LongType())])

DASHBOARD_COLUMNS = ["order_id", "order_date", "ship_mode", "segment", "state", "region",
                     "category", "sub_category", "product_id", "quantity", "discount",
                     "discount_percent", "sale_price", "profit"]


def _save(name: str, df: DataFrame, out_dir: str) -> tuple[str, str, int]:
    path = f"{out_dir.rstrip('/')}/{name}"
    seen = Observation(name)
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    return name, path, int(seen.get["rows"])


def _save_all(spark: SparkSession, results: dict[str, DataFrame], out_dir: str,
              concurrent_jobs: int = 4) -> DataFrame:
    """Write each result to ``out_dir/<name>``; return one summary row per result.

    ``out_dir`` is a new folder per run: a run never replaces the results of
    an earlier one, so readers of a finished run keep a consistent set.

    The results are independent, so up to ``concurrent_jobs`` of them are
    submitted at once and share the cluster. Row counts are observed while
    each result is written, so nothing is read back.
    """
    with ThreadPoolExecutor(max_workers=concurrent_jobs) as pool:
        summary = list(pool.map(lambda item: _save(item[0], item[1], out_dir), results.items()))
    return spark.createDataFrame(summary, SUMMARY_SCHEMA)


def run_analysis_report(fact: DataFrame, out_dir: str) -> DataFrame:
    """Run the nine analyses and save each result set under ``out_dir``."""
    return _save_all(fact.sparkSession, {n: fn(fact) for n, fn in ANALYSES.items()}, out_dir)


def refresh_dashboard(fact: DataFrame, views: DataFrame, out_dir: str) -> DataFrame:
    """Write every dashboard dataset and calculated table under ``out_dir``."""
    spark = fact.sparkSession
    snapshot = store_lookup(fact.select(*DASHBOARD_COLUMNS), work_dir(spark, "dashboard_snapshot"))
    results = {n: fn(snapshot) for n, fn in DATASETS.items()}
    results["kpi_by_view"] = kpi_by_view(snapshot, views)
    results["sliced_monthly_trend"] = sliced_monthly_trend(snapshot, views)
    return _save_all(spark, results, out_dir)


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "analysis_report", data_key(data_dir), uuid.uuid4().hex[:8])
    return run_analysis_report(read_table(spark, data_dir, "order_fact"), out)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "dashboard", data_key(data_dir), uuid.uuid4().hex[:8])
    return refresh_dashboard(read_table(spark, data_dir, "order_fact"),
                             read_table(spark, data_dir, "dashboard_views"), out)
