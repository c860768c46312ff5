"""Parquet tables of a data folder, and jobs that read them by name."""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet data at ``path`` with ``schema``, or no rows if nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def ensure_table(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Create an empty Parquet table at ``path`` if nothing is stored there yet."""
    spark.createDataFrame([], schema).write.mode("append").parquet(path)


def store_lookup(df: DataFrame, folder: str) -> DataFrame:
    """Keep a table that others are joined to in a new folder under ``folder``, and read it back.

    Spark then knows its size beforehand: a small one is sent to every task, and
    what it is joined to stays where it is; a large one is joined by a shuffle.
    """
    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def table_job(fn: Callable[..., DataFrame], *tables: str) -> Callable[[SparkSession, str], DataFrame]:
    """Wrap a DataFrame function as a job of (spark, data_dir).

    The job reads the named tables from the data folder and passes them to
    ``fn`` positionally.
    """
    @functools.wraps(fn)
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(*(read_table(spark, data_dir, t) for t in tables))

    job.__name__ = f"{fn.__name__}_job"
    job.__qualname__ = job.__name__
    job.tables = tables
    return job
