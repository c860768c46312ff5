"""Landed CSV files: scanning them, and loading them once each into the order-line table.

``ingest_csv_files`` is repeatable: it loads only files that are neither in
the target table nor in the rejects table yet, so a rerun or a restart after
a failure never loads a file twice. A file is accepted or rejected whole: a
missing required column or any line with a value the load cannot type
rejects it, with the reason recorded. Accepted lines keep their file_id.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesframe.functions.cells import failing_columns, null_if_token, parse_cell
from salesframe.functions.money import derived_amounts
from salesframe.schema import FACT_COLUMNS, FACT_SCHEMA, RAW_COLUMNS
from salesframe.session import data_key, work_dir
from salesframe.sources.csv_text import parse_csv_files, scan_csv_files, scan_csv_fixed
from salesframe.sources.tables import ensure_table, read_or_empty, read_table, table_job

TARGET_SCHEMA = T.StructType([T.StructField("file_id", T.LongType())] + FACT_SCHEMA.fields)
REJECT_SCHEMA = T.StructType([T.StructField("file_id", T.LongType()),
                              T.StructField("reason", T.StringType()),
                              T.StructField("rejected_at", T.TimestampType())])
LEDGER_SCHEMA = T.StructType([T.StructField("file_id", T.LongType()),
                              T.StructField("rows_written", T.LongType()),
                              T.StructField("loaded_at", T.TimestampType())])


@dataclass
class IngestPaths:
    """Storage of one ingest: accepted rows, rejected files, rows written per file."""
    target: str
    rejects: str
    ledger: str


def csv_file_scan(files: DataFrame) -> DataFrame:
    return scan_csv_files(files)


def csv_scan_fixed(files: DataFrame) -> DataFrame:
    return scan_csv_fixed(files)


csv_file_scan_job = table_job(csv_file_scan, "extract_files")
csv_scan_fixed_job = table_job(csv_scan_fixed, "extract_files")


def classify_file_lines(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parsed lines with their file's verdict, and the files missing columns.

    ``parsed`` is the output of ``parse_csv_files``. The first result has one
    row per data line with ``bad_columns``, ``file_reason`` (NULL when the
    whole file is accepted) and the typed fact columns. The second has
    (file_id, file_reason) for each file whose header lacks a required column.
    """
    lines = (parsed.where(F.col("missing_columns").isNull())
                   .select("file_id", "line_number",
                           *[null_if_token(F.col(c)).alias(c) for c in RAW_COLUMNS]))
    bad = failing_columns({c: F.col(c) for c in RAW_COLUMNS})
    lines = lines.withColumn("bad_columns", bad)
    # One verdict row per file, aggregated map-side, then joined back: a
    # very large file is never gathered into one task.
    verdicts = (lines.where(F.size("bad_columns") > 0)
                     .groupBy("file_id")
                     .agg(F.min(F.struct("line_number", "bad_columns")).alias("_first_bad"))
                     .select("file_id", F.concat(
                         F.lit("line "), F.col("_first_bad.line_number").cast("string"),
                         F.lit(": cannot type "), F.array_join("_first_bad.bad_columns", ", "))
                         .alias("file_reason")))
    lines = lines.join(verdicts, "file_id", "left")
    typed = {c: parse_cell(c, F.col(c)) for c in RAW_COLUMNS}
    lines = lines.withColumns(typed).withColumns(
        derived_amounts(F.col("list_price"), F.col("discount_percent"), F.col("cost_price"), strict=False))
    missing = (parsed.where(F.col("missing_columns").isNotNull())
                     .select("file_id", F.concat(F.lit("missing columns: "),
                                                 F.array_join("missing_columns", ", ")).alias("file_reason")))
    return lines, missing


def file_reasons(lines: DataFrame, missing: DataFrame) -> DataFrame:
    """(file_id, reason) of every rejected file, from both results of ``classify_file_lines``."""
    return (lines.where(F.col("file_reason").isNotNull())
                 .groupBy("file_id").agg(F.first("file_reason").alias("reason"))
                 .unionByName(missing.withColumnRenamed("file_reason", "reason")))


def ingest_csv_files(files: DataFrame, paths: IngestPaths) -> dict:
    """Load every not-yet-seen landed file into ``paths.target``; returns counts.

    Accepted rows are appended to the target (file_id and the 19 fact
    columns); rejected files are appended to ``paths.rejects`` with their
    reason, and rows written per file to ``paths.ledger``. The files are
    parsed once and the parse is checkpointed, so every write sees the same
    parse and none repeats it.
    """
    spark = files.sparkSession
    ensure_table(spark, paths.target, TARGET_SCHEMA)
    ensure_table(spark, paths.rejects, REJECT_SCHEMA)
    ensure_table(spark, paths.ledger, LEDGER_SCHEMA)
    now = F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp")
    recorded = read_or_empty(spark, paths.ledger, LEDGER_SCHEMA).select("file_id").checkpoint()
    # A run that stopped after loading rows left their files out of the ledger.
    (read_or_empty(spark, paths.target, TARGET_SCHEMA).join(recorded, "file_id", "left_anti")
     .groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_written")).withColumn("loaded_at", now)
     .write.mode("append").parquet(paths.ledger))
    done = (read_or_empty(spark, paths.ledger, LEDGER_SCHEMA).select("file_id")
            .unionByName(read_or_empty(spark, paths.rejects, REJECT_SCHEMA).select("file_id")))
    pending = files.join(done, "file_id", "left_anti")
    pending_ids = pending.select("file_id").checkpoint()
    parsed = parse_csv_files(pending).checkpoint(eager=True)
    lines, missing = classify_file_lines(parsed)

    accepted = lines.where(F.col("file_reason").isNull()).select("file_id", *FACT_COLUMNS)
    accepted.write.mode("append").parquet(paths.target)
    rejects = file_reasons(lines, missing).withColumn("rejected_at", now)
    rejects.write.mode("append").parquet(paths.rejects)
    counts = (lines.where(F.col("file_reason").isNull()).groupBy("file_id")
                   .agg(F.count(F.lit(1)).alias("rows_written")))
    rejected = read_or_empty(spark, paths.rejects, REJECT_SCHEMA).select("file_id")
    # Files with a header and nothing else count as loaded, with no rows.
    written = (pending_ids.join(rejected, "file_id", "left_anti").join(counts, "file_id", "left")
               .fillna(0, ["rows_written"]).withColumn("loaded_at", now))
    written.write.mode("append").parquet(paths.ledger)
    stats = lines.agg(F.count_distinct(F.when(F.col("file_reason").isNull(), F.col("file_id"))).alias("files_loaded"),
                      F.count_if(F.col("file_reason").isNull()).alias("rows_loaded")).first()
    return {"files_loaded": stats["files_loaded"], "rows_loaded": stats["rows_loaded"]}


def read_ingested(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return read_or_empty(spark, paths.target, TARGET_SCHEMA)


def ingest_paths(spark: SparkSession, data_dir: str) -> IngestPaths:
    root = work_dir(spark, "csv_ingest", data_key(data_dir), uuid.uuid4().hex[:8])
    return IngestPaths(f"{root}/order_lines", f"{root}/rejected_files", f"{root}/loaded_files")


def csv_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ``extract_files`` of a data folder into a fresh target; return the loaded rows."""
    paths = ingest_paths(spark, data_dir)
    ingest_csv_files(read_table(spark, data_dir, "extract_files"), paths)
    return read_ingested(spark, paths)
