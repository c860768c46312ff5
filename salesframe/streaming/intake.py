"""Streaming intake of the extract feed.

The feed is read as a stream of Parquet files; each micro-batch keeps the
lowest-offset copy of every source line, drops lines already written by an
earlier micro-batch, and appends good lines to the intake table and
malformed lines, with their failing columns, to the quarantine table.

Exactly once across restarts: the stream's checkpoint records the last
committed offsets, and both writes are keyed by source line, so a replayed
micro-batch finds its lines already written and adds nothing. Each write is
sorted by batch_id within its files, so the check against earlier lines
filters on the micro-batch's batch ids and Parquet skips every row group of
other batches; the tables are not split into a folder per batch, which
would make many small files when a micro-batch spans many extract files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesframe.schema import FACT_SCHEMA, RAW_COLUMNS
from salesframe.sources.tables import ensure_table, read_or_empty
from salesframe.streaming.feed import INTAKE_COLUMNS, LINE_KEY, classify, first_copies, good_lines

FEED_SCHEMA = T.StructType(
    [T.StructField("feed_offset", T.LongType()),
     T.StructField("batch_id", T.LongType()),
     T.StructField("file_name", T.StringType()),
     T.StructField("row_in_file", T.IntegerType()),
     T.StructField("extracted_at", T.TimestampType()),
     T.StructField("received_at", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

INTAKE_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()),
     T.StructField("file_name", T.StringType()),
     T.StructField("row_in_file", T.IntegerType()),
     T.StructField("extracted_at", T.TimestampType())] + FACT_SCHEMA.fields)

QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("feed_offset", T.LongType()),
     T.StructField("file_name", T.StringType()),
     T.StructField("row_in_file", T.IntegerType()),
     T.StructField("bad_columns", T.ArrayType(T.StringType())),
     T.StructField("batch_id", T.LongType())])


@dataclass
class FeedPaths:
    """Storage of one feed intake: good lines, malformed lines, stream checkpoint."""
    intake: str
    quarantine: str
    checkpoint: str


def read_feed_stream(spark: SparkSession, source_dir: str, file_pattern: str = "*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed files of ``source_dir`` matching ``file_pattern``, as a stream."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def read_intake(spark: SparkSession, paths: FeedPaths) -> DataFrame:
    return read_or_empty(spark, paths.intake, INTAKE_SCHEMA).select(*INTAKE_COLUMNS)


def read_quarantine(spark: SparkSession, paths: FeedPaths) -> DataFrame:
    return read_or_empty(spark, paths.quarantine, QUARANTINE_SCHEMA).select(
        "feed_offset", "file_name", "row_in_file", "bad_columns")


def write_micro_batch(batch: DataFrame, paths: FeedPaths) -> None:
    """Append one micro-batch's new source lines to the intake and the quarantine."""
    spark = batch.sparkSession
    classified = classify(first_copies(batch))
    # Skips stored files of other batches; the anti join below decides line by line.
    own_range = F.col("batch_id").between(*map(F.lit, batch.agg(F.min("batch_id"), F.max("batch_id")).first()))
    seen = (read_or_empty(spark, paths.intake, INTAKE_SCHEMA).where(own_range)
            .select(*LINE_KEY)
            .unionByName(read_or_empty(spark, paths.quarantine, QUARANTINE_SCHEMA)
                         .where(own_range).select(*LINE_KEY)))
    new = classified.join(seen, LINE_KEY, "left_anti").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (good_lines(new).sortWithinPartitions("batch_id", *LINE_KEY)
            .write.mode("append").parquet(paths.intake))
        (new.where(F.size("bad_columns") > 0)
            .select("feed_offset", "file_name", "row_in_file", "bad_columns", "batch_id")
            .sortWithinPartitions("batch_id", *LINE_KEY)
            .write.mode("append").parquet(paths.quarantine))
    finally:
        new.unpersist()


def start_feed_intake(spark: SparkSession, source_dir: str, paths: FeedPaths,
                      file_pattern: str = "*.parquet", available_now: bool = True,
                      processing_time: str | None = None, max_files_per_trigger: int | None = 1000):
    """Start the intake stream; returns the StreamingQuery.

    With ``available_now`` the stream takes in everything present and stops;
    otherwise it keeps running on ``processing_time`` triggers. A micro-batch
    takes at most ``max_files_per_trigger`` new feed files.
    """
    ensure_table(spark, paths.intake, INTAKE_SCHEMA)
    ensure_table(spark, paths.quarantine, QUARANTINE_SCHEMA)
    stream = read_feed_stream(spark, source_dir, file_pattern, max_files_per_trigger)
    writer = (stream.writeStream
              .foreachBatch(lambda df, epoch: write_micro_batch(df, paths))
              .option("checkpointLocation", paths.checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_feed_intake(spark: SparkSession, source_dir: str, paths: FeedPaths,
                    file_pattern: str = "*.parquet") -> None:
    """Take in everything on the feed now, resuming from the checkpoint, and wait."""
    query = start_feed_intake(spark, source_dir, paths, file_pattern, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
