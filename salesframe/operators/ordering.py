"""Global ranks and running sums without a single-task window.

A window with no PARTITION BY sends every row to one task. Here the rows are
range-partitioned on the ordering instead: each range partition numbers and
sums its own rows, one small table of per-partition counts and sums gives
each partition its offset, and the offsets are added back. Rows with equal
ordering keys always land in the same range partition, so ranks with ties
stay exact. The work is spread over all partitions whatever the row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_order(df: DataFrame, order: list[Column], sum_col: str | None = None,
                 num_partitions: int | None = None, prefix: str = "g_") -> DataFrame:
    """Add the global position of each row in ``order``.

    Adds ``{prefix}row_number`` (1, 2, 3, ... in order), ``{prefix}rank``
    (1 plus the number of rows strictly before it, so equal keys share a
    rank) and, with ``sum_col``, ``{prefix}running_sum`` (the sum of
    ``sum_col`` over this row and every row before it) and
    ``{prefix}total_sum`` (the sum over all rows).

    The local numbering is checkpointed before the offsets are joined back,
    so both uses see one and the same range partitioning.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = "_range_part"
    ranged = df.repartitionByRange(n, *order).withColumn(part, F.spark_partition_id())
    w = Window.partitionBy(part).orderBy(*order)
    local = (ranged.withColumn("_local_rn", F.row_number().over(w))
                   .withColumn("_local_rank", F.rank().over(w)))
    aggs = [F.count(F.lit(1)).alias("_part_rows")]
    if sum_col is not None:
        local = local.withColumn(
            "_local_sum", F.sum(sum_col).over(w.rowsBetween(Window.unboundedPreceding, 0)))
        aggs.append(F.sum(sum_col).alias("_part_sum"))
    local = local.checkpoint(eager=True)

    # One row per range partition: bounded by the partition count.
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = local.groupBy(part).agg(*aggs).select(
        part,
        F.coalesce(F.sum("_part_rows").over(before), F.lit(0)).alias("_row_offset"),
        *([F.sum("_part_sum").over(before).alias("_sum_offset"),
           F.sum("_part_sum").over(Window.partitionBy()).alias(f"{prefix}total_sum")]
          if sum_col else []))

    out = local.join(F.broadcast(offsets), part)
    out = (out.withColumn(f"{prefix}row_number", F.col("_row_offset") + F.col("_local_rn"))
              .withColumn(f"{prefix}rank", F.col("_row_offset") + F.col("_local_rank")))
    drop = [part, "_local_rn", "_local_rank", "_row_offset"]
    if sum_col is not None:
        out = out.withColumn(f"{prefix}running_sum",
                             F.coalesce(F.col("_sum_offset"), F.lit(0)) + F.col("_local_sum"))
        drop += ["_local_sum", "_sum_offset"]
    return out.drop(*drop)
