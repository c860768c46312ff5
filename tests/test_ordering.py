"""Global ranks and running sums across range partitions, against pandas."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from salesframe.operators.ordering import global_order


def test_global_rank_and_running_sum_match_pandas(spark):
    rng = random.Random(7)
    # Made-up values with many ties, spread over more partitions than distinct values.
    rows = [(f"k{i:04d}", rng.choice([5, 10, 10, 20, 35, 35, 35, 50])) for i in range(400)]
    df = spark.createDataFrame(rows, "key string, v long")
    out = global_order(df, [F.col("v").desc(), F.col("key").asc()], sum_col="v",
                       num_partitions=16).toPandas()
    ties = global_order(df, [F.col("v").desc()], num_partitions=16).toPandas()

    pdf = pd.DataFrame(rows, columns=["key", "v"]).sort_values(["v", "key"], ascending=[False, True])
    pdf["row_number"] = range(1, len(pdf) + 1)
    pdf["running"] = pdf["v"].cumsum()
    merged = out.merge(pdf, on="key")
    assert (merged["g_row_number"] == merged["row_number"]).all()
    assert (merged["g_running_sum"] == merged["running"]).all()
    assert (merged["g_total_sum"] == pdf["v"].sum()).all()

    expected_rank = pd.DataFrame(rows, columns=["key", "v"])
    expected_rank["rank"] = expected_rank["v"].rank(method="min", ascending=False).astype(int)
    check = ties.merge(expected_rank, on="key")
    assert (check["g_rank"] == check["rank"]).all()
