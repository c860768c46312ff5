"""Balanced joins give what a plain join gives, and spread the rows of a frequent key."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesframe.operators.frequent import join_by_frequency


def test_equals_a_plain_join(spark):
    # Made-up rows: key 0 holds half of them, some have no key, and the lookup lacks some keys.
    rows = spark.range(4_000).select("id", F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 7 > 0, F.col("id") % 2_500)
                                     .alias("key"))
    lookup = rows.where("key is not null and key % 3 = 0").groupBy("key").agg(
        F.count("*").alias("n"), F.min("id").alias("first"))
    found = join_by_frequency(rows, lookup, ["key"], "n")
    assert found.columns == ["id", "key", "first"]
    assert sorted(found.collect()) == sorted(rows.join(lookup.drop("n"), "key", "left").select(*found.columns).collect())


def test_rows_of_a_frequent_key_are_spread(spark):
    rows = spark.range(8_000).select("id", F.when(F.col("id") < 9_000, 1).alias("key"))
    lookup = rows.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("last"))
    rare = spark.createDataFrame([(2, 1, 5)], "key int, n long, last long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        sizes = [r["count"] for r in join_by_frequency(rows, lookup.union(rare), ["key"], "n")
                 .groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(sizes) == 8 and max(sizes) < 1_500


def test_empty_tables(spark):
    none = spark.createDataFrame([], "key int, n long, v int")
    assert join_by_frequency(none.select("key"), none, ["key"], "n").count() == 0
    assert join_by_frequency(spark.range(3).selectExpr("int(id) as key"), none, ["key"], "n").count() == 3
