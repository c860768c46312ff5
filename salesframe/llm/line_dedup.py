"""Remove lines that repeat across documents, such as menus, notices and copied passages.

Lines are exploded and hashed; distinct documents are counted per hash; a line
over the threshold stays only in the document with the smallest id that holds
it. The text itself is shuffled once, for the reassembly: everything else
moves only hashes, ids and positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.text import bind, lower_ascii, strip, whole
from salesframe.operators.frequent import join_by_frequency
from salesframe.sources.tables import read_table


def line_keys(docs: DataFrame, min_chars: int, id_col: str, text_col: str) -> DataFrame:
    """(id, position, a 128-bit hash as two longs) of every line long enough to be compared."""
    lines = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"),
        F.posexplode(F.split(lower_ascii(whole(F.col(text_col))), "\n")).alias("position", "line"))
    keys = lines.select("id", "position", strip(F.col("line")).alias("key"))
    return keys.where(F.length("key") >= min_chars).select(
        "id", "position", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2,
                        id_col: str = "doc_id", text_col: str = "text",
                        into: str = "lines") -> DataFrame:
    """Add a struct ``into`` of (n_lines, n_dropped, kept): the text without its repeated lines.

    Lines compare without surrounding white space and A-Z case. A line of
    at least ``min_chars`` characters found in ``min_docs`` or more documents
    is dropped everywhere but in the smallest document id holding it, where
    all its occurrences stay.

    A missing or empty text is one empty line. Rows that share an id count as
    one document; a position then goes from each of them, so ids should be
    unique. A row without an id keeps all lines and counts for no other
    document. An input column named like ``into`` is replaced; other columns
    stay as they are.
    """
    keys = line_keys(docs, min_chars, id_col, text_col)
    # Distinct (line, document) pairs first, so that a line of a third of all documents is counted by many tasks.
    repeated = (keys.groupBy("h1", "h2", "id").agg(F.count(F.lit(1)).alias("lines"))
                .groupBy("h1", "h2").agg(F.count("id").alias("docs"), F.min("id").alias("keeper"),
                                         F.sum("lines").alias("lines"))
                .where(F.col("docs") >= min_docs).drop("docs"))
    dropped = (join_by_frequency(keys, repeated, ["h1", "h2"], "lines").where(F.col("id") != F.col("keeper"))
               .groupBy("id").agg(F.collect_set("position").alias("_dropped_lines")))
    joined = docs.drop(into).join(dropped.withColumnRenamed("id", "_dropped_id").hint("shuffle_hash"),
                                  F.col(id_col) == F.col("_dropped_id"), "left")
    text = F.col("_whole_text")

    def without_dropped(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_dropped_lines"))
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    result = joined.withColumn("_whole_text", whole(F.col(text_col))).withColumn(into, F.struct(
        (F.regexp_count(text, F.lit("\n")) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size("_dropped_lines"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("_dropped_lines").isNull(), text).otherwise(bind(F.split(text, "\n"), without_dropped))
        .alias("kept")))
    return result.drop("_dropped_id", "_dropped_lines", "_whole_text")


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many lines it has and loses, and the SHA-256 of what stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.kept", 256).alias("kept_sha256"))
