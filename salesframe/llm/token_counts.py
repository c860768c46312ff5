"""Count tokens, encoding each distinct text once and never again.

Counts live in a Parquet cache under the digest of the text and the digest of
the tokenizer. Documents are joined to the cache by digest; the distinct texts
that it lacks are encoded and appended. Texts of a new snapshot that were
counted before cost a join, and a changed tokenizer misses by itself.
"""

import hashlib
import os
import uuid
from typing import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesframe.llm.text import whole
from salesframe.llm.tokens import encoder, read_tokenizer
from salesframe.session import work_dir
from salesframe.sources.tables import ensure_table, read_table

CACHE_SCHEMA = T.StructType([T.StructField("text_digest", T.BinaryType()), T.StructField("tokenizer", T.StringType()),
                             T.StructField("n_tokens", T.LongType())])


def _with_digest(docs: DataFrame, text_col: str) -> DataFrame:
    # A missing text counts as the empty one; anything else would change the count.
    return docs.withColumn("_digest", F.unhex(F.sha2(whole(F.col(text_col)), 256)))


def _stored(spark: SparkSession, cache_path: str, version: str) -> DataFrame:
    """One count per digest, also where two runs have appended the same one."""
    cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
    return cache.groupBy("text_digest").agg(F.max("n_tokens").alias("_n_tokens"))


def extend_cache(docs: DataFrame, tokenizer_json: str, cache_path: str, text_col: str = "text") -> str:
    """Encode the distinct texts that the cache lacks and append their counts; returns the tokenizer's digest."""
    spark = docs.sparkSession
    version = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    ensure_table(spark, cache_path, CACHE_SCHEMA)
    tokenizer = spark.sparkContext.broadcast(tokenizer_json)

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder(tokenizer.value).encode
        for batch in batches:
            parts = (encode(batch.slice(k, 1000).to_pylist()) for k in range(0, len(batch), 1000))
            yield pa.array([len(ids) // 4 for part in parts for ids in part], pa.int64())

    texts = _with_digest(docs.select(text_col), text_col)
    missing = (texts.join(_stored(spark, cache_path, version), F.col("_digest") == F.col("text_digest"), "left_anti")
               .dropDuplicates(["_digest"]))
    (missing.select(F.col("_digest").alias("text_digest"), F.lit(version).alias("tokenizer"),
                    F.arrow_udf(count, "bigint")(F.col(text_col)).alias("n_tokens"))
     .write.mode("append").parquet(cache_path))
    return version


def count_tokens(docs: DataFrame, tokenizer_json: str, cache_path: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_tokens) of every row; ``cache_path`` is a folder that all executors share.

    Counts have no begin, end or added special tokens and cover whole texts.
    A missing text counts as the empty text, which has no tokens. Repeated
    rows each get their count. Other columns are not read.
    """
    version = extend_cache(docs, tokenizer_json, cache_path, text_col)
    rows = _with_digest(docs.select(id_col, text_col), text_col).select(
        id_col, "_digest", F.octet_length(whole(F.col(text_col))).cast("long").alias("n_bytes"))
    stored = _stored(docs.sparkSession, cache_path, version)
    return rows.join(stored, F.col("_digest") == F.col("text_digest")).select(
        id_col, "n_bytes", F.col("_n_tokens").alias("n_tokens"))


def token_counts_job(spark: SparkSession, data_dir: str, max_tokens: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``max_tokens``; starts with an empty cache."""
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer,
                          work_dir(spark, "token_counts", uuid.uuid4().hex))
    return counts.withColumn("over_limit", F.col("n_tokens") > max_tokens)
