"""From raw documents to packed training sequences.

Documents are judged for quality, lose lines that many of them share, leave one
of each group of near copies, are dropped if they hold benchmark items, and are
packed. Each stage gets all that the one before it kept, from storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.decontamination import find_benchmark_items
from salesframe.llm.line_dedup import drop_repeated_lines
from salesframe.llm.packing import pack_documents, word_tokenizer
from salesframe.llm.quality import fit_ngram_model, judge_quality, trusted_documents
from salesframe.llm.simhash import near_duplicates
from salesframe.session import work_dir
from salesframe.sources.tables import read_table


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, or something longer if the documents have such a column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; those without a text don't."""
    model = fit_ngram_model(docs, trusted_documents(spark, data_dir))
    verdict = unused_name(docs, "quality")
    return judge_quality(docs, model, into=verdict).where(F.col(f"{verdict}.kept")).drop(verdict)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, each without the lines that an earlier one has, and n_chars to match."""
    lines = unused_name(docs, "lines")
    kept = drop_repeated_lines(docs, into=lines)
    return kept.withColumn("text", F.col(f"{lines}.kept")).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).drop(lines)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group, once: that with the smallest id, or with any if none has an id.

    Documents may share an id; what else they hold tells them apart.
    """
    key = unused_name(docs, "key")
    own = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.xxhash64(*docs.columns)).alias(key)
    later = near_duplicates(docs.select(own, "text"), id_col=key).where(F.col(key) != F.col("component_id")).select(key)
    return docs.select("*", own).join(later, key, "left_anti").select(*docs.columns).distinct()


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a test string of the benchmark."""
    items = unused_name(docs, "benchmark")
    found = find_benchmark_items(docs, read_table(spark, data_dir, "benchmark"), into=items)
    return found.where(F.col(f"{items}.n_hit") == 0).drop(items)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids and places in the training sequences."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; what each but the last keeps is stored on the way."""
    docs, folder = read_table(spark, data_dir, "documents"), work_dir(spark, "corpus", uuid.uuid4().hex)
    for k, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return STAGES[-1][1](spark, docs, data_dir)
