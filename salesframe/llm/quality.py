"""Quality rules: surface counts per document, and how much it reads like trusted text.

Words and word pairs are hashed into a fixed number of buckets. One multinomial
over the buckets describes trusted documents, another the whole corpus. A
document's score is the log-likelihood ratio of the two, per n-gram, so that
long and short documents compare; every document is held against one fixed
threshold. All of it is column expressions and one grouped count.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.text import strip, whole, with_settled, words
from salesframe.sources.tables import read_table

BUCKETS = 10_000
MIN_SCORE = -0.045
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


@dataclass(frozen=True)
class NgramModel:
    """The log-likelihood ratio of each hash bucket: trusted text against the corpus."""

    ratios: tuple[float, ...]

    def column(self) -> Column:
        """The ratios as one constant array."""
        return F.split(F.lit(",".join(f"{r:.6f}" for r in self.ratios)), ",").cast("array<double>")


def _word_hashes(word_list: Column) -> Column:
    return F.transform(word_list, lambda w: F.xxhash64(w))


def _bucket(n_buckets: int, *hashes: Column) -> Column:
    """The bucket of a word, given its hash, or of neighbouring words, given theirs."""
    value = hashes[0] if len(hashes) == 1 else F.xxhash64(*hashes)
    return F.pmod(value, F.lit(n_buckets)).cast("int")


def fit_ngram_model(docs: DataFrame, trusted_ids: DataFrame, buckets: int = BUCKETS,
                    id_col: str = "doc_id", text_col: str = "text") -> NgramModel:
    """Count hashed n-grams over the whole corpus and, beside that, over its trusted documents.

    ``trusted_ids`` names trusted documents in a column ``id_col``; all of them
    count, once each. Texts are dealt out by id to meet their labels but not
    sorted, and neither side has to fit into one machine. Only one row per
    bucket reaches the driver.
    """
    trusted = trusted_ids.select(F.col(id_col).alias("_trusted_id")).where("_trusted_id is not null").distinct()
    marked = docs.select(id_col, text_col).join(
        trusted.hint("shuffle_hash"), F.col(id_col) == F.col("_trusted_id"), "left")
    hashed = marked.select(F.col("_trusted_id").isNotNull().cast("long").alias("trusted"),
                           _word_hashes(words(whole(F.col(text_col)))).alias("hashes"))
    pairs = hashed.select("trusted", F.explode(F.arrays_zip(
        F.col("hashes").alias("word"), F.slice("hashes", F.lit(2), F.size("hashes")).alias("next"))).alias("pair"))
    grams = pairs.select("trusted", F.explode(F.array(
        _bucket(buckets, F.col("pair.word")), _bucket(buckets, F.col("pair.word"), F.col("pair.next")))).alias("bucket"))
    counts = (grams.groupBy("bucket")
              .agg(F.sum("trusted").alias("trusted"), F.count(F.lit(1)).alias("corpus")).collect())
    in_corpus = sum(row["corpus"] for row in counts)
    in_trusted = sum(row["trusted"] for row in counts)
    # The corpus itself is the prior of the trusted counts, with the weight of one n-gram a bucket.
    ratios = [0.0] * buckets
    for row in counts:
        expected = row["corpus"] / in_corpus
        ratios[row["bucket"]] = math.log((row["trusted"] + buckets * expected) / (in_trusted + buckets) / expected)
    return NgramModel(tuple(ratios))


def _repeated_words(hashes: Column, n_words: Column, width: int = 3) -> list[tuple[str, Column]]:
    """Steps that count the words inside ``width``-word windows found more than once in the document.

    Each window is one long: its hash in the high bits, its position in the
    low bits, as many as the document needs. Sorting brings equal windows
    together; their positions then tell which words they cover.
    """
    places_below = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(n_words)))
    hashes, limit, windows, places = (F.col(c) for c in ("_hashes", "_limit", "_windows", "_places"))

    def equal(x: Column, other: Column) -> Column:
        """Whether two packed windows differ in nothing but their positions."""
        return x.bitwiseXOR(other).between(F.lit(0), limit - 1)

    packed = F.transform(
        F.slice(hashes, F.lit(1), F.greatest(n_words - (width - 1), F.lit(0))),
        lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, width)))
        .bitwiseAND(-limit).bitwiseOR(i.cast("long")))
    repeated = F.filter(windows, lambda x, i: equal(x, F.get(windows, i + 1)) | equal(x, F.get(windows, i - 1)))
    covered = F.transform(places, lambda p, i: F.least(
        F.coalesce(F.get(places, i + 1) - p, F.lit(width)), F.lit(width)).cast("long"))
    return [("_limit", places_below), ("_windows", F.sort_array(packed)),
            ("_places", F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(limit - 1)))),
            ("_n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x))]


def judge_quality(docs: DataFrame, model: NgramModel, min_score: float = MIN_SCORE,
                  text_col: str = "text", into: str = "quality") -> DataFrame:
    """Add a struct ``into``: surface counts, the score and the verdict ``kept`` of every row.

    A document fails the base rules with fewer than 50 words or with more than
    half of its words in repeated three-word windows. Those that pass are kept
    if their score is at least ``min_score``. A missing text has no words and
    fails. Rows are judged one by one: repeated rows get equal verdicts. An
    input column named like ``into`` is replaced; other columns stay.
    """
    text = whole(F.col("_text"))
    ratios, buckets = model.column(), len(model.ratios)

    def evidence(h: Column, i: Column) -> Column:
        """What a word and the pair it begins say for trusted text."""
        return (F.get(ratios, _bucket(buckets, h))
                + F.get(ratios, _bucket(buckets, h, F.get(F.col("_hashes"), i + 1))))

    steps = [
        ("_text", F.col(text_col)),
        ("_words", words(text)),
        ("_n_words", F.size("_words")),
        ("_hashes", _word_hashes(F.col("_words"))),
        ("_lines", F.filter(F.split(text, "\n"), lambda line: strip(line) != "")),
        *_repeated_words(F.col("_hashes"), F.col("_n_words")),
        ("_score", F.aggregate(F.transform("_hashes", evidence), F.lit(0.0), lambda a, x: a + x)
         / F.greatest(2 * F.col("_n_words"), F.lit(1))),
        ("_failed", (F.col("_n_words") < MIN_WORDS)
         | (100 * F.col("_n_repeat_words") > MAX_REPEATED_PERCENT * F.col("_n_words"))),
    ]
    out = docs.drop(into)
    for name, column in steps:
        out = out.withColumn(name, column)
    return with_settled(out, into, F.struct(
        F.col("_n_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.col("_n_repeat_words").alias("n_repeat_words"),
        F.col("_failed").alias("base_failed"),
        F.col("_score").alias("score"),
        (~F.col("_failed") & (F.col("_score") >= min_score)).alias("kept"),
    )).drop(*(name for name, _ in steps))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of documents that people labelled as good and not toxic."""
    return read_table(spark, data_dir, "labels").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id")


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surface counts and the quality verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_ngram_model(docs, trusted_documents(spark, data_dir))
    return judge_quality(docs, model).select("doc_id", "quality.*")
