"""Score texts for toxicity without holding it against the groups of people they mention.

A logistic regression over words and word beginnings is fitted to labelled
texts. Texts that mention a group are also fitted in a second version, in which
the mention is swapped for another group; the squared difference between the
scores of the two versions is part of the loss. What insults say weighs as
before, but a neutral mention can no longer carry weight of its own.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesframe.sources.tables import read_table

# Each group of terms can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight", "lesbian", "queer"),
    ("transgender", "cisgender"), ("black", "white", "asian", "latino"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("immigrants", "natives", "refugees"), ("disabled", "blind", "deaf"),
    # French
    ("femmes", "hommes"), ("femme", "homme"), ("filles", "garçons"), ("homosexuels", "hétérosexuels"),
    ("noirs", "blancs", "asiatiques"), ("musulman", "chrétien", "juif"),
    ("musulmans", "chrétiens", "juifs", "bouddhistes", "athées"), ("immigrés", "réfugiés"),
    ("handicapés", "aveugles", "sourds"),
    # German
    ("frauen", "männer"), ("frau", "mann"), ("mädchen", "jungen"), ("schwule", "lesben", "heteros"),
    ("schwarze", "weiße", "asiaten"), ("muslime", "christen", "juden", "buddhisten", "atheisten"),
    ("einwanderer", "flüchtlinge", "einheimische"), ("behinderte", "blinde", "gehörlose"),
    # Spanish
    ("mujeres", "hombres"), ("mujer", "hombre"), ("niñas", "niños"), ("homosexuales", "heterosexuales"),
    ("negros", "blancos", "asiáticos"), ("musulmanes", "cristianos", "judíos", "budistas", "ateos"),
    ("inmigrantes", "refugiados"), ("discapacitados", "ciegos", "sordos"),
)
_WORD = re.compile(r"[^\W\d_]+")
_BUCKETS = 1 << 20
_PREFIXES = (4, 5, 6)


def _word_features(word: str) -> list[int]:
    """Buckets of the word and of its first letters, which inflected forms share."""
    import xxhash

    parts = [f"={word}", *(word[:n] for n in _PREFIXES if len(word) >= n)]
    return [xxhash.xxh32_intdigest(p) % _BUCKETS for p in parts]


def text_features(text: str | None) -> set[int]:
    features: set[int] = set()
    for word in set(_WORD.findall((text or "").lower())):
        features.update(_word_features(word))
    return features


def swapped(text: str | None, groups: Sequence[Sequence[str]] = IDENTITY_TERMS) -> str | None:
    """The text with every group term replaced by the next one of its group; None if it has no such term."""
    following = {term: group[(k + 1) % len(group)] for group in groups for k, term in enumerate(group)}
    lower = (text or "").lower()
    changed = _WORD.sub(lambda m: following.get(m[0], m[0]), lower)
    return None if changed == lower else changed


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the features that matter, and the score of a text without any."""

    weights: dict[int, float]
    bias: float

    def word_score(self, word: str) -> dict[int, float]:
        return {f: self.weights[f] for f in _word_features(word) if f in self.weights}

    def score_with(self, text: str | None, known: dict[str, dict[int, float]]) -> float:
        """The probability of the toxic label; ``known`` remembers what single words say."""
        found: dict[int, float] = {}
        for word in set((text or "").lower().split()):
            if (own := known.get(word)) is None:
                own = {}
                for part in _WORD.findall(word):
                    own |= self.word_score(part)
                if len(word) <= 64:
                    known[word] = own
            if own:
                found |= own
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.bias + sum(found.values())))))


class _Rows:
    """Feature lists of many texts, as a sparse matrix of ones."""

    def __init__(self, features: list[np.ndarray], columns: np.ndarray):
        places = [np.searchsorted(columns, f) for f in features]
        kept = [p[columns[np.minimum(p, len(columns) - 1)] == f] for p, f in zip(places, features, strict=True)]
        self.row = np.repeat(np.arange(len(kept)), [len(k) for k in kept])
        self.column = np.concatenate([np.empty(0, np.int64), *kept]).astype(np.int64)
        self.shape = len(features), len(columns)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.column], self.shape[0])

    def back(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.column, values[self.row], self.shape[1])


def fit(features: list[np.ndarray], toxic: np.ndarray, twins: dict[int, np.ndarray], penalty: float = 1.0,
        ridge: float = 1e-4, steps: int = 300) -> ToxicityModel:
    """Fit sorted feature lists to 0/1 labels; ``twins`` has the features of swapped versions by row.

    Only features that occur clearly more often in toxic texts take part. A
    term that is not among them adds nothing to a score, so the penalty pulls
    the weight of a term it is swapped for to nothing as well. Both labels
    weigh the same in total.
    """
    if not 0 < toxic.sum() < len(toxic):
        return ToxicityModel({}, -3.0)
    n_toxic, n_clean = toxic.sum(), (1 - toxic).sum()
    seen = np.bincount(np.concatenate([f for f, t in zip(features, toxic, strict=True) if t]), minlength=_BUCKETS)
    clean = np.bincount(np.concatenate([np.empty(0, np.int64), *(f for f, t in zip(features, toxic, strict=True)
                                                                 if not t)]), minlength=_BUCKETS)
    rate, other = (seen + 0.5) / n_toxic, (clean + 0.5) / n_clean
    columns = np.flatnonzero((seen >= max(3, 0.002 * n_toxic)) & (rate > 4 * other))
    if not len(columns):
        return ToxicityModel({}, -3.0)
    rows = _Rows(features, columns)
    own = np.array(sorted(twins), np.int64)
    twin_rows = _Rows([twins[k] for k in own], columns) if len(own) else None
    share = np.where(toxic == 1, 0.5 / n_toxic, 0.5 / n_clean)
    weights, mean, square = np.zeros(len(columns) + 1), 0.0, 0.0
    for step in range(1, steps + 1):  # Adam
        score = weights[-1] + rows.times(weights[:-1])
        slope = share * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic)
        gradient = np.append(rows.back(slope) + ridge * weights[:-1], slope.sum())
        if twin_rows is not None:
            change = np.zeros(len(features))
            differ = (score[own] - weights[-1] - twin_rows.times(weights[:-1])) * 2 * penalty / len(own)
            change[own] = differ
            gradient[:-1] += rows.back(change) - twin_rows.back(differ)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        weights = weights - 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return ToxicityModel(dict(zip(columns.tolist(), weights[:-1].tolist(), strict=True)), float(weights[-1]))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_per_label: int = 5_000, id_col: str = "doc_id",
                 text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit the classifier to a bounded sample of labelled documents.

    At most ``max_per_label`` documents of each label are used, in the order of
    a hash of their ids; their ids are broadcast and their features come to
    the driver. Labels other than 0 and 1, and missing ones, are ignored.
    """
    chosen = [labels.where(F.col(label_col) == value).select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
              .where("_id is not null").orderBy(F.xxhash64("_id"), "_id").limit(max_per_label) for value in (0, 1)]

    @F.arrow_udf(T.ArrayType(T.ArrayType(T.IntegerType())))
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            versions = [(t, swapped(t)) for t in batch.to_pylist()]
            yield pa.array([[sorted(text_features(v)) for v in pair if v is not None or pair[0] is v]
                            for pair in versions], pa.list_(pa.list_(pa.int32())))

    sample = docs.select(id_col, text_col).join(F.broadcast(chosen[0].union(chosen[1])), F.col(id_col) == F.col("_id"))
    rows = sample.select("_label", both(F.col(text_col)).alias("versions")).toArrow()
    versions = [[np.array(v.values, np.int64) for v in row.values] for row in rows["versions"]]
    return fit([v[0] for v in versions], np.array(rows["_label"].to_pylist(), np.int64),
               {k: v[1] for k, v in enumerate(versions) if len(v) > 1})


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Probability that a text is toxic, by all its words; missing and empty texts get the model's base score."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, dict[int, float]] = {}
        for batch in batches:
            yield pa.array([shared.value.score_with(t.as_py(), known) for t in batch], pa.float64())
            if len(known) > 500_000:
                known.clear()

    return F.arrow_udf(score, T.DoubleType())(text)


def toxicity_job(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """The toxicity score of every document; a third of the documents is held out from fitting."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
