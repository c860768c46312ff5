"""Rank documents by the words they share with each of a set of items.

All words of the items go into one Aho-Corasick automaton, each with a space
on both sides, so that no word is found inside another. The automaton runs over
the text of every document and counts the words there: no index of the
documents is built. A first run counts how common each word is, a second one
scores; what the automaton finds leads to the items that hold the word. Each
partition keeps the best documents of every item, and the best of these remain.

The items are taken in parts of bounded size, each broadcast and searched for in
turn, so memory does not grow with them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from ahocorasick import STORE_INTS, Automaton
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesframe.sources.tables import read_table

# Word bytes are digits, letters and everything beyond ASCII; A-Z become a-z, the rest separates words.
_FOLD = bytes(b | 0x20 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))
_MAX_SCORES = 2_000_000


def terms_of(text: str | None) -> list[str]:
    """The words of a text; each character stands for one byte of UTF-8."""
    return (text or "").encode().translate(_FOLD).decode("latin-1").split()


@dataclass
class ItemTerms:
    """The words of some items, ready to be searched for."""

    items: list[Any]
    terms: dict[str, int] = field(default_factory=dict)
    search: Automaton = field(default_factory=lambda: Automaton(STORE_INTS))

    @classmethod
    def of(cls, texts: dict[Any, list[str]]) -> ItemTerms:
        own = cls(list(texts))
        holders: list[tuple[int, int, int]] = []
        for k, item in enumerate(own.items):
            counts = Counter(term for text in texts[item] for term in terms_of(text))
            holders += [(own.terms.setdefault(term, len(own.terms)), k, n) for term, n in counts.items()]
        for term, number in own.terms.items():
            own.search.add_word(f" {term} ", number)
        own.search.make_automaton()
        # By term: which items hold it, and how often. ``first`` says where a term's items begin.
        by_term = np.array(sorted(holders), np.int64).reshape(-1, 3)
        own.first = np.searchsorted(by_term[:, 0], np.arange(len(own.terms) + 1))
        own.holder, own.times = by_term[:, 1].copy(), by_term[:, 2].copy()
        return own

    def count(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The number of words of each text, and (text, term, occurrences) of the terms found in them."""
        lengths, found, ends = [], [], [0]
        for text in texts:
            own = terms_of(text)
            lengths.append(len(own))
            if own and self.terms:
                found += [term for _, term in self.search.iter(f" {' '.join(own)} ")]
            ends.append(len(found))
        text_of = np.repeat(np.arange(len(lengths)), np.diff(ends))
        pairs, tf = np.unique(text_of * max(1, len(self.terms)) + np.array(found, np.int64), return_counts=True)
        return np.array(lengths, np.int64), *np.divmod(pairs, max(1, len(self.terms))), tf


def _parts(items: DataFrame, part_chars: int) -> Iterator[dict[Any, list[str]]]:
    """The texts of each item in parts of about ``part_chars``; one part at a time is in memory."""
    part, size, last = {}, 0, None
    for item, text in items.toLocalIterator():
        if size >= part_chars and item != last:
            yield part
            part, size = {}, 0
        part.setdefault(item, []).append(text)
        size, last = size + len(text), item
    yield part


def _statistics(docs: DataFrame, terms: Any, text_col: str) -> tuple[int, int, np.ndarray]:
    """Documents with a word, all their words, and for each term the number of documents holding it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = terms.value
        totals = np.zeros(len(own.terms) + 2, np.int64)
        for batch in batches:
            lengths, _, term, _ = own.count(batch.column(0).to_pylist())
            totals[:-2] += np.bincount(term, minlength=len(own.terms))
            totals[-2:] += np.count_nonzero(lengths), lengths.sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(totals))), pa.array(totals)], names=["term", "n"])

    found = dict(docs.select(text_col).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    totals = np.array([found.get(k, 0) for k in range(len(terms.value.terms) + 2)], np.int64)
    return int(totals[-2]), int(totals[-1]), totals[:-2]


class _Best:
    """The ``k`` best documents of each item so far: highest score, then smallest id."""

    def __init__(self, n_items: int, k: int):
        self.k, self.floor = k, np.ones(n_items, np.int64)  # a score of 0 never counts
        self.item = self.doc = self.score = np.empty(0, np.int64)

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row for each document and a column for each item."""
        row, item = np.nonzero(scores >= self.floor)
        item = np.concatenate((self.item, item))
        doc = np.concatenate((self.doc, docs[row]))
        score = np.concatenate((self.score, scores[row, item[len(self.item):]]))
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        last = place == self.k - 1
        self.floor[item[last]] = score[last]
        self.item, self.doc, self.score = (x[place < self.k] for x in (item, doc, score))


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text", part_chars: int = 5_000_000) -> DataFrame:
    """(item, rank, id, score): the ``k`` documents with the highest scores above 0 for each item.

    Words are runs of digits, letters and non-ASCII characters, A-Z taken as
    a-z. A rare word weighs more; a word that a document repeats adds less
    each time, and less in a long document. A word counts as often as the
    item repeats it. Everything is whole-number arithmetic, so results do not
    depend on how the documents are spread.

    Ids of documents must be whole numbers; of equal scores the smallest ids
    win. Rows that share an id are ranked one by one. A document without an id
    counts in the statistics but is never ranked. Missing and empty texts have
    no words. Items that share an id are one item with all their words, exact
    repeats once; items without an id or words have no result. Other columns
    are not read. Without documents or items there are no rows.
    """
    spark = docs.sparkSession
    texts = (items.where(F.col(item_col).isNotNull() & F.col(item_text_col).isNotNull())
             .select(F.col(item_col), F.col(item_text_col)).distinct().orderBy(item_col, item_text_col))
    schema = T.StructType([items.schema[item_col], docs.schema[id_col], T.StructField("score", T.LongType())])
    ranked = [_rank_part(docs, spark.sparkContext.broadcast(ItemTerms.of(part)), k, id_col, text_col, schema)
              for part in _parts(texts, part_chars)]
    best = Window.partitionBy(item_col).orderBy(F.desc("score"), id_col)
    return (reduce(DataFrame.union, ranked).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(item_col, "rank", id_col, "score"))


def _rank_part(docs: DataFrame, terms: Any, k: int, id_col: str, text_col: str, schema: T.StructType) -> DataFrame:
    """The best documents of each partition for the items of one part."""
    n_docs, n_words, holding = _statistics(docs, terms, text_col)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, kinds = terms.value, None
        best = _Best(len(own.items), k)
        step = max(1, _MAX_SCORES // max(1, len(own.items)))
        for batch in batches:
            kinds = batch.schema.field(0).type
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                lengths, doc, term, tf = own.count(part.column(1).to_pylist())
                length = 100 - 25 + 25 * lengths * n_docs // max(1, n_words)
                gain = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * length[doc]))
                scores = np.zeros((len(part), len(own.items)), np.int64)
                for a, b in _blocks(own.first[term + 1] - own.first[term]):
                    held = own.first[term[a:b] + 1] - own.first[term[a:b]]
                    place = np.arange(held.sum()) + np.repeat(own.first[term[a:b]] - np.cumsum(held) + held, held)
                    np.add.at(scores, (np.repeat(doc[a:b], held), own.holder[place]),
                              np.repeat(gain[a:b], held) * own.times[place])
                best.add(part.column(0).to_numpy(), scores)
        if kinds is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array([own.items[i] for i in best.item], items_type), pa.array(best.doc).cast(kinds),
                 pa.array(best.score)], names=schema.names)

    from pyspark.sql.pandas.types import to_arrow_type

    items_type = to_arrow_type(schema[0].dataType)
    return docs.where(F.col(id_col).isNotNull()).select(id_col, text_col).mapInArrow(rank, schema)


def _blocks(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut a row of sizes into ranges of about ``_MAX_SCORES`` each."""
    ends = np.cumsum(sizes)
    at = 0
    while at < len(sizes):
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _MAX_SCORES, "right")))
        yield at, end
        at = end


def lexical_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
