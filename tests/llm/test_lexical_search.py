"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from salesframe.llm.lexical_search import rank_documents

TERMS = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERMS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, k):
    """All scores, from the definition."""
    own = [(doc, Counter(terms(text))) for doc, text in docs]
    n_docs, n_words = sum(1 for _, c in own if c), sum(c.total() for _, c in own)
    holding = Counter(term for _, c in own for term in c)
    wanted = defaultdict(Counter)
    for item, text in {(i, t) for i, t in items if i is not None and t is not None}:
        wanted[item].update(terms(text))
    ranked = []
    for item, query in wanted.items():
        scores = []
        for doc, c in own:
            length = 75 + 25 * c.total() * n_docs // n_words
            score = sum(n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 12 * length)) for t, n in query.items() if c[t])
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        ranked += [(item, place, doc, -score) for place, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(ranked)


@pytest.mark.parametrize("part_chars", [10**6, 50])
def test_ranking_equals_scoring_everything(spark, part_chars):
    rng = random.Random(2)
    vocabulary = "the The stone river, walks Über über café 12 1 a-b x_y ... é!".split() + [f"w{k}" for k in range(60)]
    # Made-up texts with copies, so that equal scores occur, and odd ones.
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 40))) for _ in range(150)]
    docs = list(enumerate([*texts, *texts[:40], *[texts[0]] * 30, None, "", "?!", "river " * 30_000])) + [(None, texts[1])]
    items = [(k, " ".join(rng.choices(vocabulary, k=rng.randint(1, 12)))) for k in range(12)]
    items += [items[0], (1, "river river stone"), (20, None), (21, ""), (22, "..."), (23, "nowhere"), (None, "stone")]
    table = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, score string").repartition(4)
    wanted = spark.createDataFrame(items, "item_id int, text string")
    found = rank_documents(table, wanted, k=7, part_chars=part_chars)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain_ranking(docs, items, 7)


def test_no_documents_or_items_give_no_rows(spark):
    some = spark.createDataFrame([(1, "river")], "doc_id long, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert rank_documents(some.limit(0), items).count() == rank_documents(some, items.limit(0)).count() == 0
