"""Runs of repeating words against comparing every word with those each period on."""

from __future__ import annotations

import random

from salesframe.llm.periodic_runs import collapse_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, length, period), with the smallest period of each stretch that holds it four times."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                length = at - start + period
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = at + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def looping_text(rng: random.Random) -> str:
    """A made-up text of loops of all lengths, some with a word wrong."""
    words = []
    for _ in range(rng.randint(0, 4)):
        period = [str(rng.randrange(rng.choice([2, 40]))) for _ in range(rng.choice([1, 2, 5, 8, 9, 16, 17, 40]))]
        words += (period * rng.randint(1, 7))[:rng.randint(1, 250)]
        if rng.random() < 0.3:
            words[rng.randrange(len(words))] = "odd"
    return " ".join(words)


def test_runs_equal_plain_comparison(spark):
    rng = random.Random(11)
    texts = [looping_text(rng) for _ in range(300)] + [None, "", " \n", "a", "é\té\n" * 9, "a b\x0bc " * 40_000, "x" * 50_000]
    docs = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(texts)], "doc_id int, text string, runs string")
    for row in collapse_runs(docs.repartition(3)).collect():
        own = (row["text"] or "").split()
        runs = plain_runs(own) if len(own) < 10_000 else [(0, len(own), 3)]
        repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row["repeats"]["runs"]] == runs and row["runs"] == "kept"
        assert row["repeats"]["collapsed"] == " ".join(w for i, w in enumerate(own) if i not in repeats)
    assert collapse_runs(docs.where("doc_id < 0")).count() == 0
