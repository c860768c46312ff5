"""Find stretches of text that repeat themselves over and over, and keep one period of each.

A run is a longest stretch of words with a smallest period q that it holds at
least four times. For short periods, the words are compared directly with those
q places on. For longer ones, each scale looks at stretches of w words, with
q <= w < 2q: inside a run, equal stretches lie q apart and never closer. Of all
stretches only the minimizers count, those whose hash is the smallest within some
window. As windows repeat with the run, so do their minima: two equal ones next
to each other seed a run, which is then extended to both sides as far as it goes.

Many documents are searched at a time with numpy, held apart by marks that
equal no word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.llm.text import with_settled

MIN_WORDS, MIN_PERIODS = 6, 4
RUNS = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_DIRECT = 8  # periods up to here are compared directly
_MAX_WORDS = 1_000_000


def _mixed(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """A hash of two numbers, in order."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(29)


def _window_extreme(values: np.ndarray, width: int, extreme: np.ufunc, edge: int) -> np.ndarray:
    """The least or greatest value of each ``width`` neighbours, by the first of them."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, edge, values.dtype)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = extreme.accumulate(blocks, axis=1).ravel()
    behind = extreme.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return extreme(behind[:n], ahead[width - 1:width - 1 + n])


def _minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Where a hash is the smallest of some ``width`` neighbours."""
    least = _window_extreme(hashes, width, np.minimum, 2**64 - 1)
    padded = np.concatenate((np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)))
    return np.flatnonzero(_window_extreme(padded, width, np.maximum, 0) == hashes)


def _extend(stretches: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
    """How many words from ``a`` and ``b`` on (or before them) are equal; ``stretches`` has hashes of 1, 2, 4... words."""
    done = np.zeros(len(a), np.int64)
    level = len(stretches) - 1
    open_ = np.arange(len(a))
    while level >= 0:
        size, hashes = 1 << level, stretches[level]
        x, y = (p[open_] + (-done[open_] - size if back else done[open_]) for p in (a, b))
        inside = (x >= 0) & (y >= 0) & (x < len(hashes)) & (y < len(hashes))
        same = np.zeros(len(open_), bool)
        same[inside] = hashes[x[inside]] == hashes[y[inside]]
        done[open_[same]] += size
        # The longest stretches may fit several times, each shorter one only once.
        if level == len(stretches) - 1 and same.any():
            open_ = open_[same]
            continue
        open_, level = np.arange(len(a)), level - 1
    return done


def find_runs(words: np.ndarray, longest: int, seed: int = 0) -> np.ndarray:
    """(start, length, period) of every run among numbered words, as rows in order; no run is over ``longest`` words."""
    hashes = _mixed(words.astype(np.uint64), np.uint64(seed))
    found = []
    for period in range(1, min(_DIRECT, longest // MIN_PERIODS) + 1):
        same = np.concatenate(([False], words[period:] == words[:-period], [False]))
        edges = np.flatnonzero(same[1:] != same[:-1])
        start, end = edges[::2], edges[1::2] + period
        found.append((start, end, np.full(len(start), period)))
    stretches, width = [hashes], 1
    while width < longest // MIN_PERIODS:
        hashes = _mixed(hashes[:-width], hashes[width:])
        stretches.append(hashes)
        width *= 2
        if width <= _DIRECT:
            continue
        at = _minimizers(hashes, width // 2)
        at = at[np.lexsort((at, hashes[at]))]
        a, b = at[:-1], at[1:]
        near = (hashes[a] == hashes[b]) & (2 * (b - a) > width) & (b - a <= width)
        a, b = a[near], b[near]
        start = a - _extend(stretches, a, b, back=True)
        found.append((start, b + _extend(stretches, a, b, back=False), b - a))
    start, end, period = (np.concatenate([np.empty(0, np.int64), *x]) for x in zip(*found)) if found else [np.empty(0, int)] * 3
    long = end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    runs = np.unique(np.stack((start[long], end[long] - start[long], period[long]), axis=1), axis=0)
    # A run also has the multiples of its period; the smallest comes first.
    first = np.concatenate(([True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)))[:len(runs)]
    runs = runs[first]
    if all(np.array_equal(words[s:s + n - q], words[s + q:s + n]) for s, n, q in runs.tolist()):
        return runs
    return find_runs(words, longest, seed + 1)  # two different stretches shared a hash


def _search(texts: list[str | None]) -> pa.StructArray:
    """The runs of each text, and what is left without their repeats."""
    split = [(t or "").encode().split() for t in texts]
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    ends = np.cumsum([0, *(len(w) + 1 for w in split)])
    marked = chain.from_iterable(chain(own, (b" %d" % k,)) for k, own in enumerate(split))
    words = np.fromiter(map(numbers.__getitem__, marked), np.int64, int(ends[-1]))
    runs = find_runs(words, max(map(len, split), default=0))
    owner = np.searchsorted(ends, runs[:, 0], "right") - 1
    repeated = np.zeros(len(words) + 1, np.int64)
    np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeated, runs[:, 0] + runs[:, 1], -1)
    keep = np.cumsum(repeated) == 0
    for k in np.unique(owner).tolist():
        split[k] = [w for w, kept in zip(split[k], keep[ends[k]:ends[k + 1]].tolist()) if kept]
    fields = [pa.array(runs[:, 0] - ends[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
    lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(texts) + 1)), pa.int32()),
                                     pa.StructArray.from_arrays(fields, fields=list(_RUN)))
    collapsed = pa.array([b" ".join(own).decode() for own in split], pa.string())
    return pa.StructArray.from_arrays([lists, collapsed], names=["runs", "collapsed"])


def _search_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        # In parts of bounded size; a longer text is a part of its own.
        sizes = np.cumsum([len(t) // 4 for t in batch.cast(pa.large_string()).fill_null("").to_pylist()])
        cuts = [0, *(np.flatnonzero(np.diff(sizes // _MAX_WORDS)) + 1).tolist(), len(batch)]
        yield pa.chunked_array([_search(batch.slice(a, b - a).to_pylist()) for a, b in zip(cuts, cuts[1:])]).combine_chunks()


def collapse_runs(docs: DataFrame, text_col: str = "text", into: str = "repeats") -> DataFrame:
    """Add a struct ``into`` of (runs, collapsed) to every row.

    Words are what white space separates, compared as they are. ``runs`` lists
    the runs of at least six words and four periods, by first word: its number
    (from 0), the length and the smallest period in words. Runs may overlap.
    ``collapsed`` is the text without the words that some run contains after its
    first period, joined by single spaces.

    A missing or blank text has no words and no runs. Texts are searched whole,
    whatever their length, each row by itself. Only an input column named like
    ``into`` is replaced. No rows, no rows.
    """
    return with_settled(docs.drop(into), into, F.arrow_udf(_search_batches, RUNS)(F.col(text_col)))
