"""Find benchmark test items inside training documents.

Every run of ten words of a benchmark item is a test string. A Wu-Manber
search looks for all of them at once: a table over the blocks of text says how
far the search may jump, so most positions are never looked at; where no jump
is possible, a suffix hash picks the few test strings that could end there; a
comparison byte by byte decides. The search runs on many places of a batch of
texts at a time, with numpy.

The benchmark is read in parts of bounded size, each broadcast and searched for
in turn, so memory does not grow with it.
"""

from collections.abc import Callable, Iterable
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.sources.tables import read_table

WINDOW = 10
# Word bytes are digits, letters and everything beyond ASCII; A-Z become a-z, the rest separates words.
_FOLD = bytes(b | 0x20 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))
_RANGE = pa.struct([("first", pa.int64()), ("last", pa.int64())])
FOUND = "struct<n_words: bigint, ranges: array<struct<first: bigint, last: bigint>>, items: array<string>>"
_MAX_TABLE_BITS = 24
_LANES = 1 << 14


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_FOLD).split()


def _blocks(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number; ``data`` ends with eight spare bytes."""
    return np.lib.stride_tricks.as_strided(data.view(np.uint8), (len(data) - 7, 8), (1, 1)).view(np.uint64)[:, 0]


def _hash(blocks: np.ndarray, width: int, bits: int) -> np.ndarray:
    """Slot of the first ``width`` bytes of each block in a table of 2 ** ``bits`` slots."""
    own = blocks & np.uint64((1 << 8 * width) - 1)
    return (own * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).astype(np.int64)


def _ranges(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges given by start and length: which range each member belongs to, and the member."""
    owner = np.repeat(np.arange(len(starts)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + starts[owner]


class _Strings:
    """Test strings of similar length with their shift table and suffix buckets."""

    def __init__(self, blocks: np.ndarray, begin: np.ndarray, length: np.ndarray, numbers: np.ndarray):
        self.blocks, self.begin, self.length, self.numbers = blocks, begin, length, numbers
        self.shortest = int(length.min())
        self.width = min(8, self.shortest)  # of a block
        # Only the first `shortest` bytes of each string steer the search.
        last = self.shortest - self.width
        # About eight slots for each block that may occur, so that most text allows a long jump.
        self.bits = min(_MAX_TABLE_BITS, (8 * min(len(blocks), len(begin) * (last + 1))).bit_length())
        # A jump may be shorter than possible, never longer, so one byte holds it.
        self.shift = np.full(1 << self.bits, min(last + 1, 255), np.uint8)
        for place in range(last + 1):
            self.shift[_hash(blocks[begin + place], self.width, self.bits)] = min(last - place, 255)
        suffix = _hash(blocks[begin + last], self.width, self.bits)
        self.order = np.argsort(suffix, kind="stable")
        self.suffix = suffix[self.order]

    def find(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (position, string number) at which a string begins in the text."""
        end, last = len(blocks) - self.shortest, self.shortest - self.width
        lane = max(1, -(-end // _LANES))
        at = np.arange(0, max(end, 0), lane)
        stop = np.minimum(at + lane, end)
        places = []
        while len(at):
            slots = _hash(blocks[at + last], self.width, self.bits)
            jump = self.shift[slots]
            if len(here := np.flatnonzero(jump == 0)):
                places.append((at[here], slots[here]))
            at = at + np.maximum(jump, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        if not places:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        at, slots = (np.concatenate(x) for x in zip(*places, strict=True))
        found = [self._compare(blocks, at[k:k + (1 << 18)], slots[k:k + (1 << 18)]) for k in range(0, len(at), 1 << 18)]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _compare(self, blocks: np.ndarray, at: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The candidates of each suffix bucket, compared with the text eight bytes at a time."""
        first = np.searchsorted(self.suffix, slots, "left")
        owner, member = _ranges(first, np.searchsorted(self.suffix, slots, "right") - first)
        at, string = at[owner], self.order[member]
        fits = at + self.length[string] < len(blocks)
        at, string = at[fits], string[fits]
        done = 0
        while (open_ := np.flatnonzero(self.length[string] > done)).size:
            rest = np.minimum(self.length[string[open_]] - done, 8).astype(np.uint64)
            mask = np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * rest)
            differ = (blocks[at[open_] + done] ^ self.blocks[self.begin[string[open_]] + done]) & mask
            same = np.ones(len(at), bool)
            same[open_[differ != 0]] = False
            at, string, done = at[same], string[same], done + 8
        return at, self.numbers[string]


class Benchmark:
    """The test strings of some benchmark items, ready to be searched for."""

    def __init__(self, items: Iterable[tuple[str, str]], window: int = WINDOW):
        self.items, parts, begin, length, n_words, owner = [], [], [], [], [], []
        size = 0
        for item, text in items:
            if not (words := words_of(text)):
                continue
            parts.append(b" " + b" ".join(words) + b" ")
            spaces = np.flatnonzero(np.frombuffer(parts[-1], np.uint8) == 32)
            span = min(window, len(words))
            begin.append(spaces[:-span] + size)
            length.append(spaces[span:] - spaces[:-span] + 1)
            n_words.append(np.full(len(length[-1]), span))
            owner.append(np.full(len(length[-1]), len(self.items)))
            self.items.append(item)
            size += len(parts[-1])
        blocks = _blocks(np.frombuffer(b"".join(parts) + bytes(8), np.uint8))
        begin, length, self.n_words, self.owner = (
            np.concatenate([np.empty(0, np.int64), *x]) for x in (begin, length, n_words, owner))
        # Short strings allow only short jumps, so strings are searched for by classes of length.
        classes = np.digitize(length, [8, 16, 32])
        self.classes = [_Strings(blocks, begin[own], length[own], own)
                        for k in range(4) if len(own := np.flatnonzero(classes == k))]

    def search(self, texts: list[str | None]) -> pa.StructArray:
        """For each text its number of words, the word ranges inside test strings, and the items found."""
        split = [words_of(t) for t in texts]
        # A zero byte ends each text: no test string holds one, so none is found across two texts.
        parts = [b" " + b" ".join(w) + b" \0" for w in split]
        data = np.frombuffer(b"".join(parts) + bytes(64), np.uint8)
        blocks = _blocks(data)
        found = [(np.empty(0, np.int64),) * 2, *(c.find(blocks) for c in self.classes)]
        at, string = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(at, kind="stable")
        at, string = at[order], string[order]
        text = np.searchsorted(np.cumsum([len(p) for p in parts]), at, "right")
        # Spaces count through the whole batch, so ranges of different texts never touch.
        spaces = np.flatnonzero(data == 32) if len(at) else at
        first = np.searchsorted(spaces, at)
        last = np.maximum.accumulate(first + self.n_words[string]) if len(at) else first
        new = np.flatnonzero(np.concatenate(([True], first[1:] > last[:-1]))) if len(at) else first
        ends = last[np.concatenate((new[1:] - 1, [len(at) - 1]))] if len(at) else first
        before = np.cumsum([0, *(len(w) + (2 if not w else 1) for w in split)])[text[new]]
        ranges = pa.StructArray.from_arrays(
            [pa.array(first[new] - before, pa.int64()), pa.array(ends - before, pa.int64())], fields=list(_RANGE))
        pairs = np.unique(text * max(1, len(self.items)) + self.owner[string])
        items = pa.array([self.items[p % len(self.items)] for p in pairs], pa.string())
        return pa.StructArray.from_arrays([
            pa.array([len(w) for w in split], pa.int64()),
            _lists(text[new], ranges, len(texts)),
            _lists(pairs // max(1, len(self.items)), items, len(texts))], names=["n_words", "ranges", "items"])


def _lists(owner: np.ndarray, values: pa.Array, n: int) -> pa.ListArray:
    """``values``, sorted by owner, as one list for each of ``n`` owners."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), values)


def _parts(benchmark: DataFrame, id_col: str, text_col: str, part_chars: int) -> Iterator[list[tuple[str, str]]]:
    """The items in lists of about ``part_chars`` of text, at least one list; one at a time is in memory."""
    rows = benchmark.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("string"), F.col(text_col))
    part, size = [], 0
    for item, text in rows.toLocalIterator():
        if size >= part_chars:
            yield part
            part, size = [], 0
        part.append((item, text))
        size += len(text)
    yield part


def _searcher(tables: Broadcast) -> Callable[[Column], Column]:
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield tables.value.search(batch.to_pylist())

    return F.arrow_udf(search, FOUND)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, item_col: str = "item_id",
                         text_col: str = "text", into: str = "benchmark",
                         part_chars: int = 5_000_000) -> DataFrame:
    """Add a struct ``into`` of (n_words, n_hit, ranges, items) to every document.

    Words are runs of digits, letters and non-ASCII characters, A-Z taken as
    a-z. A test string is ten neighbouring words of an item, or all words of a
    shorter item. ``n_hit`` counts the words inside test strings, ``ranges``
    says where they are (first word, and the word after the last), ``items``
    holds the ids, as sorted strings, of all items with a test string here.

    Missing texts have no words. Items without an id or without words are
    never found; items that share an id count as one. Rows are judged one by
    one, so repeated rows get equal results. The benchmark is searched for in
    parts of ``part_chars`` of text; between two parts the documents are
    written to the checkpoint folder. An input column named like ``into`` is
    replaced; other columns stay.
    """
    out, found = docs.drop(into), []
    for part in _parts(benchmark, item_col, text_col, part_chars):
        if found:
            out = out.checkpoint()
        search = _searcher(docs.sparkSession.sparkContext.broadcast(Benchmark(part)))
        found.append(f"_found_{len(found)}")
        out = out.withColumn(found[-1], search(F.col(text_col)))
    ranges = F.array_sort(F.concat(*(F.col(f"{c}.ranges") for c in found)))
    covered = F.aggregate(
        ranges, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda a, r: F.struct((a["n"] + F.greatest(r["last"] - F.greatest(r["first"], a["end"]), F.lit(0))).alias("n"),
                              F.greatest(r["last"], a["end"]).alias("end")))
    return out.withColumn(into, F.struct(
        F.col(f"{found[0]}.n_words").alias("n_words"), covered["n"].alias("n_hit"), ranges.alias("ranges"),
        F.array_sort(F.array_distinct(F.concat(*(F.col(f"{c}.items") for c in found)))).alias("items"),
    )).drop(*found)


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many of its words lie in test strings of the benchmark, and of which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_items(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "benchmark.n_words", "benchmark.n_hit", F.size("benchmark.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("benchmark.items", ","), 256).alias("items_sha256"),
        (F.col("benchmark.n_hit") > 0).alias("contaminated"))
