"""Near-duplicate documents by SimHash, linked through Gray-ordered hierarchical indexes.

Texts with equal fingerprints collapse first, so groups of copies cost nothing
further. Two fingerprints that differ in at most four of 64 bits agree on two
of any six blocks of bits, and so on for other limits; each pair of blocks is one shared bit pattern that
roots an index of the fingerprints having it, and the indexes are spread over
the cluster. Inside an index fingerprints are sorted by Gray rank, which puts
those with a common prefix side by side: each level adds eight bits, and a node
stands for all fingerprints below it. Comparing the index with itself starts at
the root and adds up differing bits level by level; a pair of nodes that
differs too much is dropped with everything below. What remains are the links.
Each task reduces its links to one per fingerprint, and stars of these links
are merged until every component has one centre.
"""

from itertools import combinations
from typing import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesframe.operators.frequent import join_by_frequency
from salesframe.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
_LOWER = bytes(b | 0x20 if 65 <= b <= 90 else b for b in range(256))
_LEVELS = (8, 16, 24, 32, 40, 48, 56, 64)
_MAX_PAIRS, _MAX_ROWS = 2_000_000, 1_000_000


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """A bit is set if most shingles have it in their XXH64; shingles count as often as they occur."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    width = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[:len(words) - width + 1]
    hashes = np.array([xxhash.xxh64_intdigest(line[a:b], 42)
                       for a, b in zip(starts.tolist(), ends[width - 1:].tolist(), strict=True)], ">u8")
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[k:k + (1 << 16)].view(np.uint8)).reshape(-1, 64)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


@F.arrow_udf(T.LongType())
def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([fingerprint_of(text.as_py()) for text in batch], pa.int64())


def _gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for step in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(step)
    return rank


def _root_keys(fingerprint: Column, max_bits: int) -> Column:
    """Which indexes a fingerprint belongs to: one for each pair of blocks, named by their bits.

    With two blocks more than bits may differ, two blocks are always equal.
    """
    keys, blocks = [], max_bits + 2
    edges = [k * (64 // blocks) + min(k, 64 % blocks) for k in range(blocks + 1)]
    for number, pair in enumerate(combinations(range(blocks), 2)):
        mask = sum((1 << edges[b + 1]) - (1 << edges[b]) for b in pair)
        mask = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(number), fingerprint.bitwiseAND(F.lit(mask).cast("long"))))
    return F.array(*keys)


class _Links:
    """Which fingerprints hang together, as the smallest row number of each group."""

    def __init__(self, n: int):
        self.group = np.arange(n)

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.group[a], self.group[b]
            if not (apart := x != y).any():
                return
            np.minimum.at(self.group, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
            while (up := self.group[self.group]).tobytes() != self.group.tobytes():
                self.group = up


def _link_roots(root: np.ndarray, codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare each index with itself; returns links (fingerprint, smallest member of its group)."""
    order = np.lexsort((_gray_rank(codes), root))
    root, codes = root[order], codes[order]
    new_root = np.concatenate(([True], root[1:] != root[:-1]))
    # Nodes by level: where each begins; a level's nodes lie inside those of the level above.
    begins = [np.flatnonzero(new_root)]
    for bits in _LEVELS:
        prefix = codes >> np.uint64(64 - bits)
        begins.append(np.flatnonzero(new_root | np.concatenate(([True], prefix[1:] != prefix[:-1]))))
    links = _Links(len(codes))
    nodes = np.flatnonzero(np.diff(np.append(begins[0], len(codes))) > 1)
    work = [(0, nodes, nodes)]
    while work:
        level, a, b = work.pop()
        if level == len(_LEVELS):
            apart = a != b
            links.add(begins[level][a[apart]], begins[level][b[apart]])
            continue
        child = np.append(np.searchsorted(begins[level + 1], begins[level]), len(begins[level + 1]))
        n_a, n_b = child[a + 1] - child[a], child[b + 1] - child[b]
        sizes = np.cumsum(n_a * n_b)
        if len(a) > 1 and sizes[-1] > _MAX_PAIRS:  # in halves, to bound the memory
            half = min(max(1, int(np.searchsorted(sizes, sizes[-1] // 2))), len(a) - 1)
            work += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
            continue
        pair = np.repeat(np.arange(len(a)), n_a * n_b)
        inner = np.arange(len(pair)) - np.repeat(sizes - n_a * n_b, n_a * n_b)
        x, y = child[a][pair] + inner // n_b[pair], child[b][pair] + inner % n_b[pair]
        shift = np.uint64(64 - _LEVELS[level])
        differ = np.bitwise_count((codes[begins[level + 1][x]] ^ codes[begins[level + 1][y]]) >> shift)
        near = (differ <= max_bits) & (x <= y)
        if near.any():
            work.append((level + 1, x[near], y[near]))
    linked = np.flatnonzero(links.group != np.arange(len(codes)))
    return codes[linked].view(np.int64), codes[links.group[linked]].view(np.int64)


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` of each other, directly or not."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        roots, codes = np.empty(0, np.int64), np.empty(0, np.uint64)

        def found(n: int) -> pa.RecordBatch:
            a, b = _link_roots(roots[:n], codes[:n], max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        for batch in batches:
            roots = np.concatenate((roots, batch.column(0).to_numpy()))
            codes = np.concatenate((codes, batch.column(1).to_numpy().view(np.uint64)))
            # Rows come sorted by root: all but the last root are complete.
            if len(roots) > _MAX_ROWS and (n := int(np.searchsorted(roots, roots[-1]))):
                yield found(n)
                roots, codes = roots[n:], codes[n:]
        if len(roots):
            yield found(len(roots))

    rooted = distinct.select(F.explode(_root_keys(F.col("fingerprint"), max_bits)).alias("root"), "fingerprint")
    return (rooted.repartition("root").sortWithinPartitions("root")
            .mapInArrow(link, "a bigint, b bigint").distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, centre) for every node of ``links`` (a, b): the smallest node that it is connected to.

    Two steps alternate. In the first, every node hands its larger
    neighbours to its smallest one; in the second, its smaller ones. Paths
    shorten until each component is a star around its smallest node. Links
    stay in the checkpoint folder between rounds, and only their number and a
    checksum reach the driver.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))

    links = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links, before = links.checkpoint(), None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (both.join(smallest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                  .distinct())
        least = smallest(larger)
        links = (larger.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v"))).where("u != v").distinct().checkpoint())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("centre")).union(
        links.select(F.col("v").alias("node"), F.col("v").alias("centre")).distinct())


def near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(id, fingerprint, component_id): the smallest id that a document is connected to by near copies.

    Fingerprints come from four-word shingles of the text without A-Z case;
    a shorter text is one shingle, and a text without words, or a missing one,
    has fingerprint zero and links like any other. Every input row returns
    one row; rows that share an id keep their own fingerprints. Rows without
    an id take part in links but name no component. Other columns are not
    read.
    """
    marked = docs.select(id_col, fingerprints(F.col(text_col)).alias("fingerprint")).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(
        F.min(id_col).alias("_first"), F.count(F.lit(1)).alias("_copies")).checkpoint()
    groups = components(near_links(distinct, max_bits))
    centred = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "_first", "_copies", F.coalesce("centre", "fingerprint").alias("_centre")).checkpoint()
    named = centred.groupBy("_centre").agg(F.min("_first").alias("component_id"), F.count(F.lit(1)).alias("_members"))
    names = join_by_frequency(centred, named, ["_centre"], "_members").select("fingerprint", "_copies", "component_id")
    return join_by_frequency(marked, names, ["fingerprint"], "_copies").select(id_col, "fingerprint", "component_id")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies it belongs to."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
