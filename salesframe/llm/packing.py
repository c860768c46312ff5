"""Pack documents into training sequences of a fixed length, with next to no padding.

Harmonic packing: a piece of length n belongs to the class k = capacity // n,
and k pieces of that class fill a sequence. Documents are first cut into whole
sequences; the rest is cut to the reciprocal lengths capacity // k, at which a
class fills its sequences almost to the last token. Each partition packs its
own documents without hearing of the others.
"""

import os
from collections import defaultdict
from collections.abc import Callable
from itertools import islice
from typing import Any, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesframe.llm.tokens import encoder, read_tokenizer
from salesframe.sources.tables import read_table

CAPACITY = 4096
END_OF_DOCUMENT = 2
_SMALL = 64  # below this length a class holds one length only, and needs no cut

# (document, start, ids, number of tokens of the document)
Piece = tuple[Any, int, bytes, int]


def reciprocal_lengths(length: int, capacity: int) -> Iterator[int]:
    """Cut ``length`` into whole sequences and reciprocal lengths; what is small stays in one piece."""
    while length > _SMALL:
        part = capacity // -(-capacity // length) if length < capacity else capacity
        yield part
        length -= part
    if length:
        yield length


class Packer:
    """Fills sequences class by class and hands each to ``emit`` once it is complete."""

    def __init__(self, capacity: int, emit: Callable[[list[Piece]], None]):
        self.capacity, self.emit = capacity, emit
        self.open: dict[int, list[Piece]] = defaultdict(list)

    def add(self, doc: Any, ids: bytes) -> None:
        start, total = 0, len(ids) // 4
        for length in reciprocal_lengths(total, self.capacity):
            count = self.capacity // length
            self.open[count].append((doc, start, ids[4 * start:4 * (start + length)], total))
            start += length
            if len(self.open[count]) == count:
                self.emit(self.open.pop(count))

    def finish(self) -> None:
        """Lay the pieces of unfilled classes end to end; the last sequences are powers of two long."""
        rest = [piece for count in sorted(self.open) for piece in self.open[count]]
        left = sum(len(p[2]) // 4 for p in rest)
        self.open.clear()
        rest.reverse()
        while left:
            room = size = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            sequence = []
            while room:
                doc, start, ids, total = rest.pop()
                if (length := len(ids) // 4) > room:
                    rest.append((doc, start + room, ids[4 * room:], total))
                    ids, length = ids[:4 * room], room
                sequence.append((doc, start, ids, total))
                room -= length
            self.emit(sequence)
            left -= size


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY,
                   end_id: int = END_OF_DOCUMENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: where it comes from, where it goes, and its token ids.

    Columns: ``id_col``, start (the document's tokens before the piece),
    length, doc_tokens (of the document, with the end token), sequence_id,
    offset (within the sequence, without gaps) and token_ids (little-endian
    unsigned 32-bit numbers).

    Every document ends with ``end_id``; a missing or empty text is that token
    alone. Sequences hold at most ``capacity`` tokens and need padding up to
    it, except those whose length is a power of two. Repeated rows, and rows
    with equal or missing ids, are packed one by one. Only the id and the text
    are read, so other columns don't matter. No documents, no rows.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        next_id = TaskContext.get().partitionId() << 40
        id_type = None

        def emit(sequence: list[Piece]) -> None:
            nonlocal next_id
            offset = 0
            for doc, start, ids, total in sequence:
                rows.append((doc, start, len(ids) // 4, total, next_id, offset, ids))
                offset += len(ids) // 4
            next_id += 1

        def taken() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * 7
            rows.clear()
            types = [id_type, *[pa.int64()] * 5, pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

        packer = Packer(capacity, emit)
        encode = encoder(tokenizer.value).encode
        for batch in batches:
            id_type = batch.schema.field(0).type
            # The more texts are encoded together, the more words they share.
            encoded = zip(batch.column(0).to_pylist(), encode(batch.column(1).to_pylist()), strict=True)
            while part := list(islice(encoded, 1000)):
                for doc, ids in part:
                    packer.add(doc, ids + end)
                yield taken()
        packer.finish()
        if rows:
            yield taken()

    numbers = ["start", "length", "doc_tokens", "sequence_id", "offset"]
    names = [id_col, *numbers, "token_ids"]
    schema = T.StructType([docs.schema[id_col], *(T.StructField(n, T.LongType()) for n in numbers),
                           T.StructField("token_ids", T.BinaryType())])
    return docs.select(id_col, text_col).mapInArrow(pack, schema)


def word_tokenizer(folder: str | None = None) -> str:
    """The word tokenizer of a folder of tokenizer files, by default the one TOKENIZER_DIR names."""
    return read_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in the packed sequences and a checksum of its ids."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), word_tokenizer())
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
