"""Encode texts into SentencePiece merge pieces, and decode them again, exactly as the model defines them.

Merging neighbours by score is equal to finding the one sequence of pieces in
which every two neighbours stay apart when they are merged anew. An encoder
walks through a text with the longest piece that begins at each place, as an
Aho-Corasick automaton finds them; if a piece doesn't fit the one before, it
tries shorter ones, then goes back. Places from which no piece led on are
remembered in a bit field, so none is tried twice. The verdict on two
neighbours is remembered as well, and so are the pieces of each word: no piece
reaches from one word into the next.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.llm.text import whole
from salesframe.sources.tables import read_table

SPACE = "▁"  # what a space looks like inside a piece
_PROBES = ["", " ", "a", " a  b ", "\n a\t\r\n", "Å ﬁ é 　x ", "a\0b​"]
_MAX_KNOWN, _LONG = 1_500_000, 64


def read_model(path: str) -> bytes:
    """The content of a model file, to be sent to the executors."""
    with open(path, "rb") as file:
        return file.read()


class _Known(dict):
    """The ids of parts by their text; a part not seen before is encoded."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, part: str) -> bytes:
        ids = self.encode(part)
        if len(part) <= _LONG:
            self[part] = ids
        return ids


class PieceEncoder:
    """Piece ids of texts under a merge-type model, and the texts of piece ids."""

    def __init__(self, model: bytes):
        from ahocorasick import STORE_INTS, Automaton
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_proto=model)
        every = range(self.model.get_piece_size())
        self.texts = [self.model.id_to_piece(i) for i in every]
        own = [i for i in every if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))]
        self.ids = {self.texts[i]: i for i in own}
        self.order = {self.texts[i]: -self.model.get_score(i) for i in own}
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        characters = {c for text in self.ids for c in text}
        if any(map(self.model.is_unused, own)) or not characters <= self.ids.keys():
            raise ValueError("the model has unused pieces or characters without a piece of their own")
        if not all(map(self.model.is_byte, self.bytes)):
            raise ValueError("the model has no pieces for single bytes")
        self.foreign = re.compile(f"([^{re.escape(''.join(sorted(characters)))}])")
        self.search = Automaton(STORE_INTS)
        for text, i in self.ids.items():
            self.search.add_word(text, i)
        self.search.make_automaton()
        # The longest shorter piece that a piece begins with, or -1.
        self.shorter = [-1] * len(self.texts)
        for text, i in self.ids.items():
            self.shorter[i] = next((self.ids[text[:k]] for k in range(len(text) - 1, 0, -1) if text[:k] in self.ids), -1)
        self.lengths = [len(t) for t in self.texts]
        self.fits: dict[int, dict[int, bool]] = defaultdict(dict)
        self.known = _Known(self._encode_part)
        self.parts = self._part_pattern()
        self.plain = all(self.model.normalize(t) == self._marked(t) for t in _PROBES)
        # Bytes may form characters together; marks of the model decide on that in ways of its own, which \xff calls for.
        raw = {i: bytes([b]) for b, i in enumerate(self.bytes)}
        self.surfaces = pa.array([raw.get(i, self.texts[i].encode() if self.texts[i] in self.ids else b"\xff")
                                  for i in every], pa.binary())

    def _part_pattern(self) -> re.Pattern:
        """Parts that no piece reaches over the end of: a word or signs, with the spaces before it."""
        mixed = [t for t in self.ids if re.search(r"\w", t) and re.search(rf"[^\w{SPACE}]", t)]
        signs = re.escape("".join(sorted({c for t in mixed for c in t if re.match(r"\w", c)})))  # such as "_"
        parts = re.compile(rf"{SPACE}*[^\W{signs}]+|{SPACE}*(?:(?!{SPACE})[\W{signs}])+|{SPACE}+")
        return parts if all(parts.fullmatch(t) and len(parts.findall(t)) == 1 for t in self.ids) else re.compile(r"(?s:.+)")

    @staticmethod
    def _marked(text: str) -> str:
        return SPACE + text.replace(" ", SPACE) if text else ""

    def merged(self, text: str) -> list[str]:
        """What is left of a text's characters once no two neighbours can be merged; the best score goes first."""
        parts, never = list(text), float("inf")
        costs = [self.order.get(a + b, never) for a, b in zip(parts, parts[1:])]
        while costs and (least := min(costs)) < never:
            k = costs.index(least)
            parts[k:k + 2] = [parts[k] + parts[k + 1]]
            del costs[k]
            if k:
                costs[k - 1] = self.order.get(parts[k - 1] + parts[k], never)
            if k < len(costs):
                costs[k] = self.order.get(parts[k] + parts[k + 1], never)
        return parts

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether two neighbours, or the first piece of a text (with -1 before it), come out of merging as they are."""
        pair = [self.texts[i] for i in (left, right) if i >= 0]
        found = self.fits[left][right] = self.merged("".join(pair)) == pair
        return found

    def _walk(self, text: str) -> list[int]:
        """The pieces of a text whose characters all have one."""
        lengths, shorter, fits = self.lengths, self.shorter, self.fits
        # Longer pieces from the same place come later, and stay.
        longest = {last + 1 - lengths[i]: i for last, i in self.search.iter(text)}
        failed = bytearray(len(text) // 8 + 1)  # one bit for each place
        pieces, at, before = [], 0, -1
        while at < len(text):
            piece, beside = longest[at], fits[before]
            while piece >= 0:
                apart = beside.get(piece)
                if apart or apart is None and self._stay_apart(before, piece):
                    end = at + lengths[piece]
                    if not failed[end >> 3] >> (end & 7) & 1:
                        break
                piece = shorter[piece]
            if piece >= 0:
                pieces.append(piece)
                at, before = end, piece
            else:
                failed[at >> 3] |= 1 << (at & 7)
                at -= lengths[pieces.pop()]
                before = pieces[-1] if pieces else -1
        return pieces

    def _encode_part(self, part: str) -> bytes:
        if not self.foreign.search(part):
            return array("i", self._walk(part)).tobytes()
        ids = array("i")
        for k, piece in enumerate(self.foreign.split(part)):
            ids.extend([self.bytes[b] for b in piece.encode()] if k % 2 else self._walk(piece))
        return ids.tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit numbers of this machine."""
        text = self._marked(text) if self.plain else self.model.normalize(text)
        if len(self.known) > _MAX_KNOWN:
            self.known.clear()
        return b"".join(map(self.known.__getitem__, self.parts.findall(text)))

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        found = [self.encode(text.as_py() or "") for text in texts]
        ends = np.cumsum([0, *(len(ids) // 4 for ids in found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        """The pieces joined, without the space that encoding puts before a text."""
        surfaces = pa.ListArray.from_arrays(
            pa.array(np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0)))), pa.int32()),
            self.surfaces.take(ids.flatten()))
        joined = pc.binary_join(surfaces, b"")
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:  # no characters: the model says what stands for them
            return pa.array([self.model.decode(x or []) for x in ids.to_pylist()], pa.string())
        return pc.replace_substring(pc.replace_substring_regex(texts, f"\\A{SPACE}", ""), SPACE, " ")


_encoders: dict[bytes, PieceEncoder] = {}


def piece_encoder(model: bytes) -> PieceEncoder:
    """This worker's encoder for a model; it outlives a task, and with it what it remembers."""
    if model not in _encoders:
        _encoders.clear()
        _encoders[model] = PieceEncoder(model)
    return _encoders[model]


def encode_pieces(spark: SparkSession, model: bytes, text: Column) -> Column:
    """The piece ids of a text, whole, without begin or end ids; a missing text has none, like an empty one."""
    sent = spark.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = piece_encoder(sent.value)
        for batch in batches:
            yield encoder.encode_all(batch)

    return F.arrow_udf(encode, "array<int>")(whole(text))


def decode_pieces(spark: SparkSession, model: bytes, ids: Column) -> Column:
    """The text of piece ids; missing ids give the empty text. Spaces and their mark inside pieces both give spaces."""
    sent = spark.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = piece_encoder(sent.value)
        for batch in batches:
            yield encoder.decode_all(batch)

    return F.arrow_udf(decode, "string")(F.coalesce(ids, F.array().cast("array<int>")))


def with_pieces(docs: DataFrame, model: bytes, text_col: str = "text", into: str = "pieces") -> DataFrame:
    """Add a struct ``into`` of (ids, decoded) to every row.

    ``ids`` are those of ``encode_pieces``, ``decoded`` is the text that they
    stand for. Rows are encoded one by one, so repeated rows get equal ids;
    very long texts are encoded whole. Only an input column named like
    ``into`` is replaced. No rows, no rows.
    """
    spark = docs.sparkSession
    encoded = docs.withColumn(into, encode_pieces(spark, model, F.col(text_col)))
    return encoded.withColumn(into, F.struct(
        F.col(into).alias("ids"), decode_pieces(spark, model, F.col(into)).alias("decoded")))


def piece_encoding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many pieces it has, and digests of their ids and of the text decoded from them."""
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = with_pieces(read_table(spark, data_dir, "documents").select("doc_id", "text"), model)
    return docs.select(
        "doc_id", F.size("pieces.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("pieces.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("pieces.decoded", 256).alias("decoded_sha256"))
