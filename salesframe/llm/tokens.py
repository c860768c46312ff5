"""Encode texts with a tokenizer file, remembering the pieces that texts share.

Tokenizers that split words first encode a text just as they encode its pieces
between spaces, each with the space before it. Most pieces are words seen
before, so only new ones go through the tokenizer. Texts that spell out one of
the tokenizer's added tokens, such as an end mark, are encoded whole.

Where white space only parts words and has no tokens of its own, the words of
many texts are numbered first, so that each distinct one is encoded once.
"""

from __future__ import annotations

import os
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterator
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_AFTER_WORD = re.compile(r"(.*[^\W\d_])([^\w\s']+)", re.DOTALL)
_PROBES = ["It's one, two\n three!? foür%%% 五 6 7! x", "one,  two \r\n x", " a, b \t c d\n", "A 12 3.4 'll we'll x.\ny"]
_MARKS = ".,;:!?%&#$*\n"
_MAX_KNOWN, _LONG, _MAX_CHARS = 1_500_000, 64, 8_000_000
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_WORD_AND_MARKS = r"^(?P<word>\pL+)(?P<marks>[.,;:!?%&#$*()\"-]*)$"


def read_tokenizer(path: str) -> str:
    """The content of a tokenizer file, to be sent to the executors."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _bytes(ids: list[int]) -> bytes:
    numbers = array("I", ids)
    if sys.byteorder == "big":
        numbers.byteswap()
    return numbers.tobytes()


def _lay_out(ids: np.ndarray, begins: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of numbered words in the order of ``numbers``, and where each begins; the end comes last."""
    lengths = np.diff(begins)[numbers]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return ids[np.repeat(begins[numbers] - ends[:-1], lengths) + np.arange(ends[-1])], ends


class _Pieces(dict):
    """The ids of pieces by their text, each with ``before`` in front of it; ``tails`` has those without."""

    def __init__(self, encode, before: str, tails: _Pieces | None = None):
        super().__init__()
        self.encode, self.before, self.tails = encode, before, self if tails is None else tails

    def __missing__(self, piece: str) -> bytes | None:
        if self.before and (not piece or piece[0].isspace()):
            return None  # white space next to the cut: the whole text must decide
        cut = _AFTER_WORD.fullmatch(piece)
        # A combining mark belongs to its letter, also one that only lower case brings out.
        if cut and not any(unicodedata.category(c).startswith("M") for c in cut[1][-1].lower()[1:] + cut[2][0]):
            ids = self[cut[1]] + self.tails[cut[2]]
        else:
            ids = self.encode(self.before + piece)
        if len(piece) <= _LONG:
            self[piece] = ids
        return ids


class Encoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit numbers."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._first = _Pieces(self._encode_whole, "")
        self._later = _Pieces(self._encode_whole, " ", self._first)
        # How the vocabulary marks the edge of a word: by what comes before its first letter, or after its last.
        before, _, after = self._tokenizer.encode(" a", add_special_tokens=False).tokens[0].partition("a")
        tokens = [self._tokenizer.id_to_token(i) or "" for i in range(self._tokenizer.get_vocab_size())]
        self._ends_word = not before
        self._edge = np.array([t.startswith(before) if before else t.endswith(after) for t in tokens])
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [t.content for t in added]
        self._plain = self._for_plain_words(tokenizer_json)
        # Whether white space does nothing but part words.
        a, b = map(self._encode_whole, "ab")
        self._only_parts = all(self._encode_whole(f"{c}a{c}{c}b{c}") == a + b for c in " \t\n\v\f\r") and (
            self._encode_numbered(_PROBES) == [self._encode_whole(p) for p in _PROBES])
        # A tokenizer that looks across such cuts, or for added tokens in normalized text, gets whole texts.
        self._cuts = not (self._tokenizer.normalizer and any(t.normalized for t in added)) and all(
            self._encode_pieces(p.split(" ")) == self._encode_whole(p) for p in _PROBES)

    def _for_plain_words(self, tokenizer_json: str):
        """The tokenizer without what it does before its model, if that only turns A-Z into a-z in such words."""
        from tokenizers.pre_tokenizers import WhitespaceSplit

        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        if (not normalizer or normalizer.normalize_str(_LETTERS.upper() + _LETTERS) != 2 * _LETTERS
                or not splitter or [w for w, _ in splitter.pre_tokenize_str(_LETTERS)] != [_LETTERS]):
            return None
        plain = type(self._tokenizer).from_str(tokenizer_json)
        plain.no_truncation()
        plain.no_padding()
        plain.normalizer, plain.pre_tokenizer = None, WhitespaceSplit()
        return plain

    def _encode_whole(self, text: str) -> bytes:
        return _bytes(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _encode_pieces(self, pieces: list[str]) -> bytes:
        later = map(self._later.__getitem__, islice(pieces, 1, None))
        try:
            return self._first[pieces[0]] + b"".join(later)
        except TypeError:  # a piece without ids of its own
            return self._encode_whole(" ".join(pieces))

    def _learn(self, texts: list[list[str]]) -> None:
        """Encode the new words of some texts together, which is far faster than one by one."""
        known = self._later
        pieces = set(chain.from_iterable(texts))
        stems = {p.rstrip(_MARKS) for p in pieces if p not in known}
        words = [w for w in stems if w.isalpha() and len(w) <= _LONG and w not in known]
        for k in range(0, len(words), 2_000):
            part = words[k:k + 2_000]
            # Without character offsets, which nothing here needs.
            found, = self._tokenizer.encode_batch_fast([" " + " ".join(part)], add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            edges = (4 * (np.flatnonzero(self._edge[ids]) + self._ends_word)).tolist()
            begins = [0, *edges] if self._ends_word else [*edges, 4 * len(ids)]
            if len(begins) == len(part) + 1:
                data = ids.tobytes()
                known.update(zip(part, (data[a:b] for a, b in pairwise(begins)), strict=True))

    def _encode_words(self, words: pa.Array, tokenizer) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of words of letters and how many each has, for some words at a time."""
        for k in range(0, len(words), 2_000):
            part = words[k:k + 2_000].to_pylist()
            found, = tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            ends = np.flatnonzero(self._edge[ids]) + 1
            if len(ends) == len(part):
                yield ids, np.diff(ends, prepend=0)
            else:
                yield self._encode_each(part)

    def _encode_each(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [self._first[p] for p in pieces]
        return np.frombuffer(b"".join(found), "<u4"), np.array([len(ids) // 4 for ids in found], np.int64)

    def _encode_distinct(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of distinct pieces, one after the other, and where each begins; the end comes last."""
        # The lower case of this letter ends with a combining mark, which joins the marks behind it.
        cut = pc.extract_regex(pc.if_else(pc.match_substring(pieces, "\u0130"), None, pieces), _WORD_AND_MARKS)
        words, marks = pc.struct_field(cut, "word"), pc.struct_field(cut, "marks").dictionary_encode()
        words = (pc.ascii_lower(words) if self._plain else words).dictionary_encode()
        others = pc.is_null(cut)
        plain = pc.and_(pc.string_is_ascii(words.dictionary), self._plain is not None)
        found = [*self._encode_words(words.dictionary.filter(plain), self._plain),
                 *self._encode_words(words.dictionary.filter(pc.invert(plain)), self._tokenizer),
                 self._encode_each(marks.dictionary.to_pylist()),
                 self._encode_each(pieces.filter(others).to_pylist()), self._encode_each([""])]
        begins = np.concatenate([[0], np.cumsum(np.concatenate([lengths for _, lengths in found]))])
        # Each piece is a word and its marks, or something else and nothing.
        place = np.argsort(np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable"))
        other = others.to_numpy(zero_copy_only=False)
        numbers = np.full((len(pieces), 2), len(begins) - 2)
        numbers[~other, 0] = place[words.indices.drop_null().to_numpy()]
        numbers[~other, 1] = len(place) + marks.indices.drop_null().to_numpy()
        numbers[other, 0] = len(place) + len(marks.dictionary) + np.arange(other.sum())
        ids, begins = _lay_out(np.concatenate([ids for ids, _ in found]), begins, numbers.ravel())
        return ids, begins[::2]

    def _encode_numbered(self, texts: list[str]) -> list[bytes]:
        """The ids of texts in which white space only parts words."""
        pieces = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        numbered = pieces.values.dictionary_encode()
        ids, begins = self._encode_distinct(numbered.dictionary)
        numbers, offsets, found = numbered.indices.to_numpy(), pieces.offsets.to_numpy(), []
        for k in range(0, len(texts), 500):  # a few texts at a time, to bound the memory
            own = offsets[k:k + 501]
            laid, ends = _lay_out(ids, begins, numbers[own[0]:own[-1]])
            data = laid.tobytes()
            found += [data[a:b] for a, b in pairwise((4 * ends[own - own[0]]).tolist())]
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a missing text has none."""
        texts = [t or "" for t in texts]
        if not self._cuts:
            return [self._encode_whole(t) for t in texts]
        if len(self._later) + len(self._first) > _MAX_KNOWN:
            self._later.clear()
            self._first.clear()
        if len(texts) > 1 and sum(map(len, texts)) > (2 if self._only_parts else 1) * _MAX_CHARS:  # in halves, to bound the memory
            half = len(texts) // 2
            return self.encode(texts[:half]) + self.encode(texts[half:])
        if self._only_parts:
            whole = {k: self._encode_whole(t) for k, t in enumerate(texts) if any(a in t for a in self._added)}
            found = self._encode_numbered(["" if k in whole else t for k, t in enumerate(texts)])
            return [whole.get(k, ids) for k, ids in enumerate(found)]
        pieces = [None if any(a in t for a in self._added) else t.split(" ") for t in texts]
        self._learn([p for p in pieces if p])
        return [self._encode_pieces(p) if p else self._encode_whole(t) for t, p in zip(texts, pieces, strict=True)]


_encoders: dict[str, Encoder] = {}


def encoder(tokenizer_json: str) -> Encoder:
    """This worker's encoder for a tokenizer; it outlives a task, and with it what it remembers."""
    if tokenizer_json not in _encoders:
        _encoders.clear()
        _encoders[tokenizer_json] = Encoder(tokenizer_json)
    return _encoders[tokenizer_json]
