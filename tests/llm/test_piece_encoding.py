"""Piece ids and decoded texts against the library that defines them."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from salesframe.llm.piece_encoding import PieceEncoder, decode_pieces, read_model, with_pieces


@pytest.fixture(scope="module")
def model():
    return read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def encoder(model):
    return PieceEncoder(model)


def made_up_texts(encoder: PieceEncoder) -> list[str]:
    """Random characters, then random pieces, which merge in ways that words don't."""
    rng = random.Random(4)
    signs = [*"aábcdeé  \n\t_-.,'’0123ÜßñΩж中𒀀▁́²", "the", "ing", "   ", "<0x0A>", "<s>", "=="]
    texts = ["".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(5_000)]
    return texts + ["".join(rng.choices(encoder.texts[259:], k=rng.randint(1, 6))) for _ in range(10_000)]


def test_ids_and_texts_equal_the_librarys(encoder):
    texts = made_up_texts(encoder)
    ids = encoder.encode_all(pa.array(texts))
    expected = encoder.model.encode(texts)
    assert ids.to_pylist() == expected
    assert encoder.decode_all(ids).to_pylist() == [encoder.model.decode(x) for x in expected]


def test_whole_texts_need_no_parts(encoder):
    texts = made_up_texts(encoder)[::20]
    assert [encoder._encode_part(encoder._marked(t)) for t in texts] == [encoder.encode(t) for t in texts]


def test_any_ids_decode_like_the_library(encoder):
    rng = random.Random(5)
    for _ in range(2_000):  # made-up ids, so bytes seldom form characters
        ids = [rng.randrange(rng.choice([259, 32_000])) for _ in range(rng.randint(0, 5))]
        assert encoder.decode_all(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [encoder.model.decode(ids)], ids


def test_odd_rows(spark, model, encoder):
    texts = [None, "", " ", "\n\n", "a\0b", "x" * 50_000, "word " * 20_000, "same", "same"]
    docs = spark.createDataFrame([(k, t, "kept") for k, t in enumerate(texts)], "doc_id int, text string, ids string")
    for row in with_pieces(docs, model).collect():
        ids = encoder.model.encode(row["text"] or "")
        assert (row["pieces"]["ids"], row["pieces"]["decoded"], row["ids"]) == (ids, encoder.model.decode(ids), "kept")
    assert with_pieces(docs.limit(0), model).count() == 0
    assert docs.limit(1).select(decode_pieces(spark, model, F.lit(None).cast("array<int>"))).first()[0] == ""
