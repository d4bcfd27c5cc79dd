"""Encoding against the SentencePiece library, a plain agenda and round trips."""

from __future__ import annotations

from functools import cache

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldspark.llm import sentencepiece_codec as codec

TEXTS = ["The cat sat on the mat.", "a  b", "  lead trail ", " x\n\ny\tz", "Ciónue café́ ﬁ ① über straße", "　a\xa0b\r\nc\x00d",
         "中文字 𝒳 привет мир", "internationalization " * 40, "x" * 200 + " " * 70 + "the" * 50]


@cache
def vocabulary():
    return codec.load_pieces(codec.default_model())


@pytest.fixture(scope="module")
def pieces():
    return vocabulary()


def encode(pieces, texts, dropout, seed=1):
    raw = [t.encode() for t in texts]
    at = np.cumsum([0, *map(len, raw)])
    keys = codec.mix(np.arange(len(texts), dtype=np.uint64) + np.uint64(seed))
    tokens, ends = codec.encode_block(pieces, b"".join(raw), at, keys, dropout)
    return [tokens[ends[i]: ends[i + 1]].tolist() for i in range(len(texts))], keys


def test_without_dropout_equals_library(pieces, sf001):
    import pyarrow.parquet as pq

    library = sentencepiece.SentencePieceProcessor(model_file=codec.default_model())
    texts = [*TEXTS, "", *pq.read_table(f"{sf001}/documents.parquet", columns=["text"])["text"].to_pylist()[:150]]
    assert encode(pieces, texts, 0.0)[0] == library.encode(texts)


def test_side_by_side_equals_agenda(pieces, monkeypatch):
    texts = [*TEXTS, "several ordinary words with unbelievable misunderstandings " * 9]
    fast, _ = encode(pieces, texts, 0.3)
    monkeypatch.setattr(codec, "WIDTHS", ())  # now every word goes through the priority queue
    assert encode(pieces, texts, 0.3)[0] == fast


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"]) | st.sampled_from(" ▁the"), max_size=60), min_size=1,
                max_size=5), st.sampled_from([0.0, 0.2, 1.0]))
def test_round_trip(texts, dropout):
    tokens, _ = encode(vocabulary(), texts, dropout)
    assert [codec.decode_tokens(vocabulary(), t).decode() for t in tokens] == texts


def test_seeds_vary_and_long_texts_are_cut_alike(pieces, monkeypatch):
    text = " ".join(f"unbelievable number{i} of  things" for i in range(300))
    (one,), keys = encode(pieces, [text], 0.1)
    assert one != encode(pieces, [text], 0.1, seed=2)[0][0] != encode(pieces, [text], 0.0)[0][0]
    monkeypatch.setattr(codec, "BLOCK_BYTES", 500)
    assert codec.encode_text(pieces, text.encode(), keys[0], 0.1).tolist() == one


def test_odd_rows(spark):
    rows = [(1, "plain text", "x"), (2, None, "y"), (None, "", "z"), (1, "plain text", "x"), (3, "▁ odd\n", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    out = codec.tokenized(docs).collect()
    assert len(out) == 5 and all(r.lossless for r in out)
    assert out[0].ids == out[3].ids and {r.doc_id: r.n_tokens for r in out}[2] == 0
    back = codec.decoded(codec.tokenized(docs).select("doc_id", "ids"))
    assert [r.text for r in back.collect()] == [t or "" for _, t, _ in rows]
    assert codec.tokenized(docs.where("doc_id > 9")).count() == 0
