"""Token ids against the model's own library, and exact round trips."""

from __future__ import annotations

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from coinmill.llm import sentencepiece_codec as codec
from coinmill.llm.batches import read

TEXTS = ["Hello  world\n a\t ", " leading", "trailing   ", "", "日本語 é ① \U0001f600", "aaaaaaaaaaaaaaaa",
         "<s>a</s><unk><0x0A>", "x" * 30_000, " " * 1_000, "internationalisation 12345,678.90"]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_proto=codec.read_model())


@pytest.fixture(scope="module")
def model():
    return codec.PieceModel(codec.read_model())


def test_ids_of_documents_match_the_library(spark, data_root, model, library):
    texts = [r["text"] for r in read(spark, f"{data_root}/sf0.01", "documents").collect()]
    for text, ids in zip(texts, model.encode(texts)):
        assert ids.tolist() == library.encode(text)
        assert model.decode(ids) == text


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("abcdehilnorstu .,\n1éü中"), max_size=30), max_size=4))
def test_ids_of_built_texts_match_the_library(model, library, texts):
    assert [i.tolist() for i in model.encode(texts)] == [library.encode(t) for t in texts]


def test_odd_rows(docs_of, model, library):
    docs = docs_of([*TEXTS, None], tokens=["x"] * (len(TEXTS) + 1))
    encoded = codec.encode_texts(docs, codec.read_model())
    got = {r["doc_id"]: r for r in codec.decode_tokens(encoded, codec.read_model()).collect()}
    for i, text in enumerate(TEXTS):
        assert got[i]["tokens"] == library.encode(text)
        assert got[i]["decoded"] == text
    assert got[len(TEXTS)]["tokens"] == [] and got[len(TEXTS)]["decoded"] == ""
    assert codec.tokenized(docs_of([]), codec.read_model()).count() == 0
