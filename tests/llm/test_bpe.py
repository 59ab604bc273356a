import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from arenalake.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["", None, "plain words, and MORE words", "a\x1cb \x1d\x85 x 　 ", "<|endoftext|>hi<|endoftext|> <|endoftext",
         "ab" * 30_000, " " * 999, "\n\n a\r\n\t b", "漢字 😀👩‍👩‍👧 é", "=====-----______" * 30, "I'll don'T we've 'S", "٣٤٥ ½ ²"]


@pytest.fixture(scope="module")
def pair():
    with open(FILE, encoding="utf-8") as file:
        return bpe.Codec(file.read()), Tokenizer.from_file(FILE)


def test_frame_equals_library(spark, pair):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)] + [(None, "x", 1), (0, "", 1)],
                                 "doc_id long, text string, ids int")
    got = bpe.encode_decode(docs, FILE)
    assert got.columns == ["doc_id", "ids", "decoded"]
    rows = got.collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        text = "x" if r.doc_id is None else TEXTS[r.doc_id] or ""
        assert r.ids == pair[1].encode(text, add_special_tokens=False).ids
        assert r.decoded == pair[1].decode(r.ids, skip_special_tokens=False) == text
    assert bpe.encode_decode(docs.limit(0), FILE).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=60), st.text("abeinorst  \n", max_size=80)), max_size=4))
def test_any_text_equals_library(pair, texts):
    codec, library = pair
    for text, ids in zip(texts, codec.encode(texts)):
        assert list(ids) == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids) == text
