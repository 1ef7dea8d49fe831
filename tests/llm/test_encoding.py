"""Token ids against the libraries that define them, and exact round trips."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hubcast.llm import byte_bpe, token_files

FOLDER = Path(os.environ["TOKENIZER_DIR"])
RANKS = (FOLDER / "byte_bpe_50k.tiktoken").read_bytes()
WORDS = (FOLDER / "word_bpe_49k.json").read_text()

# Made up for the test: null and empty texts, odd white space, scripts, long runs and control strings.
ODD = [None, "", " ", "a  b \n\n c\t", " x  y \x1c z\x85", "It's 1234 o'clock!!", "naïve Ünïcode Σας 漢字 ☃", "a" * 3000, "ab" * 2000,
       "".join(random.Random(1).choices("etaoinshrdlu", k=4000)), "<|ENDOFTEXT|> <|endoftext|>x", "same text", "same text"]


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})


def test_byte_level_ids_equal_the_library_and_decode_to_the_text(spark, documents, library):
    docs = documents(ODD).select("doc_id", "text", byte_bpe.token_ids(spark, "text", RANKS).alias("ids"))
    for row in docs.select("*", byte_bpe.decoded_bytes(spark, "ids", RANKS).alias("decoded")).collect():
        assert row.ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


_encoder = byte_bpe.BytePairEncoder(RANKS)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" \n\t\x1c ab1'!é"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_any_text_splits_as_in_the_library(library, text):
    assert np.frombuffer(_encoder.encode(text), np.int32).tolist() == library.encode_ordinary(text)


_word_encoder = token_files._WordEncoder(WORDS)
_tokenizer = Tokenizer.from_str(WORDS)


@settings(max_examples=500, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" \n\tabS1'!.,;<|>é\u0301"), st.characters(exclude_categories=["Cs"])), max_size=60))
def test_word_by_word_ids_equal_those_of_the_whole_text(text):
    assert np.frombuffer(_word_encoder.encode(text), "<u4").tolist() == _tokenizer.encode(text, add_special_tokens=False).ids


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_packed_values_come_back(values):
    values = np.array(values, np.uint32)
    assert (token_files.unpack(*token_files.pack(values), len(values)) == values).all()


def test_token_files_hold_every_document_in_order(spark, documents, tmp_path):
    docs = documents([(i, text) for i, text in enumerate(ODD)][::-1]).withColumnRenamed("lang", "start")
    token_files.write_token_files(docs, str(tmp_path / "ids"), WORDS, end_id=2, block_ids=500)
    encode, start = Tokenizer.from_str(WORDS).encode, 0
    rows = {row.key: row for row in token_files.read_token_files(spark, str(tmp_path / "ids")).collect()}
    for i, text in enumerate(ODD):
        want = [*encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == want
        assert rows[i].start == start
        start += len(want)
    token_files.write_token_files(docs.limit(0), str(tmp_path / "none"), WORDS, end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_decoding_joins_the_pieces_of_each_list():
    pieces = pa.array([b"a", b"bc", None, b""], pa.large_binary())
    lists = pa.array([[0, 1], None, [], [3], [1, 1, 0]], pa.list_(pa.int32()))
    joined = [b"abc", None, b"", b"", b"bcbca"]
    assert byte_bpe.join_pieces(lists, pieces).to_pylist() == joined
    assert byte_bpe.join_pieces(lists[1:4], pieces).to_pylist() == joined[1:4]
    assert byte_bpe.join_pieces(lists[:0], pieces).to_pylist() == []
    with pytest.raises(ValueError):
        byte_bpe.join_pieces(pa.array([[2]], pa.list_(pa.int32())), pieces)
