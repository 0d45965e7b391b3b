"""Token ids against the tiktoken library, exact round trips, and token counts per line."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cadastra.llm import bpe, token_counts
from cadastra.llm.documents import read_ranks, tokenizer_file

RANKS = tokenizer_file("byte_bpe_multi_50k.tiktoken")
CODEC = bpe.BytePairCodec(read_ranks(RANKS))
LIBRARY = tiktoken.Encoding("test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})
# Invented texts: runs that cannot be cut, marks of several bytes, special tokens as ordinary text.
TEXTS = ["", " ", "\n\n", "it's  they'll", "a" * 5_000, "ab" * 3_000, "=-" * 2_000, " " * 3_000 + "x", "日本語テキスト🙂🙂", "<|endoftext|>", "\x1c\x85 ",
         "é é", "12345678901234567890"]


@pytest.mark.parametrize("text", TEXTS)
def test_ids_equal_the_library(text):
    ids = CODEC.encode(text)
    assert ids == LIBRARY.encode_ordinary(text)
    assert CODEC.decode(ids) == text.encode("utf-8")


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aeins tThé-'0\n=　中🙂"), max_size=60))
def test_any_text_equals_the_library(text):
    assert CODEC.encode(text) == LIBRARY.encode_ordinary(text)


def test_small_vocabulary_takes_shorter_tokens_where_merges_do():
    # "ab" merges first, so "abc" is never built from "a" + "bc" although "bc" is a token
    codec = bpe.BytePairCodec({b"a": 0, b"b": 1, b"c": 2, b"d": 3, b"ab": 4, b"bc": 5, b"bcd": 6})
    assert codec.encode("abcd") == [4, 2, 3]
    assert codec.encode("bcd") == [6]
    assert codec.encode("cbcd") == [2, 6]


def test_documents_with_nulls_repeats_and_other_columns(spark):
    rows = [(1, "one two", "x"), (1, "one two", "x"), (2, None, None), (None, "", "y"), (3, "é" * 300, "z")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, ids STRING")
    found = sorted(bpe.token_digests(docs, RANKS).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    assert [r.doc_id for r in found] == [1, 1, 2, 3, None]
    empty = hashlib.sha256(b"").hexdigest()
    assert (found[2].n_tokens, found[2].ids_sha256, found[2].decoded_sha256) == (0, empty, empty)
    assert found[3].decoded_sha256 == hashlib.sha256(("é" * 300).encode()).hexdigest()
    encoded = bpe.encode_documents(docs, RANKS)
    assert {(r.doc_id, bytes(r.data)) for r in bpe.decode_documents(encoded, RANKS).collect()} == {
        (i, (t or "").encode()) for i, t, _ in rows}
    restored = bpe.encode_and_restore(docs, RANKS).collect()
    assert sorted((r.doc_id or 0, r.text) for r in restored) == sorted((i or 0, t or "") for i, t, _ in rows)
    assert bpe.token_digests(docs.limit(0), RANKS).count() == 0


def test_crossing_tokens_follow_the_rule():
    starts, sizes = np.array([0, 4, 6]), np.array([3, 3, 1])  # tokens 0-3, 3-6 and 6-7 over lines 0-4, 4-6 and 6-
    assert token_counts.attribute_tokens(starts, sizes, "start").tolist() == [2, 0, 1]
    assert token_counts.attribute_tokens(starts, sizes, "end").tolist() == [1, 1, 1]
    assert token_counts.attribute_tokens(starts, sizes, "most").tolist() == [1, 1, 1]
    assert token_counts.attribute_tokens(np.array([0, 2]), np.array([4]), "most").tolist() == [1, 0]
    with pytest.raises(ValueError):
        token_counts.attribute_tokens(starts, sizes, "none")


def test_section_counts_add_up(spark):
    docs = spark.createDataFrame([(1, "é one\n\n  two\nthree"), (2, None), (3, "\n")], "doc_id BIGINT, text STRING")
    found = {r.doc_id: r for r in token_counts.count_section_tokens(docs, RANKS).collect()}
    assert found[1].section_starts == [0, 6, 7, 13]
    assert found[1].n_tokens == len(LIBRARY.encode_ordinary("é one\n\n  two\nthree")) == sum(found[1].section_tokens)
    assert (found[2].n_tokens, found[2].section_tokens) == (0, [0])
    assert found[3].section_starts == [0]
