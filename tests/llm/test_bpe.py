"""Tests for BPE encoding and decoding, using the ``tokenizers`` library as the reference."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bugmart.llm import bpe, jobs
from tests.llm import plain

PIECES = [
    "a",
    "aa",
    "the",
    " ",
    "  ",
    "\n",
    "'s",
    "'",
    "0",
    "!",
    "=",
    "é",
    "語",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))
    )


def encode_with_reference(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text() | st.lists(st.sampled_from(PIECES)).map("".join), min_size=1))
def test_encoding_matches_reference_and_round_trips(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == encode_with_reference(library, texts)
    assert vocabulary.decode(ids).to_pylist() == texts


def test_encoding_matches_reference_across_unicode(vocabulary, library):
    code_points = (
        n for n in range(0, sys.maxunicode // 4, 23) if not 0xD800 <= n < 0xE000
    )
    texts = [f"{chr(code_point)}'s {chr(code_point)}\n" for code_point in code_points]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == encode_with_reference(
        library, texts
    )


def test_round_trips_edge_case_and_duplicate_rows(documents, vocabulary, library):
    rows = [
        *enumerate(plain.EDGE_CASE_TEXTS),
        (99, "twice"),
        (99, "twice"),
        (None, "no id"),
    ]
    texts = [text or "" for _, text in rows]
    encoded_df = bpe.encode(documents(rows), vocabulary)
    assert [row.ids for row in encoded_df.collect()] == encode_with_reference(
        library, texts
    )
    assert [row.text for row in bpe.decode(encoded_df, vocabulary).collect()] == texts
    assert bpe.round_trip(documents([]), vocabulary).collect() == []


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, vocabulary, library):
    partial_emoji_ids = library.encode("😀").ids[:1]
    rows = enumerate([None, [], [-5, None, 64, 10**6], partial_emoji_ids])
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), vocabulary
    )
    assert [row.text for row in decoded_df.collect()] == [
        "",
        "",
        "a",
        library.decode(partial_emoji_ids),
    ]


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    token_to_id = {bytes([n]): n for n in range(256)} | {b"ab": 256, b"abc": 257}
    with pytest.raises(ValueError, match="later merge"):
        bpe.Vocabulary(token_to_id, [(b"ab", b"c"), (b"a", b"b")], {})


def test_job_digests_match_reference(spark, sample_dir, sample, library):
    docs = sample("documents")
    expected = [
        (
            doc["doc_id"],
            len(ids),
            plain.sha256(",".join(map(str, ids))),
            plain.sha256(doc["text"]),
        )
        for doc, ids in zip(
            docs, encode_with_reference(library, [doc["text"] for doc in docs])
        )
    ]
    assert (
        sorted(map(tuple, jobs.bpe_round_trip(spark, sample_dir).collect())) == expected
    )
