"""Tests for the backtracking encoder and the decoder, using sentencepiece as the reference."""

from __future__ import annotations

import hashlib
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from bugmart.llm import jobs, sentence_pieces
from bugmart.llm.piece_search import PieceSearch
from tests.comparing import sort_rows, collect_sorted
from tests.llm import plain

MODEL_PATH = Path(os.environ["TOKENIZER_DIR"], jobs.PIECE_MODEL_FILE)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=str(MODEL_PATH))
MODEL = sentence_pieces.load_model(MODEL_PATH)
CODEC = sentence_pieces.Codec(MODEL)

FRAGMENTS = [
    *" ▁\r\n\t=-*.0aeinst\0é語🦜",
    " " * 15,
    "the",
    "ing",
    "<s>",
    "<0x41>",
    ");",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)


def framed(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_bos=True, add_eos=True)


def write_modified_model(tmp_path, modify):
    model_proto = ModelProto.FromString(MODEL_PATH.read_bytes())
    modify(model_proto)
    (tmp_path / "changed.model").write_bytes(model_proto.SerializeToString())
    return str(tmp_path / "changed.model")


@settings(max_examples=500, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_encode_and_decode_match_reference_for_arbitrary_texts(texts):
    ids = CODEC.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [framed(text) for text in texts]
    assert CODEC.decode(ids).to_pylist() == [
        REFERENCE_TOKENIZER.decode(sequence) for sequence in ids.to_pylist()
    ]


# The unknown and control token IDs, a space as a byte and as a piece, and the bytes of "é" and "語".
EDGE_CASE_IDS = [
    0,
    1,
    2,
    MODEL.ids[" "],
    *(MODEL.byte_ids[value] for value in " é語".encode()),
]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_IDS) | st.integers(0, 31_999)), max_size=3
    )
)
def test_decode_matches_reference_for_arbitrary_ids(sequences):
    decoded = CODEC.decode(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids) if ids else "" for ids in sequences
    ]


@settings(max_examples=1000, deadline=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=5), st.integers(0, 4), min_size=1
    ),
    st.text("abc", max_size=30),
)
def test_piece_search_matches_bpe_with_ties_and_unreachable_pieces(scores, text):
    pieces = list(text)
    while candidates := [
        (-scores[left + right], index)
        for index, (left, right) in enumerate(zip(pieces, pieces[1:]))
        if left + right in scores
    ]:
        _, index = min(candidates)
        pieces[index : index + 2] = [pieces[index] + pieces[index + 1]]
    assert PieceSearch(scores).split(text) == pieces


def test_edge_case_long_and_duplicate_rows_round_trip_without_truncation(documents):
    long_texts = [
        " " * 5001,
        "語の" * 40_000,
        "thereinternational" * 20_000,
        "many words " * 300_000,
    ]
    rows = [
        *enumerate([*plain.EDGE_CASE_TEXTS, *long_texts]),
        (None, "no id"),
        *[(99, "twice")] * 2,
    ]
    tokens_df = sentence_pieces.encode(documents(rows), MODEL)
    assert collect_sorted(tokens_df) == sort_rows(
        (doc_id, framed(text)) for doc_id, text in rows
    )
    decoded_df = sentence_pieces.decode(tokens_df, MODEL)
    assert collect_sorted(decoded_df) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_bos_and_eos_are_optional_and_empty_input_returns_no_rows(documents):
    tokens_df = sentence_pieces.encode(
        documents([None, "Two words"]), MODEL, framed=False
    )
    assert collect_sorted(tokens_df) == [
        (0, []),
        (1, REFERENCE_TOKENIZER.encode("Two words")),
    ]
    assert sentence_pieces.round_trip(documents([]), MODEL).collect() == []


def test_decode_treats_null_array_as_empty_and_rejects_invalid_ids(spark):
    def decode_ids(ids):
        tokens_df = spark.createDataFrame([(1, ids)], "doc_id long, ids array<int>")
        return sentence_pieces.decode(tokens_df.coalesce(1), MODEL).first().text

    assert decode_ids(None) == ""
    for invalid_id in (-1, 32_000, None):
        with pytest.raises(PySparkException, match="outside the vocabulary"):
            decode_ids([invalid_id])


def test_supports_multiword_pieces_and_disabled_dummy_prefix(tmp_path):
    def modify_model(model_proto):
        model_proto.normalizer_spec.add_dummy_prefix = False
        model_proto.pieces.add(piece="▁of▁the", score=-40_000)

    path = write_modified_model(tmp_path, modify_model)
    texts = [" of the end of the day", "of the"]
    codec = sentence_pieces.Codec(sentence_pieces.load_model(path), framed=False)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == SentencePieceProcessor(model_file=path).encode(texts)
    assert ids[0][0].as_py() == 32_000 and codec.decode(ids).to_pylist() == texts


def test_load_model_rejects_non_bpe_model(tmp_path):
    def modify_model(model_proto):
        model_proto.trainer_spec.model_type = model_proto.trainer_spec.UNIGRAM

    with pytest.raises(ValueError, match="does not merge"):
        sentence_pieces.load_model(write_modified_model(tmp_path, modify_model))


def test_job_digests_match_reference(spark, sample_dir, sample):
    def build_expected_row(doc):
        ids = framed(doc["text"])
        ids_digest = hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        return (
            doc["doc_id"],
            len(ids),
            ids_digest,
            plain.sha256(REFERENCE_TOKENIZER.decode(ids)),
        )

    expected = sort_rows(map(build_expected_row, sample("documents")))
    assert collect_sorted(jobs.piece_round_trip(spark, sample_dir)) == expected
