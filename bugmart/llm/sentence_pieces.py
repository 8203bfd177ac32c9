"""SentencePiece BPE encoding and decoding, producing the same token ids as the reference library.

The library is only used to parse the model file. Texts are pre-tokenized into words at boundaries
no piece can span, each distinct word is segmented by ``PieceSearch``, and the rest is vectorized.
There is no shuffle, and each task holds only a few megabytes of text and two bounded caches.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, coalesce, col
from sentencepiece import sentencepiece_model_pb2 as model_format

from bugmart.llm.batches import (
    to_list_array,
    flatten_lists,
    offsets,
    flatten_text_bytes,
    make_text_udf,
)
from bugmart.llm.piece_search import PieceSearch

# SentencePiece's whitespace marker. It is also treated as a space in input text.
SPACE_MARK = "▁"

_WORD_CACHE_SIZE = 1 << 18
_MAX_CACHED_WORD_LENGTH = 64
_ID_DTYPE = np.dtype("<i4")
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, with whitespace markers replaced by plain spaces.

    ``ids`` and ``scores`` cover the normal BPE pieces, and ``byte_ids`` are the byte fallback for
    any other character. ``surfaces`` holds the decoded bytes of each id. If ``adds_space`` is set,
    a space (the dummy prefix) is prepended to the text before encoding.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    begin_id: int
    end_id: int
    adds_space: bool


def load_model(path: str | Path) -> PieceModel:
    """Load a ``.model`` file, rejecting models whose token ids cannot be reproduced exactly."""
    proto = model_format.ModelProto.FromString(Path(path).read_bytes())
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    piece_types = proto.SentencePiece
    unsupported = {
        "does not merge": trainer.model_type != trainer.BPE,
        "has no pieces for bytes": not trainer.byte_fallback,
        "rewrites characters": normalizer.precompiled_charsmap
        or proto.denormalizer_spec.precompiled_charsmap,
        "drops or moves spaces": normalizer.remove_extra_whitespaces
        or not normalizer.escape_whitespaces
        or trainer.treat_whitespace_as_suffix,
        "has reserved or unused pieces": any(
            entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for entry in proto.pieces
        ),
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise ValueError(f"The model {path} {' and '.join(reasons)}.")

    ids = {}
    scores = {}
    special_ids = {}
    surfaces = []
    for token_id, entry in enumerate(proto.pieces):
        if entry.type == piece_types.NORMAL:
            piece = entry.piece.replace(SPACE_MARK, " ")
            ids[piece], scores[piece], surface = token_id, entry.score, piece.encode()
        elif entry.type == piece_types.BYTE:
            special_ids[entry.piece], surface = token_id, bytes.fromhex(
                entry.piece[3:5]
            )
        else:
            surface_text = (
                trainer.unk_surface if entry.type == piece_types.UNKNOWN else ""
            )
            special_ids[entry.piece], surface = token_id, surface_text.encode()
        surfaces.append(surface)
    byte_ids = [special_ids[f"<0x{value:02X}>"] for value in range(256)]
    begin_id = special_ids[trainer.bos_piece]
    end_id = special_ids[trainer.eos_piece]
    adds_space = normalizer.add_dummy_prefix
    return PieceModel(ids, scores, byte_ids, surfaces, begin_id, end_id, adds_space)


def encode(docs: DataFrame, model: PieceModel, framed: bool = True) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, adding BOS and EOS tokens if ``framed``.

    Rows are not deduplicated. A null or empty text yields no tokens other than BOS and EOS. Texts
    are never truncated, and encoding takes linear time even for a text without spaces.
    """
    codec = Codec(model, framed)
    encode_udf = make_text_udf(
        lambda texts: {"ids": codec.encode(texts)}, "ids array<int>"
    )
    return docs.select("doc_id", encode_udf("text")["ids"].alias("ids"))


def decode(tokens: DataFrame, model: PieceModel) -> DataFrame:
    """Return each row's ``doc_id`` and the ``text`` decoded from its token ``ids``.

    A null list decodes to an empty string, and a null or out-of-vocabulary id raises an error. BOS
    and EOS tokens are skipped, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    codec = Codec(model)

    @arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(codec.decode, batches)

    ids = coalesce(col("ids").cast("array<int>"), array())
    return tokens.select("doc_id", decode_udf(ids).alias("text"))


def round_trip(docs: DataFrame, model: PieceModel, framed: bool = True) -> DataFrame:
    """Encode and then decode each text, returning its ``packed`` ids and ``decoded`` text.

    ``packed`` holds the ids as little-endian 32-bit integers, ready for a training shard.
    """
    codec = Codec(model, framed)

    def encode_and_decode(texts: pa.Array) -> dict[str, pa.Array]:
        ids = codec.encode(texts)
        packed = _cut(
            flatten_lists(ids).astype(_ID_DTYPE),
            ids.offsets.to_numpy() * _ID_DTYPE.itemsize,
        )
        return {"packed": packed, "decoded": codec.decode(ids)}

    result = make_text_udf(encode_and_decode, "packed binary, decoded string")("text")
    return docs.select("doc_id", result.alias("result")).select("doc_id", "result.*")


class Codec:
    """Encodes and decodes Arrow arrays within a task. Lookup tables are built lazily."""

    def __init__(self, model: PieceModel, framed: bool = True) -> None:
        self.model = model
        self.framed = framed

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as lists of token ids. The texts must not be null."""
        words, word_offsets = self._words(texts)
        dict_encoded = words.dictionary_encode()
        encode_cached = self._remembered_ids
        encode_uncached = self._word_ids
        packed_ids = [
            (
                encode_cached(word)
                if len(word) <= _MAX_CACHED_WORD_LENGTH
                else encode_uncached(word)
            )
            for word in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        sizes = (
            np.fromiter(map(len, packed_ids), np.int64, len(packed_ids))
            // _ID_DTYPE.itemsize
        )
        ids_per_word = to_list_array(
            np.frombuffer(b"".join(packed_ids), _ID_DTYPE), sizes
        ).take(dict_encoded.indices)
        ids = flatten_lists(ids_per_word)
        id_offsets = ids_per_word.offsets.to_numpy()[word_offsets]
        if not self.framed:
            return to_list_array(ids, np.diff(id_offsets))
        bos_eos_ids = np.tile([self.model.begin_id, self.model.end_id], len(texts))
        return to_list_array(
            np.insert(ids, id_offsets.repeat(2)[1:-1], bos_eos_ids),
            np.diff(id_offsets) + 2,
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode lists of token ids to texts. The lists must not be null."""
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        id_offsets = offsets(pc.list_value_length(id_lists).to_numpy())
        if not ((ids >= 0) & (ids < len(self.model.surfaces))).all():
            raise ValueError("A token id is null or outside the vocabulary.")
        surfaces, is_byte, is_continuation = self._decoding_tables
        parts = surfaces.take(self._without_added_space(ids, id_offsets))
        joined = pc.binary_join(to_list_array(parts, np.diff(id_offsets)), b"")
        # Byte tokens form a character only if adjacent; even a token with no output separates them.
        if not (is_continuation[ids[1:]] & ~is_byte[ids[:-1]]).any() and _is_utf8(
            joined
        ):
            return joined.view(pa.string())
        tokens = list(zip(is_byte[ids], parts.to_pylist()))
        texts = [
            _decode_with_replacement(tokens[start:end])
            for start, end in zip(id_offsets, id_offsets[1:])
        ]
        return pa.array(texts, pa.string())

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words, including their leading spaces, and each text's offset into them."""
        texts = pc.replace_substring(texts.cast(pa.string()), SPACE_MARK, " ")
        if self.model.adds_space:
            prefixed = pc.binary_join_element_wise("", texts, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        data, row_indices = flatten_text_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = row_indices[1:] != row_indices[:-1]
        if self._ends_at_spaces:
            is_space = data == ord(" ")
            is_boundary[1:-1] |= is_space[1:] & ~is_space[:-1]
        word_starts = np.flatnonzero(is_boundary)
        text_starts = offsets(pc.binary_length(texts).to_numpy())
        return _cut(data, word_starts).view(pa.string()), np.searchsorted(
            word_starts, text_starts
        )

    def _word_ids(self, word: str) -> bytes:
        packed_ids = self._packed_ids
        return b"".join(
            [
                packed_ids.get(piece) or self._byte_ids(piece)
                for piece in self._search.split(word)
            ]
        )

    def _byte_ids(self, character: str) -> bytes:
        return np.array(
            [self.model.byte_ids[value] for value in character.encode()], _ID_DTYPE
        ).tobytes()

    def _without_added_space(
        self, ids: np.ndarray, id_offsets: np.ndarray
    ) -> np.ndarray:
        """Remap each text's first non-empty token to its surface without the dummy prefix."""
        nonempty_indices = np.append(np.flatnonzero(self._shows[ids]), len(ids))
        first_indices = nonempty_indices[
            np.searchsorted(nonempty_indices, id_offsets[:-1])
        ]
        remapped_ids = ids.copy()
        remapped_ids[first_indices[first_indices < id_offsets[1:]]] += len(
            self.model.surfaces
        )
        return remapped_ids

    @cached_property
    def _search(self) -> PieceSearch:
        return PieceSearch(self.model.scores)

    @cached_property
    def _remembered_ids(self) -> Callable[[str], bytes]:
        return lru_cache(_WORD_CACHE_SIZE)(self._word_ids)

    @cached_property
    def _packed_ids(self) -> dict[str, bytes]:
        return {
            piece: token_id.to_bytes(_ID_DTYPE.itemsize, "little")
            for piece, token_id in self.model.ids.items()
        }

    @cached_property
    def _ends_at_spaces(self) -> bool:
        """Whether splitting at spaces is safe, i.e. pieces contain only leading spaces."""
        return not any(" " in piece.lstrip(" ") for piece in self.model.ids)

    @cached_property
    def _shows(self) -> np.ndarray:
        return np.array([bool(surface) for surface in self.model.surfaces])

    @cached_property
    def _decoding_tables(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The surface lookup table, and masks for byte tokens and UTF-8 continuation bytes.

        The table lists all surfaces, followed by the same surfaces without the dummy prefix.
        """
        model = self.model
        stripped_surfaces = list(model.surfaces)
        for token_id in model.ids.values() if model.adds_space else ():
            stripped_surfaces[token_id] = stripped_surfaces[token_id].removeprefix(b" ")
        all_ids = np.arange(len(stripped_surfaces))
        return (
            pa.array(model.surfaces + stripped_surfaces, pa.binary()),
            np.isin(all_ids, model.byte_ids),
            np.isin(all_ids, model.byte_ids[0x80:0xC0]),
        )


def _cut(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of ``data`` split at ``byte_offsets``."""
    buffers = [
        None,
        pa.array(byte_offsets, pa.int32()).buffers()[1],
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def _is_utf8(values: pa.Array) -> bool:
    try:
        values.cast(pa.string())
    except pa.ArrowInvalid:
        return False
    return True


def _decode_with_replacement(tokens: list[tuple[bool, bytes]]) -> str:
    """Decode ``(is_byte, surface)`` pairs, replacing each invalid UTF-8 byte with U+FFFD."""
    runs = (
        b"".join(part for _, part in run)
        for _, run in groupby(tokens, lambda token: token[0])
    )
    text = "".join(run.decode(errors="surrogateescape") for run in runs)
    return _INVALID_BYTE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
