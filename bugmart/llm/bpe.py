"""Byte-level BPE encoding and decoding using an index of pair occurrences.

Each task concatenates the distinct words of its texts and maps every mergeable pair to its
positions. Merges are then applied in ascending rank order, each at all of its positions at once,
and newly formed pairs are indexed under later ranks. A partition is indexed in chunks of
``index_bytes``; smaller chunks use less memory but run slower. No shuffle is required.
"""

from __future__ import annotations

import heapq
import itertools
import json
from collections import defaultdict
from collections.abc import Callable
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex, pre_tokenizers

from bugmart.llm.batches import (
    Fields,
    to_list_array,
    offsets,
    run_offsets,
    make_text_udf,
)

INDEX_BYTES = 8 * 1024 * 1024

# Byte-level pre-tokenization pattern. Merges never cross the resulting word boundaries.
_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_UNASSIGNED_PATTERN = r"[^\pL\pM\pN\pP\pS\pZ\pC]"
_NO_TOKEN = -1


def encode(
    docs: DataFrame, vocabulary: Vocabulary, index_bytes: int = INDEX_BYTES
) -> DataFrame:
    """Tokenize each row's text without truncation, returning ``doc_id`` and token ``ids``.

    Rows are encoded independently, so duplicates and null ``doc_id`` values are preserved. Null or
    empty text yields no tokens. When identical pairs overlap, the leftmost is merged. Special
    tokens in the text are mapped to their ids, but none are added.
    """
    encode_udf = make_text_udf(
        lambda texts: {"ids": vocabulary.encode(texts)}, "ids array<int>", index_bytes
    )
    return docs.select("doc_id", encode_udf("text")["ids"].alias("ids"))


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and ``text``.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return encoded.select("doc_id", decode_udf("ids").alias("text"))


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, index_bytes: int = INDEX_BYTES
) -> DataFrame:
    """Return the output of ``encode`` plus the ``decoded`` text, using a single Python UDF."""

    def encode_and_decode(texts: pa.Array) -> Fields:
        ids = vocabulary.encode(texts)
        return {"ids": ids, "decoded": vocabulary.decode(ids)}

    round_trip_udf = make_text_udf(
        encode_and_decode, "ids array<int>, decoded string", index_bytes
    )
    return docs.select("doc_id", round_trip_udf("text").alias("tokens")).select(
        "doc_id", "tokens.*"
    )


class Vocabulary:
    """The tokens and ranked merge rules of a byte-level BPE tokenizer."""

    def __init__(
        self,
        ids: dict[bytes, int],
        merges: list[tuple[bytes, bytes]],
        special: dict[str, int],
    ) -> None:
        self.special = special
        self.byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self.merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int32
        )
        by_id = {token_id: token for token, token_id in ids.items()}
        by_id |= {token_id: token.encode() for token, token_id in special.items()}
        self._spellings = pa.array(
            [by_id.get(n, b"") for n in range(max(by_id) + 1)], pa.binary()
        )

        ranks = np.arange(len(merges))
        rank_by_token = np.full(len(self._spellings), -1)
        rank_by_token[self.merges[:, 2]] = ranks
        if (rank_by_token[self.merges[:, :2]].max(axis=1) >= ranks).any():
            raise ValueError("A merge uses a token that a later merge makes.")
        pairs = _pair_keys(self.merges[:, 0], self.merges[:, 1])
        self._ranks = np.argsort(pairs).astype(np.int32)
        self._pairs = pairs[self._ranks]

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Read a tokenizer file in the JSON format of the ``tokenizers`` library."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        byte_decoder = _byte_alphabet()

        def to_bytes(token: str) -> bytes:
            return token.translate(byte_decoder).encode("latin-1")

        model = spec["model"]
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            {to_bytes(token): token_id for token, token_id in model["vocab"].items()},
            [(to_bytes(left), to_bytes(right)) for left, right in merges],
            {token["content"]: token["id"] for token in spec["added_tokens"]},
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, running BPE once per distinct word in the batch."""
        words, word_indices, words_per_text = self._numbered_words(texts)
        special_ids = pa.array(
            [[token_id] for token_id in self.special.values()], pa.list_(pa.int32())
        )
        tokens = pa.concat_arrays(
            [special_ids, PairIndex(self, words).merge_all()]
        ).take(word_indices)
        return pa.ListArray.from_arrays(
            tokens.offsets.take(offsets(words_per_text)), tokens.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(_NO_TOKEN).to_numpy()
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._spellings))
        )
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        joined = pc.binary_join(
            to_list_array(self._spellings.take(valid_ids).fill_null(b""), lengths), b""
        )
        return pa.array(
            [raw.decode(errors="replace") for raw in joined.to_pylist()], pa.string()
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or -1 if it has no merge rule."""
        pairs = _pair_keys(left, right)
        indices = np.searchsorted(self._pairs[:-1], pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], -1)

    def _numbered_words(
        self, texts: pa.Array
    ) -> tuple[list[bytes], np.ndarray, np.ndarray]:
        """Return the distinct words, each occurrence's dictionary index, and per-text word counts.

        Special tokens take the first indices and are excluded from the distinct words.
        """
        word_to_index = defaultdict(itertools.count(len(self.special)).__next__)
        word_to_index.update(zip(self.special, itertools.count()))
        split_on_special = regex.compile(
            r"(\L<special>)", special=list(self.special)
        ).split
        word_indices = []
        for text, pretokenize in zip(texts.to_pylist(), _select_pretokenizers(texts)):
            words = []
            has_special = any(token in text for token in self.special)
            for part in split_on_special(text) if has_special else [text]:
                words += [part] if part in self.special else pretokenize(part)
            word_indices.append(
                np.fromiter(map(word_to_index.__getitem__, words), np.int32, len(words))
            )
        distinct_words = [
            word.encode()
            for word in itertools.islice(word_to_index, len(self.special), None)
        ]
        return (
            distinct_words,
            np.concatenate(word_indices),
            np.array([len(text) for text in word_indices]),
        )


class PairIndex:
    """A doubly linked list of the tokens of all words, with the positions of each mergeable pair."""

    def __init__(self, vocabulary: Vocabulary, words: list[bytes]) -> None:
        self._vocabulary = vocabulary
        # A sentinel on both sides of every word prevents pairs from crossing word boundaries.
        self._gaps = offsets(np.array([len(word) + 1 for word in words]))
        self._tokens = vocabulary.byte_ids[
            np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
        ]
        self._tokens[self._gaps] = _NO_TOKEN
        positions = np.arange(len(self._tokens), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._add_pairs_at(positions[:-1])

    def merge_all(self) -> pa.ListArray:
        """Apply all matching merges in ascending rank order and return the tokens of each word."""
        while self._active_ranks:
            self._apply(heapq.heappop(self._active_ranks))
        has_token = self._tokens != _NO_TOKEN
        return to_list_array(
            self._tokens[has_token], np.diff(np.cumsum(has_token)[self._gaps])
        )

    def _apply(self, rank: int) -> None:
        tokens, next_pos = self._tokens, self._after
        left, right, merged = self._vocabulary.merges[rank].tolist()
        positions = np.concatenate(self._positions.pop(rank))
        # Drop stale positions where an earlier merge consumed one of the pair's tokens.
        positions = positions[
            (tokens[positions] == left) & (tokens[next_pos[positions]] == right)
        ]
        if left == right:
            positions = self._without_overlaps(np.sort(positions))
        if not len(positions):
            return
        right_positions = next_pos[positions]
        tokens[positions], tokens[right_positions] = merged, _NO_TOKEN
        next_pos[positions] = next_pos[right_positions]
        self._before[next_pos[positions]] = positions
        self._add_pairs_at(
            _sorted_distinct(np.concatenate([self._before[positions], positions]))
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of identical tokens, starting from the left."""
        indices = np.arange(len(positions))
        continues_run = self._before[positions] == np.roll(positions, 1)
        return positions[
            (indices - np.maximum.accumulate(np.where(continues_run, 0, indices))) % 2
            == 0
        ]

    def _add_pairs_at(self, positions: np.ndarray) -> None:
        ranks = self._vocabulary.ranks(
            self._tokens[positions], self._tokens[self._after[positions]]
        )
        order = np.argsort(ranks)[np.count_nonzero(ranks < 0) :]
        positions, ranks = positions[order], ranks[order]
        boundaries = run_offsets(ranks)
        for rank, span in zip(
            ranks[boundaries[:-1]].tolist(), itertools.pairwise(boundaries.tolist())
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active_ranks, rank)
            self._positions[rank].append(positions[slice(*span)])


def _select_pretokenizers(texts: pa.Array) -> list[Callable[[str], list[str]]]:
    """Select a pre-tokenizer for each text.

    Regex engines disagree on recently added Unicode characters. The rare texts that contain one
    fall back to the slower ``tokenizers`` engine, which tokenizer files are written for.
    """
    fast_split = partial(regex.compile(_WORD_PATTERN).findall, concurrent=False)
    splitter = pre_tokenizers.Split(Regex(_WORD_PATTERN), "isolated")

    def fallback_split(text: str) -> list[str]:
        return [word for word, _ in splitter.pre_tokenize_str(text)]

    has_unassigned = pc.match_substring_regex(texts, _UNASSIGNED_PATTERN).to_pylist()
    return [
        fallback_split if needs_fallback else fast_split
        for needs_fallback in has_unassigned
    ]


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) | right


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique``."""
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def _byte_alphabet() -> dict[int, int]:
    """Map placeholder code points in tokenizer files (U+0100 onward) to non-printable bytes."""
    non_printable = (
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    )
    return dict(enumerate(non_printable, start=0x100))


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        model.get("type") == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not spec.get("normalizer")
        and not any(model.get(option) for option in model_options)
        and not any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        )
    )
