"""Helpers for processing Arrow string arrays within a task, in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

CHUNK_BYTES = 2 * 1024 * 1024
# Per-row overhead added to the text size, so that chunks of very short texts are also bounded.
_ROW_BYTES = 1024
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

Fields = Mapping[str, pa.Array | np.ndarray]


class WordBatch(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts."""

    spellings: pa.Array  # dictionary of distinct words
    codes: np.ndarray  # index of each word in ``spellings``
    owners: np.ndarray  # index of the text that each word belongs to
    counts: np.ndarray  # word count per text


def make_text_udf(
    batch_fn: Callable[[pa.Array], Fields], schema: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[[Column | str], Column]:
    """Build a struct UDF from ``batch_fn``, which maps texts to equal-length ``schema`` fields."""

    @arrow_udf(schema)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunk_slices(texts, chunk_bytes):
                result = batch_fn(texts[chunk])
                yield pa.StructArray.from_arrays(list(result.values()), list(result))

    return lambda text: text_udf(readable(text))


def readable(text: Column | str) -> Column:
    """Sanitize text for Arrow, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return consecutive row slices, each exceeding ``chunk_bytes`` by at most its last text."""
    row_sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    boundaries = run_offsets(offsets(row_sizes)[:-1] // chunk_bytes)
    return [slice(start, end) for start, end in pairwise(boundaries.tolist())]


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts into words on the six ASCII whitespace characters."""
    parts = pc.ascii_split_whitespace(texts)
    flat_parts = parts.flatten()
    is_word = pc.binary_length(flat_parts).to_numpy() > 0
    text_indices = pc.list_parent_indices(parts).to_numpy()[is_word]
    encoded = flat_parts.filter(is_word).dictionary_encode()
    counts = np.bincount(text_indices, minlength=len(texts))
    return WordBatch(
        encoded.dictionary, encoded.indices.to_numpy(), text_indices, counts
    )


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the text index of each byte."""
    joined = b"".join(texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False))
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), pc.binary_length(texts).to_numpy()
    )
    return np.frombuffer(joined, np.uint8), text_indices


def histograms(
    text_indices: np.ndarray, values: np.ndarray, n_texts: int, n_bins: int
) -> np.ndarray:
    """Return a matrix of value counts per text. Values must be less than ``n_bins``."""
    return np.bincount(
        text_indices * n_bins + values, minlength=n_texts * n_bins
    ).reshape(n_texts, n_bins)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string, stable across processes."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of integers using the SplitMix64 finalizer."""
    mixed = first.astype(np.uint64) * _GOLDEN_RATIO + second.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def find_sorted(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if not found."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_array[:-1], values)
    return np.where(sorted_array[indices] == values, indices, -1)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run lengths."""
    starts = offsets(lengths)
    return np.arange(starts[-1]) - np.repeat(starts[:-1], lengths)


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the ``offsets`` of the runs in which every array in ``keys`` is constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(lists).to_numpy()
