"""Build signatures from each document's shingle set, ordered by corpus-wide frequency.

Every shingle of every document must be counted, which dominates the cost of a similarity join.
Postings are therefore shuffled as arrays, one row per text chunk and bucket: first by shingle for
counting, then by document for shingles that occur in more than one. A shingle is represented by
its bucket and 32 bits of its hash; a collision can add a candidate but never drop one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, zeroifnull

from bugmart.llm.batches import (
    Fields,
    to_list_array,
    chunk_slices,
    combine,
    find_sorted,
    flatten_lists,
    offsets,
    positions_in_runs,
    readable,
    run_offsets,
    split_words,
    hash_strings,
    make_text_udf,
)
from bugmart.llm.prefix_signatures import rank_tokens, generate_signatures

POSTINGS_PER_BUCKET = 1_000_000
MAX_HOT_SHINGLES = 1_000_000

_PROBE_SAMPLING_INTERVAL = 128
_MIN_PROBES = 4
_WORD_HASH_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_PRIME = 2**31 - 1
_POSTINGS_SCHEMA = "bucket long, docs array<long>, values array<{}>"
_ENTRY_COLUMNS = ("signature", "doc_id", "size", "reach")

Numbers = TypeVar("Numbers", Column, np.ndarray)


def shingle_set(text: Column | str, width: int) -> Column:
    """Return the distinct 64-bit hashes of a text's ``width``-word shingles, ASCII-lowercased.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """

    def shingle_batch(texts: pa.Array) -> Fields:
        return {"shingles": to_list_array(*_compute_shingles(texts, width))}

    return make_text_udf(shingle_batch, "shingles array<long>")(text)["shingles"]


def describe_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each ``doc_id`` with its shingle set's ``size``, ``digest`` and sample (``probes``)."""
    schema = "size long, digest binary, probes array<long>"
    set_stats = make_text_udf(partial(_describe_batch, width), schema)("text")
    return docs.select("doc_id", set_stats.alias("set")).select("doc_id", "set.*")


def build_index_entries(
    docs: DataFrame,
    set_stats: DataFrame,
    sets_to_index: DataFrame,
    width: int,
    threshold: Fraction,
) -> DataFrame:
    """Build index entries with the columns ``signature``, ``doc_id``, ``size`` and ``reach``.

    ``set_stats`` is the output of ``describe_sets`` for ``docs``, and ``sets_to_index`` holds the
    ``doc_id`` and ``size`` of each set to index. A set with too many unshared shingles to be
    similar to any other gets no entry.
    """
    num_postings = set_stats.agg(zeroifnull(F.sum("size"))).first()[0]
    num_buckets = max(
        num_postings // POSTINGS_PER_BUCKET,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    partitioner = _PostingPartitioner(
        width, num_buckets, *_find_hot_shingles(set_stats, num_postings)
    )
    shared_postings = (
        docs.select("doc_id", readable("text").alias("text"))
        .mapInArrow(partitioner.to_shingles, _POSTINGS_SCHEMA.format("int"))
        .groupBy("bucket")
        .applyInArrow(
            lambda postings: partitioner.to_documents(postings),
            _POSTINGS_SCHEMA.format("long"),
        )
    )
    sizes = sets_to_index.select(
        _hash_to_bucket(col("doc_id"), num_buckets).alias("bucket"), "doc_id", "size"
    )
    return (
        shared_postings.groupBy("bucket")
        .cogroup(sizes.groupBy("bucket"))
        .applyInArrow(
            lambda postings, sets: _build_entries(postings, sets, threshold),
            ", ".join(f"{name} long" for name in _ENTRY_COLUMNS),
        )
    )


@dataclass(frozen=True)
class _PostingPartitioner:
    """Partitions postings into buckets, spreading those of ``hot_shingles`` to avoid skew."""

    width: int
    buckets: int
    hot_shingles: np.ndarray
    hot_tokens: np.ndarray

    def to_shingles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Partition postings by shingle.

        Hot shingles are instead partitioned by document into negative buckets, and are identified
        by their index in ``hot_shingles``.
        """
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                shingles, sizes = _compute_shingles(batch["text"][chunk], self.width)
                doc_ids = np.repeat(batch["doc_id"][chunk].to_numpy(), sizes)
                hot_indices = find_sorted(self.hot_shingles, shingles)
                is_hot = hot_indices >= 0
                buckets = (shingles >> 32) % self.buckets
                shingle_ids = shingles.astype(np.int32)
                buckets[is_hot] = -1 - _hash_to_bucket(doc_ids[is_hot], self.buckets)
                shingle_ids[is_hot] = hot_indices[is_hot]
                yield _pack_postings(buckets, doc_ids, shingle_ids)

    def to_documents(self, postings: pa.Table) -> pa.Table:
        """Repartition one bucket's shared shingles by document, encoded with ``rank_tokens``."""
        bucket = postings["bucket"][0].as_py()
        doc_ids = flatten_lists(postings["docs"])
        shingle_ids = flatten_lists(postings["values"])
        if bucket < 0:
            tokens = self.hot_tokens[shingle_ids]
        else:
            _, inverse, counts = np.unique(
                shingle_ids, return_inverse=True, return_counts=True
            )
            is_shared = counts[inverse] > 1
            global_ids = shingle_ids[is_shared].view(np.uint32) + np.int64(bucket << 32)
            doc_ids = doc_ids[is_shared]
            tokens = rank_tokens(global_ids, counts[inverse[is_shared]])
        return pa.table(
            _pack_postings(_hash_to_bucket(doc_ids, self.buckets), doc_ids, tokens)
        )


def _find_hot_shingles(
    set_stats: DataFrame, num_postings: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequently sampled shingles, sorted, and their ``rank_tokens`` encoding.

    Frequencies are estimates, but the join is exact as long as all documents use the same order.
    """
    min_count = max(
        _MIN_PROBES, num_postings / _PROBE_SAMPLING_INTERVAL / MAX_HOT_SHINGLES
    )
    sample_counts = (
        set_stats.select(explode("probes").alias("shingle")).groupBy("shingle").count()
    )
    hot_counts = (
        sample_counts.where(col("count") >= min_count).toArrow().sort_by("shingle")
    )
    shingles = hot_counts["shingle"].to_numpy()
    return shingles, rank_tokens(
        shingles, hot_counts["count"].to_numpy() * _PROBE_SAMPLING_INTERVAL
    )


def _build_entries(postings: pa.Table, sets: pa.Table, threshold: Fraction) -> pa.Table:
    sets = sets.sort_by("doc_id")
    doc_ids = sets["doc_id"].to_numpy()
    sizes = sets["size"].to_numpy()
    doc_indices = find_sorted(doc_ids, flatten_lists(postings["docs"]))
    tokens = flatten_lists(postings["values"])[doc_indices >= 0]
    chunks = [
        np.stack(
            [
                signatures.values,
                doc_ids[signatures.owners],
                sizes[signatures.owners],
                signatures.reaches,
            ]
        )
        for signatures in generate_signatures(
            doc_indices[doc_indices >= 0], tokens, sizes, threshold
        )
    ]
    return pa.table(
        list(np.hstack([np.empty((len(_ENTRY_COLUMNS), 0), np.int64), *chunks])),
        _ENTRY_COLUMNS,
    )


def _describe_batch(width: int, texts: pa.Array) -> Fields:
    shingles, sizes = _compute_shingles(texts, width)
    spans = pairwise(offsets(sizes).tolist())
    digests = [xxhash.xxh3_128_digest(shingles[start:end]) for start, end in spans]
    # Mix in the row index so that duplicate texts sample different shingles.
    row_indices = np.repeat(np.arange(len(texts)), sizes)
    is_sampled = combine(shingles, row_indices) % _PROBE_SAMPLING_INTERVAL == 0
    samples = to_list_array(
        shingles[is_sampled], np.bincount(row_indices[is_sampled], minlength=len(texts))
    )
    return {"size": sizes, "digest": pa.array(digests, pa.binary()), "probes": samples}


def _compute_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted shingle sets of all texts as one flat array, and the size of each set."""
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text still forms one full shingle.
    padded_lengths = words.counts + width - 1
    padded_hashes = np.zeros(padded_lengths.sum() + width, np.uint64)
    word_positions = np.arange(len(words.codes)) + (width - 1) * words.owners
    padded_hashes[word_positions] = hash_strings(words.spellings)[words.codes]
    window_hashes = padded_hashes[:-width].copy()
    for step in range(1, width):
        window_hashes *= _WORD_HASH_FACTOR
        window_hashes += padded_hashes[step : step - width]

    counts = np.clip(words.counts - width + 1, np.sign(words.counts), None)
    starts = np.repeat(offsets(padded_lengths)[:-1], counts)
    shingles = window_hashes[starts + positions_in_runs(counts)].view(np.int64)
    for start, end in pairwise(offsets(counts).tolist()):
        shingles[start:end].sort()
    distinct_indices = run_offsets(starts, shingles)[:-1]
    return shingles[distinct_indices], np.diff(
        np.searchsorted(distinct_indices, offsets(counts))
    )


def _pack_postings(
    buckets: np.ndarray, doc_ids: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Pack postings into one row per bucket, preserving order so that runs of a doc id compress."""
    sort_keys = np.sort((buckets << 32) | np.arange(len(buckets)))
    order = sort_keys & 0xFFFFFFFF
    buckets = sort_keys >> 32
    bucket_offsets = run_offsets(buckets)
    columns = [
        to_list_array(column[order], np.diff(bucket_offsets))
        for column in (doc_ids, values)
    ]
    return pa.record_batch(
        [buckets[bucket_offsets[:-1]], *columns], ["bucket", "docs", "values"]
    )


def _hash_to_bucket(doc_ids: Numbers, num_buckets: int) -> Numbers:
    """Apply a multiplicative hash that is identical in Spark and NumPy, even for negative ids."""
    return (doc_ids % _PRIME + _PRIME) * 950_706_376 % _PRIME % num_buckets
