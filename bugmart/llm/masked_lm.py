"""Score documents by pseudo-log-likelihood (Salazar et al., "Masked Language Model Scoring").

Each word is masked in turn and predicted from its left and right context; the score is the sum of
the log probabilities. A word's probability is its class probability, from a ``WindowNetwork``,
times its relative corpus frequency within that class. The most frequent words get dedicated
classes and the rest are bucketed by suffix and capitalization, which keeps the network small
without limiting the vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    explode,
    floor,
    log,
    monotonically_increasing_id,
    shiftrightunsigned,
    try_divide,
    xxhash64,
    zeroifnull,
)

from bugmart.llm.batches import (
    Fields,
    WordBatch,
    to_list_array,
    chunk_slices,
    find_sorted,
    flatten_lists,
    matrix_to_list_array,
    readable,
    split_words,
    hash_strings,
    make_text_udf,
)
from bugmart.llm.corpus import working_storage
from bugmart.llm.window_network import (
    BATCH_SIZE,
    NUM_CLASSES,
    NUM_INPUTS,
    CONTEXT_RADIUS,
    WindowNetwork,
)
from bugmart.operators.lookup import lookup
from bugmart.storage import materialize

COMMON_WORDS = 2_000_000
SHARD_WORDS = 300_000

_DEDICATED_CLASSES = NUM_CLASSES // 2
_DEDICATED_INPUTS = NUM_INPUTS // 2
_PADDING_ID = NUM_INPUTS - 1
_SUFFIX_LENGTH = 2
_ROUND_GROWTH = 4
_MAX_SHARD_GROWTH = 8
_LEARNING_RATE = 0.1
_FAN_IN = 16
_UPDATE_SCHEMA = "examples long, weighted array<double>"


@dataclass(frozen=True)
class Lexicon:
    """Vocabulary of common ``words``, stored as sorted hashes with their ``counts`` and ``ranks``.

    ``counts`` and ``ranks`` each have a trailing entry for out-of-vocabulary words.
    ``class_sizes`` holds the corpus word count per class, with add-one smoothing for unseen words.
    """

    words: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    class_sizes: np.ndarray

    def entries(self, hashes: np.ndarray) -> np.ndarray:
        """Return each word's index, or -1 if absent. Lookups are sorted for CPU cache locality."""
        order = np.argsort(hashes)
        indices = np.empty(len(hashes), np.intp)
        indices[order] = find_sorted(self.words, hashes[order])
        return indices

    def examples(
        self, words: WordBatch, lexicon_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the context input ids and the target class for each word occurrence."""
        ranks = self.ranks[lexicon_indices]
        suffix_hashes = _hash_suffixes(words.spellings)
        suffix_ids = _DEDICATED_INPUTS + suffix_hashes % (
            _PADDING_ID - _DEDICATED_INPUTS
        )
        input_ids = np.where(ranks < _DEDICATED_INPUTS, ranks, suffix_ids)
        # Pad between texts so that context windows never cross document boundaries.
        positions = np.arange(len(words.codes)) + CONTEXT_RADIUS * (words.owners + 1)
        padded = np.full(
            len(positions) + CONTEXT_RADIUS * (len(words.counts) + 1),
            _PADDING_ID,
            np.int16,
        )
        padded[positions] = input_ids.astype(np.int16).take(words.codes)
        starts = positions - CONTEXT_RADIUS
        offsets = [
            offset
            for offset in range(2 * CONTEXT_RADIUS + 1)
            if offset != CONTEXT_RADIUS
        ]
        contexts = np.column_stack([padded[offset:].take(starts) for offset in offsets])
        return contexts, _assign_classes(ranks, suffix_hashes).astype(np.int16).take(
            words.codes
        )


@dataclass(frozen=True)
class MaskedModel:
    """Trained network parameters with word counts: common in memory, rare in a DataFrame."""

    lexicon: Lexicon
    parameters: np.ndarray
    rare_counts: DataFrame


def train(
    docs: DataFrame,
    epochs: int = 1,
    common_words: int = COMMON_WORDS,
    shard_words: int = SHARD_WORDS,
) -> MaskedModel:
    """Compute corpus word counts, then train on every document once per epoch.

    Each document's round, shard and sort position are determined by a hash of its id and text. In
    each round, every shard trains a replica of the network, and the replicas' parameters and
    optimizer states are averaged. The first round has one shard of about ``shard_words`` words;
    later rounds use more and larger shards with larger batches. The model therefore depends only
    on the input rows, not on row order, partitioning or the cluster.

    Tasks receive the counts of at most ``common_words`` words; this does not cap the vocabulary.
    """
    texts = docs.select(readable("text").alias("text"))
    counts = materialize(
        texts.mapInArrow(_count_words, "word long, ending long, n long")
        .groupBy("word", "ending")
        .agg(F.sum("n").alias("n"))
    )
    lexicon, min_count = _build_lexicon(counts, common_words)
    class_priors = lexicon.class_sizes / lexicon.class_sizes.sum()
    state = _get_network_state(WindowNetwork.untrained(class_priors))
    hashed_docs = docs.select(
        (shiftrightunsigned(xxhash64("doc_id", "text"), 11) / 2.0**53).alias("lot"),
        readable("text").alias("text"),
    )
    with working_storage(docs.sparkSession):
        for start, end, n_shards, batch_size in (
            _plan_rounds(lexicon.class_sizes.sum(), shard_words) * epochs
        ):
            shard_id = floor((col("lot") - start) / (end - start) * n_shards)
            replicas = (
                hashed_docs.where((col("lot") >= start) & (col("lot") < end))
                .repartitionById(n_shards, shard_id.cast("int"))
                .sortWithinPartitions("lot")
                .mapInArrow(
                    partial(_train_replica, lexicon, state, batch_size), _UPDATE_SCHEMA
                )
            )
            state = _average(replicas, n_shards, state)
    rare_counts = counts.where(col("n").between(2, min_count - 1)).select("word", "n")
    return MaskedModel(lexicon, np.split(state, 2)[0], rare_counts)


def score(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``pseudo_log_likelihood`` and ``pseudo_perplexity`` per row.

    Every word is scored, without truncation; unseen words get a count of 1. A text with no words
    has a log-likelihood of 0 and a null perplexity. Rows are scored independently, so duplicate
    rows and null ids are preserved, and identical texts get identical scores.
    """
    score_udf = make_text_udf(
        partial(_score_texts, model.lexicon, model.parameters),
        "n_words long, common_part double, rare_words array<long>",
    )
    scored = materialize(
        docs.select("doc_id", score_udf("text").alias("scores"))
        .select("doc_id", "scores.*")
        .withColumn("row", monotonically_increasing_id())
    )
    # The join key may be skewed: a word that was rare in training can be frequent at scoring time.
    rare_words = scored.select("row", explode("rare_words").alias("word"))
    rare_scores = (
        lookup(rare_words, model.rare_counts, "word", how="inner")
        .groupBy("row")
        .agg(F.sum(log("n")).alias("rare_part"))
    )
    log_likelihood = col("common_part") + zeroifnull("rare_part")
    return scored.join(rare_scores, "row", "left").select(
        "doc_id",
        "n_words",
        F.round(log_likelihood, 3).alias("pseudo_log_likelihood"),
        F.round(exp(try_divide(-log_likelihood, "n_words")), 3).alias(
            "pseudo_perplexity"
        ),
    )


def _build_lexicon(counts: DataFrame, most: int) -> tuple[Lexicon, int]:
    """Return the lexicon and its count threshold, which no more than ``most`` words can reach."""
    suffix_counts = counts.groupBy("ending").agg(F.sum("n").alias("n")).toArrow()
    class_sizes = np.ones(NUM_CLASSES)
    class_sizes[
        _DEDICATED_CLASSES + suffix_counts["ending"].to_numpy()
    ] += suffix_counts["n"].to_numpy()
    min_count = math.ceil(class_sizes.sum() / most)
    common = counts.where(col("n") >= min_count).toArrow().sort_by("word")
    words, suffix_buckets, n = (column.to_numpy() for column in common.columns)
    by_rank = np.argsort(-n, kind="stable")
    top_indices = by_rank[:_DEDICATED_CLASSES]
    class_sizes[: len(top_indices)] += n[top_indices]
    np.subtract.at(
        class_sizes, _DEDICATED_CLASSES + suffix_buckets[top_indices], n[top_indices]
    )
    return (
        Lexicon(
            words,
            np.append(n, 1),
            np.append(np.argsort(by_rank), NUM_INPUTS),
            class_sizes,
        ),
        min_count,
    )


def _plan_rounds(
    total_words: float, shard_words: int
) -> list[tuple[float, float, int, int]]:
    """Return each training round's hash range within [0, 1), shard count and batch size.

    Parameter averaging helps little early in training and costs little near convergence, so rounds
    grow geometrically and even a large corpus needs only a few. Batch size scales with shard size
    so that every shard takes the same number of steps.
    """
    rounds, start = [], 0.0
    while start < 1:
        end = min(start + shard_words * _ROUND_GROWTH ** len(rounds) / total_words, 1.0)
        growth = min(2 ** len(rounds), _MAX_SHARD_GROWTH)
        n_shards = max(round((end - start) * total_words / (shard_words * growth)), 1)
        rounds.append((start, float(end), n_shards, BATCH_SIZE * growth))
        start = float(end)
    return rounds


def _average(copies: DataFrame, tasks: int, unchanged: np.ndarray) -> np.ndarray:
    """Compute the weighted mean of the replica states by tree aggregation with a small fan-in."""
    while tasks > _FAN_IN:
        tasks = math.ceil(tasks / _FAN_IN)
        copies = copies.repartition(tasks).mapInArrow(_sum_updates, _UPDATE_SCHEMA)
    for total in _sum_updates(copies.toArrow().to_batches()):
        return (flatten_lists(total["weighted"]) / total["examples"][0].as_py()).astype(
            np.float32
        )
    return unchanged


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in _iter_word_batches(batches):
        suffix_buckets = _hash_suffixes(words.spellings) % (
            NUM_CLASSES - _DEDICATED_CLASSES
        )
        counts = {
            "word": _hash_words(words),
            "ending": suffix_buckets,
            "n": np.bincount(words.codes),
        }
        yield pa.record_batch(counts)


def _train_replica(
    lexicon: Lexicon,
    state: np.ndarray,
    batch_size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    network = WindowNetwork(*np.split(state, 2))
    rng = np.random.default_rng(0)
    examples = 0
    for words in _iter_word_batches(batches):
        contexts, classes = lexicon.examples(words, lexicon.entries(_hash_words(words)))
        order = rng.permutation(len(classes))
        network.learn(
            contexts.take(order, axis=0), classes[order], _LEARNING_RATE, batch_size
        )
        examples += len(order)
    yield from _emit_update(
        examples, examples * _get_network_state(network).astype(np.float64)
    )


def _get_network_state(network: WindowNetwork) -> np.ndarray:
    return np.concatenate([network.parameters, network.squared_gradients])


def _sum_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    examples, weighted = 0, 0.0
    for batch in filter(len, batches):
        examples += pc.sum(batch["examples"]).as_py()
        weighted += flatten_lists(batch["weighted"]).reshape(len(batch), -1).sum(axis=0)
    yield from _emit_update(examples, weighted)


def _emit_update(examples: int, weighted: np.ndarray) -> Iterator[pa.RecordBatch]:
    if examples:
        yield pa.record_batch(
            {"examples": [examples], "weighted": matrix_to_list_array(weighted[None])}
        )


def _score_texts(lexicon: Lexicon, parameters: np.ndarray, texts: pa.Array) -> Fields:
    """Compute each text's partial score, excluding rare-word counts, which are joined in later."""
    words = split_words(texts)
    hashes = _hash_words(words)
    lexicon_indices = lexicon.entries(hashes)
    contexts, classes = lexicon.examples(words, lexicon_indices)
    log_probs = WindowNetwork(parameters).log_probabilities(contexts, classes)
    log_probs += (
        np.log(lexicon.counts[lexicon_indices])[words.codes]
        - np.log(lexicon.class_sizes)[classes]
    )
    rare_positions = np.flatnonzero((lexicon_indices < 0)[words.codes])
    rare_per_text = np.bincount(words.owners[rare_positions], minlength=len(texts))
    return {
        "n_words": words.counts,
        "common_part": np.bincount(words.owners, log_probs, len(texts)).astype(
            np.float64
        ),
        "rare_words": to_list_array(hashes[words.codes[rare_positions]], rare_per_text),
    }


def _iter_word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[WordBatch]:
    for batch in batches:
        yield from (
            split_words(batch["text"][rows]) for rows in chunk_slices(batch["text"])
        )


def _hash_words(words: WordBatch) -> np.ndarray:
    return hash_strings(words.spellings).view(np.int64)


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    """Return a non-negative hash of each word's suffix, with the low bit set for title case."""
    suffixes = pc.utf8_slice_codeunits(words, -_SUFFIX_LENGTH).dictionary_encode()
    hashes = (hash_strings(suffixes.dictionary) >> 33).astype(np.int64)
    is_title_case = pc.utf8_is_title(words).to_numpy(zero_copy_only=False)
    return 2 * hashes[suffixes.indices.to_numpy()] + is_title_case


def _assign_classes(ranks: np.ndarray, suffix_hashes: np.ndarray) -> np.ndarray:
    return np.where(
        ranks < _DEDICATED_CLASSES,
        ranks,
        _DEDICATED_CLASSES + suffix_hashes % (NUM_CLASSES - _DEDICATED_CLASSES),
    )
