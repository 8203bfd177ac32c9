"""A quality classifier trained on pairwise document preferences (Bradley and Terry, 1952).

Each document has a strength that is linear in its features, and the probability that one is
preferred to another is the logistic function of their difference. Strengths only rank the corpus,
so the decision threshold is set afterwards, at a quantile of the strengths of all documents.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    rint,
    xxhash64,
    zeroifnull,
)

from bugmart.llm.batches import (
    Fields,
    WordBatch,
    combine,
    flatten_lists,
    histograms,
    matrix_to_list_array,
    positions_in_runs,
    run_offsets,
    split_words,
    hash_strings,
    flatten_text_bytes,
    make_text_udf,
)

MAX_PAIRS = 20_000
ACCEPT_SCORE = 0.3

_BYTE_GROUPS = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n",
    *(mark.encode() for mark in string.punctuation),
)
_WORD_LENGTH_EDGES = (2, 4, 7, 12, 25)
_PARTNERS = 8
_L2_PENALTY = 1e-4
_NEWTON_STEPS = 25
# Strengths are rounded and clipped when computing quantiles to bound the histogram size.
_BINS_PER_UNIT = 1000
_MAX_ABS_STRENGTH = 50


@dataclass(frozen=True)
class Ranker:
    """Linear ranking model with one weight per text feature."""

    weights: np.ndarray

    def strengths(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and the ``strength`` of its full text.

        Rows are scored independently, so duplicate rows and null ids pass through, and identical
        texts get the same strength. Null text is treated as empty.
        """
        strength = make_text_udf(self._strengths, "strength double")("text")["strength"]
        return docs.select("doc_id", strength.alias("strength"))

    def _strengths(self, texts: pa.Array) -> Fields:
        return {"strength": (_extract_features(texts) * self.weights).sum(axis=1)}


def preferences_from_labels(labels: DataFrame, max_pairs: int = MAX_PAIRS) -> DataFrame:
    """Build up to ``max_pairs`` pairs of a ``winner`` (``label`` 1) and a ``loser`` (``label`` 0).

    Documents are sampled by id hash, and each is paired with only a few from the opposite class.
    Rows with a null id or any other label are ignored.
    """

    def sample_ids(label: int) -> np.ndarray:
        ids = labels.where(col("label") == label).select("doc_id").dropna().distinct()
        return ids.orderBy(xxhash64("doc_id")).limit(max_pairs).toArrow()[0].to_numpy()

    positives = sample_ids(1)
    negatives = sample_ids(0)
    pairs_per_round = max(len(positives), len(negatives), 1)
    num_pairs = min(
        pairs_per_round * min(_PARTNERS, len(positives), len(negatives)), max_pairs
    )
    rounds, indices = np.divmod(np.arange(num_pairs), pairs_per_round)
    pairs = {
        "winner": positives[indices % len(positives)],
        "loser": negatives[(indices + rounds) % len(negatives)],
    }
    return labels.sparkSession.createDataFrame(pa.table(pairs))


def fit(docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` (``winner``, ``loser``) pairs, sampled by hash.

    Pairs with a null or unknown document id are ignored, and duplicate pairs carry more weight.
    Documents are deduplicated by id. With no pairs, all strengths are 0.
    """
    non_null_pairs = preferences.select("winner", "loser").dropna()
    pairs = non_null_pairs.orderBy(xxhash64("winner", "loser")).limit(max_pairs)
    referenced_ids = pairs.select(explode(array("winner", "loser")).alias("doc_id"))
    features_udf = make_text_udf(
        lambda texts: {"row": matrix_to_list_array(_extract_features(texts))},
        "row array<double>",
    )
    doc_features = (
        docs.join(broadcast(referenced_ids), "doc_id", "left_semi")
        .select("doc_id", features_udf("text")["row"].alias("features"))
        .groupBy("doc_id")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    doc_ids = doc_features["doc_id"].to_numpy()
    features = flatten_lists(doc_features["features"]).reshape(
        -1, _extract_features(pa.array([""])).shape[1]
    )
    id_pairs = np.column_stack(
        [column.to_numpy() for column in pairs.toArrow().columns]
    )
    winners, losers = np.searchsorted(
        doc_ids, id_pairs[np.isin(id_pairs, doc_ids).all(axis=1)]
    ).T
    return Ranker(_maximise_likelihood(features[winners] - features[losers]))


def find_best_reject_fraction(strengths: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of all documents to reject that misclassifies the fewest labelled ones.

    The fraction of negative labels is unsuitable: each wrong label would reject a good document.
    Ties are broken by choosing the cutoff at the widest gap between strengths.
    """
    votes = labels.groupBy("doc_id").agg(
        expr("sum(CASE label WHEN 0 THEN 1 WHEN 1 THEN -1 END) AS against")
    )
    strengths_with_votes = strengths.select("doc_id", "strength").join(
        votes, "doc_id", "left"
    )
    bins = _histogram(
        strengths_with_votes, zeroifnull(F.sum("against")).alias("against")
    )
    gain = np.cumsum(bins["against"])
    if gain.max(initial=0) == 0:
        return 0.0
    gaps = np.diff(bins["bin"], append=np.inf)
    last_rejected_bin = np.argmax(np.where(gain == gain.max(), gaps, 0))
    return float(
        bins["documents"][: last_rejected_bin + 1].sum() / bins["documents"].sum()
    )


def classify(strengths: DataFrame, reject_fraction: float) -> DataFrame:
    """Add a ``score`` in [0, 1] and ``predicted``: 0 for the bottom ``reject_fraction``, else 1.

    The score is the probability of being preferred to a fixed reference strength, calibrated so
    that the quantile scores ``ACCEPT_SCORE``. Documents tied at the quantile are all accepted.
    """
    bins = _histogram(strengths)
    cumulative_counts = np.cumsum(bins["documents"])
    num_rejected_bins = np.count_nonzero(
        cumulative_counts <= round(reject_fraction * bins["documents"].sum())
    )
    bin_values = bins["bin"] / _BINS_PER_UNIT
    padded = np.concatenate(
        [[bin_values.min(initial=0) - 1], bin_values, [bin_values.max(initial=0) + 1]]
    )
    quantile = float(padded[num_rejected_bins : num_rejected_bins + 2].mean())
    reference_strength = quantile - math.log(ACCEPT_SCORE / (1 - ACCEPT_SCORE))
    score = 1 / (1 + exp(reference_strength - _clipped_strength()))
    predicted = (score >= ACCEPT_SCORE).cast("int")
    return strengths.withColumns({"score": score, "predicted": predicted})


def _histogram(strengths: DataFrame, *extra_aggs: Column) -> dict[str, np.ndarray]:
    """Count the ``documents`` in each strength ``bin``, in ascending bin order."""
    bin_counts = strengths.groupBy(
        rint(_clipped_strength() * _BINS_PER_UNIT).alias("bin")
    ).agg(count("*").alias("documents"), *extra_aggs)
    bins = bin_counts.toArrow().sort_by("bin")
    return {name: bins[name].to_numpy() for name in bins.column_names}


def _clipped_strength() -> Column:
    return greatest(least("strength", lit(_MAX_ABS_STRENGTH)), lit(-_MAX_ABS_STRENGTH))


def _maximise_likelihood(feature_diffs: np.ndarray) -> np.ndarray:
    """Minimise the L2-regularised logistic loss of winner-minus-loser features by Newton's method."""
    num_pairs, num_features = feature_diffs.shape
    penalty = _L2_PENALTY * max(num_pairs, 1)
    weights = np.zeros(num_features)
    for _ in range(_NEWTON_STEPS):
        misrank_prob = np.exp(-np.logaddexp(0, feature_diffs @ weights))
        gradient = feature_diffs.T @ misrank_prob - penalty * weights
        hessian = (
            feature_diffs.T * (misrank_prob * (1 - misrank_prob))
        ) @ feature_diffs
        weights += np.linalg.solve(hessian + penalty * np.eye(num_features), gradient)
    return weights


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Extract language-independent features from each text.

    The features are the fractions of bytes per byte class, words per length bucket and repeated
    n-grams, plus the inverse word count. A square root transform amplifies small fractions.
    """
    text_bytes, text_indices = flatten_text_bytes(texts)
    byte_counts = histograms(text_indices, text_bytes, len(texts), 256)
    class_counts = np.column_stack(
        [byte_counts[:, list(group)].sum(axis=1) for group in _BYTE_GROUPS]
    )
    words = split_words(texts)
    length_buckets = np.digitize(pc.utf8_length(words.spellings), _WORD_LENGTH_EDGES)[
        words.codes
    ]
    word_features = np.column_stack(
        [
            histograms(
                words.owners, length_buckets, len(texts), len(_WORD_LENGTH_EDGES) + 1
            ),
            *_count_repeated_ngrams(words),
            np.ones(len(texts)),
        ]
    )
    byte_fractions = class_counts / np.maximum(
        byte_counts.sum(axis=1, keepdims=True), 1
    )
    return np.sqrt(
        np.hstack(
            [byte_fractions, word_features / np.maximum(words.counts, 1)[:, None]]
        )
    )


def _count_repeated_ngrams(words: WordBatch) -> list[np.ndarray]:
    """Count the word n-grams in each text that repeat an earlier one, for n = 1, 2 and 4."""
    ngram_hashes = hash_strings(words.spellings)[words.codes]
    positions = positions_in_runs(words.counts)
    repeat_counts = []
    for n in (1, 2, 4):
        is_complete = positions >= n - 1
        keys = np.sort(
            (words.owners[is_complete] << 40)
            | (ngram_hashes[is_complete] >> 24).astype(np.int64)
        )
        repeat_text_indices = np.delete(keys, run_offsets(keys)[:-1]) >> 40
        repeat_counts.append(
            np.bincount(repeat_text_indices, minlength=len(words.counts))
        )
        ngram_hashes = combine(np.roll(ngram_hashes, n), ngram_hashes)
    return repeat_counts
