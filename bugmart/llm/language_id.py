"""Two-stage language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs). An SVM trained on only two related
languages learns the few character n-grams that distinguish them, a signal that shared features
would dominate in a single model over all languages.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    isnotnull,
    row_number,
    xxhash64,
)

from bugmart.llm.batches import (
    Fields,
    histograms,
    matrix_to_list_array,
    flatten_text_bytes,
    make_text_udf,
)
from bugmart.llm.corpus import working_storage
from bugmart.operators.lookup import lookup
from bugmart.storage import Materializer

UNDETERMINED = "und"
TEXTS_PER_CLASS = 1000
# A text on the decision boundary in both stages scores 0.25.
MIN_SCORE = 0.35

# ISO 639-1 codes by language family. Any other label is treated as its own family.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
}

# Counting n-grams takes about 50 times the memory of the input text.
_CHUNK_BYTES = 512 * 1024
_FEATURE_BITS = 12
_FEATURES = 1 << _FEATURE_BITS
_HASH_FACTOR = np.uint32(2654435761)
LETTER_PATTERN = r"\p{L}"
_SLACK_COST = 1.0
_EPOCHS = 15
# Sigmoid scale: a text on an SVM's margin gets a confidence of 0.98.
_STEEPNESS = 4.0

# The languages in one class of a binary SVM: a whole family or a single language.
LanguageGroup = tuple[str, ...]


@dataclass(frozen=True)
class LanguageModel:
    """Trained ``families`` and SVM weights per class pair; the first class is the positive one."""

    families: Sequence[LanguageGroup]
    machines: Mapping[tuple[LanguageGroup, LanguageGroup], np.ndarray]

    def prediction(self, text: Column | str) -> Column:
        """Return a struct column of ``lang_pred`` and ``score``."""
        return make_text_udf(
            self._predict, "lang_pred string, score double", _CHUNK_BYTES
        )(text)

    def _predict(self, texts: pa.Array) -> Fields:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            features = _letter_ngrams(texts)
            family_preds, family_confidence = self._tournament(self.families, features)
            for family_idx, family in enumerate(self.families):
                mask = has_letter & (family_preds == family_idx)
                lang_preds, lang_confidence = self._tournament(
                    _members(family), features[mask]
                )
                languages[mask] = np.array(family, object)[lang_preds]
                scores[mask] = family_confidence[mask] * lang_confidence
        return {"lang_pred": pa.array(languages, pa.string()), "score": scores.round(6)}

    def _tournament(
        self, classes: Sequence[LanguageGroup], features: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each text's class by one-vs-one voting and the confidence of its lowest margin."""
        margins = np.full((len(features), len(classes), len(classes)), np.inf)
        for i, j in combinations(range(len(classes)), 2):
            margins[:, i, j] = features @ self.machines[classes[i], classes[j]]
            margins[:, j, i] = -margins[:, i, j]
        confidence = 1 / (1 + np.exp(-_STEEPNESS * margins.min(axis=2)))
        predictions = ((margins > 0).sum(axis=2) + confidence).argmax(axis=1)
        return predictions, confidence[np.arange(len(features)), predictions]


def train(
    docs: DataFrame,
    families: Mapping[str, Collection[str]] = LANGUAGE_FAMILIES,
    texts_per_class: int = TEXTS_PER_CLASS,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns, ignoring rows without a label or a letter.

    Each SVM is fitted in its own task, on at most ``texts_per_class`` distinct, untruncated texts
    per class. Languages within a class are sampled round-robin, so a common one cannot crowd out
    a rare one. Sampling is hash-based, so the result does not depend on row order.
    """
    with working_storage(docs.sparkSession) as checkpoint:
        examples = checkpoint(_sample_examples(docs, texts_per_class, checkpoint))
        labels = sorted(
            row.lang for row in examples.select("lang").distinct().collect()
        )
        observed_families = _group_by_family(labels, families)
        class_sets = [observed_families, *map(_members, observed_families)]
        class_pairs = [
            pair for classes in class_sets for pair in combinations(classes, 2)
        ]
        weights = _fit_svms(examples, class_pairs, texts_per_class)
    return LanguageModel(
        observed_families, dict(zip(class_pairs, weights, strict=True))
    )


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, language ``lang_pred`` and confidence ``score`` from 0 to 1.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is
    empty. Tied votes are broken by the larger margin, then by alphabetical label order. Rows are
    scored independently on their full text, so duplicate rows and null ids pass through.
    """
    predictions = docs.select("doc_id", model.prediction("text").alias("prediction"))
    return predictions.select("doc_id", "prediction.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``."""
    if languages is None:
        languages = [language for family in model.families for language in family]
    prediction = model.prediction("text")
    return docs.where(
        prediction["lang_pred"].isin(list(languages))
        & (prediction["score"] >= min_score)
    )


def _members(family: LanguageGroup) -> list[LanguageGroup]:
    return [(language,) for language in family]


def _group_by_family(
    labels: Sequence[str], families: Mapping[str, Collection[str]]
) -> list[LanguageGroup]:
    family_by_code = {code: name for name, codes in families.items() for code in codes}
    groups = defaultdict(list)
    for label in labels:
        groups[family_by_code.get(label, label)].append(label)
    return [tuple(members) for members in groups.values()]


def _sample_examples(
    docs: DataFrame, sample_size: int, checkpoint: Materializer
) -> DataFrame:
    """Featurize slightly over ``sample_size`` texts per language; ``lot`` is the sampling hash."""
    labelled = docs.select("lang", "text", xxhash64("text").alias("lot")).where(
        isnotnull("lang") & col("text").rlike(LETTER_PATTERN)
    )
    text_counts = checkpoint(
        labelled.groupBy("lang").agg(approx_count_distinct("lot").alias("texts"))
    )
    features_udf = make_text_udf(
        lambda texts: {
            "row": matrix_to_list_array(_letter_ngrams(texts).astype(np.float32))
        },
        "row array<float>",
        _CHUNK_BYTES,
    )
    return (
        lookup(labelled, text_counts, "lang", how="inner")
        .where(col("lot") / 2.0**64 + 0.5 <= 1.2 * sample_size / col("texts"))
        .distinct()
        .select("lang", "lot", features_udf("text")["row"].alias("features"))
    )


def _fit_svms(
    examples: DataFrame,
    class_pairs: Sequence[tuple[LanguageGroup, LanguageGroup]],
    max_per_class: int,
) -> list[np.ndarray]:
    assignments = [
        {"lang": language, "machine": svm_id, "sign": sign}
        for svm_id, pair in enumerate(class_pairs)
        for sign, group in zip((1, -1), pair)
        for language in group
    ]
    if not assignments:
        return []
    assignments = examples.sparkSession.createDataFrame(
        pa.Table.from_pylist(assignments)
    )
    rank_in_language = row_number().over(Window.partitionBy("lang").orderBy("lot"))
    rank_in_class = row_number().over(
        Window.partitionBy("machine", "sign").orderBy("turn", "lang")
    )
    fitted = (
        examples.withColumn("turn", rank_in_language)
        .join(broadcast(assignments), "lang")
        .withColumn("place", rank_in_class)
        .where(col("place") <= max_per_class)
        .groupBy("machine")
        .applyInArrow(_fit_svm, "machine long, weights array<double>")
    )
    return [np.array(row.weights) for row in sorted(fitted.collect())]


def _fit_svm(examples: pa.Table) -> pa.Table:
    """Minimize the hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    signs = examples["sign"].to_pylist()
    features = [row.values.to_numpy() for row in examples["features"]]
    hash_order = np.lexsort((signs, examples["lot"].to_numpy()))
    weights = np.zeros(_FEATURES)
    duals = np.zeros(len(signs))
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for row in rng.permutation(hash_order):
            # Feature vectors have unit norm, so the step needs no divisor.
            residual = 1 - signs[row] * (features[row] @ weights)
            dual = min(max(duals[row] + residual, 0), _SLACK_COST)
            weights += (dual - duals[row]) * signs[row] * features[row]
            duals[row] = dual
    return pa.table({"machine": examples["machine"][:1], "weights": [weights]})


def _letter_ngrams(texts: pa.Array) -> np.ndarray:
    """Hash the 1- to 3-byte n-grams around each letter into one unit vector per text."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    raw, row_indices = flatten_text_bytes(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), separator)
    )
    is_letter = (raw >= 0x80) | ((raw >= ord("a")) & (raw <= ord("z")))
    symbols = np.append(np.where(is_letter, raw, ord(" ")), ord(" ")).astype(np.uint32)
    positions = np.flatnonzero(is_letter)
    row_indices = row_indices[positions]
    counts = np.zeros((len(texts), _FEATURES))
    ngrams = np.zeros(len(positions), np.uint32)
    for offset in (0, -1, 1):
        ngrams = (ngrams << 8) | symbols[positions + offset]
        buckets = (ngrams * _HASH_FACTOR) >> (32 - _FEATURE_BITS)
        counts += histograms(row_indices, buckets, len(texts), _FEATURES)
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)
