"""License notice detection: a classifier predicts the family, and template matching confirms it.

The classifier is a multinomial logistic regression on a paragraph's unigrams and bigrams, with a
catch-all unknown class. Inference uses only SQL functions. Most paragraphs contain none of the
model's features and can only be unknown, so a broadcast join filters them out.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from pathlib import Path

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    exp,
    explode,
    flatten,
    from_json,
    get,
    inline,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from bugmart.llm import license_texts
from bugmart.llm.corpus import working_storage
from bugmart.llm.expressions import let, split_on
from bugmart.llm.license_texts import PROPRIETARY, UNKNOWN

MAX_EXAMPLES = 20_000
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.6

# A line break ends a paragraph after a sentence or an empty line; otherwise it is a line wrap.
_PARAGRAPH_BREAK_PATTERN = r"[.!?\n][ \t\r]*+\n\s*+"
_WORD_BREAK_PATTERN = r"[^\p{L}\p{N}]+"
_STOP_WORDS = (
    "a an and are as at be been by for has he his in is it not of on or she so that the this to"
    " was were with der die und nicht".split()
)
_L2_PENALTY = 1e-4
_ITERATIONS = 40
_FOLDS = 5
_NOTICE_FIELDS = ("family", "probability", "similarity", "confirmed")

# (family, text) pairs.
LabelledTexts = Sequence[tuple[str, str]]


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated classifier and templates for its ``families``; index 0 is the unknown class.

    Features are the n-grams in ``vocabulary``, each containing a keyword from ``cues``. ``weights``
    has one row per feature. ``templates`` lists each family's templates: their bigrams (``pairs``)
    and the distinctive subset of those (``telling``).
    """

    families: list[str]
    cues: list[str]
    vocabulary: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    templates: list[list[dict[str, list[int]]]]

    def save(self, path: str | Path) -> None:
        """Write the model as JSON, so that later scans can skip training."""
        Path(path).write_text(json.dumps(asdict(self)), encoding="utf-8")

    @classmethod
    def load(cls, path: str | Path) -> LicenseModel:
        """Load the model saved at ``path``."""
        return cls(**json.loads(Path(path).read_text(encoding="utf-8")))

    def probabilities(self, features: Column) -> Column:
        """Return the probability of each family for an array of feature indices."""
        weights = _nested_literal(self.weights, "array<array<double>>")
        logits = aggregate(
            features,
            _nested_literal(self.intercepts, "array<double>"),
            lambda acc, feature: zip_with(acc, weights[feature], lambda a, b: a + b),
        )
        return _softmax(logits)

    def similarity(self, features: Column, family: Column) -> Column:
        """Return the highest fraction of bigrams matched in any of the family's templates.

        A distinctive bigram must match, since "under the terms of the" fits every license.
        """
        data_type = "array<array<struct<pairs array<int>, telling array<int>>>>"
        templates = _nested_literal(self.templates, data_type)[family]
        matched = F.filter(templates, lambda t: arrays_overlap(t["telling"], features))[
            "pairs"
        ]
        scores = transform(
            matched, lambda t: size(array_intersect(t, features)) / size(t)
        )
        return zeroifnull(array_max(scores))


def train(
    spark: SparkSession,
    examples: DataFrame | None = None,
    templates: LabelledTexts | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> LicenseModel:
    """Fit the classifier on at most ``max_examples`` rows of ``family`` and ``text``.

    Both inputs default to those in ``license_texts``. Rows with a null are ignored. A fifth of the
    examples is held out to calibrate the temperature and the bias of the unknown class.
    """
    if examples is None:
        examples = _table(spark, license_texts.examples())
    templates_df = _table(
        spark, license_texts.templates() if templates is None else templates
    )
    with working_storage(spark) as checkpoint:
        non_null = examples.select("family", "text").dropna()
        examples = checkpoint(non_null.orderBy(xxhash64("text")).limit(max_examples))
        families = [
            UNKNOWN,
            *_collect_distinct(examples.where(col("family") != UNKNOWN), "family"),
        ]
        words = _collect_distinct(examples, explode(_words(col("text"))))
        keywords = [word for word in words if word not in _STOP_WORDS]
        labelled = checkpoint(_featurize(examples, families, keywords))
        vectorizer = CountVectorizer(
            inputCol="ngrams", outputCol="features", vocabSize=2**31 - 1
        )
        vectorizer = vectorizer.fit(labelled)
        weights, intercepts = _fit_calibrated_regression(
            vectorizer.transform(labelled), len(families)
        )
    bigram_ids = {
        ngram: idx for idx, ngram in enumerate(vectorizer.vocabulary) if " " in ngram
    }
    bigrams_by_family: list[list[list[int]]] = [[] for _ in families]
    for template in (
        _featurize(templates_df, families, keywords).where("label > 0").collect()
    ):
        if known_ids := [
            bigram_ids[ngram] for ngram in template.ngrams if ngram in bigram_ids
        ]:
            bigrams_by_family[template.label].append(known_ids)
    family_templates = _build_templates(bigrams_by_family, vectorizer.vocabulary)
    return LicenseModel(
        families, keywords, vectorizer.vocabulary, weights, intercepts, family_templates
    )


def find_notices(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return notices that meet ``min_probability``, by ``doc_id`` and zero-based ``paragraph``.

    ``probability`` compares the ``family`` with the unknown class only, as a paragraph can declare
    several. A notice is ``confirmed`` if that is at least 0.5 and its template ``similarity`` is at
    least ``min_similarity``. Apart from the most likely family (ties go to the first in
    ``model.families``), only confirmed, non-proprietary families are returned. Duplicate rows count
    once, and texts are never truncated.
    """
    paragraphs = posexplode(split("text", _PARAGRAPH_BREAK_PATTERN)).alias(
        "paragraph", "text"
    )
    vocabulary = docs.sparkSession.range(1, numPartitions=1).select(
        posexplode(_nested_literal(model.vocabulary, "array<string>")).alias(
            "feature", "ngram"
        )
    )
    features = (
        docs.select("doc_id", paragraphs)
        .withColumn("wording", xxhash64("text"))
        .withColumn("ngram", explode(_ngrams(col("text"), model.cues)))
        .join(broadcast(vocabulary), "ngram")
        .groupBy("doc_id", "paragraph", "wording")
        .agg(sort_array(collect_set("feature")).alias("features"))
    )

    def detect_notices(probs: Column) -> Column:
        known_probs = F.slice(probs, 2, len(model.families))
        return let(
            array_position(known_probs, array_max(known_probs)),
            partial(select_notices, probs),
        )

    def select_notices(probs: Column, top_family: Column) -> Column:
        def evaluate_family(prob: Column, family: Column) -> Column:
            name = lit(model.families)[family]
            prob_vs_unknown = prob / (prob + probs[0])
            is_likely = prob_vs_unknown >= MIN_PROBABILITY

            def build_notice(similarity: Column) -> Column:
                confirmed = is_likely & (similarity >= min_similarity)
                values = (name, F.round(prob_vs_unknown, 6), similarity, confirmed)
                fields = (
                    value.alias(field) for value, field in zip(values, _NOTICE_FIELDS)
                )
                is_license_grant = confirmed & (name != PROPRIETARY)
                return when((family == top_family) | is_license_grant, struct(*fields))

            is_candidate = (prob_vs_unknown >= min_probability) & (
                is_likely | (family == top_family)
            )
            notice = let(model.similarity(col("features"), family), build_notice)
            return when((family > 0) & (prob > 0) & is_candidate, notice)

        return array_compact(transform(probs, evaluate_family))

    notices = inline(let(model.probabilities(col("features")), detect_notices))
    return features.select("doc_id", "paragraph", notices)


def scan(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Aggregate ``find_notices`` results into one row per distinct ``doc_id``, including null.

    ``families`` lists the confirmed families, sorted. ``license`` is the first one declared, since
    license texts go on to mention others, with that notice's ``probability`` and ``similarity``.
    Ties between rows with the same id go to the first in ``families``. If none is confirmed, as for
    null or empty text, ``license`` is ``unknown`` and both scores are null. ``unconfirmed``
    families need review: they are likely but match no template, or appear to be negated or only
    mentioned.

    Open licenses often begin with "All rights reserved", so ``proprietary`` is reported as
    unconfirmed when another family is confirmed.
    """
    confirmed = col("confirmed")
    is_proprietary = (col("family") == PROPRIETARY).alias("withholds")
    notice = struct(is_proprietary, "paragraph", "family", "probability", "similarity")
    open_families = array_remove("families", PROPRIETARY)
    summary = (
        find_notices(docs, model, min_probability=0)
        .where((col("probability") >= MIN_PROBABILITY) | (col("similarity") > 0))
        .unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.min(when(confirmed, notice)).alias("best"),
            sort_array(collect_set(when(confirmed, col("family")))).alias("families"),
            sort_array(collect_set("family")).alias("proposed"),
        )
        .withColumn(
            "families",
            when(size(open_families) > 0, open_families).otherwise(col("families")),
        )
    )
    return summary.select(
        "doc_id",
        coalesce("best.family", lit(UNKNOWN)).alias("license"),
        "best.probability",
        "best.similarity",
        "families",
        array_except("proposed", "families").alias("unconfirmed"),
    )


def _build_templates(
    bigrams_by_family: list[list[list[int]]], vocabulary: list[str]
) -> list[list[dict[str, list[int]]]]:
    """Mark bigrams unique to a family as distinctive, or all bigrams if a template has none.

    Numeric bigrams such as "1 0" do not qualify, since any license can have that version.
    """
    family_counts = Counter(
        bigram for templates in bigrams_by_family for bigram in set().union(*templates)
    )

    def build_template(bigrams: list[int]) -> dict[str, list[int]]:
        non_numeric = (
            bigram for bigram in bigrams if any(map(str.isalpha, vocabulary[bigram]))
        )
        return {
            "pairs": bigrams,
            "telling": [idx for idx in non_numeric if family_counts[idx] == 1]
            or bigrams,
        }

    return [
        [build_template(bigrams) for bigrams in templates]
        for templates in bigrams_by_family
    ]


def _fit_calibrated_regression(
    examples: DataFrame, n_classes: int
) -> tuple[list, list]:
    """Fit the logistic regression and return its calibrated feature weights and intercepts."""
    held_out = col("fold") == 0
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    regression = LogisticRegression(
        family="multinomial",
        regParam=_L2_PENALTY,
        standardization=False,
        maxIter=_ITERATIONS,
    ).fit(examples.where(~held_out).withMetadata("label", label_metadata))
    logits = regression.transform(examples.where(held_out)).select(
        "label", vector_to_array("rawPrediction").alias("logits")
    )
    scale, unknown_shift = _fit_calibration(logits)
    intercepts = scale * regression.interceptVector.toArray()
    intercepts[0] += unknown_shift
    weights = scale * regression.coefficientMatrix.toArray().T
    return weights.round(3).tolist(), intercepts.round(3).tolist()


def _fit_calibration(held_out: DataFrame) -> tuple[float, float]:
    """Grid-search the logit scale and unknown-class shift that minimize log loss."""
    grid = [{"scale": a / 4, "shift": b / 2} for a in range(2, 9) for b in range(-6, 7)]

    def calibrate_logit(logit: Column, family: Column) -> Column:
        return col("scale") * logit + when(family == 0, col("shift")).otherwise(0)

    best = (
        held_out.select(
            "*",
            inline(_nested_literal(grid, "array<struct<scale double, shift double>>")),
        )
        .groupBy("scale", "shift")
        .agg(
            F.sum(
                log(_softmax(transform("logits", calibrate_logit))[col("label")])
            ).alias("fit")
        )
        .orderBy(desc("fit"), "scale", "shift")
        .first()
    )
    return (best.scale, best.shift) if best else (1.0, 0.0)


def _featurize(
    labelled: DataFrame, families: list[str], keywords: list[str]
) -> DataFrame:
    return labelled.select(
        (array_position(lit(families), col("family")) - 1).cast("int").alias("label"),
        _ngrams(col("text"), keywords).alias("ngrams"),
        pmod(xxhash64("text"), lit(_FOLDS)).alias("fold"),
    )


def _ngrams(text: Column, keywords: list[str]) -> Column:
    """Return the distinct keywords in a text and the bigrams that begin or end with one."""

    def extract_ngrams(words: Column) -> Column:
        def expand_keyword(word: Column, idx: Column) -> Column:
            left_bigram = concat(get(words, idx - 1), lit(" "), word)
            right_bigram = concat(word, lit(" "), get(words, idx + 1))
            return when(
                word.isin(keywords), array(word, left_bigram, right_bigram)
            ).otherwise(array())

        return array_distinct(flatten(transform(words, expand_keyword)))

    return array_compact(let(_words(text), extract_ngrams))


def _words(text: Column) -> Column:
    return split_on(lower(text), _WORD_BREAK_PATTERN)


def _softmax(logits: Column) -> Column:
    def exponentiate(values: Column) -> Column:
        return let(
            array_max(values),
            lambda max_logit: transform(values, lambda v: exp(v - max_logit)),
        )

    def normalize(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        return let(
            total, lambda denominator: transform(values, lambda v: v / denominator)
        )

    return let(let(logits, exponentiate), normalize)


def _collect_distinct(df: DataFrame, column: Column | str) -> list[str]:
    return sorted(value for (value,) in df.select(column).distinct().collect())


def _table(spark: SparkSession, labelled: LabelledTexts) -> DataFrame:
    rows = [{"family": family, "text": text} for family, text in labelled]
    one_row = spark.range(1, numPartitions=1)
    return one_row.select(
        inline(_nested_literal(rows, "array<struct<family string, text string>>"))
    )


def _nested_literal(value: list, data_type: str) -> Column:
    """Build a nested literal in one call to Spark; ``lit`` makes one call per element."""
    return from_json(lit(json.dumps(value)), data_type)
