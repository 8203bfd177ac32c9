"""Triage models trained on bugs with a known outcome.

Every bug gets a prediction. One in five is flagged ``is_test`` and held out from training, so
each model can be evaluated from its own output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, when

from bugmart.model.attributes import FIXED
from bugmart.operators.learning import (
    predict_duration,
    predict_probability,
    predict_text_class,
)
from bugmart.schema import UNKNOWN_KEY, UNKNOWN_MATCH
from bugmart.sources.tables import read_star
from bugmart.storage import materialize

# Features available once a bug has been triaged.
TRIAGE_KEYS = ("category_id", "severity_id", "priority_id", "reproducibility_id")
# Resolutions of bugs with no final outcome yet.
UNDECIDED = ("open", "reopened", UNKNOWN_MATCH)


def predict_fix(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = TRIAGE_KEYS
) -> DataFrame:
    """Predict the probability that each bug will be fixed rather than rejected."""
    resolution = col("resolution_name")
    bugs = _load_bugs_with_test_split(
        spark, data_dir, "resolution_name", *keys
    ).withColumn(
        "was_fixed", when(~resolution.isin(*UNDECIDED), resolution.isin(*FIXED))
    )
    return predict_probability(
        bugs, _mask_test_label(col("was_fixed")), keys, "fix_probability"
    ).select("bug_id", "is_test", "was_fixed", "fix_probability")


def predict_resolution_days(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = TRIAGE_KEYS
) -> DataFrame:
    """Predict the number of days needed to fix each bug."""
    bugs = _load_bugs_with_test_split(spark, data_dir, "fix_days", *keys)
    return predict_duration(
        bugs, _mask_test_label(col("fix_days")), keys, "predicted_days"
    ).selectExpr("bug_id", "is_test", "fix_days AS actual_days", "predicted_days")


def suggest_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each bug's category from its summary, to help classify uncategorised bugs."""
    bugs = _load_bugs_with_test_split(spark, data_dir, "category_id", "summary")
    label = _mask_test_label(nullif("category_id", lit(UNKNOWN_KEY)))
    return predict_text_class(bugs, label, "summary", "suggested_category_id").drop(
        "summary"
    )


def _load_bugs_with_test_split(
    spark: SparkSession, data_dir: str, *attributes: str
) -> DataFrame:
    bugs = read_star(spark, data_dir).latest().select("bug_id", *attributes)
    return materialize(
        bugs.selectExpr("bug_id", "bug_id % 5 = 0 AS is_test", *attributes)
    )


def _mask_test_label(label: Column) -> Column:
    return when(~col("is_test"), label)
