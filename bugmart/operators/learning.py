"""Models that train on the labelled rows of a DataFrame and score all of its rows.

Training rows are those where the ``label`` expression is not null. Each function scans its input
several times and adds ``output_col``. A model either has a fixed number of weights or is stored as
a table.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    exp,
    explode,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    map_from_entries,
    md5,
    regexp_extract_all,
    struct,
    unhex,
    zeroifnull,
)

from bugmart.operators.lookup import lookup
from bugmart.storage import materialize, scratch_folder

NUM_HASHED_FEATURES = 1 << 14
_MAX_EXPONENT = math.floor(math.log(sys.float_info.max))

# L2 penalty on the summed loss. It shrinks the weights of rare members towards the average and has
# less effect as the training set grows.
L2_PENALTY = 8.0


def predict_probability(
    df: DataFrame, label: Column, feature_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Predict the probability of a true label by logistic regression on categorical features."""
    features_df, train_df, train_count = _hash_features(
        df, label.cast("double"), feature_cols
    )
    if not train_count:
        return df.withColumn(output_col, lit(0.5))
    model = LogisticRegression(
        family="binomial",
        regParam=L2_PENALTY / train_count,
        standardization=False,
        tol=1e-4,
    ).fit(train_df)
    probability = vector_to_array(col("probability"))[1]
    scored_df = _strip_training_summary(df.sparkSession, model).transform(features_df)
    return scored_df.select(*df.columns, probability.alias(output_col))


def predict_duration(
    df: DataFrame, label: Column, feature_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Predict a duration in days, at least 1, by ridge regression on categorical features.

    Durations are long-tailed, so the label is log-transformed.
    """
    features_df, train_df, train_count = _hash_features(df, log(label), feature_cols)
    if not train_count:
        return df.withColumn(output_col, lit(1.0))
    model = LinearRegression(
        solver="l-bfgs",
        regParam=L2_PENALTY / train_count,
        standardization=False,
        tol=1e-4,
    ).fit(train_df)
    clipped_log = least(greatest("prediction", lit(0.0)), lit(_MAX_EXPONENT))
    return model.transform(features_df).select(
        *df.columns, exp(clipped_log).alias(output_col)
    )


def predict_text_class(
    df: DataFrame, label: Column, text_col: str, output_col: str
) -> DataFrame:
    """Classify text into a small set of integer labels, or null if there are no training rows.

    Uses complement naive Bayes on lowercased words, because it handles class imbalance well. The
    vocabulary size is not capped. Ties and texts with no known words get the most frequent label.
    """
    examples_df = df.withColumns(
        {"_text": unhex(md5(lower(text_col))), "_class": label}
    )
    train_df = examples_df.where("_class IS NOT NULL")
    class_counts = train_df.groupBy("_class").count().collect()
    classes = [
        class_id
        for class_id, _ in sorted(class_counts, key=lambda row: (-row[1], row[0]))
    ]
    labels = lit(classes).cast("array<bigint>")
    if len(classes) < 2:
        return df.withColumn(output_col, get(labels, 0))

    word = explode(
        array_distinct(regexp_extract_all(lower(text_col), lit(r"\p{L}+"), 0))
    )
    weights_df = _compute_word_weights(
        train_df.select("_class", word.alias("word")), classes
    )
    scores = array(
        *(F.expr(f"round(sum(weights[{i}]), 9)") for i in range(len(classes)))
    )
    distinct_texts_df = examples_df.select(
        "_text", lower(text_col).alias(text_col)
    ).distinct()
    words_df = distinct_texts_df.select("_text", word.alias("word"))
    predictions_df = (
        lookup(words_df, weights_df, "word", how="inner")
        .groupBy("_text")
        .agg(scores.alias("scores"))
        .selectExpr(
            "_text", "int(array_position(scores, array_max(scores))) - 1 AS _choice"
        )
    )
    return lookup(examples_df, materialize(predictions_df), "_text").select(
        *df.columns, labels[zeroifnull("_choice")].alias(output_col)
    )


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary, so it can be sent to executors.

    A newly fitted model's summary references the session, and a session cannot be serialised once
    it has been used with an ``Observation``, which happens in every load.
    """
    with scratch_folder(spark) as temp_dir:
        model.write().session(spark).save(temp_dir)
        return LogisticRegressionModel.read().session(spark).load(temp_dir)


def _compute_word_weights(words_df: DataFrame, classes: Sequence[int]) -> DataFrame:
    """Compute the negative log-likelihood of each ``word`` in the complement of each class."""
    class_counts = map_from_entries(collect_list(struct("_class", "count")))
    counts_df = materialize(
        words_df.groupBy("word", "_class")
        .count()
        .groupBy("word")
        .agg(class_counts.alias("uses"), (F.sum("count") + 1).alias("smoothed"))
    )
    complement_sql = [
        f"smoothed - coalesce(uses[{class_id}], 0)" for class_id in classes
    ]
    totals = counts_df.selectExpr(
        *(f"coalesce(sum({expr}), 1)" for expr in complement_sql)
    ).first()
    weights = (f"ln({total} / ({expr}))" for total, expr in zip(totals, complement_sql))
    return materialize(
        counts_df.selectExpr("word", f"array({', '.join(weights)}) AS weights")
    )


def _hash_features(
    df: DataFrame, label: Column, feature_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame, int]:
    """Hash the features and return all rows, the training rows and the training row count."""
    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        categoricalCols=list(feature_cols),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    train_df = df.withColumn("label", label).where("label IS NOT NULL")
    return hasher.transform(df), hasher.transform(train_df), train_df.count()
