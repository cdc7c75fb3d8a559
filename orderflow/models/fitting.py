"""Helpers for holdout cutoffs and for fitting MLlib linear models as plain column expressions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    lit,
    timestamp_micros,
    unix_micros,
)

from orderflow.functions.timestamps import to_micros
from orderflow.sources.scratch import materialize

RIDGE_PENALTY = 0.01


def get_holdout_cutoff(silver: DataFrame, held_out: timedelta) -> Column:
    """Return the latest processing timestamp minus ``held_out``, as a constant column."""
    latest_micros = (
        silver.agg(F.max(unix_micros("processing_timestamp"))).first()[0] or 0
    )
    return timestamp_micros(lit(latest_micros - to_micros(held_out)))


def fit_logistic_regression(
    df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the probability of ``label`` as a column expression.

    Features must be non-null. If either class is absent, skip fitting and return the smoothed positive rate.
    """
    train_df, row_count, positive_count = _prepare_training_set(df, features, label)
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))
    model = LogisticRegression(regParam=RIDGE_PENALTY, tol=1e-4, family="binomial").fit(
        train_df
    )
    return 1 / (1 + exp(-_build_linear_predictor(model, features)))


def fit_ridge_regression(
    df: DataFrame, features: Sequence[Column], label: Column, default: float
) -> Column:
    """Fit a ridge regression and return the predicted ``label`` as a column expression.

    Features must be non-null. If the training set is empty, skip fitting and return ``default``.
    """
    train_df, row_count, _ = _prepare_training_set(df, features, label)
    if not row_count:
        return lit(default)
    return _build_linear_predictor(
        LinearRegression(regParam=RIDGE_PENALTY, solver="normal").fit(train_df),
        features,
    )


def one_hot(category: Column, num_categories: int) -> list[Column]:
    return [category == value for value in range(num_categories)]


def smoothed_mean(
    total: Column, count: Column, prior: float, prior_weight: float
) -> Column:
    """Shrink a group's mean towards ``prior``, more strongly for smaller groups. Unseen groups get ``prior``."""
    zero = lit(0)
    return (coalesce(total, zero) + prior * prior_weight) / (
        coalesce(count, zero) + prior_weight
    )


def _prepare_training_set(
    df: DataFrame, features: Sequence[Column], label: Column
) -> tuple[DataFrame, int, float]:
    feature_array = array(*(feature.cast("double") for feature in features))
    train_df = materialize(
        df.select(feature_array.alias("features"), label.cast("double").alias("label"))
    )
    row_count, label_sum = train_df.agg(F.count("*"), F.sum("label")).first()
    return (
        train_df.withColumn("features", array_to_vector(col("features"))),
        row_count,
        label_sum or 0.0,
    )


def _build_linear_predictor(model, features: Sequence[Column]) -> Column:
    terms = zip(model.coefficients.toArray().tolist(), features, strict=True)
    return sum(
        (weight * feature.cast("double") for weight, feature in terms),
        lit(model.intercept),
    )
