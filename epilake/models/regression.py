"""Fit linear and logistic regressions with Spark ML and return them as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ridge penalty in pseudo-observations, so regularization weakens as the training set grows.
_PRIOR_EXAMPLES = 2.0


def fit_linear(
    examples: DataFrame, feature_cols: Sequence[str], label: Column
) -> Column:
    """Return the ridge regression prediction of ``label``, or 0 if there are no training examples."""
    training_data = _build_training_data(examples, feature_cols, label)
    num_examples = training_data.count()
    if not num_examples:
        return F.lit(0.0)
    estimator = LinearRegression(
        solver="normal", regParam=_PRIOR_EXAMPLES / num_examples
    )
    return _fit_linear_predictor(estimator, training_data, feature_cols)


def fit_logistic(
    examples: DataFrame, feature_cols: Sequence[str], label: Column
) -> Column:
    """Return the probability that ``label`` is true, or its smoothed base rate if a class is absent."""
    training_data = _build_training_data(examples, feature_cols, label)
    num_examples, num_positives = training_data.agg(
        F.count("*"), F.count_if(F.col("label") > 0)
    ).first()
    if num_positives in (0, num_examples):
        return F.lit((num_positives + 1) / (num_examples + 2))
    estimator = LogisticRegression(regParam=_PRIOR_EXAMPLES / num_examples, tol=1e-4)
    return 1 / (
        1 + F.exp(-_fit_linear_predictor(estimator, training_data, feature_cols))
    )


def _build_training_data(
    examples: DataFrame, feature_cols: Sequence[str], label: Column
) -> DataFrame:
    return examples.filter(label.isNotNull()).select(
        array_to_vector(F.array(*feature_cols)).alias("features"),
        label.cast("double").alias("label"),
    )


def _fit_linear_predictor(
    estimator: Estimator, training_data: DataFrame, feature_cols: Sequence[str]
) -> Column:
    model = estimator.fit(training_data)
    terms = (
        float(weight) * F.col(name)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return sum(terms, F.lit(model.intercept))
