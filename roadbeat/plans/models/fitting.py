"""Fit linear models with MLlib and score them as plain column expressions.

The solvers used here only aggregate sums of products over the rows. Unlike sampling-based models,
they do not depend on partitioning, so data outside the training set cannot affect the fit.
"""

import logging
from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, exp, isnotnull, lit

from roadbeat.workspace import materialize

Features = Mapping[str, Column]

_log = logging.getLogger(__name__)

# Minimal L2 regularization to keep the fit well defined when features are collinear.
_RIDGE_PENALTY = 1e-3


def fit_linear_regression(
    df: DataFrame, features: Features, label: Column
) -> Column | None:
    """Fit a linear regression and return its prediction column, or None if no row is labelled."""
    training = _build_training_set(df, features, label, needed=count("*") > 0)
    if training is None:
        return None
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(training)
    return _linear_predictor(model.intercept, model.coefficients, features)


def fit_logistic_regression(
    df: DataFrame, features: Features, label: Column
) -> Column | None:
    """Fit a logistic regression and return P(``label``), or None if either class is missing."""
    training = _build_training_set(
        df, features, label, needed=F.min("label") < F.max("label")
    )
    if training is None:
        return None
    model = GeneralizedLinearRegression(
        family="binomial", regParam=_RIDGE_PENALTY, tol=1e-4
    ).fit(training)
    return 1 / (
        1 + exp(-_linear_predictor(model.intercept, model.coefficients, features))
    )


def _build_training_set(
    df: DataFrame, features: Features, label: Column, needed: Column
) -> DataFrame | None:
    feature_array = array(*(feature.cast("double") for feature in features.values()))
    labelled = df.select(
        feature_array.alias("values"), label.cast("double").alias("label")
    )
    training = materialize(labelled.filter(isnotnull("label")), "examples")
    if not training.agg(needed).first()[0]:
        _log.warning(
            "There is nothing to learn from, so a rule of thumb stands in for the model."
        )
        return None
    return training.select(array_to_vector("values").alias("features"), "label")


def _linear_predictor(
    intercept: float, coefficients: list[float], features: Features
) -> Column:
    terms = zip(coefficients, features.values(), strict=True)
    return sum(
        (float(weight) * feature for weight, feature in terms), lit(float(intercept))
    )
