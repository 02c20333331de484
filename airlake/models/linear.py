"""Linear models fitted with Spark ML and evaluated as native column expressions."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, greatest, least, lit

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LinearModel:
    """Linear model with an intercept and one weight per feature column."""

    weights: Mapping[str, float]
    intercept: float = 0.0

    def score(self) -> Column:
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))


def fit_least_squares(
    examples: DataFrame, features: Sequence[str], label: Column, default: LinearModel
) -> LinearModel:
    """Fit a ridge regression in one pass, or return ``default`` if ``examples`` is empty."""
    estimator = LinearRegression(solver="normal", regParam=1e-3)
    return _fit(estimator, examples, features, label, default)


def fit_log_odds(
    examples: DataFrame, features: Sequence[str], label: Column, default: LinearModel
) -> LinearModel:
    """Fit a logistic regression on a boolean label; return ``default`` if ``examples`` is empty."""
    return _fit(
        LogisticRegression(regParam=1e-2, tol=1e-4), examples, features, label, default
    )


def clamp(value: Column, limit: float) -> Column:
    """Clamp ``value`` to the range ``[-limit, limit]``."""
    return greatest(least(value, lit(limit)), lit(-limit))


def safe_exp(value: Column) -> Column:
    """Compute ``exp``, clamping the input to avoid overflow to infinity or underflow to zero."""
    return exp(clamp(value, 700.0))


def _fit(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    features: Sequence[str],
    label: Column,
    default: LinearModel,
) -> LinearModel:
    if examples.isEmpty():
        log.warning(
            "No example to fit a model of %s to; using %s", ", ".join(features), default
        )
        return default
    training_data = examples.select(*features, label.cast("double").alias("label"))
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = estimator.fit(assembler.transform(training_data))
    return LinearModel(
        dict(zip(features, map(float, model.coefficients))), model.intercept
    )
