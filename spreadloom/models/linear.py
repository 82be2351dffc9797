"""Linear models, fitted with MLlib and scored as a plain column expression."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, lit

from spreadloom.errors import NotConvergedError
from spreadloom.models.storage import Parameters

INTERCEPT = "intercept"

# Minimal L2 regularization keeps the fit well defined with collinear features or separable labels.
_RIDGE_PENALTY = 1e-4


def linear_score(parameters: Parameters) -> Column:
    """Return the intercept plus the sum of each feature column times its coefficient."""
    terms = [col(name) * coef for name, coef in parameters.items() if name != INTERCEPT]
    return sum(terms, lit(parameters[INTERCEPT]))


def fit_least_squares(
    train: DataFrame, features: Sequence[str], target: str, weight: Column
) -> Parameters:
    """Fit weighted least squares in one pass; the model predicts zero if no weight is positive."""
    train = train.withColumn("weight", weight).filter("weight > 0")
    if train.isEmpty():
        return {INTERCEPT: 0.0}
    estimator = LinearRegression(
        solver="normal", regParam=_RIDGE_PENALTY, weightCol="weight"
    )
    model = estimator.fit(_to_training_examples(train, features, target))
    return {INTERCEPT: model.intercept, **dict(zip(features, model.coefficients))}


def fit_logistic(
    train: DataFrame, features: Sequence[str], target: str, max_passes: int = 1000
) -> Parameters:
    """Fit a logistic regression on a boolean target.

    Falls back to the smoothed base rate unless both classes are present.
    Raises ``NotConvergedError`` if the fit does not converge within ``max_passes`` iterations.
    """
    n_true, n_false = train.agg(count_if(col(target)), count_if(~col(target))).first()
    if not (n_true and n_false):
        return {INTERCEPT: math.log((n_true + 1) / (n_false + 1))}
    estimator = LogisticRegression(
        regParam=_RIDGE_PENALTY, tol=1e-5, maxIter=max_passes
    )
    model = estimator.fit(_to_training_examples(train, features, target))
    if model.summary.totalIterations >= max_passes:
        raise NotConvergedError(
            f"the logistic fit was still improving after {max_passes} passes"
        )
    return {INTERCEPT: model.intercept, **dict(zip(features, model.coefficients))}


def _to_training_examples(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    vector = array_to_vector(array(*features))
    return df.withColumns({"features": vector, "label": col(target).cast("double")})
