"""Fit linear models with Spark ML, and apply them as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, expr

# A small L2 penalty prevents constant or collinear features from making the fit singular.
_RIDGE_PENALTY = 1e-4


def _fit_linear_predictor(
    estimator, train_df: DataFrame, features: Sequence[str]
) -> Column:
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(train_df)
    model = estimator.fit(assembled_df)
    terms = (
        f"{float(c)!r}D * {name}"
        for c, name in zip(model.coefficients.toArray(), features)
    )
    return expr(" + ".join([f"{model.intercept!r}D", *terms]))


def fit_least_squares(
    train_df: DataFrame, features: Sequence[str], label: str
) -> Column:
    """Fit a single-pass linear regression weighted by `weight` and return the prediction column."""
    estimator = LinearRegression(
        labelCol=label, weightCol="weight", solver="normal", regParam=_RIDGE_PENALTY
    )
    return _fit_linear_predictor(estimator, train_df, features)


def fit_logistic(train_df: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a weighted logistic regression and return P(`label` = 1). Requires both classes."""
    estimator = LogisticRegression(
        labelCol=label, weightCol="weight", regParam=0.01, tol=1e-4
    )
    return 1 / (1 + exp(-_fit_linear_predictor(estimator, train_df, features)))
