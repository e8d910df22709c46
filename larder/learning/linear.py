"""Linear models fitted with MLlib and scored with native column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_logistic(
    train_df: DataFrame, feature_columns: Sequence[str], fallback: Column
) -> Column:
    """Fit a logistic regression and return an expression for P(label = 1).

    Return `fallback` if there are fewer than two distinct labels.
    """
    if not _has_multiple_labels(train_df):
        return fallback
    estimator = LogisticRegression(
        family="binomial", regParam=1e-3, maxIter=50, tol=1e-4
    )
    margin = _linear_predictor(
        estimator.fit(_assemble_features(train_df, feature_columns)), feature_columns
    )
    return 1 / (1 + F.exp(-margin))


def fit_least_squares(
    train_df: DataFrame, feature_columns: Sequence[str], fallback: Column
) -> Column:
    """Fit a linear regression and return an expression for the predicted label.

    Return `fallback` if there are fewer than two distinct labels.
    """
    if not _has_multiple_labels(train_df):
        return fallback
    estimator = LinearRegression(solver="normal", regParam=1e-2)
    return _linear_predictor(
        estimator.fit(_assemble_features(train_df, feature_columns)), feature_columns
    )


def _has_multiple_labels(df: DataFrame) -> bool:
    return bool(df.agg(F.min("label") < F.max("label")).first()[0])


def _assemble_features(df: DataFrame, feature_columns: Sequence[str]) -> DataFrame:
    return df.select(
        array_to_vector(F.array(*feature_columns)).alias("features"), "label"
    )


def _linear_predictor(model, feature_columns: Sequence[str]) -> Column:
    weights = zip(feature_columns, model.coefficients.toArray().tolist(), strict=True)
    return sum(
        (F.col(name) * weight for name, weight in weights), F.lit(model.intercept)
    )
