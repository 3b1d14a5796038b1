"""Linear models that are fitted by MLlib and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Floating-point summation order varies between runs. Rounding keeps that noise out of the scores.
_WEIGHT_DECIMALS = 6


def _fit_linear_model(
    train_df: DataFrame, features: Sequence[Column], label: Column, **options
) -> Column:
    assembled_df = train_df.select(
        array_to_vector(F.array(*features).cast("array<double>")).alias("features"),
        label.cast("double").alias("label"),
    )
    model = GeneralizedLinearRegression(**options).fit(assembled_df)
    weights = [
        round(float(w), _WEIGHT_DECIMALS)
        for w in (model.intercept, *model.coefficients)
    ]
    terms = (
        feature.cast("double") * weight
        for feature, weight in zip(features, weights[1:])
    )
    return sum(terms, F.lit(weights[0]))


def fit_logistic_regression(
    train_df: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a logistic regression and return the probability that the boolean ``label_col`` is true.

    Weights have a standard normal prior. If the training data does not contain both classes, no
    model can be fitted and the Laplace-smoothed positive rate is returned instead.
    """
    count, positives = train_df.agg(F.count("*"), F.count_if(label_col)).first()
    if positives in (0, count):
        return F.lit((positives + 1) / (count + 2))
    log_odds = _fit_linear_model(
        train_df, features, F.col(label_col), family="binomial", regParam=1 / count
    )
    return 1 / (1 + F.exp(-log_odds))


def fit_blend(
    train_df: DataFrame, estimates: Sequence[Column], label_col: str
) -> Column:
    """Return the least-squares blend of ``estimates``, or their mean if ``train_df`` is empty."""
    count = train_df.count()
    if not count:
        return sum(estimates) / len(estimates)
    return _fit_linear_model(
        train_df, estimates, F.col(label_col), fitIntercept=False, regParam=1e-3 / count
    )
