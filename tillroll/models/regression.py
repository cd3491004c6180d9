"""Fit linear and logistic regression models with MLlib and return them as column expressions.

Each model is fitted as a correction to a `prior`, a caller-supplied heuristic used as the GLM offset. A ridge penalty
shrinks the correction and decays as the training set grows, moving smoothly from the prior to a data-driven model.
"""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import weighted_sum
from tillroll.operators.frames import create_literal_df, alias_columns

# The penalty has a constant term that handles collinear features, and a term that decays with the row count.
_RIDGE = 0.01
_PRIOR_STRENGTH = 20.0

# The low-order bits of a fit depend on task completion order. Rounding them off makes reruns reproducible.
_DECIMALS = 8


def fit_logistic_regression(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    prior: Column | float = 0.0,
) -> Column:
    """Fit on non-null `features` and return the probability that `label` is true. `prior` is in log odds."""
    return 1 / (
        1 + F.exp(-_fit_glm(df, features, label, F.lit(prior), "binomial", (0.0, 1.0)))
    )


def fit_linear_regression(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    prior: Column | float = 0.0,
) -> Column:
    """Fit on non-null `features` and return the least-squares prediction of the numeric `label`."""
    return _fit_glm(df, features, label, F.lit(prior), "gaussian", (-1.0, 1.0))


def _fit_glm(
    df: DataFrame,
    features: Sequence[Column],
    label: Column,
    prior: Column,
    family: str,
    pseudo_labels: Sequence[float],
) -> Column:
    """Fit a GLM and return its linear predictor.

    The penalty does not apply to the intercept, so two pseudo-observations with balanced `pseudo_labels` regularise it.
    """
    features = [feature.cast("double") for feature in features]
    columns = {
        "features": F.array(*features),
        "label": label.cast("double"),
        "prior": prior.cast("double"),
    }
    training_df = df.select(*alias_columns(columns)).persist()
    try:
        mean_exprs = (
            F.zeroifnull(F.round(F.avg(F.get("features", i)), 3))
            for i in range(len(features))
        )
        count, *means = training_df.agg(F.count("*"), *mean_exprs).first()
        pseudo_rows = [
            {"features": F.lit(means), "label": value, "prior": 0.0}
            for value in pseudo_labels
        ]
        augmented_df = training_df.union(
            create_literal_df(df.sparkSession, pseudo_rows)
        )
        penalty = _RIDGE + _PRIOR_STRENGTH / (count + len(pseudo_rows))
        estimator = GeneralizedLinearRegression(
            family=family, regParam=penalty, offsetCol="prior"
        )
        model = estimator.fit(
            augmented_df.withColumn("features", array_to_vector("features"))
        )
    finally:
        training_df.unpersist()
    weights = model.coefficients.toArray().round(_DECIMALS)
    return prior + weighted_sum(features, weights) + round(model.intercept, _DECIMALS)
