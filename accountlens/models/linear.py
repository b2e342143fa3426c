"""Generalised linear models, fitted with MLlib and scored as native column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit

# Minimal regularisation to keep coefficients finite on small samples or under perfect separation.
_REG_PARAM = 1e-4
# Task completion order affects the last digits of the coefficients. Round them so that runs are reproducible.
_COEFFICIENT_PLACES = 6


def fit_linear_score(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    family: str,
    weight: Column | None = None,
) -> Column:
    """Fit a ``binomial`` or ``poisson`` GLM and return its linear predictor, or 0 if ``examples`` is empty."""
    training_df = examples.select(
        array_to_vector(array(*features).cast("array<double>")).alias("features"),
        label.cast("double").alias("label"),
        (lit(1.0) if weight is None else weight).alias("weight"),
    ).persist()
    try:
        if training_df.isEmpty():
            return lit(0.0)
        model = GeneralizedLinearRegression(
            family=family, regParam=_REG_PARAM, weightCol="weight"
        ).fit(training_df)
    finally:
        training_df.unpersist()
    intercept, *slopes = (
        round(float(value), _COEFFICIENT_PLACES)
        for value in (model.intercept, *model.coefficients)
    )
    return sum(
        (feature * slope for feature, slope in zip(features, slopes)), lit(intercept)
    )
