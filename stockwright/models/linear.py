"""Linear models fitted with Spark ML and scored as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

# Round to keep fits reproducible: further digits depend on task completion order.
DECIMAL_PLACES = 6


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per feature column and an intercept."""

    weights: dict[str, float]
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, estimator: Estimator, examples: DataFrame, features: Sequence[str]
    ) -> LinearModel:
        """Fit a linear estimator on the feature and ``label`` columns of ``examples``."""
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        model = estimator.fit(assembler.transform(examples))
        weights = (
            round(float(weight), DECIMAL_PLACES)
            for weight in model.coefficients.toArray()
        )
        return cls(dict(zip(features, weights)), round(model.intercept, DECIMAL_PLACES))

    def score(self) -> Column:
        terms = (weight * col(feature) for feature, weight in self.weights.items())
        return sum(terms, lit(self.intercept))
