"""Forecasting of each product's weekly issues with one global model shared by all products.

Demand for most products is too intermittent to fit a model per product. Instead, the model is
trained on all products to learn how to weight recent means and medians, and how those weights vary
with the forecast horizon. It minimises absolute error, which makes it robust to outliers.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    sort_array,
    when,
)

from stockwright.functions.amounts import or_zero, total
from stockwright.functions.dates import start_of_week
from stockwright.functions.logic import all_not_null
from stockwright.functions.stock import has_movement_type
from stockwright.models.linear import DECIMAL_PLACES, LinearModel
from stockwright.operators.keyed import deduplicate_transactions, rebalance
from stockwright.sources.filesystem import Location
from stockwright.sources.scratch import pin

HORIZON_WEEKS = 4
LOOKBACK_WEEKS = 13
# Forecast origins of the training examples, in weeks before the first forecast week.
TRAINING_ORIGINS = [4, 6, 8, 10, 12]
REWEIGHTING_ITERATIONS = 4

# Initial weights for the fit, and the fallback if there is no usable training data.
_INITIAL_MODEL = LinearModel({"median_5": 0.5, "median_13": 0.5})


def weekly_issues(transactions: DataFrame) -> DataFrame:
    """Sum units issued per product and Monday-to-Sunday week; weeks without issues have no row."""
    issues = transactions.filter(
        has_movement_type("ISSUE") & all_not_null("product_id", "transaction_date")
    )
    week_start = start_of_week(col("transaction_date").cast("date")).alias("week_start")
    return (
        deduplicate_transactions(issues, "product_id", week_start, "quantity")
        .groupBy("product_id", "week_start")
        .agg(total(F.abs("quantity")).alias("units"))
    )


@dataclass(frozen=True)
class WeeklyDemandModel:
    """Linear model that forecasts a product's demand from its recent means and medians."""

    blend: LinearModel

    @classmethod
    def fit(
        cls, products: DataFrame, weekly: DataFrame, first_week: date
    ) -> WeeklyDemandModel:
        """Fit the model on the ``weekly_issues`` before ``first_week``, which must be a Monday."""
        origin = col("origin")
        weeks_ahead = col("ahead")
        history_at_origin = F.slice("history", origin + 1, LOOKBACK_WEEKS)
        features = _features(history_at_origin, weeks_ahead)
        training_data = pin(
            _build_demand_histories(
                products, weekly, first_week, max(TRAINING_ORIGINS) + LOOKBACK_WEEKS
            )
            .withColumn("origin", explode(lit(TRAINING_ORIGINS)))
            .filter(array_max(history_at_origin) > 0)
            .withColumn("ahead", _explode_horizon())
            .withColumns(
                {**features, "label": col("history")[origin - weeks_ahead - 1]}
            )
            .select(*features, "label")
        )
        model = _INITIAL_MODEL
        if training_data.agg(F.min("label") < F.max("label")).first()[0]:
            # Iteratively reweighted least squares (IRLS) approximates least absolute deviations.
            estimator = GeneralizedLinearRegression(
                weightCol="weight", fitIntercept=False, regParam=1e-6
            )
            for _ in range(REWEIGHTING_ITERATIONS):
                weight = 1 / greatest(F.abs(col("label") - model.score()), lit(1.0))
                model = LinearModel.fit(
                    estimator, training_data.withColumn("weight", weight), features
                )
        return cls(model)

    def forecast(
        self, products: DataFrame, weekly: DataFrame, first_week: date
    ) -> DataFrame:
        """Predict four weeks of ``forecast_qty`` per product from history before ``first_week``."""
        weeks_ahead = col("ahead")
        return (
            _build_demand_histories(products, weekly, first_week, LOOKBACK_WEEKS)
            .withColumn("ahead", _explode_horizon())
            .withColumns(_features(col("history"), weeks_ahead))
            .select(
                "product_id",
                date_add(lit(first_week), 7 * weeks_ahead).alias("week_start"),
                F.round(greatest(self.blend.score(), lit(0.0)), DECIMAL_PLACES).alias(
                    "forecast_qty"
                ),
            )
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model to a new directory, from which ``load`` restores it."""
        Location(spark, f"{model_dir}/blend.json").create_text(
            json.dumps(asdict(self.blend))
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> WeeklyDemandModel:
        return cls(
            LinearModel(
                **json.loads(Location(spark, f"{model_dir}/blend.json").read_text())
            )
        )


def with_actuals(forecast: DataFrame, weekly: DataFrame) -> DataFrame:
    """Join actual issued quantities to a forecast so that its error can be measured."""
    return forecast.join(weekly, ["product_id", "week_start"], "left").select(
        "product_id", "week_start", or_zero("units").alias("actual_qty"), "forecast_qty"
    )


def _build_demand_histories(
    products: DataFrame, weekly: DataFrame, first_week: date, num_weeks: int
) -> DataFrame:
    """Build each product's ``history`` of weekly issues before ``first_week``, latest first."""
    if first_week.weekday() != 0:
        raise ValueError(f"weeks start on a Monday, and {first_week} is none")
    days_before = datediff(lit(first_week), "week_start")
    lagged_units = (
        when(days_before == 7 * n, col("units")) for n in range(1, num_weeks + 1)
    )
    histories = (
        weekly.filter(days_before.between(7, 7 * num_weeks))
        .groupBy("product_id")
        .agg(
            array(*(total(units).cast("double") for units in lagged_units)).alias(
                "history"
            )
        )
    )
    history = coalesce("history", array_repeat(lit(0.0), num_weeks)).alias("history")
    # Callers explode each row into many, so rebalance the partitions first.
    return rebalance(
        products.join(histories, "product_id", "left").select("product_id", history)
    )


def _explode_horizon() -> Column:
    return explode(lit(list(range(HORIZON_WEEKS))))


def _features(history: Column, weeks_ahead: Column) -> dict[str, Column]:
    means = {
        f"mean_{n}": sum(history[week] for week in range(n)) / n
        for n in (2, 4, LOOKBACK_WEEKS)
    }
    medians = {
        f"median_{n}": sort_array(F.slice(history, 1, n))[n // 2]
        for n in (5, 9, LOOKBACK_WEEKS)
    }
    interactions = {
        f"{name}_ahead": means[name] * weeks_ahead
        for name in ("mean_2", f"mean_{LOOKBACK_WEEKS}")
    }
    return means | medians | interactions
