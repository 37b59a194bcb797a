"""Predict the probability that a purchase order arrives late, using data known at order time."""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, replace
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, exp, log, log1p, when

from stockwright.functions.amounts import or_zero
from stockwright.models.linear import DECIMAL_PLACES, LinearModel
from stockwright.operators.demand import has_arrived
from stockwright.operators.suppliers import mean_rating
from stockwright.sources.filesystem import Location
from stockwright.sources.scratch import pin

# Smooth supplier statistics with this many average orders, so a short history has little effect.
PRIOR_ORDERS = 2
# Date differences are clipped to this many days; larger ones are mostly mistyped dates.
MAX_DAYS = 14


def was_late() -> Column:
    """Return whether an order arrived after its expected date, or null if it has not arrived."""
    return when(has_arrived(), col("actual_date") > col("expected_date"))


@dataclass(frozen=True)
class LateOrderModel:
    """Logistic regression on supplier history (``records``), onboarding data and order features."""

    regression: LinearModel
    late_share: float
    typical_rating: float
    records: DataFrame

    @classmethod
    def fit(
        cls,
        orders: DataFrame,
        lines: DataFrame,
        suppliers: DataFrame,
        cutoff_date: date,
    ) -> LateOrderModel:
        """Fit the model on orders both placed and delivered before ``cutoff_date``."""
        before_cutoff = (col("order_date") < cutoff_date) & (
            col("actual_date") < cutoff_date
        )
        history = orders.filter(has_arrived() & before_cutoff).withColumns(
            {
                "label": was_late().cast("int"),
                "delay": _clip_days(datediff("actual_date", "expected_date")),
            }
        )
        supplier_stats = pin(
            history.groupBy("supplier_id").agg(
                count("*").alias("orders"),
                F.sum("label").alias("late_orders"),
                F.sum("delay").alias("delay_days"),
            )
        )
        order_count, late_count, avg_rating = (
            supplier_stats.join(suppliers, "supplier_id", "left")
            .agg(*map(or_zero, (F.sum("orders"), F.sum("late_orders"), mean_rating())))
            .first()
        )
        prior = (late_count + 1) / (order_count + 2)
        model = cls(
            LinearModel({}, math.log(prior / (1 - prior))),
            prior,
            avg_rating,
            supplier_stats,
        )
        if late_count in (0, order_count):
            return model
        # Exclude each order's own outcome from its supplier's statistics to avoid target leakage.
        leave_one_out = {
            "orders": col("orders") - 1,
            "late_orders": col("late_orders") - col("label"),
            "delay_days": col("delay_days") - col("delay"),
        }
        features = model._features()
        enriched = model._described(history, lines, suppliers).withColumns(
            leave_one_out
        )
        examples = pin(enriched.withColumns(features).select(*features, "label"))
        estimator = LogisticRegression(regParam=1 / order_count, tol=1e-8)
        return replace(model, regression=LinearModel.fit(estimator, examples, features))

    def score(
        self, orders: DataFrame, lines: DataFrame, suppliers: DataFrame
    ) -> DataFrame:
        """Add ``late_probability`` to each order. Unknown suppliers are treated as average."""
        probability = F.round(1 / (1 + exp(-self.regression.score())), DECIMAL_PLACES)
        return (
            self._described(orders, lines, suppliers)
            .withColumns(self._features())
            .select(*orders.columns, probability.alias("late_probability"))
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory. Use ``load`` to restore it."""
        self.records.write.parquet(f"{path}/records")
        params = {
            "regression": asdict(self.regression),
            "late_share": self.late_share,
            "typical_rating": self.typical_rating,
        }
        Location(self.records.sparkSession, f"{path}/model.json").create_text(
            json.dumps(params)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LateOrderModel:
        params = json.loads(Location(spark, f"{path}/model.json").read_text())
        regression = LinearModel(**params.pop("regression"))
        return cls(regression, records=spark.read.parquet(f"{path}/records"), **params)

    def _described(
        self, orders: DataFrame, lines: DataFrame, suppliers: DataFrame
    ) -> DataFrame:
        line_counts = lines.groupBy("po_number").agg(count("*").alias("lines"))
        onboarding = suppliers.select("supplier_id", "quality_rating", "lead_time_days")
        return (
            orders.join(self.records, "supplier_id", "left")
            .join(line_counts, "po_number", "left")
            .join(onboarding, "supplier_id", "left")
            .fillna(0, ["lines", "orders", "late_orders", "delay_days"])
        )

    def _features(self) -> dict[str, Column]:
        smoothed_count = col("orders") + PRIOR_ORDERS
        late_rate = (
            col("late_orders") + PRIOR_ORDERS * self.late_share
        ) / smoothed_count
        allowed_days = datediff("expected_date", "order_date")
        return {
            "late_odds": log(late_rate / (1 - late_rate)),
            "usual_delay": col("delay_days") / smoothed_count,
            "slack_days": or_zero(
                _clip_days(allowed_days - col("lead_time_days").cast("bigint"))
            ),
            "rating_gap": or_zero(
                col("quality_rating").cast("double") - self.typical_rating
            ),
            "order_size": log1p("lines"),
        }


def _clip_days(days: Column) -> Column:
    return (
        when(days > MAX_DAYS, MAX_DAYS)
        .when(days < -MAX_DAYS, -MAX_DAYS)
        .otherwise(days)
    )
