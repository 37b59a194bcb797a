"""Forecasts and recommendations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockwright.jobs.publishing import train_late_orders, train_weekly_demand
from stockwright.jobs.runs import Run
from stockwright.models import keying_errors, segments, stock_policy
from stockwright.models.late_orders import LateOrderModel, was_late
from stockwright.models.trend import forecast_trend
from stockwright.models.weekly_demand import WeeklyDemandModel, with_actuals
from stockwright.plans.defaults import CLOSING_DAY, NIGHTLY_RUN_TIME
from stockwright.sources.extracts import get_current_version_path
from stockwright.sources.warehouse import Warehouse


def demand_trend_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: date = CLOSING_DAY,
    lookback_days: int = 90,
) -> DataFrame:
    """Forecast 30 days of daily demand per product from its trend over the lookback window."""
    warehouse = Warehouse(spark, data_dir).snapshot()
    return forecast_trend(
        warehouse["products"],
        warehouse.recent_movements(as_of, lookback_days),
        as_of,
        lookback_days,
    )


def weekly_demand_model(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2025, 8, 4)
) -> DataFrame:
    """Train on weekly demand before ``cutoff_date`` (a Monday) and backtest the next four weeks."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    train_weekly_demand(sandbox, Run(NIGHTLY_RUN_TIME), cutoff_date)
    model = WeeklyDemandModel.load(
        spark, get_current_version_path(spark, sandbox.output_dir, "weekly_demand")
    )
    weekly_issues = sandbox["weekly_issues"]
    return with_actuals(
        model.forecast(sandbox["products"], weekly_issues, cutoff_date), weekly_issues
    )


def late_order_model(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2025, 6, 1)
) -> DataFrame:
    """Train the late-order model on orders before ``cutoff_date``; score those on or after it."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    train_late_orders(sandbox, Run(NIGHTLY_RUN_TIME), before=cutoff_date)
    model = LateOrderModel.load(
        spark, get_current_version_path(spark, sandbox.output_dir, "late_orders")
    )
    holdout_orders = sandbox["purchase_orders"].filter(col("order_date") >= cutoff_date)
    predictions = model.score(
        holdout_orders, sandbox["po_line_items"], sandbox["suppliers"]
    )
    return predictions.select(
        "po_number", was_late().alias("was_late"), "late_probability"
    )


def supplier_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster suppliers into four segments by on-time delivery, quality and rejections."""
    warehouse = Warehouse(spark, data_dir)
    features = segments.compute_supplier_features(
        warehouse["supplier_performance"], warehouse["suppliers"]
    )
    return segments.segment_suppliers(features)


def unusual_movement_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movements that pass validation but whose quantity suggests a data entry error."""
    warehouse = Warehouse(spark, data_dir)
    transactions = warehouse["inventory_transactions"]
    profiles = keying_errors.build_quantity_profiles(transactions)
    return keying_errors.find_quantity_outliers(
        transactions, warehouse["inventory_master"], profiles
    )


def stock_policy_optimization(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DAY
) -> DataFrame:
    """Recommend safety, reorder and maximum levels that maintain service at lower carrying cost."""
    warehouse = Warehouse(spark, data_dir).snapshot()
    config = stock_policy.StockPolicyConfig()
    stock = stock_policy.with_stock_costs(
        warehouse["inventory_master"],
        warehouse["products"],
        warehouse["locations"],
        warehouse["location_costs"],
    )
    movements = warehouse.recent_movements(
        as_of, config.history_days + config.trial_days
    )
    return stock_policy.recommend_levels(
        stock,
        movements,
        warehouse["purchase_orders"],
        warehouse["po_line_items"],
        as_of,
        config,
    )
