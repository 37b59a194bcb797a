"""Replenishment planning: reorder points, alerts, stockout risk and rebalancing."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockwright.jobs import replenishment as jobs
from stockwright.jobs.runs import Run
from stockwright.operators import demand, replenishment, sharing
from stockwright.operators.replenishment import ReorderPolicy
from stockwright.plans.defaults import CLOSING_DAY, NIGHTLY_RUN_TIME
from stockwright.schemas import PRODUCT_LOCATION_KEY
from stockwright.sources.warehouse import Warehouse

# Locations that request transfers use a longer lookback window and a higher service level.
SPOT_POLICY = ReorderPolicy(lookback_days=120, service_level=0.99)


def daily_demand(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DAY
) -> DataFrame:
    """Sum outbound units by product, location and day, starting 90 days before ``as_of``."""
    return demand.daily_demand(
        _recent_movements(Warehouse(spark, data_dir), as_of), as_of
    )


def demand_statistics(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DAY
) -> DataFrame:
    """Compute the mean and standard deviation of daily demand for each inventory row."""
    inventory = Warehouse(spark, data_dir)["inventory_master"]
    demand_stats = demand.with_demand_statistics(
        inventory, daily_demand(spark, data_dir, as_of)
    )
    return demand_stats.select(
        *PRODUCT_LOCATION_KEY, "active_days", "avg_daily", "sd_daily"
    )


def product_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's mean lead time in days, defaulting to 14 if never purchased."""
    warehouse = Warehouse(spark, data_dir)
    products_with_lead_time = demand.with_lead_time(
        warehouse["products"], _lead_times(warehouse)
    )
    return products_with_lead_time.select("product_id", "line_count", "lead_time")


def nightly_reorder_recalc(
    spark: SparkSession, data_dir: str, run_time: datetime = NIGHTLY_RUN_TIME
) -> DataFrame:
    """Run the nightly recalculation and return each inventory row's old and new reorder level."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    jobs.recalculate_reorder_points(sandbox, Run(run_time))
    old_level = col("reorder_level").alias("old_level")
    return sandbox["reorder_points"].select(
        *PRODUCT_LOCATION_KEY,
        "avg_daily",
        "sd_daily",
        "lead_time",
        old_level,
        "new_level",
        "alert"
    )


def reorder_alert_log(
    spark: SparkSession, data_dir: str, run_time: datetime = NIGHTLY_RUN_TIME
) -> DataFrame:
    """Run the nightly recalculation and return the alert log."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    jobs.recalculate_reorder_points(sandbox, Run(run_time))
    return sandbox["reorder_alerts"]


def reorder_spot_recalc(
    spark: SparkSession, data_dir: str, run_time: datetime = NIGHTLY_RUN_TIME
) -> DataFrame:
    """Recalculate reorder levels for transfer destinations using the stricter ``SPOT_POLICY``."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    destinations = (
        sandbox["transfer_requests"]
        .select("product_id", "to_location")
        .toDF(*PRODUCT_LOCATION_KEY)
    )
    jobs.recalculate_chosen_pairs(sandbox, Run(run_time), destinations, SPOT_POLICY)
    return sandbox["reorder_points"].select(*PRODUCT_LOCATION_KEY, "new_level", "alert")


def morning_reorder_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventory rows at or below their stored reorder level, with replenishment messages."""
    warehouse = Warehouse(spark, data_dir)
    return replenishment.reorder_check(
        warehouse["inventory_master"], warehouse["products"], warehouse["locations"]
    )


def daily_schedule_run(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DAY
) -> DataFrame:
    """Run one day's recalculation and morning check, and summarize the results per location."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    jobs.run_daily_schedule(sandbox, run_date)
    return replenishment.build_schedule_summary(
        sandbox["locations"], sandbox["reorder_points"], sandbox["reorder_messages"]
    )


def service_level_comparison(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DAY
) -> DataFrame:
    """Compare units, value and alert counts per location across the supported service levels."""
    warehouse = Warehouse(spark, data_dir)
    return replenishment.compare_service_levels(
        warehouse["inventory_master"],
        daily_demand(spark, data_dir, as_of),
        _lead_times(warehouse),
    )


def stockout_risk(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DAY
) -> DataFrame:
    """Compute days of cover per inventory row and flag stockouts expected within the lead time."""
    warehouse = Warehouse(spark, data_dir)
    return replenishment.stockout_risk(
        warehouse["inventory_master"],
        _recent_movements(warehouse, as_of),
        _lead_times(warehouse),
        as_of,
    )


def rebalance_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest transfers that cover shortages with surplus from other locations."""
    return sharing.suggest_rebalancing_transfers(
        Warehouse(spark, data_dir)["inventory_master"]
    )


def stock_sharing_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inventory row's pool (locations that exchanged the product) and its headroom."""
    warehouse = Warehouse(spark, data_dir)
    return sharing.find_sharing_pools(
        warehouse["inventory_master"], warehouse["inventory_transactions"]
    )


def _recent_movements(warehouse: Warehouse, as_of: date) -> DataFrame:
    return warehouse.snapshot().recent_movements(as_of, demand.DEFAULT_LOOKBACK_DAYS)


def _lead_times(warehouse: Warehouse) -> DataFrame:
    return demand.compute_lead_time_stats(
        warehouse["purchase_orders"], warehouse["po_line_items"]
    )
