"""Stock movement analytics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.jobs.movements import store_movements
from stockwright.jobs.publishing import summarize_production
from stockwright.jobs.runs import Run
from stockwright.operators import ledger, sketches
from stockwright.plans.defaults import CLOSING_DAY, INGESTION_RUN_TIME
from stockwright.schemas import PRODUCT_LOCATION_KEY
from stockwright.sources.warehouse import Warehouse


def _load_stock_and_movements(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    warehouse = Warehouse(spark, data_dir)
    return warehouse["inventory_master"], warehouse["inventory_transactions"]


def inventory_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join movements to inventory, with occurrence counts, sorted by product and location."""
    movements = ledger.join_stock_movements(*_load_stock_and_movements(spark, data_dir))
    return movements.orderBy(*PRODUCT_LOCATION_KEY, "transaction_id")


def stock_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inventory row's movements in chronological order with a running balance."""
    return ledger.build_stock_card(*_load_stock_and_movements(spark, data_dir))


def low_stock_episodes(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DAY
) -> DataFrame:
    """Find the periods each inventory row was at or below its reorder level, year to date."""
    warehouse = Warehouse(spark, data_dir).snapshot()
    year_start = date(as_of.year, 1, 1)
    movements = warehouse.recent_movements(as_of, (as_of - year_start).days)
    return ledger.low_stock_episodes(
        warehouse["inventory_master"], movements, year_start, as_of
    )


def inventory_turnover(
    spark: SparkSession,
    data_dir: str,
    as_of: date = CLOSING_DAY,
    lookback_days: int = 90,
) -> DataFrame:
    """Compute turnover (issued value / stock value) per inventory row over the lookback window."""
    warehouse = Warehouse(spark, data_dir).snapshot()
    movements = warehouse.recent_movements(as_of, lookback_days)
    return ledger.inventory_turnover(
        warehouse["inventory_master"], movements, as_of, lookback_days
    )


def excess_and_idle_stock(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DAY
) -> DataFrame:
    """Return stock that exceeds its maximum level or had no outflow in 180 days, with its value."""
    return ledger.find_excess_and_idle_stock(
        *_load_stock_and_movements(spark, data_dir), as_of
    )


def consumption_month_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum issued units by location, category and month, with month-over-month change and YTD."""
    warehouse = Warehouse(spark, data_dir)
    return ledger.compute_monthly_consumption(
        warehouse["inventory_transactions"],
        warehouse["products"],
        warehouse["locations"],
    )


def abc_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each product as A, B or C by its share of total issued value."""
    warehouse = Warehouse(spark, data_dir)
    return ledger.assign_abc_classes(
        warehouse["products"], warehouse["inventory_transactions"]
    )


def approx_busiest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for at least 0.5% of a location's movements."""
    return sketches.find_frequent_products(
        Warehouse(spark, data_dir)["inventory_transactions"]
    )


def production_output_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate production receipts and return daily output and capacity utilization per plant."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    summarize_production(sandbox, Run(INGESTION_RUN_TIME))
    return sandbox["production_output"]


def ledger_month_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write movements partitioned by month and return control totals from the stored ledger."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    store_movements(sandbox, Run(INGESTION_RUN_TIME), sandbox["inventory_transactions"])
    return ledger.compute_control_totals(sandbox["movement_ledger"])
