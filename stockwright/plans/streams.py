"""Queries that backfill each streaming job from its stored feed and return its output table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators.deliveries import build_merge_report
from stockwright.operators.postings import combine_counts
from stockwright.plans.defaults import INGESTION_RUN_TIME, NIGHTLY_RUN_TIME
from stockwright.plans.stock_control import transfer_results
from stockwright.schemas import PRODUCT_LOCATION_KEY
from stockwright.sources.feeds import read_ordered_stream, read_table_stream
from stockwright.sources.inbound import open_inbound
from stockwright.sources.warehouse import Warehouse
from stockwright.streaming import dashboards, stock
from stockwright.streaming.deliveries import stream_deliveries
from stockwright.streaming.replenishment import stream_reorder_points
from stockwright.streaming.runner import StreamOptions
from stockwright.streaming.transit import stream_leg_matches

REPLAY_BATCHES = 3


def _fixed_clock_options(run_time: datetime) -> StreamOptions:
    return StreamOptions(clock=lambda: run_time)


def _create_sandbox_and_movement_stream(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, DataFrame]:
    sandbox = Warehouse(spark, data_dir).sandbox()
    return sandbox, read_table_stream(sandbox, "inventory_transactions")


def stream_delivery_import(
    spark: SparkSession,
    data_dir: str,
    inbound_dir: str | None = None,
    run_time: datetime = INGESTION_RUN_TIME,
) -> DataFrame:
    """Merge each delivery file as it arrives and return the resulting delivery history."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    inbound = open_inbound(sandbox, inbound_dir)
    stream_deliveries(
        sandbox, inbound, _fixed_clock_options(run_time)
    ).awaitTermination()
    return build_merge_report(
        sandbox["supplier_performance"], sandbox["merged_deliveries"]
    ).drop("action")


def stream_transaction_posting(
    spark: SparkSession, data_dir: str, run_time: datetime = INGESTION_RUN_TIME
) -> DataFrame:
    """Return running counts of posted and rejected transactions per location."""
    sandbox, movements = _create_sandbox_and_movement_stream(spark, data_dir)
    stock.stream_postings(
        sandbox, movements, _fixed_clock_options(run_time)
    ).awaitTermination()
    return combine_counts(sandbox["posting_counts"])


def stream_reorder_alerts(
    spark: SparkSession, data_dir: str, run_time: datetime = NIGHTLY_RUN_TIME
) -> DataFrame:
    """Return the latest reorder level and alert state for each inventory row with movements."""
    sandbox, movements = _create_sandbox_and_movement_stream(spark, data_dir)
    stream_reorder_points(
        sandbox, movements, _fixed_clock_options(run_time)
    ).awaitTermination()
    return sandbox["reorder_points"].select(*PRODUCT_LOCATION_KEY, "new_level", "alert")


def stream_live_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live stock level and status for each inventory row with movements."""
    sandbox, movements = _create_sandbox_and_movement_stream(spark, data_dir)
    dashboards.stream_live_stock(sandbox, movements).awaitTermination()
    return sandbox["live_stock"].drop("net_units")


def stream_plant_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly inflow and outflow per location."""
    sandbox, movements = _create_sandbox_and_movement_stream(spark, data_dir)
    dashboards.stream_plant_activity(sandbox, movements).awaitTermination()
    return sandbox["plant_activity"]


def stream_transfer_leg_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outbound transfer with its inbound leg, transit time and missing units."""
    sandbox, movements = _create_sandbox_and_movement_stream(spark, data_dir)
    stream_leg_matches(sandbox, movements).awaitTermination()
    return sandbox["transfer_leg_matches"].drop("sent_at")


def stream_supplier_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's on-time and rejection metrics over sliding four-week windows."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    deliveries = read_table_stream(sandbox, "supplier_performance")
    dashboards.stream_supplier_tracking(sandbox, deliveries).awaitTermination()
    return sandbox["supplier_tracking"]


def stream_stock_transfers(
    spark: SparkSession, data_dir: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Return each transfer request's outcome, maintaining stock levels across micro-batches."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    requests = read_ordered_stream(sandbox, "transfer_requests", num_batches)
    stock.stream_transfers(sandbox, requests).awaitTermination()
    return transfer_results(sandbox)


def stream_inventory_changes(
    spark: SparkSession, data_dir: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Apply the change feed in micro-batches and return the resulting inventory table."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    changes = read_ordered_stream(sandbox, "inventory_changes", num_batches)
    stock.stream_changes(sandbox, changes).awaitTermination()
    return sandbox["inventory_master"]
