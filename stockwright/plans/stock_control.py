"""Queries for stock transfers, transaction posting, inventory changes and their audit logs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stockwright.jobs import stock as jobs
from stockwright.jobs.movements import post_transactions
from stockwright.jobs.runs import Run
from stockwright.operators import changes, logs, postings, transfers
from stockwright.plans.defaults import INGESTION_RUN_TIME
from stockwright.schemas import PRODUCT_LOCATION_KEY
from stockwright.sources.warehouse import Warehouse


def transfer_prechecks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each transfer request independently against the stored inventory."""
    warehouse = Warehouse(spark, data_dir)
    outcomes = transfers.precheck_transfers(
        warehouse["transfer_requests"], warehouse["inventory_master"]
    )
    return outcomes.select("request_seq", "error_code", "error_reason")


def stock_transfer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all transfer requests in order and return each outcome and resulting stock levels."""
    return transfer_results(_run_transfers_in_sandbox(spark, data_dir))


def transfer_results(warehouse: Warehouse) -> DataFrame:
    """Return the effective outcome of each transfer request recorded in the warehouse."""
    outcomes = transfers.standing_outcomes(warehouse["transfer_outcomes"])
    return outcomes.select(
        "request_seq", "error_code", "source_stock", "destination_stock"
    )


def transfer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all transfer requests and return the transfer log with sequential IDs."""
    return _run_transfers_in_sandbox(spark, data_dir)["stock_transfers"]


def transfer_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all requests and return the audit trail (two records per transfer), newest first."""
    audit_trail = _run_transfers_in_sandbox(spark, data_dir)["audit_trail"]
    return logs.get_log_history(audit_trail, "change_date", "audit_id")


def _run_transfers_in_sandbox(spark: SparkSession, data_dir: str) -> Warehouse:
    sandbox = Warehouse(spark, data_dir).sandbox()
    jobs.transfer_stock(sandbox, Run(INGESTION_RUN_TIME), sandbox["transfer_requests"])
    return sandbox


def inventory_after_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inventory row after all transfers, with its inbound and outbound units."""
    warehouse = Warehouse(spark, data_dir)
    inventory = warehouse["inventory_master"]
    outcomes = transfers.carry_out_transfers(warehouse["transfer_requests"], inventory)
    updated_inventory = transfers.stock_after(
        inventory, outcomes.filter(transfers.is_accepted())
    )
    return updated_inventory.select(
        *PRODUCT_LOCATION_KEY, "units_in", "units_out", "current_stock", "last_movement"
    )


def transfer_retry_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry rejected requests until no more succeed and return the round each was accepted in."""
    warehouse = Warehouse(spark, data_dir)
    return transfers.retry_transfers(
        warehouse["transfer_requests"], warehouse["inventory_master"]
    )


def transaction_posting_job(
    spark: SparkSession, data_dir: str, run_time: datetime = INGESTION_RUN_TIME
) -> DataFrame:
    """Post all transactions and return the outcome and projected stock level of each."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    post_transactions(sandbox, Run(run_time), sandbox["inventory_transactions"])
    outcomes = postings.stored_verdicts(
        sandbox["posted_transactions"], sandbox["refused_transactions"]
    )
    return outcomes.select("transaction_id", "new_stock", "error_code")


def last_movement_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = INGESTION_RUN_TIME
) -> DataFrame:
    """Return each inventory row's accepted movement count and ``last_movement`` after posting."""
    warehouse = Warehouse(spark, data_dir)
    inventory = warehouse["inventory_master"]
    outcomes = postings.judge_transactions(
        warehouse["inventory_transactions"], inventory
    )
    updated_inventory = postings.stamp_last_movement(inventory, outcomes, run_time)
    return updated_inventory.select(
        "inventory_id", "accepted", "current_stock", "last_movement"
    )


def inventory_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed and return the inventory with a count of applied changes per row."""
    sandbox = _apply_changes_in_sandbox(spark, data_dir)
    return changes.with_applied_counts(
        sandbox["inventory_master"], sandbox["change_outcomes"]
    )


def inventory_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed and return the audit trail with before and after row images."""
    return _apply_changes_in_sandbox(spark, data_dir)["audit_trail"]


def _apply_changes_in_sandbox(spark: SparkSession, data_dir: str) -> Warehouse:
    sandbox = Warehouse(spark, data_dir).sandbox()
    jobs.apply_inventory_changes(
        sandbox, Run(INGESTION_RUN_TIME), sandbox["inventory_changes"]
    )
    return sandbox


def newest_inventory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 change feed records for each operation type."""
    return changes.get_latest_changes(Warehouse(spark, data_dir)["inventory_changes"])


def daily_stock_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild end-of-day stock snapshots for each location from the change feed."""
    warehouse = Warehouse(spark, data_dir)
    return changes.build_daily_snapshots(
        warehouse["inventory_changes"], warehouse["inventory_master"]
    )
