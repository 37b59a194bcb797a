"""Queries for the supplier delivery import and its individual steps.

Files are read from the subdirectories of ``inbound_dir`` or, if it is not set, from the raw lines
stored in the warehouse.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockwright.jobs import deliveries as jobs
from stockwright.jobs.runs import Run
from stockwright.operators import deliveries
from stockwright.operators.suppliers import compare_scores
from stockwright.plans.defaults import INGESTION_RUN_TIME
from stockwright.schemas import DELIVERIES
from stockwright.sources.inbound import DELIVERY_FILES, open_inbound
from stockwright.sources.scratch import pin
from stockwright.sources.warehouse import Warehouse


def delivery_file_scan(
    spark: SparkSession, data_dir: str, inbound_dir: str | None = None
) -> DataFrame:
    """Return all delivery file records as string columns, with malformed lines flagged."""
    records = open_inbound(Warehouse(spark, data_dir), inbound_dir).records(
        DELIVERY_FILES
    )
    return deliveries.scan_delivery_records(records)


def delivery_file_control_totals(
    spark: SparkSession, data_dir: str, inbound_dir: str | None = None
) -> DataFrame:
    """Return control totals per delivery file, counting every record by expected import outcome."""
    warehouse = Warehouse(spark, data_dir)
    records = open_inbound(warehouse, inbound_dir).records(DELIVERY_FILES)
    validated = deliveries.validate_delivery_records(
        records, warehouse["purchase_orders"], warehouse["suppliers"]
    )
    return deliveries.compute_file_control_totals(pin(validated))


def supplier_delivery_import(
    spark: SparkSession,
    data_dir: str,
    inbound_dir: str | None = None,
    run_time: datetime = INGESTION_RUN_TIME,
) -> DataFrame:
    """Import the delivery files and return the merged history with each row's merge action."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    run = Run(run_time)
    jobs.import_deliveries(sandbox, run, open_inbound(sandbox, inbound_dir))
    return _build_merge_report(sandbox, run)


def import_and_rescore_suppliers(
    spark: SparkSession,
    data_dir: str,
    inbound_dir: str | None = None,
    run_time: datetime = INGESTION_RUN_TIME,
) -> DataFrame:
    """Import the delivery files and return the change in each supplier's score and tier."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    performance_before = sandbox["supplier_performance"]
    jobs.import_deliveries(sandbox, Run(run_time), open_inbound(sandbox, inbound_dir))
    return compare_scores(
        performance_before, sandbox["supplier_performance"], sandbox["suppliers"]
    )


def delivery_error_log(
    spark: SparkSession,
    data_dir: str,
    inbound_dir: str | None = None,
    run_time: datetime = INGESTION_RUN_TIME,
) -> DataFrame:
    """Log the rejected delivery records and return each with its first validation error."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    run = Run(run_time)
    jobs.validate_deliveries(sandbox, run, open_inbound(sandbox, inbound_dir))
    return _filter_by_run(sandbox["etl_error_log"], run).select(
        col("src_file").alias("file_name"),
        "line_no",
        "err_code",
        "raw_line",
        "err_message",
    )


def delivery_staging_append(
    spark: SparkSession,
    data_dir: str,
    inbound_dir: str | None = None,
    run_time: datetime = INGESTION_RUN_TIME,
) -> DataFrame:
    """Stage the delivery files as a new batch and return the staging table."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    jobs.stage_deliveries(sandbox, Run(run_time), open_inbound(sandbox, inbound_dir))
    return sandbox[jobs.STAGING_TABLE]


def staging_purge(
    spark: SparkSession, data_dir: str, batch_id: str | None = None
) -> DataFrame:
    """Purge rows with malformed dates from a batch (default: latest); return the staging table."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    jobs.purge_staged_batch(sandbox, Run(INGESTION_RUN_TIME), batch_id)
    return sandbox[jobs.STAGING_TABLE]


def staged_delivery_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged rows cast to date and numeric types, with null for unparseable values."""
    typed = deliveries.with_typed_delivery(
        Warehouse(spark, data_dir)[jobs.STAGING_TABLE]
    )
    return typed.select("batch_id", *DELIVERIES.columns)


def staged_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all staged batches and return the merged history with each row's merge action."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    run = Run(INGESTION_RUN_TIME)
    jobs.merge_staged_deliveries(sandbox, run)
    return _build_merge_report(sandbox, run)


def performance_id_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate gapless performance IDs for staged deliveries that lack one."""
    warehouse = Warehouse(spark, data_dir)
    return deliveries.assign_performance_ids(
        warehouse[jobs.STAGING_TABLE], warehouse["supplier_performance"]
    )


def _filter_by_run(log: DataFrame, run: Run) -> DataFrame:
    return log.filter(col("batch_id") == run.batch_id(jobs.BATCH_PREFIX))


def _build_merge_report(warehouse: Warehouse, run: Run) -> DataFrame:
    upserts = _filter_by_run(warehouse["merged_deliveries"], run)
    return deliveries.build_merge_report(warehouse["supplier_performance"], upserts)
