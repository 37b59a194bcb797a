"""Queries for ingesting the product, stock, order and master data files.

Files are read from the subdirectories of ``inbound_dir`` or, if it is not set, from the raw lines
stored in the warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from stockwright.jobs import files as jobs
from stockwright.jobs.runs import Run
from stockwright.operators import product_files, stock_files
from stockwright.plans.defaults import INGESTION_RUN_TIME
from stockwright.schemas import PRODUCT_LOCATION_KEY
from stockwright.sources.inbound import (
    FILE_ORDER,
    PRODUCT_FILES,
    STOCK_FILES,
    open_inbound,
)
from stockwright.sources.warehouse import Warehouse


def initial_table_load(
    spark: SparkSession, data_dir: str, inbound_dir: str | None = None
) -> DataFrame:
    """Load the master, stock and order tables from files and return each record's load status."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    jobs.load_tables(
        sandbox, Run(INGESTION_RUN_TIME), open_inbound(sandbox, inbound_dir)
    )
    return sandbox["load_verdicts"].drop("raw_line")


def master_data_merge_job(
    spark: SparkSession, data_dir: str, inbound_dir: str | None = None
) -> DataFrame:
    """Merge the master and order files into the existing tables and return each record's status."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    jobs.merge_master_data(
        sandbox, Run(INGESTION_RUN_TIME), open_inbound(sandbox, inbound_dir)
    )
    return sandbox["merge_verdicts"].drop("raw_line")


def purchase_order_file_load(
    spark: SparkSession, data_dir: str, inbound_dir: str | None = None
) -> DataFrame:
    """Load the latest valid version of each order from the files and return the order table."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    jobs.load_purchase_orders(
        sandbox, Run(INGESTION_RUN_TIME), open_inbound(sandbox, inbound_dir)
    )
    return sandbox["purchase_orders"]


def product_summary_job(
    spark: SparkSession, data_dir: str, inbound_dir: str | None = None
) -> DataFrame:
    """Validate the product files and return a summary by category and creation date."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    jobs.summarize_products(
        sandbox, Run(INGESTION_RUN_TIME), open_inbound(sandbox, inbound_dir)
    )
    return sandbox["product_summary"]


def cleansed_products(
    spark: SparkSession, data_dir: str, inbound_dir: str | None = None
) -> DataFrame:
    """Return the valid product records, trimmed and typed, that feed the product summary."""
    records = open_inbound(Warehouse(spark, data_dir), inbound_dir).records(
        PRODUCT_FILES
    )
    return product_files.get_valid_products(
        product_files.validate_product_records(records)
    )


def product_rejects(
    spark: SparkSession, data_dir: str, inbound_dir: str | None = None
) -> DataFrame:
    """Return the product records that fail validation, each with its first error."""
    records = open_inbound(Warehouse(spark, data_dir), inbound_dir).records(
        PRODUCT_FILES
    )
    return product_files.get_rejected_products(
        product_files.validate_product_records(records)
    )


def inventory_reconciliation_job(
    spark: SparkSession, data_dir: str, inbound_dir: str | None = None
) -> DataFrame:
    """Reconcile the stock files and return each record's variance, flags and route."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    jobs.reconcile_stock(
        sandbox, Run(INGESTION_RUN_TIME), open_inbound(sandbox, inbound_dir)
    )
    result_cols = "variance", "reorder_flag", "overstock_flag", "route"
    return sandbox["stock_reconciliation"].select(
        *FILE_ORDER, "inventory_id", *PRODUCT_LOCATION_KEY, *result_cols
    )


def stock_file_differences(
    spark: SparkSession, data_dir: str, inbound_dir: str | None = None
) -> DataFrame:
    """Return discrepancies between the counts in the stock files and the inventory table."""
    warehouse = Warehouse(spark, data_dir)
    records = open_inbound(warehouse, inbound_dir).records(STOCK_FILES)
    return stock_files.find_stock_count_discrepancies(
        records, warehouse["inventory_master"]
    )
