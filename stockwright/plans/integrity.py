"""Constraint, uniqueness and foreign key checks, and fixes that preserve referential integrity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stockwright import schemas
from stockwright.jobs.products import CORE_TABLES, delete_products, rename_products
from stockwright.jobs.runs import Run
from stockwright.operators import integrity
from stockwright.operators.keyed import union_all
from stockwright.plans.defaults import INGESTION_RUN_TIME
from stockwright.sources.inbound import PRODUCT_FILES, STOCK_FILES, CapturedLines
from stockwright.sources.warehouse import Warehouse

MASTER_TABLES = (
    schemas.PRODUCTS,
    schemas.LOCATIONS,
    schemas.SUPPLIERS,
    schemas.INVENTORY,
)
MOVEMENT_TABLES = (
    schemas.TRANSACTIONS,
    schemas.PURCHASE_ORDERS,
    schemas.ORDER_LINES,
    schemas.DELIVERIES,
)


def master_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find range, allowed-value and length violations in the master data and inventory tables."""
    return integrity.find_rule_violations(
        Warehouse(spark, data_dir), MASTER_TABLES
    ).drop("rule")


def movement_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rule violations in movements, purchase orders, order lines and deliveries."""
    return integrity.find_rule_violations(Warehouse(spark, data_dir), MOVEMENT_TABLES)


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference missing products, locations, suppliers or orders."""
    child_tables = (schemas.INVENTORY, *MOVEMENT_TABLES, schemas.TRANSFER_REQUESTS)
    return integrity.find_foreign_key_orphans(Warehouse(spark, data_dir), child_tables)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the feeds and the delivery history."""
    warehouse = Warehouse(spark, data_dir)
    inbound = CapturedLines(warehouse)
    products = inbound.records(PRODUCT_FILES).filter("fits_layout")
    stock = inbound.records(STOCK_FILES).filter("fits_layout")
    uniqueness_checks = [
        (warehouse["inventory_transactions"], {"transaction_id": ["transaction_id"]}),
        (warehouse["supplier_performance"], {"delivery": schemas.DELIVERY_KEY}),
        (products, {"product_id": ["product_id"]}),
        (
            stock,
            {
                "inventory_id": ["inventory_id"],
                "inventory_pair": schemas.PRODUCT_LOCATION_KEY,
            },
        ),
    ]
    return union_all(
        integrity.find_duplicate_keys(df, keys) for df, keys in uniqueness_checks
    )


def product_rekey_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey product IDs containing a slash in all tables and return updated row counts per ID."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    rename_products(sandbox, Run(INGESTION_RUN_TIME))
    return sandbox["product_renames"]


def product_cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade-delete inactive products and return row counts for the core tables."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    delete_products(sandbox, Run(INGESTION_RUN_TIME))
    return sandbox["product_deletions"].filter(col("table_name").isin(CORE_TABLES))
