"""Purchase suggestions and purchase order status reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators import purchasing, sketches
from stockwright.operators.suppliers import compute_supplier_scores
from stockwright.plans.defaults import CLOSING_DAY
from stockwright.sources.warehouse import Warehouse


def purchase_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a quantity, net of open orders, and top-scoring supplier per understocked product."""
    warehouse = Warehouse(spark, data_dir)
    return purchasing.suggest_purchases(
        warehouse["inventory_master"],
        warehouse["products"],
        warehouse["purchase_orders"],
        warehouse["po_line_items"],
        warehouse["suppliers"],
        compute_supplier_scores(
            warehouse["supplier_performance"], warehouse["suppliers"]
        ),
    )


def po_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order line totals and reconcile their sum against each order's total amount."""
    warehouse = Warehouse(spark, data_dir)
    return purchasing.compute_line_totals(
        warehouse["po_line_items"], warehouse["purchase_orders"]
    )


def order_delivery_receipt_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a three-way match of ordered, delivered and received units for each delivered order."""
    warehouse = Warehouse(spark, data_dir)
    return purchasing.three_way_match(
        warehouse["purchase_orders"],
        warehouse["po_line_items"],
        warehouse["supplier_performance"],
        warehouse["inventory_transactions"],
    )


def overdue_purchase_orders(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DAY
) -> DataFrame:
    """Return overdue pending orders with their outstanding quantity and low-stock product count."""
    warehouse = Warehouse(spark, data_dir)
    return purchasing.find_overdue_orders(
        warehouse["purchase_orders"],
        warehouse["po_line_items"],
        warehouse["supplier_performance"],
        warehouse["inventory_master"],
        as_of,
    )


def approx_lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lead time percentiles per product category and supplier country."""
    warehouse = Warehouse(spark, data_dir)
    return sketches.estimate_lead_time_percentiles(
        warehouse["purchase_orders"],
        warehouse["po_line_items"],
        warehouse["products"],
        warehouse["suppliers"],
    )
