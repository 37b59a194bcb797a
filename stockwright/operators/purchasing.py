"""Purchase order suggestions, amount reconciliation and delivery tracking."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    greatest,
    lit,
    struct,
    when,
)

from stockwright.functions.amounts import MONEY_TYPE, or_zero, total, calculate_value
from stockwright.functions.logic import all_not_null, first_match, is_active
from stockwright.functions.stock import (
    is_below_reorder_level,
    needs_reorder,
    has_movement_type,
)
from stockwright.operators.keyed import deduplicate_transactions, rebalance


def _has_status(*statuses: str) -> Column:
    return col("order_status").isin(*statuses)


def line_total() -> Column:
    """Return quantity times unit price, or null on decimal overflow."""
    return (col("quantity") * col("unit_price")).try_cast("decimal(14,2)")


def compute_line_totals(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute line totals, their sum per order, and the order amount minus that sum."""
    line_totals = lines.select("line_id", "po_number", line_total().alias("line_total"))
    difference = (col("total_amount") - col("order_lines_total")).cast(MONEY_TYPE)
    order_totals = (
        line_totals.groupBy("po_number")
        .agg(F.sum("line_total").cast(MONEY_TYPE).alias("order_lines_total"))
        .join(orders, "po_number", "left")
        .select("po_number", "order_lines_total", difference.alias("amount_difference"))
    )
    return line_totals.join(rebalance(order_totals), "po_number").select(
        *line_totals.columns, "order_lines_total", "amount_difference"
    )


def _with_quantities(
    orders: DataFrame, lines: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Add each order's ``ordered_qty``, ``delivered_qty`` and ``rejected_qty``, defaulting to 0."""
    ordered = lines.groupBy("po_number").agg(F.sum("quantity").alias("ordered_qty"))
    delivered = deliveries.groupBy("po_number").agg(
        F.sum("qty_delivered").alias("delivered_qty"),
        F.sum("qty_rejected").alias("rejected_qty"),
    )
    return (
        orders.join(ordered, "po_number", "left")
        .join(delivered, "po_number", "left")
        .fillna(0, ["ordered_qty", "delivered_qty", "rejected_qty"])
    )


def three_way_match(
    orders: DataFrame, lines: DataFrame, deliveries: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Reconcile the ordered, delivered and received quantities of each delivered order."""
    receipts = transactions.filter(
        has_movement_type("RECEIPT") & all_not_null("reference_no")
    )
    receipt_totals = (
        deduplicate_transactions(
            receipts, col("reference_no").alias("po_number"), "quantity"
        )
        .groupBy("po_number")
        .agg(total("quantity").alias("received"))
    )
    match_status = first_match(
        [
            (col("delivered_qty") != col("ordered_qty"), "delivery_differs"),
            (col("received").isNull(), "not_received"),
            (col("received") != col("delivered_qty"), "receipt_differs"),
        ],
        "matched",
    )
    delivered_orders = _with_quantities(
        orders.filter(_has_status("DELIVERED")), lines, deliveries
    )
    return delivered_orders.join(receipt_totals, "po_number", "left").select(
        "po_number",
        "ordered_qty",
        "delivered_qty",
        "rejected_qty",
        or_zero("received").alias("received_qty"),
        match_status.alias("verdict"),
    )


def find_overdue_orders(
    orders: DataFrame,
    lines: DataFrame,
    deliveries: DataFrame,
    inventory: DataFrame,
    as_of: date,
) -> DataFrame:
    """Return overdue pending orders with their outstanding quantity and low-stock product count."""
    overdue = orders.filter(
        _has_status("PENDING") & (col("expected_date") < lit(as_of))
    )
    low_stock_products = (
        inventory.filter(needs_reorder()).select("product_id").distinct()
    )
    low_stock_counts = (
        lines.join(overdue, "po_number", "left_semi")
        .join(rebalance(low_stock_products), "product_id")
        .groupBy("po_number")
        .agg(count_distinct("product_id").alias("short_products"))
    )
    outstanding_qty = greatest(col("ordered_qty") - col("delivered_qty"), lit(0))
    return (
        _with_quantities(overdue, lines, deliveries)
        .join(low_stock_counts, "po_number", "left")
        .select(
            "po_number",
            "supplier_id",
            datediff(lit(as_of), "expected_date").alias("days_overdue"),
            outstanding_qty.alias("outstanding_qty"),
            or_zero("short_products").alias("short_products"),
        )
    )


def suggest_purchases(
    inventory: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    suppliers: DataFrame,
    scores: DataFrame,
) -> DataFrame:
    """Suggest a quantity, net of open orders, and a supplier for each active, understocked product.

    Selects the highest-scoring active supplier that has delivered the product before. Suppliers
    without a score rank last.
    """
    shortfalls = (
        inventory.filter(is_below_reorder_level())
        .groupBy("product_id")
        .agg(F.sum(col("reorder_level") - col("current_stock")).alias("shortfall"))
    )
    suggested_qty = greatest(col("shortfall") - or_zero("on_order"), lit(0))
    return (
        products.filter(is_active())
        .join(shortfalls, "product_id")
        .join(
            _summarize_sourcing(orders, lines, suppliers, scores), "product_id", "left"
        )
        .select(
            "product_id",
            "shortfall",
            or_zero("on_order").alias("on_order"),
            suggested_qty.alias("suggested_qty"),
            calculate_value(suggested_qty).alias("suggested_value"),
            col("best.supplier_id").alias("supplier_id"),
            col("best.avg_score").alias("supplier_score"),
        )
    )


def _summarize_sourcing(
    orders: DataFrame, lines: DataFrame, suppliers: DataFrame, scores: DataFrame
) -> DataFrame:
    """Compute ``on_order`` units and the ``best`` supplier per product in one pass over lines."""
    score = col("avg_score")
    sort_key = struct(score.isNull(), -score, "supplier_id", score)
    candidates = (
        suppliers.filter(is_active())
        .join(scores.select("supplier_id", score), "supplier_id", "left")
        .select("supplier_id", sort_key.alias("candidate"))
    )
    eligible_orders = orders.filter(_has_status("PENDING", "DELIVERED"))
    return (
        lines.join(
            eligible_orders.join(rebalance(candidates), "supplier_id", "left"),
            "po_number",
        )
        .groupBy("product_id")
        .agg(
            F.sum(when(_has_status("PENDING"), col("quantity"))).alias("on_order"),
            F.min(when(_has_status("DELIVERED"), col("candidate"))).alias("best"),
        )
    )
