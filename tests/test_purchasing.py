from decimal import Decimal

from stockwright.plans import purchasing
from tests.rows import collect_by_key, values


def test_suggestions_subtract_open_orders_and_select_best_active_supplier(
    spark, warehouse_with
):
    ratings = {"S2": 3, "S3": 3, "S4": 5, "S5": 5}
    statuses = {**dict.fromkeys(["S1", "S2", "S3", "S4"], "DELIVERED"), "S5": "PENDING"}
    warehouse = warehouse_with(
        products=[{"unit_cost": "1.50"}],
        inventory_master=[{"current_stock": 0, "reorder_level": 10}],
        suppliers=[{}, {}, {}, {"active_status": "N"}, {}],
        supplier_performance=[
            {
                "supplier_id": supplier_id,
                "quality_rating": rating,
                "qty_delivered": 1,
                "qty_rejected": 0,
            }
            for supplier_id, rating in ratings.items()
        ],
        purchase_orders=[
            {"supplier_id": s, "order_status": statuses[s]} for s in statuses
        ],
        po_line_items=[{"po_number": f"PO{n}", "quantity": 4} for n in range(1, 6)],
    )
    suggestions = purchasing.purchase_suggestions(spark, warehouse.root.path)
    assert values(suggestions, *suggestions.columns) == [("P1", 10, 4, 6, 9, "S2", 84)]


def test_overflowing_line_total_is_excluded_from_order_total(spark, warehouse_with):
    lines = [
        {"quantity": 3, "unit_price": "0.10"},
        {"quantity": 10**10, "unit_price": 100},
    ]
    warehouse = warehouse_with(
        purchase_orders=[{"total_amount": 1}], po_line_items=lines
    )
    totals = purchasing.po_line_totals(spark, warehouse.root.path)
    assert collect_by_key(totals, "line_id", "line_total", "amount_difference") == {
        "LN1": (Decimal("0.30"), Decimal("0.70")),
        "LN2": (None, Decimal("0.70")),
    }


def test_three_way_match_checks_deliveries_before_receipts(spark, warehouse_with):
    delivered = {"PO1": 5, "PO2": 4, "PO3": 5, "PO4": 5}
    receipts = [
        {
            "transaction_id": po,
            "transaction_type": "RECEIPT",
            "reference_no": po,
            "quantity": units,
        }
        for po, units in {"PO1": 5, "PO4": None}.items()
    ]
    warehouse = warehouse_with(
        purchase_orders=[{}] * 4,
        po_line_items=[{"po_number": po, "quantity": 5} for po in delivered],
        supplier_performance=[
            {"po_number": po, "qty_delivered": n} for po, n in delivered.items()
        ],
        inventory_transactions=receipts * 2,
    )
    matched = purchasing.order_delivery_receipt_match(spark, warehouse.root.path)
    assert collect_by_key(matched, "po_number", "verdict") == {
        "PO1": "matched",
        "PO2": "delivery_differs",
        "PO3": "not_received",
        "PO4": "receipt_differs",
    }
