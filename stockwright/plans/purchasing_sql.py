"""DuckDB SQL queries for purchasing."""

from stockwright.plans.shared_sql import MOVEMENTS, money_sql
from stockwright.plans.suppliers_sql import SUPPLIER_SCORES

PURCHASE_SUGGESTIONS = f"""
WITH bought AS (SELECT * FROM po_line_items JOIN purchase_orders USING (po_number))
SELECT product_id, shortfall, coalesce(pending, 0)::BIGINT AS on_order,
    greatest(shortfall - on_order, 0) AS suggested_qty,
    {money_sql("suggested_qty", "unit_cost")} AS suggested_value,
    supplier_id, avg_score AS supplier_score
FROM products
JOIN (
    SELECT product_id, sum(reorder_level - current_stock)::BIGINT AS shortfall
    FROM inventory_master
    WHERE current_stock < reorder_level
    GROUP BY ALL) USING (product_id)
LEFT JOIN (
    SELECT product_id, sum(quantity) AS pending
    FROM bought
    WHERE order_status = 'PENDING'
    GROUP BY ALL) USING (product_id)
LEFT JOIN (
    SELECT DISTINCT ON (product_id) product_id, supplier_id, avg_score
    FROM bought JOIN suppliers s USING (supplier_id) LEFT JOIN {SUPPLIER_SCORES} USING (supplier_id)
    WHERE order_status = 'DELIVERED' AND coalesce(s.active_status, 'Y') = 'Y'
    ORDER BY product_id, avg_score DESC NULLS LAST, supplier_id) USING (product_id)
WHERE coalesce(active_status, 'Y') = 'Y'
"""

PO_LINE_TOTALS = f"""
SELECT line_id, po_number, line_total,
    sum(line_total) OVER (PARTITION BY po_number) AS order_lines_total,
    (total_amount - order_lines_total)::DECIMAL(38, 2) AS amount_difference
FROM (
    SELECT *, try_cast({money_sql("quantity", "unit_price")} AS DECIMAL(14, 2)) AS line_total
    FROM po_line_items)
LEFT JOIN purchase_orders USING (po_number)
"""


def _order_sum_sql(column: str, table: str) -> str:
    return f"""(SELECT coalesce(sum({column}), 0)::BIGINT FROM {table} t
        WHERE t.po_number = o.po_number)"""


ORDER_DELIVERY_RECEIPT_MATCH = f"""
WITH receipts AS (
    SELECT reference_no AS po_number, quantity FROM {MOVEMENTS} WHERE transaction_type = 'RECEIPT')
SELECT *, CASE WHEN delivered_qty <> ordered_qty THEN 'delivery_differs'
    WHEN NOT EXISTS (SELECT 1 FROM receipts r WHERE r.po_number = sums.po_number)
    THEN 'not_received'
    WHEN received_qty <> delivered_qty THEN 'receipt_differs' ELSE 'matched' END AS verdict
FROM (
    SELECT po_number, {_order_sum_sql("quantity", "po_line_items")} AS ordered_qty,
        {_order_sum_sql("qty_delivered", "supplier_performance")} AS delivered_qty,
        {_order_sum_sql("qty_rejected", "supplier_performance")} AS rejected_qty,
        {_order_sum_sql("quantity", "receipts")} AS received_qty
    FROM purchase_orders o
    WHERE order_status = 'DELIVERED') sums
"""

OVERDUE_PURCHASE_ORDERS = f"""
SELECT po_number, supplier_id, (DATE '2025-08-31' - expected_date)::INTEGER AS days_overdue,
    greatest({_order_sum_sql("quantity", "po_line_items")}
        - {_order_sum_sql("qty_delivered", "supplier_performance")}, 0) AS outstanding_qty,
    (SELECT count(DISTINCT product_id)
        FROM po_line_items l JOIN inventory_master USING (product_id)
        WHERE l.po_number = o.po_number AND current_stock <= reorder_level) AS short_products
FROM purchase_orders o
WHERE order_status = 'PENDING' AND expected_date < '2025-08-31'
"""
