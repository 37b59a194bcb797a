"""DuckDB SQL that computes the streaming jobs' output tables in batch over the complete feeds."""

from stockwright.plans.deliveries_sql import SUPPLIER_DELIVERY_IMPORT
from stockwright.plans.replenishment_sql import REORDER_POINTS
from stockwright.plans.shared_sql import MOVEMENTS, STOCK_EFFECT
from stockwright.plans.stock_control_sql import (
    INVENTORY_CHANGE_JOB,
    STOCK_TRANSFER_JOB,
    VALIDATED_MOVEMENTS,
)

STREAM_DELIVERY_IMPORT = f"SELECT * EXCLUDE (action) FROM ({SUPPLIER_DELIVERY_IMPORT})"

STREAM_STOCK_TRANSFERS = STOCK_TRANSFER_JOB

STREAM_INVENTORY_CHANGES = (
    f"SELECT * EXCLUDE (applied_changes) FROM ({INVENTORY_CHANGE_JOB})"
)

STREAM_TRANSACTION_POSTING = f"""
SELECT location_id, error_code, count(*) AS transactions,
    coalesce(sum(abs(quantity)), 0)::BIGINT AS units
FROM {VALIDATED_MOVEMENTS}
GROUP BY ALL
"""

STREAM_REORDER_ALERTS = f"""
SELECT product_id, location_id, new_level, alert
FROM {REORDER_POINTS} SEMI JOIN inventory_transactions USING (product_id, location_id)
"""

STREAM_LIVE_STOCK = f"""
SELECT product_id, location_id, movements, (coalesce(current_stock, 0) + net)::BIGINT AS live_stock,
    last_transaction,
    CASE WHEN live_stock <= 0 THEN 'out' WHEN live_stock <= reorder_level THEN 'low'
        WHEN live_stock > max_stock_level THEN 'over' ELSE 'ok' END AS status
FROM inventory_master
JOIN (
    SELECT product_id, location_id, count(*) AS movements, sum({STOCK_EFFECT}) AS net,
        max(transaction_date) AS last_transaction
    FROM {MOVEMENTS}
    WHERE {STOCK_EFFECT} IS NOT NULL
    GROUP BY ALL) USING (product_id, location_id)
"""

STREAM_PLANT_ACTIVITY = f"""
SELECT location_id, date_trunc('hour', transaction_date) AS hour_start, count(*) AS transactions,
    sum(greatest({STOCK_EFFECT}, 0))::BIGINT AS units_in,
    sum(greatest(-{STOCK_EFFECT}, 0))::BIGINT AS units_out
FROM {MOVEMENTS} SEMI JOIN locations USING (location_id)
WHERE transaction_date IS NOT NULL
GROUP BY ALL
"""

STREAM_TRANSFER_LEG_MATCH = f"""
WITH legs AS (
    SELECT * FROM {MOVEMENTS}
    WHERE transaction_type = 'TRANSFER' AND product_id IS NOT NULL AND reference_no IS NOT NULL
        AND transaction_date IS NOT NULL)
SELECT o.transaction_id AS out_id, i.transaction_id AS in_id,
    date_sub('second', o.transaction_date, i.transaction_date) AS transit_seconds,
    abs(o.quantity) - coalesce(i.quantity, 0) AS missing_units
FROM legs o
LEFT JOIN legs i ON i.product_id = o.product_id AND i.reference_no = o.reference_no
    AND i.quantity > 0
    AND i.transaction_date BETWEEN o.transaction_date AND o.transaction_date + INTERVAL 168 HOUR
WHERE o.quantity < 0
QUALIFY row_number() OVER (
    PARTITION BY o.transaction_id ORDER BY i.transaction_date, i.transaction_id) = 1
"""

STREAM_SUPPLIER_TRACKING = """
SELECT supplier_id, window_start, count(*) AS deliveries,
    count(*) FILTER (delivery_date <= promised_date) AS on_time,
    coalesce(sum(qty_delivered), 0)::BIGINT AS qty_delivered,
    coalesce(sum(qty_rejected), 0)::BIGINT AS qty_rejected, avg(quality_rating) AS avg_rating
FROM (
    SELECT *, date_trunc('week', delivery_date)::DATE - unnest([0, 7, 14, 21]) AS window_start
    FROM supplier_performance)
GROUP BY supplier_id, window_start
"""
