"""DuckDB SQL queries for stock movement analytics."""

from stockwright.plans.shared_sql import (
    DEMAND_UNITS,
    MOVEMENTS,
    STOCK_EFFECT,
    money_sql,
)
from stockwright.plans.stock_control_sql import VALIDATED_MOVEMENTS

INVENTORY_MOVEMENTS = """
SELECT inventory_id, product_id, location_id, current_stock, last_movement, transaction_id,
    transaction_type, quantity, transaction_date, count(*) AS times_sent
FROM inventory_master JOIN inventory_transactions USING (product_id, location_id)
GROUP BY ALL
"""

STOCK_CARD = f"""
SELECT transaction_id, product_id, location_id, transaction_date,
    row_number() OVER card AS position, coalesce({STOCK_EFFECT}, 0) AS signed_qty,
    (current_stock + sum(signed_qty) OVER card)::BIGINT AS balance
FROM {MOVEMENTS} JOIN inventory_master USING (product_id, location_id)
WINDOW card AS (PARTITION BY inventory_id ORDER BY transaction_date NULLS LAST, transaction_id)
"""

LOW_STOCK_EPISODES = f"""
WITH calendar AS (
    SELECT *, unnest(range(DATE '2025-01-01', DATE '2025-09-01', INTERVAL 1 DAY))::DATE AS today
    FROM inventory_master),
closings AS (
    SELECT product_id, location_id, today, reorder_level, current_stock
        + sum(coalesce(net, 0)) OVER (PARTITION BY inventory_id ORDER BY today) AS balance
    FROM calendar
    LEFT JOIN (
        SELECT product_id, location_id, transaction_date::DATE AS today, sum({STOCK_EFFECT}) AS net
        FROM {MOVEMENTS}
        GROUP BY ALL) USING (product_id, location_id, today))
SELECT product_id, location_id, min(today) AS first_day, max(today) AS last_day,
    count(*)::INTEGER AS days, min(balance)::BIGINT AS lowest_balance
FROM (
    SELECT *, today - (row_number() OVER low_days)::INTEGER AS episode
    FROM closings
    WHERE balance <= reorder_level
    WINDOW low_days AS (PARTITION BY product_id, location_id ORDER BY today))
GROUP BY product_id, location_id, episode
"""

INVENTORY_TURNOVER = f"""
SELECT product_id, location_id, coalesce(issued, 0) AS issued_value,
    {money_sql("current_stock", "unit_cost")} AS stock_value,
    CASE WHEN stock_value > 0 THEN issued_value::DOUBLE / stock_value::DOUBLE END AS turnover
FROM inventory_master
LEFT JOIN (
    SELECT product_id, location_id, sum({money_sql("abs(quantity)", "unit_cost")}) AS issued
    FROM {MOVEMENTS}
    WHERE transaction_type = 'ISSUE'
        AND transaction_date::DATE BETWEEN '2025-06-03' AND '2025-08-31'
    GROUP BY ALL) USING (product_id, location_id)
"""

EXCESS_AND_IDLE_STOCK = f"""
SELECT product_id, location_id, last_outflow,
    CASE WHEN last_outflow IS NULL OR DATE '2025-08-31' - last_outflow > 180 THEN 'idle'
        WHEN current_stock > max_stock_level THEN 'overstock' END AS reason,
    current_stock - if(reason = 'idle', 0, max_stock_level) AS excess_units,
    {money_sql("excess_units", "unit_cost")} AS excess_value
FROM inventory_master
LEFT JOIN (
    SELECT product_id, location_id, max(transaction_date::DATE) AS last_outflow
    FROM inventory_transactions
    WHERE {DEMAND_UNITS} > 0 AND transaction_date::DATE <= '2025-08-31'
    GROUP BY ALL) USING (product_id, location_id)
WHERE current_stock > 0 AND reason IS NOT NULL
"""

CONSUMPTION_MONTH_COMPARISON = f"""
WITH months AS (
    SELECT location_id, category, date_trunc('month', transaction_date) AS first_day,
        sum(abs(quantity))::BIGINT AS units
    FROM {MOVEMENTS} JOIN products USING (product_id) JOIN locations USING (location_id)
    WHERE transaction_type = 'ISSUE' AND transaction_date IS NOT NULL AND quantity IS NOT NULL
    GROUP BY ALL)
SELECT m.location_id, m.category, strftime(m.first_day, '%Y-%m') AS month, m.units,
    p.units AS previous_units,
    100 * (m.units - p.units) / nullif(p.units, 0) AS change_pct,
    (sum(m.units) OVER (
        PARTITION BY m.location_id, m.category, year(m.first_day) ORDER BY m.first_day
    ))::BIGINT AS year_to_date_units
FROM months m
LEFT JOIN months p ON p.location_id = m.location_id AND p.category = m.category
    AND p.first_day + INTERVAL 1 MONTH = m.first_day
"""

ABC_CLASSIFICATION = f"""
SELECT product_id, issued_value, row_number() OVER ranking AS position,
    sum(issued_value) OVER ranking AS cumulative_value,
    CASE WHEN (cumulative_value - issued_value) * 100 < sum(issued_value) OVER () * 80 THEN 'A'
        WHEN (cumulative_value - issued_value) * 100 < sum(issued_value) OVER () * 95 THEN 'B'
        ELSE 'C' END AS abc_class
FROM (
    SELECT product_id, {money_sql("coalesce(units, 0)", "greatest(unit_cost, 0)")} AS issued_value
    FROM products
    LEFT JOIN (
        SELECT product_id, sum(abs(quantity)) AS units
        FROM {MOVEMENTS}
        WHERE transaction_type = 'ISSUE'
        GROUP BY ALL) USING (product_id))
WINDOW ranking AS (ORDER BY issued_value DESC, product_id)
"""

LEDGER_MONTH_STORE = f"""
SELECT coalesce(strftime(transaction_date, '%Y-%m'), 'unknown') AS month, transaction_type,
    count(*) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS net_quantity,
    count(DISTINCT product_id) AS products
FROM {MOVEMENTS}
GROUP BY ALL
"""

PRODUCTION_OUTPUT_JOB = f"""
SELECT * EXCLUDE (capacity), if(capacity > 0, month_units / capacity, NULL) AS capacity_share
FROM (
    SELECT *, CASE WHEN output_date IS NOT NULL THEN sum(units) OVER (
        PARTITION BY location_id, date_trunc('month', output_date) ORDER BY output_date)
        END::BIGINT AS month_units
    FROM (
        SELECT location_id, transaction_date::DATE AS output_date, capacity,
            count(*) FILTER (good) AS good_receipts,
            count(*) FILTER (NOT good) AS rejected_receipts,
            coalesce(sum(quantity) FILTER (good), 0)::BIGINT AS units,
            coalesce(sum({money_sql("quantity", "unit_cost")}) FILTER (good), 0) AS output_value
        FROM (SELECT *, error_code = 0 AND quantity > 0 AS good FROM {VALIDATED_MOVEMENTS})
        JOIN locations USING (location_id)
        WHERE transaction_type = 'RECEIPT' AND location_type = 'PLANT' AND reference_no IS NOT NULL
            AND reference_no NOT IN (SELECT po_number FROM purchase_orders)
        GROUP BY ALL))
"""
