"""DuckDB SQL for the stock reports."""

from stockwright.plans.shared_sql import money_sql

_STOCK = """(
    SELECT i.*, product_name, category, location_name, p.unit_cost AS standard_cost
    FROM inventory_master i
    JOIN products p USING (product_id)
    JOIN locations USING (location_id))"""

_STOCK_VALUE = money_sql("current_stock", "unit_cost")

INVENTORY_STATUS_REPORT = f"""
SELECT 'detail' AS level, location_name, category, inventory_id, product_name, current_stock,
    reorder_level, max_stock_level, last_movement
FROM {_STOCK}
UNION ALL
SELECT 'subtotal', location_name, category, NULL, NULL, sum(current_stock)::BIGINT, NULL, NULL, NULL
FROM {_STOCK}
GROUP BY location_name, category
"""

STOCK_TREND_SHARE = f"""
SELECT *, stock / nullif(sum(stock) OVER (PARTITION BY last_movement, category), 0) AS share
FROM (
    SELECT last_movement, category, product_name, sum(current_stock)::BIGINT AS stock
    FROM {_STOCK}
    GROUP BY ALL)
"""

PLANT_STATUS_EXTRACTS = f"""
SELECT inventory_id, location_name, category, product_name, current_stock, reorder_level,
    max_stock_level, last_movement,
    (sum(current_stock) OVER (PARTITION BY location_name, category))::BIGINT AS category_stock
FROM {_STOCK}
WHERE location_name IN (SELECT location_name FROM locations WHERE location_type = 'PLANT')
    AND category IN (SELECT category FROM products WHERE coalesce(active_status, 'Y') = 'Y')
    AND last_movement BETWEEN '2025-08-01' AND '2025-08-31'
    AND last_movement = date_trunc('day', last_movement)
"""

REORDER_ALERT_REPORT = f"""
SELECT inventory_id, location_name, product_name, current_stock, reorder_level,
    standard_cost AS unit_cost, reorder_level - current_stock AS suggested_reorder_qty,
    {money_sql("reorder_level - current_stock", "standard_cost")} AS total_reorder_value
FROM {_STOCK}
WHERE current_stock < reorder_level
"""

REORDER_GAP_RANKING = f"""
SELECT *, reorder_level - current_stock AS gap,
    row_number() OVER (ORDER BY current_stock - reorder_level, label) AS position
FROM (
    SELECT location_name || ' - ' || product_name AS label,
        sum(current_stock)::BIGINT AS current_stock, sum(reorder_level)::BIGINT AS reorder_level
    FROM ({REORDER_ALERT_REPORT})
    GROUP BY ALL)
"""

INVENTORY_AGING_DETAIL = f"""
SELECT inventory_id, product_name, category, location_name, current_stock, {_STOCK_VALUE} AS stock_value,
    (DATE '2025-08-31' - last_movement::DATE)::INTEGER AS days_in_inventory,
    CASE WHEN coalesce(days_in_inventory, -1) NOT BETWEEN 0 AND 180 THEN '180+ Days'
        WHEN days_in_inventory <= 60 THEN '0-060 Days'
        WHEN days_in_inventory <= 120 THEN '061-120 Days'
        ELSE '121-180 Days' END AS aging_bucket
FROM {_STOCK}
"""


def _bucket_units_sql(bucket_label: str) -> str:
    units = f"sum(current_stock) FILTER (aging_bucket = '{bucket_label}')"
    return f"coalesce({units}, if(grouping(product_name) = 1, 0, NULL))::BIGINT"


INVENTORY_AGING_REPORT = f"""
SELECT CASE WHEN grouping(category) = 1 THEN 'location'
        WHEN grouping(product_name) = 1 THEN 'category' ELSE 'product' END AS level,
    location_name, category, product_name,
    {_bucket_units_sql("0-060 Days")} AS days_0_60, {_bucket_units_sql("061-120 Days")} AS days_61_120,
    {_bucket_units_sql("121-180 Days")} AS days_121_180, {_bucket_units_sql("180+ Days")} AS days_over_180
FROM ({INVENTORY_AGING_DETAIL})
GROUP BY location_name, ROLLUP (category, product_name)
"""

AGING_BUCKET_TOTALS = f"""
SELECT aging_bucket, sum(current_stock)::BIGINT AS total_stock, sum(stock_value) AS total_value
FROM ({INVENTORY_AGING_DETAIL})
GROUP BY aging_bucket
"""

STOCK_VALUE_LOOKUP = f"""
SELECT product_id, location_id, if(inventory_id IS NULL, 0, {_STOCK_VALUE}) AS stock_value
FROM (SELECT DISTINCT product_id, from_location AS location_id FROM transfer_requests)
LEFT JOIN inventory_master USING (product_id, location_id)
"""

EXECUTIVE_INVENTORY_KPIS = f"""
SELECT CASE WHEN grouping(country) = 1 THEN 'total'
        WHEN grouping(location_id) = 1 THEN 'country' ELSE 'location' END AS level,
    country, location_id, count(*) AS stock_rows,
    coalesce(sum(current_stock), 0)::BIGINT AS units, coalesce(sum({_STOCK_VALUE}), 0) AS stock_value,
    count(*) FILTER (current_stock < reorder_level) AS below_reorder,
    count(*) FILTER (current_stock > max_stock_level) AS overstocked,
    count(*) FILTER (current_stock <= 0) AS out_of_stock
FROM inventory_master JOIN locations USING (location_id)
GROUP BY ROLLUP (country, location_id)
"""

REPORT_PARAMETER_LISTS = """
WITH active AS (SELECT * FROM products WHERE coalesce(active_status, 'Y') = 'Y')
SELECT list_name,
    row_number() OVER (PARTITION BY list_name ORDER BY value NULLS LAST, value2) AS position,
    value, value2
FROM (
    SELECT 'month_country' AS list_name, performance_month AS value, country AS value2
    FROM supplier_performance JOIN suppliers USING (supplier_id)
    UNION SELECT 'category', category, NULL FROM active
    UNION SELECT 'product', product_name, NULL FROM active
    UNION SELECT 'location', location_name, NULL FROM locations
    UNION SELECT 'stocked_location', location_name, NULL
    FROM locations SEMI JOIN inventory_master USING (location_id)
    UNION SELECT 'movement_date', strftime(last_movement, '%Y-%m-%d %H:%M:%S'), NULL
    FROM inventory_master)
"""
