"""DuckDB SQL for the replenishment queries."""

from stockwright.plans.shared_sql import DEMAND_UNITS, LEAD_TIMES, MOVEMENTS, money_sql


def _daily_demand_sql(start_date: str) -> str:
    return f"""
    SELECT product_id, location_id, transaction_date::DATE AS demand_date,
        sum({DEMAND_UNITS})::BIGINT AS qty_out
    FROM {MOVEMENTS}
    WHERE product_id IS NOT NULL AND location_id IS NOT NULL AND transaction_date >= '{start_date}'
    GROUP BY ALL"""


def _stock_with_demand_sql(start_date: str) -> str:
    return f"""
    SELECT i.*, count(qty_out) AS active_days, coalesce(avg(qty_out), 0) AS avg_daily,
        coalesce(stddev_samp(qty_out), 0) AS sd_daily
    FROM inventory_master i LEFT JOIN ({_daily_demand_sql(start_date)}) USING (product_id, location_id)
    GROUP BY ALL"""


def reorder_points(start_date: str = "2025-06-02", factor: float = 1.65) -> str:
    return f"""
    SELECT *, coalesce(current_stock <= new_level, false) AS alert
    FROM (
        SELECT *, CASE WHEN uncapped IS NOT NULL THEN
            least(uncapped, ceil(coalesce(max_stock_level, uncapped) * 0.9))::BIGINT
            END AS new_level
        FROM (
            SELECT s.*, coalesce(mean_days, 14) AS lead_time,
                CASE WHEN lead_time >= 0 THEN ceil(round(
                    avg_daily * lead_time + {factor} * sd_daily * sqrt(lead_time), 6))::BIGINT
                END AS uncapped
            FROM ({_stock_with_demand_sql(start_date)}) s LEFT JOIN {LEAD_TIMES} USING (product_id)))"""


REORDER_POINTS = f"({reorder_points()})"

DAILY_DEMAND = _daily_demand_sql("2025-06-02")

DEMAND_STATISTICS = f"""
SELECT product_id, location_id, active_days, avg_daily, sd_daily
FROM ({_stock_with_demand_sql("2025-06-02")})
"""

PRODUCT_LEAD_TIMES = f"""
SELECT product_id, coalesce(line_count, 0) AS line_count, coalesce(mean_days, 14) AS lead_time
FROM products LEFT JOIN {LEAD_TIMES} USING (product_id)
"""

NIGHTLY_REORDER_RECALC = f"""
SELECT product_id, location_id, avg_daily, sd_daily, lead_time, reorder_level AS old_level,
    new_level, alert
FROM {REORDER_POINTS}
"""

# The alert log, excluding the ID and user columns.
REORDER_ALERTS = f"""
SELECT product_id, location_id, current_stock, new_level AS reorder_level,
    TIMESTAMP '2025-08-31 02:00:00' AS alerted_on
FROM {REORDER_POINTS}
WHERE alert
"""

REORDER_SPOT_RECALC = f"""
SELECT product_id, location_id, new_level, alert
FROM ({reorder_points("2025-05-03", 2.33)}) p
WHERE EXISTS (
    SELECT 1 FROM transfer_requests r
    WHERE r.product_id = p.product_id AND r.to_location = p.location_id)
"""

MORNING_REORDER_CHECK = """
SELECT product_id, location_id, product_name, location_name, current_stock, reorder_level,
    format('Product: {} - {} at Location: {} - {} needs replenishment. '
        || 'Current stock: {}, Reorder level: {}',
        product_id, product_name, location_id, location_name, current_stock, reorder_level
    ) AS message
FROM inventory_master JOIN products USING (product_id) JOIN locations USING (location_id)
WHERE current_stock <= reorder_level
"""

DAILY_SCHEDULE_RUN = f"""
SELECT location_id, count(inventory_id) AS pairs,
    count(*) FILTER (new_level IS NOT NULL AND new_level IS DISTINCT FROM reorder_level)
        AS levels_changed,
    count(*) FILTER (alert) AS alerts,
    count(product_name) FILTER (current_stock <= coalesce(new_level, reorder_level)) AS low_stock
FROM locations LEFT JOIN {REORDER_POINTS} USING (location_id) LEFT JOIN products USING (product_id)
GROUP BY location_id
"""

SERVICE_LEVEL_COMPARISON = " UNION ALL ".join(
    f"""
    SELECT {service_level}::DECIMAL(4, 3) AS service_level, location_id,
        coalesce(sum(new_level), 0)::BIGINT AS total_level,
        coalesce(sum({money_sql("new_level", "unit_cost")}), 0) AS level_value,
        count(*) FILTER (alert) AS alerts
    FROM ({reorder_points(factor=z_score)})
    GROUP BY location_id"""
    for service_level, z_score in [
        (0.85, 1.04),
        (0.9, 1.28),
        (0.95, 1.65),
        (0.975, 1.96),
        (0.99, 2.33),
        (0.995, 2.58),
        (0.999, 3.09),
    ]
)

STOCKOUT_RISK = f"""
SELECT product_id, location_id, outflow,
    90 * greatest(current_stock, 0) / outflow AS days_of_cover,
    coalesce(mean_days, 14) AS lead_time, days_of_cover < lead_time AS at_risk
FROM inventory_master
JOIN (
    SELECT product_id, location_id, sum({DEMAND_UNITS})::BIGINT AS outflow
    FROM {MOVEMENTS}
    WHERE transaction_date::DATE BETWEEN '2025-06-03' AND '2025-08-31'
    GROUP BY ALL) USING (product_id, location_id)
LEFT JOIN {LEAD_TIMES} USING (product_id)
WHERE current_stock IS NOT NULL AND outflow > 0
"""

REBALANCE_SUGGESTIONS = """
WITH amounts AS (
    SELECT product_id, location_id,
        current_stock - greatest(reorder_level, safety_stock) AS surplus,
        least(reorder_level, max_stock_level) - current_stock AS shortfall
    FROM inventory_master
    WHERE reorder_level IS NOT NULL),
donors AS (
    SELECT *, sum(surplus) OVER (PARTITION BY product_id ORDER BY surplus DESC, location_id) AS upto
    FROM amounts WHERE surplus > 0),
receivers AS (
    SELECT *,
        sum(shortfall) OVER (PARTITION BY product_id ORDER BY shortfall DESC, location_id) AS upto
    FROM amounts WHERE shortfall > 0)
SELECT product_id, d.location_id AS from_location, r.location_id AS to_location,
    (least(d.upto, r.upto) - greatest(d.upto - d.surplus, r.upto - r.shortfall))::BIGINT AS quantity
FROM donors d JOIN receivers r USING (product_id)
WHERE quantity > 0
"""

STOCK_SHARING_POOLS = """
WITH RECURSIVE legs AS (
    SELECT DISTINCT inventory_id, product_id, reference_no
    FROM inventory_transactions JOIN inventory_master USING (product_id, location_id)
    WHERE transaction_type = 'TRANSFER'),
links AS (
    SELECT DISTINCT x.inventory_id AS here, y.inventory_id AS there
    FROM legs x JOIN legs y USING (product_id, reference_no)),
reach AS (
    SELECT inventory_id, inventory_id AS reached FROM inventory_master
    UNION
    SELECT inventory_id, there FROM reach JOIN links ON here = reached)
SELECT inventory_id, pool_id, count(*) OVER pool AS pool_size,
    coalesce(sum(current_stock - reorder_level) OVER pool, 0)::BIGINT AS pool_headroom
FROM inventory_master
JOIN (SELECT inventory_id, min(reached) AS pool_id FROM reach GROUP BY ALL) USING (inventory_id)
WINDOW pool AS (PARTITION BY pool_id)
"""
