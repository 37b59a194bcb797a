"""DuckDB SQL for the stock control queries. Ordered feeds are replayed one record at a time."""

from stockwright.plans.shared_sql import (
    MOVEMENTS,
    STOCK_EFFECT,
    money_sql,
    zero_pad_sql,
)

_REQUESTS = """(
    SELECT r.*, s.inventory_id AS source_id, d.inventory_id AS destination_id,
        s.current_stock AS source_opening, d.current_stock AS destination_opening,
        s.safety_stock, d.max_stock_level,
        row_number() OVER (PARTITION BY r.product_id ORDER BY request_seq) AS turn
    FROM transfer_requests r
    LEFT JOIN inventory_master s ON s.product_id = r.product_id AND s.location_id = from_location
    LEFT JOIN inventory_master d ON d.product_id = r.product_id AND d.location_id = to_location)"""


def _transfer_error_code_sql(source_stock: str, destination_stock: str) -> str:
    return f"""CASE
        WHEN source_id IS NULL THEN -20003
        WHEN {source_stock} - quantity < safety_stock THEN -20001
        WHEN destination_id IS NULL THEN -20002
        WHEN {destination_stock} + quantity > max_stock_level THEN -20004
        WHEN quantity IS NULL OR quantity < 0 OR quantity > {source_stock} THEN -2290
        ELSE 0 END"""


def _stock(side: str) -> str:
    net_units = f"list_sum([b.units FOR b IN bookings IF b.id = {side}_id])"
    return f"({side}_opening + coalesce({net_units}, 0))::BIGINT"


# Each recursive step accumulates the debits and credits applied to its product so far.
_TRANSFER_OUTCOMES = f"""(
    WITH RECURSIVE requests AS MATERIALIZED {_REQUESTS},
    steps AS (
        SELECT DISTINCT product_id AS product, 0::BIGINT AS step, NULL::BIGINT AS seq,
            NULL::INTEGER AS error_code, []::STRUCT(id VARCHAR, units BIGINT)[] AS bookings
        FROM requests
        UNION ALL
        SELECT product, turn, request_seq, code, CASE WHEN code <> 0 THEN bookings ELSE bookings
            || [{{id: source_id, units: -quantity}}, {{id: destination_id, units: quantity}}] END
        FROM (
            SELECT *, {_transfer_error_code_sql(_stock("source"), _stock("destination"))} AS code
            FROM steps JOIN requests
                ON product_id IS NOT DISTINCT FROM product AND turn = step + 1))
    SELECT requests.*, error_code, {_stock("source")} AS source_stock,
        {_stock("destination")} AS destination_stock
    FROM steps JOIN requests ON request_seq = seq)"""

_TRANSFER_LEGS = f"""(
    SELECT request_seq, requested_at, quantity, unnest([false, true]) AS inbound,
        unnest([source_id, destination_id]) AS inventory_id, unnest([-quantity, quantity]) AS units
    FROM {_TRANSFER_OUTCOMES}
    WHERE error_code = 0)"""

TRANSFER_PRECHECKS = f"""
SELECT request_seq, {_transfer_error_code_sql("source_opening", "destination_opening")} AS error_code,
    CASE error_code WHEN -20003 THEN 'NO_SOURCE' WHEN -20001 THEN 'BELOW_SAFETY'
        WHEN -20002 THEN 'NO_DESTINATION' WHEN -20004 THEN 'ABOVE_MAX'
        WHEN -2290 THEN 'CHECK_FAILED' END AS error_reason
FROM {_REQUESTS}
"""

STOCK_TRANSFER_JOB = f"""
SELECT request_seq, error_code, source_stock, destination_stock FROM {_TRANSFER_OUTCOMES}
"""

TRANSFER_LOG = f"""
SELECT 'TRAN-' || {zero_pad_sql("row_number() OVER (ORDER BY request_seq)", 3)} AS transfer_id,
    request_seq, product_id, from_location, to_location, quantity,
    requested_at AS transfer_date, 'COMPLETED' AS status, approved_by
FROM {_TRANSFER_OUTCOMES}
WHERE error_code = 0
"""

INVENTORY_AFTER_TRANSFERS = f"""
SELECT product_id, location_id,
    coalesce(sum(quantity) FILTER (inbound), 0)::BIGINT AS units_in,
    coalesce(sum(quantity) FILTER (NOT inbound), 0)::BIGINT AS units_out,
    (i.current_stock + coalesce(sum(units), 0))::BIGINT AS current_stock,
    coalesce(arg_max(requested_at, request_seq), i.last_movement) AS last_movement
FROM inventory_master i LEFT JOIN {_TRANSFER_LEGS} USING (inventory_id)
GROUP BY product_id, location_id, i.current_stock, i.last_movement
"""


def _row(
    stock_expr: str = "current_stock", last_movement_expr: str = "last_movement"
) -> str:
    return f"""struct_pack(product_id, location_id, current_stock := ({stock_expr})::BIGINT,
        reorder_level, max_stock_level, safety_stock, last_movement := {last_movement_expr}, unit_cost)"""


def _row_image_sql(row: str) -> str:
    trimmed_cost = f"regexp_replace({row}.unit_cost::VARCHAR, '[.]?0+$', '')"
    formatted_cost = f"regexp_replace({trimmed_cost}, '^(-?)0[.]', '\\1.')"
    return f"""CASE WHEN {row} IS NOT NULL THEN concat(
        'Product ID=', {row}.product_id, ', Location ID=', {row}.location_id,
        ', Current Stock=', {row}.current_stock, ', Reorder Level=', {row}.reorder_level,
        ', Max Stock Level=', {row}.max_stock_level, ', Safety Stock=', {row}.safety_stock,
        ', Last Movement=', {row}.last_movement::DATE, ', Unit Cost=', {formatted_cost}) END"""


TRANSFER_AUDIT_TRAIL = f"""
SELECT 'AUD-' || {zero_pad_sql("row_number() OVER (ORDER BY request_seq, inbound)", 12)} AS audit_id,
    request_seq AS change_seq, 'INVENTORY_MASTER' AS table_name, 'UPDATE' AS operation_type,
    {_row_image_sql("old_row")} AS old_values, {_row_image_sql("new_row")} AS new_values,
    requested_at AS change_date
FROM (
    SELECT *, {_row("balance - units", "moved_before")} AS old_row,
        {_row("balance", "requested_at")} AS new_row
    FROM (
        SELECT *, current_stock + sum(units) OVER legs AS balance,
            coalesce(lag(requested_at) OVER legs, last_movement) AS moved_before
        FROM {_TRANSFER_LEGS} JOIN inventory_master USING (inventory_id)
        WINDOW legs AS (PARTITION BY inventory_id ORDER BY request_seq, inbound)))
"""


def validate_movements_sql(movements: str) -> str:
    return f"""(
    SELECT t.*, inventory_id, current_stock + {STOCK_EFFECT} AS new_stock,
        CASE
            WHEN inventory_id IS NULL THEN -1403
            WHEN coalesce(transaction_type, '') NOT IN ('RECEIPT', 'ISSUE', 'TRANSFER') THEN -20001
            WHEN new_stock < 0 THEN -20002
            WHEN new_stock > max_stock_level THEN -20003
            WHEN transaction_type <> 'RECEIPT' AND new_stock < safety_stock THEN -20004
            WHEN coalesce(quantity, 0) = 0 OR t.unit_cost < 0 OR transaction_date IS NULL
                OR created_by IS NULL THEN -2290
            ELSE 0 END AS error_code
    FROM {movements} t LEFT JOIN inventory_master USING (product_id, location_id))"""


VALIDATED_MOVEMENTS = validate_movements_sql(MOVEMENTS)

TRANSACTION_POSTING_JOB = (
    f"SELECT transaction_id, new_stock, error_code FROM {VALIDATED_MOVEMENTS}"
)

LAST_MOVEMENT_REFRESH = f"""
SELECT inventory_id, coalesce(passed, 0) AS accepted, current_stock,
    if(passed > 0, TIMESTAMP '2025-09-15 02:00:00', last_movement) AS last_movement
FROM inventory_master
LEFT JOIN (
    SELECT inventory_id, count(*) AS passed FROM {VALIDATED_MOVEMENTS} WHERE error_code = 0 GROUP BY ALL
) USING (inventory_id)
"""

# Step 0 is the stored row for each ID; each later step holds the row before and after one change.
_CHANGE_STEPS = f"""(
    WITH RECURSIVE feed AS MATERIALIZED (
        SELECT *, {_row()} AS offered,
            row_number() OVER (PARTITION BY inventory_id ORDER BY change_seq) AS turn
        FROM (SELECT DISTINCT * FROM inventory_changes WHERE inventory_id IS NOT NULL)),
    steps AS (
        SELECT inventory_id AS id, 0::BIGINT AS step, false AS applied, stored AS old_row,
            stored AS new_row
        FROM (SELECT inventory_id, {_row()} AS stored FROM inventory_master)
        FULL JOIN (SELECT DISTINCT inventory_id FROM feed) USING (inventory_id)
        UNION ALL
        SELECT id, turn, fits, new_row,
            CASE WHEN NOT fits THEN new_row WHEN operation_type <> 'DELETE' THEN offered END
        FROM (
            SELECT *, CASE WHEN operation_type = 'INSERT' THEN new_row IS NULL
                WHEN operation_type IN ('UPDATE', 'DELETE') THEN new_row IS NOT NULL
                ELSE false END AS fits
            FROM steps JOIN feed ON inventory_id = id AND turn = step + 1))
    SELECT steps.*, change_seq, operation_type, changed_by, changed_at
    FROM steps LEFT JOIN feed ON inventory_id = id AND turn = step)"""

INVENTORY_CHANGE_JOB = f"""
SELECT id AS inventory_id, unnest(new_row), applied_changes
FROM (
    SELECT *, count(*) FILTER (applied) OVER (PARTITION BY id) AS applied_changes
    FROM {_CHANGE_STEPS}
    QUALIFY step = max(step) OVER (PARTITION BY id))
WHERE new_row IS NOT NULL
"""

INVENTORY_AUDIT_TRAIL = f"""
SELECT 'AUD-' || {zero_pad_sql("row_number() OVER (ORDER BY change_seq)", 12)} AS audit_id, change_seq,
    'INVENTORY_MASTER' AS table_name, operation_type, {_row_image_sql("old_row")} AS old_values,
    {_row_image_sql("new_row")} AS new_values, changed_by, changed_at AS change_date
FROM {_CHANGE_STEPS}
WHERE applied
"""

NEWEST_INVENTORY_CHANGES = """
SELECT operation_type,
    (row_number() OVER (PARTITION BY operation_type ORDER BY changed_at DESC, change_seq DESC)
    )::INTEGER AS position,
    change_seq, inventory_id, current_stock, changed_by, changed_at
FROM (SELECT DISTINCT * FROM inventory_changes)
WHERE operation_type IN ('INSERT', 'UPDATE', 'DELETE')
QUALIFY position <= 100
"""

DAILY_STOCK_SNAPSHOTS = f"""
SELECT snapshot_date, new_row.location_id AS location_id, count(*) AS stock_rows,
    coalesce(sum(new_row.current_stock), 0)::BIGINT AS units,
    coalesce(sum({money_sql("new_row.current_stock", "new_row.unit_cost")}), 0) AS stock_value
FROM (
    SELECT snapshot_date, new_row
    FROM (SELECT DISTINCT changed_at::DATE AS snapshot_date FROM inventory_changes)
    JOIN {_CHANGE_STEPS} ON step = 0 OR (applied AND changed_at::DATE <= snapshot_date)
    QUALIFY step = max(step) OVER (PARTITION BY snapshot_date, id))
WHERE new_row IS NOT NULL
GROUP BY ALL
"""
