"""DuckDB SQL queries for data integrity, with the rules hardcoded rather than looked up."""

from stockwright.plans.shared_sql import records

_YES_OR_NO = "IN ('Y', 'N')"

# Maps (table, ID column) to per-column rules: a maximum length or a SQL check condition.
_MASTER_RULES = {
    ("products", "product_id"): {
        "product_id": 20,
        "product_name": 100,
        "category": 30,
        "unit_cost": ">= 0",
        "weight_kg": "> 0",
        "automotive_grade": _YES_OR_NO,
        "active_status": _YES_OR_NO,
    },
    ("locations", "location_id"): {
        "location_id": 20,
        "location_name": 100,
        "location_type": "IN ('PLANT', 'WAREHOUSE', 'RND_LAB')",
        "country": 50,
        "specialization": 100,
        "capacity": ">= 0",
        "active_status": _YES_OR_NO,
    },
    ("suppliers", "supplier_id"): {
        "supplier_id": 20,
        "supplier_name": 100,
        "country": 50,
        "supplier_type": "IN ('OEM', 'AFTERMARKET')",
        "quality_rating": "BETWEEN 1 AND 5",
        "lead_time_days": ">= 0",
        "payment_terms": 30,
        "certification": 50,
        "active_status": _YES_OR_NO,
    },
    ("inventory_master", "inventory_id"): {
        "inventory_id": 20,
        "product_id": 20,
        "location_id": 20,
        "current_stock": ">= 0",
        "reorder_level": ">= 0",
        "max_stock_level": ">= 0",
        "safety_stock": ">= 0",
        "unit_cost": ">= 0",
    },
}
_MOVEMENT_RULES = {
    ("inventory_transactions", "transaction_id"): {
        "transaction_id": 20,
        "product_id": 20,
        "location_id": 20,
        "transaction_type": "IN ('RECEIPT', 'ISSUE', 'TRANSFER')",
        "quantity": "<> 0",
        "unit_cost": ">= 0",
        "reference_no": 30,
        "created_by": 50,
    },
    ("purchase_orders", "po_number"): {
        "po_number": 20,
        "supplier_id": 20,
        "total_amount": ">= 0",
        "order_status": "IN ('PENDING', 'DELIVERED', 'CANCELLED')",
        "created_by": 50,
    },
    ("po_line_items", "line_id"): {
        "line_id": 20,
        "po_number": 20,
        "product_id": 20,
        "quantity": "> 0",
        "unit_price": "> 0",
    },
    ("supplier_performance", "performance_id"): {
        "performance_id": 20,
        "supplier_id": 20,
        "po_number": 20,
        "quality_rating": "BETWEEN 1 AND 5",
        "qty_delivered": ">= 0",
        "qty_rejected": ">= 0",
        "performance_month": 7,
    },
}
_REQUIRED_MOVEMENT_COLUMNS = (
    "product_id",
    "location_id",
    "transaction_type",
    "quantity",
    "transaction_date",
    "created_by",
)


def _build_violation_query(
    table: str, id_column: str, column: str, rule: int | str | None
) -> str:
    if rule is None:
        rule_type = "not_null"
        violation_condition = f"{column} IS NULL"
    elif isinstance(rule, int):
        rule_type = "length"
        violation_condition = f"length({column}) > {rule}"
    else:
        rule_type = "check"
        violation_condition = f"NOT ({column} {rule})"
    return f"""
    SELECT '{table}' AS table_name, {id_column} AS row_id, '{column}' AS column_name, '{rule_type}' AS rule
    FROM {table} WHERE {violation_condition}"""


def _build_violation_queries(rules_by_table: dict) -> list[str]:
    return [
        _build_violation_query(*table, *rule)
        for table, rules in rules_by_table.items()
        for rule in rules.items()
    ]


MASTER_RULE_VIOLATIONS = f"""
SELECT * EXCLUDE (rule) FROM ({" UNION ".join(_build_violation_queries(_MASTER_RULES))})
"""

MOVEMENT_RULE_VIOLATIONS = " UNION ".join(
    _build_violation_queries(_MOVEMENT_RULES)
    + [
        _build_violation_query("inventory_transactions", "transaction_id", column, None)
        for column in _REQUIRED_MOVEMENT_COLUMNS
    ]
)

FOREIGN_KEY_ORPHANS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_value,
        count(*) AS row_count
    FROM {table}
    WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT #1 FROM {parent_table})
    GROUP BY {column}"""
    for table, column, parent_table in [
        ("inventory_master", "product_id", "products"),
        ("inventory_master", "location_id", "locations"),
        ("inventory_transactions", "product_id", "products"),
        ("inventory_transactions", "location_id", "locations"),
        ("purchase_orders", "supplier_id", "suppliers"),
        ("po_line_items", "po_number", "purchase_orders"),
        ("po_line_items", "product_id", "products"),
        ("supplier_performance", "supplier_id", "suppliers"),
        ("supplier_performance", "po_number", "purchase_orders"),
        ("transfer_requests", "product_id", "products"),
        ("transfer_requests", "from_location", "locations"),
        ("transfer_requests", "to_location", "locations"),
    ]
)

DUPLICATE_KEYS = f"""
SELECT key_name, parts[1] AS key1, parts[2] AS key2, parts[3] AS key3, count(*) AS row_count
FROM (
    SELECT 'transaction_id' AS key_name, [transaction_id] AS parts FROM inventory_transactions
    UNION ALL
    SELECT 'delivery', [supplier_id, po_number, delivery_date::VARCHAR] FROM supplier_performance
    UNION ALL SELECT 'product_id', f[1:1] FROM {records("products")} WHERE len(f) = 9
    UNION ALL SELECT 'inventory_id', f[1:1] FROM {records("inventory")} WHERE len(f) = 9
    UNION ALL SELECT 'inventory_pair', f[2:3] FROM {records("inventory")} WHERE len(f) = 9)
WHERE list_count(parts) = len(parts)
GROUP BY ALL
HAVING count(*) > 1
"""


def _rewritten_count_sql(table: str) -> str:
    return f"if(status = 'renamed', (SELECT count(*) FROM {table} WHERE product_id = old_id), 0)"


PRODUCT_REKEY_JOB = f"""
SELECT *, {_rewritten_count_sql("inventory_master")} AS inventory_rows,
    {_rewritten_count_sql("inventory_transactions")} AS transaction_rows,
    {_rewritten_count_sql("po_line_items")} AS line_rows
FROM (
    SELECT product_id AS old_id, replace(product_id, '/', 'I') AS new_id,
        if(count(*) OVER (PARTITION BY new_id) = 1, 'renamed', 'refused') AS status
    FROM products)
WHERE old_id <> new_id
"""

PRODUCT_CASCADE_DELETE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, count(*) AS rows_before, count(retired) AS rows_deleted,
        rows_before - rows_deleted AS rows_after
    FROM {table}
    LEFT JOIN (SELECT product_id, true AS retired FROM products WHERE active_status = 'N')
        USING (product_id)"""
    for table in (
        "products",
        "inventory_master",
        "inventory_transactions",
        "po_line_items",
    )
)
