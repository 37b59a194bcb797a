"""DuckDB SQL queries for the product, inventory, purchase order and master data files."""

from stockwright.plans.shared_sql import day, number, records


def _parse_us_date(expr: str) -> str:
    return day(expr, "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "%m/%d/%Y")


def _load_verdicts_sql(
    folder: str,
    field_count: int,
    casts: dict[int, str],
    required_fields: list[int],
    orphan_condition: str = "false",
) -> str:
    cast_failed = " OR ".join(
        f"(f[{n}] IS NOT NULL AND {expr} IS NULL)" for n, expr in casts.items()
    )
    missing_required = " OR ".join(f"f[{n}] IS NULL" for n in required_fields)
    return f"""(
    SELECT '{folder}' AS folder, file_name, line_no, f[1] AS record_id, f,
        coalesce(fault, if(
            row_number() OVER (PARTITION BY f[1], fault ORDER BY file_name, line_no) = 1,
            'LOADED', 'DUPLICATE_KEY')) AS verdict
    FROM (
        SELECT *, CASE WHEN len(f) <> {field_count} THEN 'BAD_LAYOUT' WHEN {cast_failed} THEN 'BAD_VALUE'
            WHEN {missing_required} THEN 'MISSING_VALUE' WHEN {orphan_condition} THEN 'UNKNOWN_PARENT' END AS fault
        FROM {records(folder)}))"""


def _missing_parent_sql(field_index: int, parent_table: str) -> str:
    return f"f[{field_index}] NOT IN (SELECT record_id FROM {parent_table} WHERE verdict = 'LOADED')"


_LOCATION_CASTS = {6: number("f[6]", 10, 0)}
_SUPPLIER_CASTS = {5: number("f[5]", 2, 1), 6: number("f[6]", 5, 0)}
_PRODUCT_CASTS = {
    4: number("f[4]", 10, 2),
    5: number("f[5]", 10, 3),
    8: day("f[8]"),
    9: day("f[9]"),
}
_STOCK_CASTS = {
    **{n: number(f"f[{n}]", 10, 0) for n in (4, 5, 6, 7)},
    8: day("f[8]", "[0-9]{2}-[0-9]{2}-[0-9]{4}", "%d-%m-%Y"),
    9: number("f[9]", 10, 2),
}
_ORDER_CASTS = {
    **{n: _parse_us_date(f"f[{n}]") for n in (3, 4, 5)},
    6: number("f[6]", 12, 2),
}
_ORDER_REQUIRED_FIELDS = [1, 2, 3, 4, 7, 8]
_UNKNOWN_PRODUCT_OR_LOCATION = (
    f"{_missing_parent_sql(2, 'items')} OR {_missing_parent_sql(3, 'sites')}"
)

INITIAL_TABLE_LOAD = f"""
WITH sites AS {_load_verdicts_sql("locations", 7, _LOCATION_CASTS, [1, 2, 3, 4])},
sellers AS {_load_verdicts_sql("suppliers", 9, _SUPPLIER_CASTS, [1, 2, 3, 4, 7, 8])},
items AS {_load_verdicts_sql("products", 9, _PRODUCT_CASTS, [1, 2, 3, 4, 5, 6, 8])},
stock AS {_load_verdicts_sql("inventory", 9, _STOCK_CASTS, [1, 2, 3], _UNKNOWN_PRODUCT_OR_LOCATION)},
bought AS
    {_load_verdicts_sql("purchase_orders", 8, _ORDER_CASTS, _ORDER_REQUIRED_FIELDS, _missing_parent_sql(2, "sellers"))}
SELECT * EXCLUDE (f)
FROM (
    FROM sites UNION ALL FROM sellers UNION ALL FROM items
    UNION ALL FROM stock UNION ALL FROM bought)
"""


def _merge_verdicts_sql(
    table: str,
    column_names: str,
    casts: dict[int, str],
    required_fields: list[int],
    violation_condition: str,
    orphan_condition: str = "false",
) -> str:
    columns = column_names.split()
    select_list = ", ".join(
        f"{casts.get(n, f'f[{n}]')} AS {name}" for n, name in enumerate(columns, 1)
    )
    changed_count_sql = " + ".join(
        f"(r.{name} IS DISTINCT FROM s.{name})::INT" for name in columns
    )
    return f"""(
    SELECT folder, file_name, line_no, record_id,
        CASE WHEN fault IS NOT NULL THEN fault
            WHEN row_number() OVER (
                PARTITION BY record_id, fault ORDER BY file_name DESC, line_no DESC) > 1
            THEN 'SUPERSEDED'
            WHEN s.{columns[0]} IS NULL THEN 'INSERTED'
            WHEN {changed_count_sql} = 0 THEN 'UNCHANGED' ELSE 'UPDATED' END AS verdict,
        {changed_count_sql} AS differing
    FROM (
        SELECT *, CASE WHEN reading NOT IN ('LOADED', 'DUPLICATE_KEY') THEN reading
            WHEN length(record_id) > 20 OR {violation_condition} THEN 'RULE_BROKEN'
            WHEN {orphan_condition} THEN 'UNKNOWN_PARENT' END AS fault
        FROM (
            SELECT folder, file_name, line_no, record_id, verdict AS reading, {select_list}
            FROM {_load_verdicts_sql(table, len(columns), casts, required_fields)})) r
    LEFT JOIN {table} s ON s.{columns[0]} = record_id)"""


_MERGED_LOCATIONS = _merge_verdicts_sql(
    "locations",
    "location_id location_name location_type country specialization capacity active_status",
    _LOCATION_CASTS,
    [1, 2, 3, 4],
    """length(location_name) > 100 OR location_type NOT IN ('PLANT', 'WAREHOUSE', 'RND_LAB')
    OR length(country) > 50 OR length(specialization) > 100 OR capacity < 0
    OR active_status NOT IN ('Y', 'N')""",
)
_MERGED_SUPPLIERS = _merge_verdicts_sql(
    "suppliers",
    """supplier_id supplier_name country supplier_type quality_rating lead_time_days payment_terms
    certification active_status""",
    _SUPPLIER_CASTS,
    [1, 2, 3, 4, 7, 8],
    """length(supplier_name) > 100 OR length(country) > 50
    OR supplier_type NOT IN ('OEM', 'AFTERMARKET') OR quality_rating NOT BETWEEN 1 AND 5
    OR lead_time_days < 0 OR length(payment_terms) > 30 OR length(certification) > 50
    OR active_status NOT IN ('Y', 'N')""",
)
_MERGED_PRODUCTS = _merge_verdicts_sql(
    "products",
    """product_id product_name category unit_cost weight_kg automotive_grade active_status
    created_date last_updated_date""",
    _PRODUCT_CASTS,
    [1, 2, 3, 4, 5, 6, 8],
    """length(product_name) > 100 OR length(category) > 30 OR unit_cost < 0 OR weight_kg <= 0
    OR automotive_grade NOT IN ('Y', 'N') OR active_status NOT IN ('Y', 'N')""",
)
_MERGED_ORDERS = _merge_verdicts_sql(
    "purchase_orders",
    """po_number supplier_id order_date expected_date actual_date total_amount order_status
    created_by""",
    _ORDER_CASTS,
    _ORDER_REQUIRED_FIELDS,
    """length(supplier_id) > 20 OR total_amount < 0 OR length(created_by) > 50
    OR order_status NOT IN ('PENDING', 'DELIVERED', 'CANCELLED')""",
    """supplier_id NOT IN (
        SELECT supplier_id FROM suppliers
        UNION SELECT record_id FROM sellers WHERE verdict = 'INSERTED')""",
)

MASTER_DATA_MERGE_JOB = f"""
WITH sellers AS {_MERGED_SUPPLIERS}
SELECT * EXCLUDE (differing), if(verdict = 'UPDATED', differing, NULL) AS changed_columns
FROM (
    FROM {_MERGED_LOCATIONS} UNION ALL FROM sellers
    UNION ALL FROM {_MERGED_PRODUCTS} UNION ALL FROM {_MERGED_ORDERS})
"""

PURCHASE_ORDER_FILE_LOAD = f"""
SELECT f[1] AS po_number, f[2] AS supplier_id, {_ORDER_CASTS[3]} AS order_date,
    {_ORDER_CASTS[4]} AS expected_date, {_ORDER_CASTS[5]} AS actual_date,
    {_ORDER_CASTS[6]} AS total_amount, f[7] AS order_status, f[8] AS created_by
FROM {_load_verdicts_sql("purchase_orders", 8, _ORDER_CASTS, _ORDER_REQUIRED_FIELDS)}
WHERE verdict IN ('LOADED', 'DUPLICATE_KEY') AND coalesce(total_amount, 0) >= 0
    AND order_status IN ('PENDING', 'DELIVERED', 'CANCELLED')
QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY file_name DESC, line_no DESC) = 1
"""

_PRODUCTS = f"""(
    SELECT *, {_PRODUCT_CASTS[4]} AS cost, {_PRODUCT_CASTS[5]} AS weight,
        {_PRODUCT_CASTS[8]} AS created_date,
        CASE WHEN len(f) <> 9 OR longest > 50 THEN 0
            WHEN trim(coalesce(f[1], ''), ' ') = '' THEN 1
            WHEN cost < 0 THEN 2
            WHEN coalesce(weight, 0) <= 0 THEN 3
            WHEN coalesce(f[6], '') NOT IN ('Y', 'N') THEN 4
            WHEN cost IS NULL OR created_date IS NULL THEN 0 END AS error_code
    FROM {records("products")})"""

PRODUCT_SUMMARY_JOB = f"""
SELECT nullif(trim(f[3], ' '), '') AS category, created_date,
    sum(weight)::DECIMAL(20, 3) AS total_weight,
    ((((sum(cost) * 200)::BIGINT + count(*)) // (2 * count(*))) * 0.01)::DECIMAL(10, 2)
        AS avg_unit_cost,
    count(*) AS total_products
FROM {_PRODUCTS}
WHERE error_code IS NULL
GROUP BY 1, 2
"""

CLEANSED_PRODUCTS = f"""
SELECT file_name, line_no, trim(f[1], ' ') AS product_id, f[2] AS product_name,
    nullif(trim(f[3], ' '), '') AS category, cost AS unit_cost, weight AS weight_kg,
    f[6] AS automotive_grade, f[7] AS active_status, created_date,
    {_PRODUCT_CASTS[9]} AS last_updated_date
FROM {_PRODUCTS}
WHERE error_code IS NULL
"""

PRODUCT_REJECTS = f"""
SELECT file_name, line_no, error_code,
    ['Unknown Error', 'Missing Product ID', 'Negative Unit Cost', 'Invalid or Missing Weight',
        'Invalid Automotive Grade'][error_code + 1] AS error_reason,
    raw_line
FROM {_PRODUCTS}
WHERE error_code IS NOT NULL
"""

INVENTORY_RECONCILIATION_JOB = f"""
SELECT file_name, line_no, g[1] AS inventory_id, g[2] AS product_id, g[3] AS location_id,
    if(usable, n[1] - n[4], NULL) AS variance,
    if(usable, if(n[1] < n[2], 'Y', 'N'), NULL) AS reorder_flag,
    if(usable, if(n[1] > n[3], 'Y', 'N'), NULL) AS overstock_flag,
    if(usable, if(abs(n[1] - n[4]) > 100, 'exception', 'normal'), 'rejected') AS route
FROM (
    SELECT *, coalesce(list_count(n) = 4, false) AS usable
    FROM (
        SELECT *, [
            if(regexp_full_match(x, ' *[+-]?[0-9]+ *'), try_cast(x AS INTEGER), NULL)::BIGINT
            FOR x IN g[4:7]] AS n
        FROM (
            SELECT *, if(len(f) = 9 AND longest <= 50, f, NULL) AS g
            FROM {records("inventory")})))
"""

STOCK_FILE_DIFFERENCES = f"""
SELECT product_id, location_id, counted_stock, current_stock AS book_stock,
    counted_stock - current_stock AS difference,
    CASE WHEN inventory_id IS NULL THEN 'not_in_table' WHEN counted_stock IS NULL THEN 'not_counted'
        WHEN difference IS NULL OR abs(difference) > 100 THEN 'exception' ELSE 'minor' END AS status
FROM (
    SELECT f[2] AS product_id, f[3] AS location_id, ({_STOCK_CASTS[4]})::BIGINT AS counted_stock
    FROM {records("inventory")}
    WHERE len(f) = 9 AND f[2] IS NOT NULL AND f[3] IS NOT NULL AND counted_stock IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY f[2], f[3] ORDER BY file_name DESC, line_no DESC) = 1)
FULL JOIN inventory_master USING (product_id, location_id)
WHERE difference IS DISTINCT FROM 0
"""
