"""DuckDB SQL fragments shared across queries."""

MOVEMENTS = "(SELECT DISTINCT * FROM inventory_transactions)"

DEMAND_UNITS = """coalesce(CASE
    WHEN transaction_type = 'ISSUE' OR (transaction_type = 'TRANSFER' AND quantity < 0)
    THEN abs(quantity) END, 0)"""

STOCK_EFFECT = """CASE
    WHEN transaction_type = 'ISSUE' THEN -abs(quantity)
    WHEN transaction_type IN ('RECEIPT', 'TRANSFER') THEN quantity END"""

LEAD_TIMES = """(
    SELECT product_id, count(*) AS line_count, avg(actual_date - order_date) AS mean_days
    FROM po_line_items JOIN purchase_orders USING (po_number)
    WHERE order_status = 'DELIVERED' AND actual_date IS NOT NULL
    GROUP BY product_id)"""


def money_sql(units: str, unit_cost: str) -> str:
    return f"(({units})::DECIMAL(20, 0) * {unit_cost})::DECIMAL(38, 2)"


def round_half_up_sql(expr: str) -> str:
    """Build SQL that rounds half up to two decimal places after removing floating-point error."""
    return f"round(({expr})::DECIMAL(30, 10), 2)::DECIMAL(18, 2)"


def zero_pad_sql(expr: str, width: int) -> str:
    return f"printf('%0{width}d', ({expr})::BIGINT)"


def records(folder: str, condition: str = "true") -> str:
    """Build a subquery of a folder's CSV records, with their fields in the list column ``f``."""
    return f"""(
    SELECT file_name, line_no, raw_line,
        [nullif(x, '') FOR x IN string_split(raw_line, ',')] AS f,
        list_max([length(x) FOR x IN string_split(raw_line, ',')]) AS longest
    FROM (
        SELECT *, regexp_replace(line_text, '\\r$', '') AS raw_line
        FROM inbound_file_lines
        WHERE folder = '{folder}' AND line_no > 1 AND {condition})
    WHERE raw_line <> '')"""


def number(expr: str, precision: int, scale: int) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+(\\.[0-9]+)? *')
        THEN try_cast(round(try_cast(trim({expr}) AS DECIMAL(38, 20)), {scale})
            AS DECIMAL({precision}, {scale})) END"""


def day(
    expr: str,
    pattern: str = "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    date_format: str = "%Y-%m-%d",
) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '{pattern}') AND NOT contains({expr}, '0000')
        THEN try_strptime({expr}, '{date_format}')::DATE END"""
