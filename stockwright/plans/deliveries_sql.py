"""DuckDB SQL reference implementations of the delivery import queries."""

from stockwright.plans.shared_sql import day, number, zero_pad_sql, records
from stockwright.plans.suppliers_sql import SUPPLIER_SCORES, supplier_scores_sql
from stockwright.schemas import DELIVERY_TEXT_COLUMNS

_RECORDS = records("deliveries", "file_name GLOB 'Supplier_*.csv'")

_FIELDS = ", ".join(
    f"f[{n}] AS {name}" for n, name in enumerate(DELIVERY_TEXT_COLUMNS, start=1)
)

TYPED_FIELDS = f"""
    {day("delivery_date_txt")} AS delivery_date, {day("promised_date_txt")} AS promised_date,
    {number("quality_rating_txt", 2, 1)} AS quality_rating,
    ({number("qty_delivered_txt", 10, 0)})::BIGINT AS qty_delivered,
    ({number("qty_rejected_txt", 10, 0)})::BIGINT AS qty_rejected"""

VALIDATION_CASES = """
    WHEN po_number IS NULL OR po_number NOT IN (SELECT po_number FROM purchase_orders)
    THEN 'UNKNOWN_PO'
    WHEN supplier_id IS NULL OR supplier_id NOT IN (SELECT supplier_id FROM suppliers)
    THEN 'UNKNOWN_SUPPLIER'
    WHEN delivery_date IS NULL OR promised_date IS NULL THEN 'BAD_DATE'
    WHEN (quality_rating_txt IS NOT NULL AND coalesce(quality_rating, 0) NOT BETWEEN 1 AND 5)
        OR (qty_delivered_txt IS NOT NULL AND coalesce(qty_delivered, -1) < 0)
        OR (qty_rejected_txt IS NOT NULL AND coalesce(qty_rejected, -1) < 0) THEN 'BAD_NUMBER'"""

_VALIDATED_RECORDS = f"""(
    SELECT *, CASE WHEN len(f) <> 9 THEN 'BAD_LAYOUT'
        WHEN longest > 20 OR length(f[9]) > 10 THEN 'TOO_LONG' {VALIDATION_CASES} END AS err_code
    FROM (SELECT *, {TYPED_FIELDS} FROM (SELECT *, {_FIELDS} FROM {_RECORDS})))"""


def _merge_sql(source: str, dedup_order: str) -> str:
    merged_columns = ", ".join(
        f"if(w.supplier_id IS NULL, s.{name}, w.{name}) AS {name}"
        for name in ("promised_date", "quality_rating", "qty_delivered", "qty_rejected")
    )
    return f"""
    SELECT s.performance_id AS stored_id, supplier_id, po_number, delivery_date, {merged_columns},
        coalesce(strftime(w.delivery_date, '%Y-%m'), s.performance_month) AS performance_month,
        CASE WHEN w.supplier_id IS NULL THEN 'kept'
            WHEN s.supplier_id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM supplier_performance s
    FULL JOIN (
        SELECT * FROM {source}
        WHERE err_code IS NULL
        QUALIFY row_number() OVER (
            PARTITION BY supplier_id, po_number, delivery_date ORDER BY {dedup_order}) = 1
    ) w USING (supplier_id, po_number, delivery_date)"""


DELIVERY_FILE_SCAN = f"""
SELECT file_name, line_no, well_formed, {_FIELDS}, if(well_formed, NULL, raw_line) AS raw_line
FROM (
    SELECT file_name, line_no, raw_line, len(r.f) = 9 AND longest <= 50 AS well_formed,
        if(well_formed, r.f, NULL) AS f
    FROM {_RECORDS} r)
"""

DELIVERY_FILE_CONTROL_TOTALS = f"""
SELECT file_name, count(*) AS records, count(err_code) AS refused,
    count(*) FILTER (err_code IS NULL AND age > 1) AS superseded,
    count(*) FILTER (err_code IS NULL AND age = 1) AS merged
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY err_code, supplier_id, po_number, delivery_date
        ORDER BY file_name DESC, line_no DESC) AS age
    FROM {_VALIDATED_RECORDS})
GROUP BY file_name
"""

SUPPLIER_DELIVERY_IMPORT = _merge_sql(
    _VALIDATED_RECORDS, "file_name DESC, line_no DESC"
)

IMPORT_AND_RESCORE_SUPPLIERS = f"""
SELECT supplier_id, coalesce(b.deliveries, 0) AS deliveries_before,
    a.deliveries AS deliveries_after, b.avg_score AS score_before, a.avg_score AS score_after,
    a.category <> coalesce(b.category, 'Poor performance, review supplier relationship')
        AS category_changed
FROM {supplier_scores_sql(f"({SUPPLIER_DELIVERY_IMPORT})")} a LEFT JOIN {SUPPLIER_SCORES} b USING (supplier_id)
"""

# The error log without its free-text message.
REFUSED_DELIVERY_RECORDS = f"""
SELECT file_name, line_no, err_code, raw_line FROM {_VALIDATED_RECORDS} WHERE err_code IS NOT NULL
"""

DELIVERY_STAGING_APPEND = f"""
SELECT * FROM stg_supplier_delivery WHERE batch_id IS DISTINCT FROM 'SD_20250915020000'
UNION ALL
SELECT 'SD_20250915020000', {_FIELDS}, TIMESTAMP '2025-09-15 02:00:00'
FROM {_VALIDATED_RECORDS}
WHERE (err_code IS NULL OR err_code IN ('BAD_DATE', 'BAD_NUMBER'))
    AND length(f[4]) = 10 AND length(f[5]) = 10
"""

STAGING_PURGE = """
SELECT * FROM stg_supplier_delivery
WHERE batch_id IS NULL OR batch_id < (SELECT max(batch_id) FROM stg_supplier_delivery)
    OR (regexp_full_match(delivery_date_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND regexp_full_match(promised_date_txt, '[0-9]{4}-[0-9]{2}-[0-9]{2}'))
"""

STAGED_DELIVERY_TYPING = f"""
SELECT batch_id, performance_id, supplier_id, po_number, {TYPED_FIELDS},
    strftime(delivery_date, '%Y-%m') AS performance_month
FROM stg_supplier_delivery
"""

STAGED_DELIVERY_MERGE = _merge_sql(
    f"""(
    SELECT *, CASE WHEN batch_id IS NULL THEN 'NO_BATCH' {VALIDATION_CASES} END AS err_code
    FROM (SELECT *, {TYPED_FIELDS} FROM stg_supplier_delivery))""",
    """batch_id DESC, performance_id DESC NULLS LAST, promised_date DESC,
    quality_rating DESC NULLS LAST, qty_delivered DESC NULLS LAST, qty_rejected DESC NULLS LAST""",
)

PERFORMANCE_ID_ASSIGNMENT = f"""
WITH used AS (
    SELECT coalesce(
        max(try_cast(right(regexp_extract(performance_id, '[0-9]*$'), 18) AS BIGINT)), 0)
    FROM (FROM supplier_performance UNION ALL BY NAME FROM stg_supplier_delivery))
SELECT *, 'PERF-' || {zero_pad_sql("(FROM used) + row_number() OVER in_order", 10)} AS performance_id
FROM (
    SELECT DISTINCT supplier_id, po_number, delivery_date_txt
    FROM stg_supplier_delivery
    WHERE trim(coalesce(performance_id, ''), ' ') = ''
        AND supplier_id IS NOT NULL AND po_number IS NOT NULL AND delivery_date_txt IS NOT NULL)
WINDOW in_order AS (ORDER BY supplier_id, po_number, delivery_date_txt)
"""
