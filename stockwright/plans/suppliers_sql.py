"""Supplier queries in DuckDB SQL."""

from stockwright.plans.shared_sql import round_half_up_sql

_ACCEPTANCE_RATE = "(qty_delivered - qty_rejected) / nullif(qty_delivered, 0)"

# The first day of performance_month, or null if it matches none of the three supported formats.
_PARSED_MONTH = """CASE
    WHEN regexp_full_match(performance_month, '[0-9]{4}-[0-9]{2}')
    THEN try_strptime(performance_month, '%Y-%m')
    WHEN regexp_full_match(performance_month, '[0-9]{2}/[0-9]{4}')
    THEN try_strptime(performance_month, '%m/%Y')
    WHEN regexp_full_match(performance_month, '[A-Z][a-z]{2}-[0-9]{2}')
    THEN try_strptime(replace(performance_month, '-', '-20'), '%b-%Y') END"""

_SCORED_DELIVERIES = f"""(
    SELECT d.*, supplier_name, supplier_type, country, {_PARSED_MONTH} AS booked,
        strftime(booked, '%Y-%m') AS month,
        if(qty_delivered > 0,
            100 * (qty_delivered - coalesce(qty_rejected, 0)) / qty_delivered, 0) AS quality_score,
        if(delivery_date <= promised_date, 100, 0) AS on_time_score
    FROM supplier_performance d JOIN suppliers USING (supplier_id))"""


def supplier_scores_sql(deliveries_table: str) -> str:
    """Build a subquery that scores and categorizes the known suppliers in a deliveries table."""
    score_expr = f"""8 * quality_rating + 30 * {_ACCEPTANCE_RATE} + CASE
        WHEN delivery_date - promised_date <= 0 THEN 30
        WHEN delivery_date - promised_date <= 2 THEN 24
        WHEN delivery_date - promised_date <= 5 THEN 15 ELSE 0 END"""
    return f"""(
    SELECT *, CASE
        WHEN avg_score BETWEEN 90 AND 100 THEN 'Excellent supplier, priority for future orders'
        WHEN avg_score BETWEEN 75 AND 89 THEN 'Good supplier, occasional checks needed'
        WHEN avg_score BETWEEN 60 AND 74 THEN 'Average performance, needs improvement plan'
        ELSE 'Poor performance, review supplier relationship' END AS category
    FROM suppliers
    JOIN (
        SELECT supplier_id, count(*) AS deliveries, {round_half_up_sql(f"avg({score_expr})")} AS avg_score
        FROM {deliveries_table}
        GROUP BY supplier_id) USING (supplier_id))"""


SUPPLIER_SCORES = supplier_scores_sql("supplier_performance")

SUPPLIER_SCORING_JOB = (
    f"SELECT supplier_id, supplier_name, avg_score, category FROM {SUPPLIER_SCORES}"
)

BEST_AND_WORST_SUPPLIERS = " UNION ALL ".join(
    f"""
    SELECT country, '{side}' AS side,
        (row_number() OVER (PARTITION BY country ORDER BY avg_score {direction}, supplier_id)
        )::INTEGER AS position,
        supplier_id, supplier_name, avg_score
    FROM {SUPPLIER_SCORES}
    WHERE avg_score IS NOT NULL
    QUALIFY position <= 5""" for side, direction in [("best", "DESC"), ("worst", "ASC")]
)


def _rating_sql(condition: str) -> str:
    return round_half_up_sql(f"""0.5 * avg(quality_rating) FILTER ({condition})
        + 0.3 * avg((delivery_date <= promised_date)::INTEGER) FILTER ({condition})
        + 0.2 * avg({_ACCEPTANCE_RATE}) FILTER ({condition})""")


SUPPLIER_RATINGS = f"""
SELECT supplier_id, {_rating_sql("true")} AS overall_rating,
    {_rating_sql("performance_month IN ('Jun-25', '06/2025', '2025-06')")} AS month_rating
FROM supplier_performance
GROUP BY supplier_id
"""

DELIVERY_SCORES = f"""
SELECT performance_id, supplier_id, supplier_name, quality_score, on_time_score,
    CASE floor(quality_rating * 2) WHEN 6 THEN '3 - 3.5' WHEN 7 THEN '3.5 - 4' WHEN 8 THEN '4 - 4.5'
        ELSE if(quality_rating = 5, '5', NULL) END AS rating_band
FROM {_SCORED_DELIVERIES}
"""

SUPPLIER_SCORECARD_REPORT = f"""
SELECT CASE WHEN grouping(month) = 1 THEN 'supplier'
        WHEN grouping(performance_id) = 1 THEN 'month' ELSE 'delivery' END AS level,
    supplier_name, supplier_type, month, country, performance_id,
    avg(quality_rating) AS avg_rating, avg(quality_score) AS avg_quality_score,
    avg(on_time_score) AS avg_on_time_score,
    100 * sum(qty_rejected) / nullif(sum(qty_delivered), 0) AS rejection_pct,
    count(DISTINCT po_number) AS total_orders
FROM {_SCORED_DELIVERIES}
GROUP BY GROUPING SETS (
    (supplier_name, supplier_type, month, country, performance_id),
    (supplier_name, supplier_type, month, country),
    (supplier_name))
"""

SUPPLIER_AVERAGE_QUALITY = f"""
SELECT supplier_id, count(quality_rating) AS rated_deliveries, avg(quality_rating) AS avg_rating
FROM {_SCORED_DELIVERIES}
GROUP BY supplier_id
"""

SUPPLIER_SCORE_MIX = f"""
SELECT supplier_name, quality_total, on_time_total,
    quality_total / together AS quality_share, on_time_total / together AS on_time_share
FROM (
    SELECT supplier_name, sum(quality_score) AS quality_total,
        sum(on_time_score)::BIGINT AS on_time_total,
        CASE WHEN abs(quality_total + on_time_total) > 1e-9
            THEN quality_total + on_time_total END AS together
    FROM {_SCORED_DELIVERIES}
    GROUP BY supplier_name)
"""

SUPPLIER_MONTHLY_TREND = f"""
WITH months AS (
    SELECT supplier_id, month, booked, count(*) AS deliveries, avg(quality_score) AS avg_quality,
        avg(on_time_score) AS avg_on_time
    FROM {_SCORED_DELIVERIES}
    WHERE month IS NOT NULL
    GROUP BY ALL)
SELECT m.* EXCLUDE (booked), round(m.avg_quality - p.avg_quality, 9) AS quality_change,
    round(m.avg_on_time - p.avg_on_time, 9) AS on_time_change
FROM months m
LEFT JOIN months p ON p.supplier_id = m.supplier_id AND p.booked + INTERVAL 1 MONTH = m.booked
"""

MONTH_KEY_REWRITE = f"""
SELECT performance_id, old_month,
    coalesce(strftime(booked, '%b-%y'), old_month) AS performance_month,
    booked IS NOT NULL AS readable
FROM (
    SELECT performance_id, performance_month AS old_month, {_PARSED_MONTH} AS booked
    FROM supplier_performance)
"""
