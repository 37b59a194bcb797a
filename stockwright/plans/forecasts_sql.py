"""DuckDB SQL for the demand trend forecast, the only forecast with a closed-form solution."""

from stockwright.plans.shared_sql import DEMAND_UNITS, MOVEMENTS

DEMAND_TREND_FORECAST = f"""
WITH fitted AS (
    SELECT product_id, regr_slope(coalesce(units, 0), x) AS slope,
        regr_intercept(coalesce(units, 0), x) AS intercept
    FROM (SELECT product_id, unnest(range(1, 91)) AS x FROM products)
    LEFT JOIN (
        SELECT product_id, transaction_date::DATE - DATE '2025-06-02' AS x,
            sum({DEMAND_UNITS}) AS units
        FROM {MOVEMENTS}
        GROUP BY ALL) USING (product_id, x)
    GROUP BY product_id)
SELECT product_id, DATE '2025-06-02' + x::INTEGER AS forecast_date,
    round(greatest(intercept + slope * x, 0), 9) AS forecast_qty
FROM (SELECT *, unnest(range(91, 121)) AS x FROM fitted)
"""
