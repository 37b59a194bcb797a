"""Replenishment inputs: demand per location and purchase lead times."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, stddev_samp, var_pop

from stockwright.functions.amounts import or_zero
from stockwright.functions.dates import timestamp_literal
from stockwright.functions.logic import all_not_null
from stockwright.functions.stock import demand_units
from stockwright.operators.keyed import deduplicate_transactions
from stockwright.schemas import PRODUCT_LOCATION_KEY

DEFAULT_LOOKBACK_DAYS = 90
DEFAULT_LEAD_DAYS = 14


def daily_demand(
    transactions: DataFrame, as_of: date, lookback_days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Sum demand (``qty_out``) per product, location and day from the start of the lookback window.

    Movements dated after ``as_of`` are included. A day with movements but no demand has a row with
    0, while a day without any movement has no row.
    """
    window_start = timestamp_literal(as_of - timedelta(days=lookback_days))
    return aggregate_daily_demand(
        transactions.filter(col("transaction_date") >= window_start)
    )


def aggregate_daily_demand(transactions: DataFrame) -> DataFrame:
    """Sum demand per product and location for each day with a movement."""
    valid_transactions = transactions.filter(
        all_not_null(*PRODUCT_LOCATION_KEY, "transaction_date")
    )
    demand_date = col("transaction_date").cast("date").alias("demand_date")
    movements = deduplicate_transactions(
        valid_transactions,
        *PRODUCT_LOCATION_KEY,
        demand_date,
        demand_units().alias("qty_out")
    )
    return combine_daily_demand(movements)


def combine_daily_demand(demand_rows: DataFrame) -> DataFrame:
    """Sum demand rows by product, location and day."""
    return demand_rows.groupBy(*PRODUCT_LOCATION_KEY, "demand_date").agg(
        F.sum("qty_out").alias("qty_out")
    )


def with_demand_statistics(inventory: DataFrame, daily: DataFrame) -> DataFrame:
    """Add ``active_days`` and their demand mean and sample standard deviation, 0 if undefined."""
    aggregations = {
        "active_days": count("*"),
        "avg_daily": avg("qty_out"),
        "sd_daily": stddev_samp("qty_out"),
    }
    demand_stats = daily.groupBy(*PRODUCT_LOCATION_KEY).agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    joined = inventory.join(demand_stats, PRODUCT_LOCATION_KEY, "left")
    return joined.withColumns({name: or_zero(name) for name in aggregations})


def has_arrived() -> Column:
    """Return whether an order is delivered and has an actual delivery date."""
    return (col("order_status") == "DELIVERED") & col("actual_date").isNotNull()


def get_delivered_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the product, supplier and ``lead_days`` for each line of a delivered order."""
    delivered_orders = orders.filter(has_arrived()).select(
        "po_number",
        "supplier_id",
        datediff("actual_date", "order_date").alias("lead_days"),
    )
    return lines.join(delivered_orders, "po_number").select(
        "product_id", "supplier_id", "lead_days"
    )


def compute_lead_time_stats(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute each product's lead time mean and variance over all suppliers' delivered lines."""
    return (
        get_delivered_lines(orders, lines)
        .groupBy("product_id")
        .agg(
            count("*").alias("line_count"),
            avg("lead_days").alias("lead_time"),
            var_pop("lead_days").alias("lead_time_variance"),
        )
    )


def with_lead_time(
    df: DataFrame, lead_times: DataFrame, default_days: float = DEFAULT_LEAD_DAYS
) -> DataFrame:
    """Add each product's observed lead time, or the default if it has no purchase history."""
    return df.join(lead_times, "product_id", "left").fillna(
        {"line_count": 0, "lead_time": float(default_days), "lead_time_variance": 0.0}
    )
