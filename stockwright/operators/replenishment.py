"""Replenishment planning: statistical reorder points, low-stock checks and stockout risk."""

from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    format_string,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from stockwright.functions.amounts import total, calculate_value
from stockwright.functions.dates import in_last_days, timestamp_literal
from stockwright.functions.logic import all_not_null, null_as_false
from stockwright.functions.stock import (
    demand_units,
    is_demand,
    needs_reorder,
    build_stock_struct,
)
from stockwright.operators import demand
from stockwright.operators.keyed import deduplicate_transactions
from stockwright.operators.reports import enrich_stock
from stockwright.schemas import PRODUCT_LOCATION_KEY

# Safety factor (z-score) for each supported service level, in standard deviations of demand.
SAFETY_FACTORS = {
    0.850: 1.04,
    0.900: 1.28,
    0.950: 1.65,
    0.975: 1.96,
    0.990: 2.33,
    0.995: 2.58,
    0.999: 3.09,
}

# Low-stock message template: product id and name, location id and name, stock, reorder level.
REORDER_MESSAGE = (
    "Product: %s - %s at Location: %s - %s needs replenishment. "
    "Current stock: %d, Reorder level: %d"
)


@dataclass(frozen=True)
class ReorderPolicy:
    """Parameters for calculating reorder points.

    ``cap_ratio`` caps the reorder point at a fraction of the row's maximum stock level. ``None``
    disables the cap.
    """

    lookback_days: int = demand.DEFAULT_LOOKBACK_DAYS
    service_level: float = 0.95
    default_lead_days: float = demand.DEFAULT_LEAD_DAYS
    cap_ratio: float | None = 0.9

    @property
    def safety_factor(self) -> float:
        """The z-score of the highest supported level <= ``service_level``, else of the lowest."""
        eligible_levels = [
            level for level in SAFETY_FACTORS if level <= self.service_level
        ]
        return SAFETY_FACTORS[max(eligible_levels, default=min(SAFETY_FACTORS))]


def reorder_points(
    inventory: DataFrame,
    daily_demand: DataFrame,
    lead_times: DataFrame,
    policy: ReorderPolicy = ReorderPolicy(),
) -> DataFrame:
    """Add demand statistics, lead time, ``new_level`` and ``alert`` to each inventory row.

    The new level is the mean lead-time demand plus safety stock for demand variability. It is
    null when invalid order dates produce a negative lead time.
    """
    inputs = _with_demand_and_lead_time(inventory, daily_demand, lead_times, policy)
    return _with_reorder_level(inputs, lit(policy.safety_factor), policy.cap_ratio)


def compare_service_levels(
    inventory: DataFrame,
    daily_demand: DataFrame,
    lead_times: DataFrame,
    policy: ReorderPolicy = ReorderPolicy(),
) -> DataFrame:
    """Aggregate reorder points, their value and alert counts by service level and location."""
    scenarios = (
        struct(
            lit(level).cast("decimal(4,3)").alias("service_level"), lit(z).alias("z")
        )
        for level, z in SAFETY_FACTORS.items()
    )
    inputs = _with_demand_and_lead_time(inventory, daily_demand, lead_times, policy)
    return (
        _with_reorder_level(
            inputs.select("*", inline(array(*scenarios))), col("z"), policy.cap_ratio
        )
        .groupBy("service_level", "location_id")
        .agg(
            total("new_level").alias("total_level"),
            total(calculate_value("new_level")).alias("level_value"),
            count_if("alert").alias("alerts"),
        )
    )


def _with_demand_and_lead_time(
    inventory: DataFrame,
    daily_demand: DataFrame,
    lead_times: DataFrame,
    policy: ReorderPolicy,
) -> DataFrame:
    with_demand = demand.with_demand_statistics(inventory, daily_demand)
    return demand.with_lead_time(with_demand, lead_times, policy.default_lead_days)


def _with_reorder_level(
    rows: DataFrame, safety_factor: Column, cap_ratio: float | None
) -> DataFrame:
    lead_time = col("lead_time")
    raw_level = col("avg_daily") * lead_time + safety_factor * col("sd_daily") * sqrt(
        lead_time
    )
    # Round before ceil so floating-point error cannot add a unit to a whole number.
    level = ceil(F.round(raw_level, 6))
    if cap_ratio is not None:
        # If max_stock_level is null, fall back to the computed level, so the cap still lowers it.
        cap = coalesce("max_stock_level", level) * lit(Decimal(str(cap_ratio)))
        level = least(level, ceil(cap).cast("bigint"))
    with_level = rows.withColumn("new_level", when(lead_time >= 0, level))
    return with_level.withColumn(
        "alert", null_as_false(col("current_stock") <= col("new_level"))
    )


def with_new_levels(points: DataFrame) -> DataFrame:
    """Overwrite ``reorder_level`` wherever ``new_level`` is not null."""
    return points.withColumn("reorder_level", coalesce("new_level", "reorder_level"))


def build_level_edits(points: DataFrame) -> DataFrame:
    """Build the inventory change records that apply the new reorder levels."""
    return points.filter(col("new_level").isNotNull()).select(
        "inventory_id",
        build_stock_struct().alias("old_row"),
        build_stock_struct(reorder_level=col("new_level")).alias("new_row"),
    )


def build_alert_records(points: DataFrame, at: datetime, user: str) -> DataFrame:
    """Build one alert, with no id yet, per inventory row at or below its new reorder level."""
    return points.filter("alert").select(
        *PRODUCT_LOCATION_KEY,
        "current_stock",
        col("new_level").alias("reorder_level"),
        timestamp_literal(at).alias("alerted_on"),
        lit(user).alias("created_by"),
    )


def reorder_check(
    inventory: DataFrame, products: DataFrame, locations: DataFrame
) -> DataFrame:
    """Return stock at or below its stored reorder level, with a low-stock message for planners."""
    level_columns = "current_stock", "reorder_level"
    message = format_string(
        REORDER_MESSAGE,
        "product_id",
        "product_name",
        "location_id",
        "location_name",
        *level_columns,
    )
    low_stock = enrich_stock(inventory.filter(needs_reorder()), products, locations)
    return low_stock.select(
        *PRODUCT_LOCATION_KEY,
        "product_name",
        "location_name",
        *level_columns,
        message.alias("message"),
    )


def build_schedule_summary(
    locations: DataFrame, points: DataFrame, messages: DataFrame
) -> DataFrame:
    """Count recalculation and low-stock check results per location (0 if it has no inventory)."""
    new_level = col("new_level")
    is_changed = new_level.isNotNull() & ~new_level.eqNullSafe(col("reorder_level"))
    recalculation_counts = points.groupBy("location_id").agg(
        count("*").alias("pairs"),
        count_if(is_changed).alias("levels_changed"),
        count_if("alert").alias("alerts"),
    )
    low_stock_counts = messages.groupBy("location_id").agg(
        count("*").alias("low_stock")
    )
    return (
        locations.select("location_id")
        .join(recalculation_counts, "location_id", "left")
        .join(low_stock_counts, "location_id", "left")
        .fillna(0)
    )


def stockout_risk(
    inventory: DataFrame,
    transactions: DataFrame,
    lead_times: DataFrame,
    as_of: date,
    days: int = demand.DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Compute days of cover from recent outflow and flag rows where it is below the lead time.

    Rows with no outflow in the lookback period have no stockout risk and are excluded.
    """
    recent_demand = transactions.filter(
        is_demand() & in_last_days(col("transaction_date"), as_of, days)
    )
    outflows = (
        deduplicate_transactions(
            recent_demand, *PRODUCT_LOCATION_KEY, demand_units().alias("units")
        )
        .groupBy(*PRODUCT_LOCATION_KEY)
        .agg(F.sum("units").alias("outflow"))
        .filter(col("outflow") > 0)
    )
    with_outflow = inventory.filter(all_not_null("current_stock")).join(
        outflows, PRODUCT_LOCATION_KEY
    )
    days_of_cover = days * greatest("current_stock", lit(0)) / col("outflow")
    return demand.with_lead_time(with_outflow, lead_times).select(
        *PRODUCT_LOCATION_KEY,
        "outflow",
        days_of_cover.alias("days_of_cover"),
        "lead_time",
        (days_of_cover < col("lead_time")).alias("at_risk"),
    )
