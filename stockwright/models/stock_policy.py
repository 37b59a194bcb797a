"""Safety stock, reorder and maximum levels that meet a target fill rate at minimum cost.

Each inventory row is assumed to follow a min-max policy: it is ordered up to its maximum whenever
it reaches its reorder level. Two things are optimized:

* The order quantity balances ordering cost against carrying cost (economic order quantity).
* The shortage that the planned fill rate allows for a product is allocated across its locations.
  A location's safety stock cost is proportional to its unit cost and its demand variability, and
  for demand with an exponential tail the cheapest allocation uses that same proportion.

Lead time demand is modelled as logistic, which is close to normal, has the heavier tail of lumpy
demand, and gives the expected shortage and its inverse in closed form. Estimates for slow movers
are shrunk towards the product's across all locations, and a product's towards the company's.

The model captures only the demand that is predictable from history, so its own fill rate estimates
are unreliable. Reported fill rates come from a backtest on held-out demand.
"""

import math
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    datediff,
    exp,
    expm1,
    greatest,
    least,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from stockwright.functions.amounts import MONEY_TYPE, or_zero
from stockwright.functions.logic import first_match, null_as_false, is_active
from stockwright.models.policy_trial import simulate_units_served
from stockwright.operators import demand
from stockwright.operators.keyed import rebalance
from stockwright.schemas import PRODUCT_LOCATION_KEY
from stockwright.sources.scratch import pin

DAYS_PER_YEAR = 365
LOGISTIC_SCALE_PER_DEVIATION = math.sqrt(3) / math.pi

_LEVEL_COLUMNS = ("safety_stock", "reorder_level", "max_stock_level")


@dataclass(frozen=True)
class StockPolicyConfig:
    """Cost, service level and demand estimation settings for the stock policy.

    The achieved fill rate is lower than ``planned_fill_rate`` because real demand also has spikes.
    ``drift`` is the expected relative change in a row's demand rate, and ``spread_factor`` corrects
    for a short history underestimating demand variability. The two costs are defaults for
    locations that have none of their own.
    """

    planned_fill_rate: float = 0.9999
    yearly_carrying_rate: float = 0.25
    cost_per_order: float = 25.0
    min_days_per_order: int = 28
    history_days: int = 90
    recent_days: int = 28
    trial_days: int = 60
    drift: float = 0.5
    spread_factor: float = 2.5


def with_stock_costs(
    inventory: DataFrame,
    products: DataFrame,
    locations: DataFrame,
    site_costs: DataFrame,
    config: StockPolicyConfig = StockPolicyConfig(),
) -> DataFrame:
    """Return inventory rows with their levels, their costs and a ``retired`` flag.

    A row is retired if its product or location is inactive. ``holding`` is the yearly carrying cost
    per unit, based on the product's cost if the location has none; it is null if neither has one.
    """
    product_lookup = products.select(
        "product_id",
        col("unit_cost").alias("standard_cost"),
        is_active().alias("item_active"),
    )
    location_lookup = locations.select("location_id", is_active().alias("site_active"))
    unit_cost = first_match(
        (col(name) > 0, col(name)) for name in ("unit_cost", "standard_cost")
    )
    carrying_rate = when(col("carrying_rate") > 0, col("carrying_rate").cast("double"))
    order_cost = when(col("order_cost") >= 0, col("order_cost").cast("double"))
    return (
        inventory.join(product_lookup, "product_id", "left")
        .join(
            location_lookup.join(site_costs, "location_id", "left"),
            "location_id",
            "left",
        )
        .select(
            *PRODUCT_LOCATION_KEY,
            *_LEVEL_COLUMNS,
            (unit_cost * carrying_rate.otherwise(config.yearly_carrying_rate)).alias(
                "holding"
            ),
            order_cost.otherwise(config.cost_per_order).alias("order_cost"),
            null_as_false(~col("item_active") | ~col("site_active")).alias("retired"),
        )
    )


def recommend_levels(
    stock: DataFrame,
    transactions: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    as_of: date,
    config: StockPolicyConfig = StockPolicyConfig(),
) -> DataFrame:
    """Return current and ``new_`` levels and their yearly costs for each ``with_stock_costs`` row.

    ``basis`` is ``optimized``; ``pooled`` for a row with no demand of its own; ``run_down`` if such
    a row is also retired, which sets its levels to 0; or ``no_cost``, which leaves them unchanged.

    Fill rates are backtested on the row's ``trial_demand`` over the last ``trial_days``, under both
    its current levels and the levels that would have been recommended before that period.
    """
    stock = pin(stock)
    daily = demand.daily_demand(
        transactions, as_of, config.history_days + config.trial_days - 1
    )
    daily = pin(daily.filter((col("qty_out") > 0) & (col("demand_date") <= as_of)))
    backtest_start = as_of - timedelta(days=config.trial_days)
    recommendations, prior_recommendations = (
        _compute_recommendations(stock, daily, orders, lines, cutoff, config)
        for cutoff in (as_of, backtest_start)
    )
    return recommendations.join(
        _backtest_levels(
            prior_recommendations, daily, backtest_start, config.trial_days
        ),
        PRODUCT_LOCATION_KEY,
        "left",
    ).select(
        *PRODUCT_LOCATION_KEY,
        "basis",
        *_LEVEL_COLUMNS,
        *(f"new_{level}" for level in _LEVEL_COLUMNS),
        or_zero("trial_demand").alias("trial_demand"),
        "fill_rate",
        "new_fill_rate",
        _carrying_cost(""),
        _carrying_cost("new_"),
    )


def _compute_recommendations(
    stock: DataFrame,
    daily: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    as_of: date,
    config: StockPolicyConfig,
) -> DataFrame:
    """Add recommended levels to the stock rows, using data available at the end of ``as_of``."""
    received_orders = orders.filter(
        col("actual_date").between(col("order_date"), as_of)
    )
    with_demand = _with_demand(stock, daily, as_of, config)
    with_lead_times = demand.with_lead_time(
        with_demand, demand.compute_lead_time_stats(received_orders, lines)
    )
    return _with_levels(pin(_with_lead_time_demand(with_lead_times, config)), config)


def _backtest_levels(
    recommendations: DataFrame, daily: DataFrame, start: date, days: int
) -> DataFrame:
    """Return total demand and fill rates per product and location with demand after ``start``."""
    day_offset = datediff("demand_date", lit(start))
    daily_totals = (
        or_zero(F.sum(when(day_offset == n, col("qty_out"))))
        for n in range(1, days + 1)
    )
    backtest_demand = (
        daily.filter(day_offset > 0)
        .groupBy(*PRODUCT_LOCATION_KEY)
        .agg(
            array(*daily_totals).alias("by_day"), F.sum("qty_out").alias("trial_demand")
        )
    )

    def compute_fill_rate(prefix: str) -> Column:
        levels = col(f"{prefix}reorder_level"), col(f"{prefix}max_stock_level")
        units_served = simulate_units_served(col("by_day"), *levels, col("lead_time"))
        return F.round(units_served / col("trial_demand"), 6).alias(
            f"{prefix}fill_rate"
        )

    return backtest_demand.join(recommendations, PRODUCT_LOCATION_KEY).select(
        *PRODUCT_LOCATION_KEY,
        "trial_demand",
        compute_fill_rate(""),
        compute_fill_rate("new_"),
    )


def _with_demand(
    stock: DataFrame, daily: DataFrame, as_of: date, config: StockPolicyConfig
) -> DataFrame:
    """Add each row's daily demand ``rate`` and its unit-weighted mean demand size (``lump``).

    Product-level demand is a prior for each row, weighted as one day of the row's own demand, and
    company-level demand is likewise a prior for each product. The rate is floored at the recent
    mean to avoid underestimating growing demand.
    """
    age_days = datediff(lit(as_of), "demand_date")
    units = col("qty_out").cast("double")
    demand_stats = (
        daily.filter(age_days.between(0, config.history_days - 1))
        .groupBy(*PRODUCT_LOCATION_KEY)
        .agg(
            count("*").alias("demand_days"),
            F.sum(units).alias("units"),
            F.sum(units * units).alias("squares"),
            F.sum(when(age_days < config.recent_days, units)).alias("recent_units"),
        )
    )
    with_stats = pin(
        stock.join(demand_stats, PRODUCT_LOCATION_KEY, "left").fillna(
            0, ["demand_days", "units", "squares"]
        )
    )
    demand_days = col("demand_days")
    units = col("units")
    global_size = (
        with_stats.agg(exp(avg(log(try_divide(units, demand_days))))).first()[0] or 1.0
    )
    product_priors = with_stats.groupBy("product_id").agg(
        ((F.sum(demand_days) + 1) / (count("*") + 1)).alias("pooled_days"),
        ((F.sum(units) + round(global_size, 6)) / (F.sum(demand_days) + 1)).alias(
            "pooled_size"
        ),
    )
    pooled_size = col("pooled_size")
    long_term_rate = (
        (units + pooled_size) / (1 + 1 / col("pooled_days")) / config.history_days
    )
    return with_stats.join(rebalance(product_priors), "product_id").withColumns(
        {
            "rate": greatest(long_term_rate, col("recent_units") / config.recent_days),
            "lump": (col("squares") + pooled_size * pooled_size)
            / (units + pooled_size),
        }
    )


def _with_levels(demand_estimates: DataFrame, config: StockPolicyConfig) -> DataFrame:
    rate = col("rate")
    scale = col("scale")
    holding_cost = col("holding")
    lead_demand = col("lead_demand")
    undershoot = col("undershoot")

    shortage_allowances = demand_estimates.groupBy("product_id").agg(
        (
            (1 - config.planned_fill_rate) * F.sum(rate) / F.sum(scale * holding_cost)
        ).alias("allowance")
    )
    economic_order_qty = sqrt(
        2 * col("order_cost") * DAYS_PER_YEAR * rate / holding_cost
    )
    order_qty = greatest(
        economic_order_qty, config.min_days_per_order * rate, undershoot + 1
    )
    # This row's allocated shortage per order cycle, in units of its logistic scale.
    shortage = least(
        col("allowance") * holding_cost * order_qty / rate, lit(math.log(2))
    )
    safety_stock = _ceil_units(-scale * log(expm1(shortage)))
    reorder_level = _ceil_units(lead_demand) + safety_stock
    optimized_levels = dict(
        zip(
            _LEVEL_COLUMNS,
            (
                safety_stock,
                reorder_level,
                reorder_level + _ceil_units(order_qty - undershoot),
            ),
        )
    )

    no_demand = col("demand_days") == 0
    basis = col("basis")
    basis_cases = [
        (no_demand & col("retired"), "run_down"),
        (holding_cost.isNull(), "no_cost"),
        (no_demand, "pooled"),
    ]
    new_levels = {
        f"new_{name}": first_match(
            [(basis == "run_down", 0), (basis == "no_cost", col(name))], level
        )
        for name, level in optimized_levels.items()
    }
    with_allowances = demand_estimates.join(
        rebalance(shortage_allowances), "product_id"
    )
    return with_allowances.withColumn(
        "basis", first_match(basis_cases, "optimized")
    ).withColumns(new_levels)


def _with_lead_time_demand(df: DataFrame, config: StockPolicyConfig) -> DataFrame:
    """Add the mean and logistic ``scale`` of the demand that the reorder level must cover.

    This is the lead time demand plus the ``undershoot``: how far the last demand takes stock below
    the reorder level before an order is placed.
    """
    rate = col("rate")
    demand_size = col("lump")
    lead_days = greatest("lead_time", lit(1.0))
    undershoot = demand_size / 2
    relative_rate_variance = config.drift**2 + 1 / (col("demand_days") + 1)
    variance = (
        lead_days * rate * demand_size
        + rate**2 * col("lead_time_variance")
        + (rate * lead_days) ** 2 * relative_rate_variance
        + undershoot**2 / 3
    )
    return df.withColumns(
        {
            "undershoot": undershoot,
            "lead_demand": rate * lead_days + undershoot,
            "scale": sqrt(variance)
            * config.spread_factor
            * LOGISTIC_SCALE_PER_DEVIATION,
        }
    )


def _carrying_cost(prefix: str) -> Column:
    """Return the expected yearly carrying cost for the level columns with the given prefix."""
    reorder_level = col(f"{prefix}reorder_level")
    max_level = col(f"{prefix}max_stock_level")
    order_qty = _clip_at_zero(max_level - reorder_level) + col("undershoot")
    avg_on_hand = _clip_at_zero(reorder_level - col("lead_demand") + order_qty / 2)
    return (
        (avg_on_hand * col("holding")).cast(MONEY_TYPE).alias(f"{prefix}carrying_cost")
    )


def _clip_at_zero(value: Column) -> Column:
    return when(value < 0, 0).otherwise(value)


def _ceil_units(units: Column) -> Column:
    return ceil(F.round(units, 6))
