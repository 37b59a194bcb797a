"""Detect keying errors: movements that pass stock validation but have outlier quantities.

Quantities vary multiplicatively, so they are compared on a log scale. Profiles use the median and
quartiles of the log quantity, which are robust to the errors themselves. Inbound lots are larger
than outbound ones, so each product has one profile per transaction type. The pooled profile of all
products acts as a prior and dominates for products with little history.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    explode,
    greatest,
    lit,
    log,
    percentile,
    try_divide,
)

from stockwright.functions.amounts import calculate_value
from stockwright.functions.logic import all_not_null, first_match
from stockwright.functions.stock import stock_delta
from stockwright.operators import postings
from stockwright.operators.keyed import deduplicate_transactions, rebalance, union_all
from stockwright.schemas import PRODUCT_LOCATION_KEY
from stockwright.sources.scratch import pin

# Quantities are binned in 5% steps, so even the busiest product has at most a few hundred bins.
LOG_STEP = 0.05
IQR_TO_STDDEV_RATIO = 1.349
QUARTILES = [0.25, 0.5, 0.75]
PROFILE_KEY = ["product_id", "transaction_type"]

# Weight of the pooled spread in each profile's spread, as a pseudo-count of movements.
POOLED_MOVEMENTS = 8


def _log_quantity() -> Column:
    return log(F.abs(col("quantity").cast("double")))


def _robust_stddev(quartiles: Column) -> Column:
    return (quartiles[2] - quartiles[0]) * LOG_STEP / IQR_TO_STDDEV_RATIO


def build_quantity_profiles(transactions: DataFrame) -> DataFrame:
    """Compute the ``centre`` and ``spread`` of log quantity per product and transaction type.

    Transactions are deduplicated first. The pooled quartiles are added to each profile as three
    pseudo-observations, so that a single error cannot become the typical quantity.
    """
    nonzero = transactions.filter(all_not_null("product_id") & (stock_delta() != 0))
    log_bin = F.round(_log_quantity() / LOG_STEP).alias("step")
    counts = pin(
        deduplicate_transactions(nonzero, *PROFILE_KEY, log_bin)
        .groupBy(*PROFILE_KEY, "step")
        .count()
    )
    quartiles = percentile("step", QUARTILES, col("count"))
    pooled = counts.groupBy("transaction_type").agg(quartiles.alias("pooled"))
    # Safe to broadcast: only three transaction types change stock.
    priors = (
        counts.select(*PROFILE_KEY)
        .distinct()
        .join(broadcast(pooled), "transaction_type")
    )
    movement_count = F.sum("count") - len(QUARTILES)
    weighted_sum = movement_count * _robust_stddev(
        quartiles
    ) + POOLED_MOVEMENTS * _robust_stddev(F.max("pooled"))
    return (
        union_all(
            [counts, priors.withColumns({"step": explode("pooled"), "count": lit(1)})]
        )
        .groupBy(*PROFILE_KEY)
        .agg(
            movement_count.alias("movements"),
            (quartiles[1] * LOG_STEP).alias("centre"),
            (weighted_sum / (movement_count + POOLED_MOVEMENTS)).alias("spread"),
        )
    )


def find_quantity_outliers(
    transactions: DataFrame,
    inventory: DataFrame,
    profiles: DataFrame,
    min_deviations: float = 4.0,
    min_ratio: float = 5.0,
) -> DataFrame:
    """Return valid movements whose quantity meets both the deviation and ratio thresholds.

    Each row includes the product's ``usual_quantity``, the likely error type, and the value
    discrepancy if the usual quantity was intended, so that clerks can review the costliest first.
    """
    log_ratio = _log_quantity() - col("centre")
    threshold = greatest(min_deviations * col("spread"), lit(math.log(min_ratio)))
    outliers = transactions.join(pin(profiles), PROFILE_KEY).filter(
        F.abs(log_ratio) >= threshold
    )
    usual_quantity = F.round(exp("centre")).cast("bigint")
    return (
        postings.judge_transactions(rebalance(outliers).distinct(), inventory)
        .filter(postings.is_accepted())
        .select(
            "transaction_id",
            *PRODUCT_LOCATION_KEY,
            "transaction_type",
            "transaction_date",
            "created_by",
            "quantity",
            usual_quantity.alias("usual_quantity"),
            col("movements").alias("movements_seen"),
            F.round(exp(log_ratio), 3).alias("times_usual"),
            F.round(try_divide(log_ratio, "spread"), 2).alias("deviations"),
            _classify_keying_error(log_ratio).alias("likely_slip"),
            calculate_value(F.abs(F.abs("quantity") - usual_quantity)).alias(
                "value_at_stake"
            ),
        )
    )


def _classify_keying_error(log_ratio: Column) -> Column:
    digits = F.abs("quantity").cast("string")
    return first_match(
        [
            (log_ratio < 0, "dropped digit"),
            (digits.endswith("0"), "extra zero"),
            (digits.rlike(r"([0-9]+)\1"), "repeated digits"),
        ],
        "extra digit or wrong unit",
    )
