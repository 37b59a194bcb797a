"""Approximate aggregations using fixed-size, mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from stockwright.functions.amounts import total
from stockwright.functions.dates import format_month
from stockwright.functions.logic import all_not_null
from stockwright.operators.demand import get_delivered_lines
from stockwright.operators.keyed import deduplicate_transactions, union_all
from stockwright.schemas import PRODUCT_LOCATION_KEY

# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^15 HyperLogLog buckets give distinct counts a standard error of about 0.6%.
DISTINCT_SKETCH_BITS = 15

# With this many counters, a product's count error is at most 0.035% of a location's movements.
MAX_TRACKED_PRODUCTS = 10_000
COUNT_ERROR = 3.5 / MAX_TRACKED_PRODUCTS


def estimate_lead_time_percentiles(
    orders: DataFrame, lines: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Estimate lead time percentiles, in days, by category and supplier country."""
    percentiles = percentile_approx(
        "lead_days", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        get_delivered_lines(orders, lines)
        .join(products.select("product_id", "category"), "product_id")
        .join(suppliers.select("supplier_id", "country"), "supplier_id")
        .groupBy("category", "country")
        .agg(
            count("*").alias("line_count"),
            *(percentiles[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def order_sketches(deliveries: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Count deliveries and build an ``orders`` HLL sketch by supplier country and delivery month."""
    return (
        deliveries.join(suppliers.select("supplier_id", "country"), "supplier_id")
        .groupBy("country", format_month(col("delivery_date")).alias("month"))
        .agg(
            count("*").alias("deliveries"),
            hll_sketch_agg("po_number", DISTINCT_SKETCH_BITS).alias("orders"),
        )
    )


def estimate_distinct_orders(sketches: DataFrame) -> DataFrame:
    """Merge HLL sketches to estimate distinct orders at each level without double counting."""
    levels = {
        "country_month": ["country", "month"],
        "country": ["country"],
        "month": ["month"],
        "total": [],
    }
    return union_all(
        sketches.groupBy(*keys).agg(
            lit(level).alias("level"),
            total("deliveries").alias("deliveries"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
        )
        for level, keys in levels.items()
    ).select("level", "country", "month", "deliveries", "approx_orders")


def find_frequent_products(
    transactions: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find products that account for at least ``min_share`` of a location's movements.

    There are no false negatives. False positives are within ``2 * COUNT_ERROR`` of ``min_share``.
    """
    if min_share <= 2 * COUNT_ERROR:
        raise ValueError(f"the share must be above {2 * COUNT_ERROR}")
    threshold = min_share - COUNT_ERROR
    max_candidates = int(1 / (threshold - COUNT_ERROR)) + 1
    top_products = call_function(
        "approx_top_k",
        col("product_id"),
        lit(min(max_candidates, MAX_TRACKED_PRODUCTS)),
        lit(MAX_TRACKED_PRODUCTS),
    )
    return (
        deduplicate_transactions(
            transactions.filter(all_not_null(*PRODUCT_LOCATION_KEY)),
            *PRODUCT_LOCATION_KEY,
        )
        .groupBy("location_id")
        .agg(count("*").alias("location_movements"), top_products.alias("leaders"))
        .select("*", inline("leaders").alias("product_id", "approx_movements"))
        .filter(col("approx_movements") >= threshold * col("location_movements"))
        .select("location_id", "product_id", "location_movements", "approx_movements")
    )
