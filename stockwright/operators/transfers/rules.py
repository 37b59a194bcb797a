"""Validation rules for transfer requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from stockwright.functions.logic import (
    all_not_null,
    first_match,
    null_as_false,
    translate,
)
from stockwright.schemas import PRODUCT_LOCATION_KEY, TRANSFER_REQUESTS

# Outcome codes of a transfer request.
ACCEPTED = 0
BELOW_SAFETY = -20001
NO_DESTINATION = -20002
NO_SOURCE = -20003
ABOVE_MAX = -20004
CHECK_FAILED = -2290
REJECT_REASONS = {
    BELOW_SAFETY: "BELOW_SAFETY",
    NO_DESTINATION: "NO_DESTINATION",
    NO_SOURCE: "NO_SOURCE",
    ABOVE_MAX: "ABOVE_MAX",
    CHECK_FAILED: "CHECK_FAILED",
}

_UNBOUNDED = 2**63 - 1


def is_accepted() -> Column:
    return col("error_code") == ACCEPTED


def precheck_transfers(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Evaluate each request against the inventory, independently of all other requests."""
    return evaluate_requests(_with_stock_rows(requests, inventory))


def evaluate_requests(requests: DataFrame) -> DataFrame:
    """Evaluate requests using their stock columns. A null stock or limit causes no rejection."""
    quantity, source_stock, destination_stock = map(
        col, ("quantity", "source_stock", "destination_stock")
    )
    error_code = first_match(
        [
            (~col("has_source"), NO_SOURCE),
            (source_stock - quantity < col("safety_stock"), BELOW_SAFETY),
            (~col("has_destination"), NO_DESTINATION),
            (destination_stock + quantity > col("max_stock_level"), ABOVE_MAX),
            (
                quantity.isNull() | (quantity < 0) | (quantity > source_stock),
                CHECK_FAILED,
            ),
        ],
        ACCEPTED,
    )
    changes_location = col("from_location") != col("to_location")
    moved_units = when(is_accepted() & changes_location, quantity).otherwise(0)
    return requests.withColumn("error_code", error_code).select(
        *TRANSFER_REQUESTS.columns,
        "error_code",
        translate(col("error_code"), REJECT_REASONS).alias("error_reason"),
        (source_stock - moved_units).alias("source_stock"),
        (destination_stock + moved_units).alias("destination_stock"),
        "source_moved",
        "destination_moved",
    )


def with_bounds(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add the source's available stock (``spare``), the destination's free capacity (``room``),
    and whether the request passes the checks that do not depend on stock levels (``possible``).
    """
    quantity = col("quantity")
    available_stock = col("source_stock") - greatest("safety_stock", lit(0))
    free_capacity = col("max_stock_level") - col("destination_stock")
    return _with_stock_rows(requests, inventory).withColumns(
        {
            "possible": col("has_source")
            & col("has_destination")
            & null_as_false(quantity >= 0),
            "spare": coalesce(available_stock, lit(_UNBOUNDED)),
            "room": coalesce(free_capacity, lit(_UNBOUNDED)),
            "units": coalesce(quantity, lit(0)),
        }
    )


def filter_feasible_requests(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the requests that could be accepted at some future stock level.

    Transfers never raise stock above its maximum or reduce it below safety stock, which bounds
    the quantity that an inventory row can ever send or receive.
    """
    stock, max_stock, quantity = map(
        col, ("current_stock", "max_stock_level", "quantity")
    )
    min_stock = greatest("safety_stock", lit(0))
    limits = {
        "from_location": greatest(stock, max_stock) - min_stock,
        "to_location": max_stock - least(stock, min_stock),
    }
    feasible = requests.filter(quantity >= 0)
    for location_col, limit in limits.items():
        known_limit = when(all_not_null("current_stock", "max_stock_level"), limit)
        location_limits = inventory.select(*PRODUCT_LOCATION_KEY, known_limit).toDF(
            "product_id", location_col, "limit"
        )
        feasible = (
            feasible.join(location_limits, ["product_id", location_col])
            .filter(~null_as_false(quantity > col("limit")))
            .select(*TRANSFER_REQUESTS.columns)
        )
    return feasible


def _with_stock_rows(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    def build_lookup(role: str, location_col: str, limit_col: str) -> DataFrame:
        return inventory.select(
            *PRODUCT_LOCATION_KEY,
            "current_stock",
            "last_movement",
            limit_col,
            lit(True),
        ).toDF(
            "product_id",
            location_col,
            f"{role}_stock",
            f"{role}_moved",
            limit_col,
            f"has_{role}",
        )

    sources = build_lookup("source", "from_location", "safety_stock")
    destinations = build_lookup("destination", "to_location", "max_stock_level")
    return (
        requests.select(*TRANSFER_REQUESTS.columns)
        .join(sources, ["product_id", "from_location"], "left")
        .join(destinations, ["product_id", "to_location"], "left")
        .fillna(False, ["has_source", "has_destination"])
    )
