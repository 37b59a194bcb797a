"""Reconciliation of the stock count files submitted by locations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from stockwright.functions.logic import all_not_null, first_match
from stockwright.functions.parsing import read_int32, parse_number
from stockwright.operators.keyed import last_per_key
from stockwright.schemas import INVENTORY, PRODUCT_LOCATION_KEY
from stockwright.sources.inbound import FILE_ORDER

# An absolute variance or difference above this many units is flagged as an exception.
EXCEPTION_THRESHOLD = 100

EXCEPTION = "exception"
NORMAL = "normal"
REJECTED = "rejected"

_LEVEL_COLUMNS = ("current_stock", "reorder_level", "max_stock_level", "safety_stock")


def reconcile_stock_records(
    records: DataFrame, threshold: int = EXCEPTION_THRESHOLD
) -> DataFrame:
    """Add each record's ``variance`` from safety stock, reorder and overstock flags, and ``route``.

    Each record is validated using only its own values. It is rejected unless all four stock levels
    parse as integers. Only rejected records retain their ``raw_line``.
    """
    is_well_formed = col("well_formed")
    parsed = records.withColumns(
        {name: when(is_well_formed, col(name)) for name in INVENTORY.columns}
    ).withColumns(
        {
            f"read_{name}": read_int32(col(name)).cast("bigint")
            for name in _LEVEL_COLUMNS
        }
    )
    stock, reorder_level, max_stock, safety_stock = (
        col(f"read_{name}") for name in _LEVEL_COLUMNS
    )
    is_valid = all_not_null(*(f"read_{name}" for name in _LEVEL_COLUMNS))

    def to_flag(condition: Column) -> Column:
        return when(is_valid, when(condition, "Y").otherwise("N"))

    variance = stock - safety_stock
    route = first_match(
        [(~is_valid, REJECTED), (F.abs(variance) > threshold, EXCEPTION)], NORMAL
    )
    return parsed.select(
        *FILE_ORDER,
        *INVENTORY.columns,
        when(is_valid, variance).alias("variance"),
        to_flag(stock < reorder_level).alias("reorder_flag"),
        to_flag(stock > max_stock).alias("overstock_flag"),
        route.alias("route"),
        when(~is_valid, col("raw_line")).alias("raw_line"),
    )


def find_stock_count_discrepancies(
    records: DataFrame, inventory: DataFrame, threshold: int = EXCEPTION_THRESHOLD
) -> DataFrame:
    """Find mismatches between the latest count per product and location and the inventory table."""
    counted_stock = parse_number(col("current_stock"), "bigint").alias("counted_stock")
    valid_counts = (
        records.filter("fits_layout")
        .select(*PRODUCT_LOCATION_KEY, *FILE_ORDER, counted_stock)
        .filter(all_not_null(*PRODUCT_LOCATION_KEY, "counted_stock"))
    )
    book_inventory = inventory.select(
        *PRODUCT_LOCATION_KEY, col("current_stock").alias("book_stock"), "inventory_id"
    )
    difference = col("counted_stock") - col("book_stock")
    status = first_match(
        [
            (~all_not_null("inventory_id"), "not_in_table"),
            (~all_not_null("counted_stock"), "not_counted"),
            (F.abs(difference) <= threshold, "minor"),
        ],
        EXCEPTION,
    )
    return (
        last_per_key(valid_counts, PRODUCT_LOCATION_KEY, FILE_ORDER)
        .join(book_inventory, PRODUCT_LOCATION_KEY, "full")
        .filter(~difference.eqNullSafe(0))
        .select(
            *PRODUCT_LOCATION_KEY,
            "counted_stock",
            "book_stock",
            difference.alias("difference"),
            status.alias("status"),
        )
    )
