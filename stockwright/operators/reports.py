"""Datasets for the inventory reports: status, reorder, aging, valuation and KPIs.

Reports group by name, as users expect, so locations or products that share a name are merged.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    desc,
    grouping_id,
    lit,
    try_divide,
    when,
)

from stockwright.functions.amounts import or_zero, total, calculate_value
from stockwright.functions.dates import timestamp_literal, format_timestamp
from stockwright.functions.logic import first_match, is_active, translate
from stockwright.functions.stock import is_overstocked, is_below_reorder_level
from stockwright.operators.keyed import null_safe_join, rebalance, union_all
from stockwright.operators.ordering import range_partition_and_sort
from stockwright.schemas import PRODUCT_LOCATION_KEY

# Report filter values: a collection, a single-column DataFrame, or None for no filtering.
FilterValues = Collection | DataFrame | None

# Aging buckets: label, matrix column and inclusive day range. The last bucket is the catch-all,
# including stock whose last movement is null or in the future.
AGING_BUCKETS = (
    ("0-060 Days", "days_0_60", (0, 60)),
    ("061-120 Days", "days_61_120", (61, 120)),
    ("121-180 Days", "days_121_180", (121, 180)),
    ("180+ Days", "days_over_180", None),
)

_SECTION_KEYS = ["location_name", "category"]
_STATUS_DETAIL_COLUMNS = [
    "product_name",
    "current_stock",
    "reorder_level",
    "max_stock_level",
    "last_movement",
]


def filter_by_values(df: DataFrame, **filters: FilterValues) -> DataFrame:
    """Keep rows that exactly match an allowed value in every filtered column."""
    for column, allowed in filters.items():
        if isinstance(allowed, DataFrame):
            values = rebalance(allowed.toDF(column).distinct())
            df = df.join(values, column, "left_semi").select(*df.columns)
        elif allowed is not None:
            values = [
                timestamp_literal(value) if isinstance(value, datetime) else value
                for value in allowed
            ]
            df = df.filter(col(column).isin(values))
    return df


def enrich_stock(
    inventory: DataFrame,
    products: DataFrame,
    locations: DataFrame,
    location_names: FilterValues = None,
    categories: FilterValues = None,
    movement_dates: FilterValues = None,
) -> DataFrame:
    """Inner join inventory to products and locations, active or not, and apply the filters.

    The product-level cost is added as ``standard_cost``; ``unit_cost`` remains the location's cost.
    """
    filtered_locations = filter_by_values(locations, location_name=location_names)
    filtered_products = filter_by_values(products, category=categories).select(
        "product_id",
        "product_name",
        "category",
        col("unit_cost").alias("standard_cost"),
    )
    return (
        filter_by_values(inventory, last_movement=movement_dates)
        .join(filtered_locations.select("location_id", "location_name"), "location_id")
        .join(filtered_products, "product_id")
    )


def build_status_report(stock: DataFrame) -> DataFrame:
    """Build detail rows and subtotals by location and category from ``enrich_stock`` output."""
    details = stock.select(
        lit("detail").alias("level"),
        *_SECTION_KEYS,
        "inventory_id",
        *_STATUS_DETAIL_COLUMNS
    )
    subtotals = stock.groupBy(*_SECTION_KEYS).agg(
        lit("subtotal").alias("level"), F.sum("current_stock").alias("current_stock")
    )
    return union_all([details, subtotals])


def build_status_extract(stock: DataFrame) -> DataFrame:
    """Build a denormalized status report with each row's subtotal in ``category_stock``."""
    subtotals = stock.groupBy(*_SECTION_KEYS).agg(
        F.sum("current_stock").alias("category_stock")
    )
    return stock.join(rebalance(subtotals), _SECTION_KEYS).select(
        "inventory_id", *_SECTION_KEYS, *_STATUS_DETAIL_COLUMNS, "category_stock"
    )


def compute_stock_shares(stock: DataFrame) -> DataFrame:
    """Compute each product's share of its category's stock, per last movement timestamp."""
    group_keys = ["last_movement", "category"]
    product_totals = stock.groupBy(*group_keys, "product_name").agg(
        F.sum("current_stock").alias("stock")
    )
    group_totals = product_totals.groupBy(*group_keys).agg(
        F.sum("stock").alias("group_stock")
    )
    return null_safe_join(product_totals, group_totals, group_keys).select(
        *product_totals.columns, try_divide("stock", "group_stock").alias("share")
    )


def build_reorder_report(stock: DataFrame) -> DataFrame:
    """Return stock below its reorder level, with the shortfall and its value at standard cost."""
    shortfall = col("reorder_level") - col("current_stock")
    return stock.filter(is_below_reorder_level()).select(
        "inventory_id",
        "location_name",
        "product_name",
        "current_stock",
        "reorder_level",
        col("standard_cost").alias("unit_cost"),
        shortfall.alias("suggested_reorder_qty"),
        calculate_value(shortfall, "standard_cost").alias("total_reorder_value"),
    )


def rank_reorder_gaps(
    report: DataFrame, product_names: FilterValues = None
) -> DataFrame:
    """Group the reorder report by ``<location> - <product>`` label and rank by descending gap."""
    gaps = (
        filter_by_values(report, product_name=product_names)
        .groupBy(concat_ws(" - ", "location_name", "product_name").alias("label"))
        .agg(
            F.sum("current_stock").alias("current_stock"),
            F.sum("reorder_level").alias("reorder_level"),
            F.sum("suggested_reorder_qty").alias("gap"),
        )
    )
    return range_partition_and_sort(gaps, [desc("gap"), "label"]).numbered("position")


def with_stock_aging(stock: DataFrame, as_of: date) -> DataFrame:
    """Compute value, days since last movement and aging bucket for each ``enrich_stock`` row."""
    age_days = datediff(lit(as_of), col("last_movement").cast("date"))
    *bounded_buckets, (default_label, _, _) = AGING_BUCKETS
    bucket = first_match(
        ((age_days.between(*bounds), label) for label, _, bounds in bounded_buckets),
        default_label,
    )
    return stock.select(
        "inventory_id",
        "product_name",
        "category",
        "location_name",
        "current_stock",
        calculate_value("current_stock").alias("stock_value"),
        age_days.alias("days_in_inventory"),
        bucket.alias("aging_bucket"),
    )


def build_aging_matrix(stock_aging: DataFrame) -> DataFrame:
    """Pivot each product's units by aging bucket, with category and location subtotals.

    Empty cells are null in product rows and 0 in subtotal rows.
    """
    group_keys = [*_SECTION_KEYS, "product_name"]
    level = translate(
        grouping_id(), {0b000: "product", 0b001: "category", 0b011: "location"}
    )

    def sum_bucket_units(bucket: str) -> Column:
        units = F.sum(when(col("aging_bucket") == bucket, col("current_stock")))
        return when(grouping_id() == 0, units).otherwise(or_zero(units))

    bucket_totals = {
        column: sum_bucket_units(label) for label, column, _ in AGING_BUCKETS
    }
    return (
        stock_aging.groupingSets(
            [group_keys, group_keys[:2], group_keys[:1]], *group_keys
        )
        .agg(
            level.alias("level"),
            *(units.alias(column) for column, units in bucket_totals.items())
        )
        .select("level", *group_keys, *bucket_totals)
    )


def compute_aging_totals(stock_aging: DataFrame) -> DataFrame:
    """Sum units and value by aging bucket."""
    return stock_aging.groupBy("aging_bucket").agg(
        F.sum("current_stock").alias("total_stock"),
        F.sum("stock_value").alias("total_value"),
    )


def stock_values(inventory: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Value stock at the location's cost, for all rows or the given product-location keys.

    The value is 0 for keys missing from inventory, and null if the stock or cost is null.
    """
    values = inventory.select(
        *PRODUCT_LOCATION_KEY, calculate_value("current_stock").alias("stock_value")
    )
    if keys is None:
        return values
    distinct_keys = keys.select(*PRODUCT_LOCATION_KEY).distinct()
    joined = distinct_keys.join(
        values.withColumn("stocked", lit(True)), PRODUCT_LOCATION_KEY, "left"
    )
    value = when(col("stocked"), col("stock_value")).otherwise(0)
    return joined.select(*PRODUCT_LOCATION_KEY, value.alias("stock_value"))


def compute_inventory_kpis(inventory: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute inventory KPIs per known location, per country and in total."""
    metrics = {
        "stock_rows": count("*"),
        "units": total("current_stock"),
        "stock_value": total(calculate_value("current_stock")),
        "below_reorder": count_if(is_below_reorder_level()),
        "overstocked": count_if(is_overstocked()),
        "out_of_stock": count_if(col("current_stock") <= 0),
    }
    location_kpis = (
        inventory.groupBy("location_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(locations.select("location_id", "country"), "location_id")
    )
    sums = [total(name).alias(name) for name in metrics]
    # Avoid rollup, which would omit the grand total row for empty input.
    levels = {
        "location": ["country", "location_id"],
        "country": ["country"],
        "total": [],
    }
    return union_all(
        location_kpis.groupBy(*keys).agg(lit(level).alias("level"), *sums)
        for level, keys in levels.items()
    ).select("level", "country", "location_id", *metrics)


def get_active_categories(products: DataFrame) -> DataFrame:
    """Return the distinct categories of active products."""
    return products.filter(is_active()).select("category").distinct()


def get_plant_names(locations: DataFrame) -> DataFrame:
    return (
        locations.filter(col("location_type") == "PLANT")
        .select("location_name")
        .distinct()
    )


def build_parameter_lists(
    products: DataFrame,
    locations: DataFrame,
    inventory: DataFrame,
    deliveries: DataFrame,
    suppliers: DataFrame,
) -> DataFrame:
    """Union the sorted option lists for the report filters, each identified by ``list_name``."""
    stocked_locations = inventory.select("location_id").distinct()
    movement_times = inventory.select("last_movement").distinct()
    supplier_months = deliveries.select("supplier_id", "performance_month").distinct()
    option_lists = {
        "category": get_active_categories(products),
        "product": products.filter(is_active()).select("product_name"),
        "location": locations.select("location_name"),
        "stocked_location": locations.join(stocked_locations, "location_id").select(
            "location_name"
        ),
        "movement_date": movement_times.select(format_timestamp(col("last_movement"))),
        "month_country": supplier_months.join(suppliers, "supplier_id").select(
            "performance_month", "country"
        ),
    }
    value_columns = ["value", "value2"]
    options = union_all(
        df.toDF(*value_columns[: len(df.columns)]).withColumn("list_name", lit(name))
        for name, df in option_lists.items()
    )
    sort_order = [asc_nulls_last(column) for column in value_columns]
    return (
        range_partition_and_sort(options.distinct(), sort_order, within=["list_name"])
        .running(totals={"position": lit(1)})
        .rows.select("list_name", "position", *value_columns)
    )
