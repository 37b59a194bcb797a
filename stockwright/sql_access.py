"""Spark SQL access: warehouse tables as temporary views, plus two scalar lookup functions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode_outer,
    grouping,
    regexp_replace,
    when,
)

from stockwright.functions.dates import named_month
from stockwright.operators.reports import stock_values
from stockwright.operators.suppliers import rating, compute_rating_components
from stockwright.schemas import RUN_LOG, TABLES
from stockwright.sources.warehouse import Warehouse

_STOCK_VALUE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION stock_value(product STRING, location STRING)
RETURNS DECIMAL(38, 2)
COMMENT 'Value of one stock row; 0 if the product is not stocked there'
RETURN (
    SELECT CASE WHEN count(*) = 0 THEN 0 ELSE max(stock.stock_value) END
    FROM stock_values AS stock
    WHERE stock.product_id = product AND stock.location_id = location
)
"""

_SUPPLIER_RATING_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION supplier_rating(supplier STRING, month STRING DEFAULT NULL)
RETURNS DECIMAL(18, 2)
COMMENT 'Rating of a supplier in one booking month, in any spelling, or in all months'
RETURN (
    SELECT max(ratings.rating)
    FROM supplier_ratings AS ratings
    WHERE ratings.supplier_id = supplier AND ratings.spelling <=> month
)
"""


def register_sql(warehouse: Warehouse) -> None:
    """Make the tables, ``stock_value()`` and ``supplier_rating()`` usable from ``spark.sql``.

    The views show the tables as they stand now. The functions are SQL, so Spark turns a call per
    row into a join.
    """
    snapshot = warehouse.snapshot()
    warehouse.run_log.read().createOrReplaceTempView(RUN_LOG.name)
    for name, table in TABLES.items():
        if name in snapshot or table.starts_empty:
            snapshot[name].createOrReplaceTempView(name)
    stock_values(snapshot["inventory_master"]).createOrReplaceTempView("stock_values")
    _ratings_by_month_format(snapshot["supplier_performance"]).createOrReplaceTempView(
        "supplier_ratings"
    )
    snapshot.spark.sql(_STOCK_VALUE_FUNCTION)
    snapshot.spark.sql(_SUPPLIER_RATING_FUNCTION)


def _ratings_by_month_format(deliveries: DataFrame) -> DataFrame:
    """Return supplier ratings keyed by month in each format, with a null key for all months."""
    month = col("month")
    all_months = col("all_months")
    formatted_months = array(
        month,
        regexp_replace(month, "(.*)-(.*)", "$2/$1"),
        # This format has a two-digit year, so it applies only to the years 2000-2099.
        when(month.startswith("20"), named_month(month)),
    )
    return (
        compute_rating_components(deliveries)
        .groupingSets(
            [["supplier_id", "month"], ["supplier_id"]], "supplier_id", "month"
        )
        .agg(rating().alias("rating"), (grouping("month") == 1).alias("all_months"))
        .filter(all_months | month.isNotNull())
        .select("supplier_id", explode_outer(array_compact(formatted_months)), "rating")
        .toDF("supplier_id", "spelling", "rating")
    )
