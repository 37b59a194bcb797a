"""Stock status, reorder and aging reports, with their chart data and filters.

Queries that take ``**choices`` accept the same filters as the status report:
``location_names``, ``categories`` and ``movement_dates``.
"""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_first

from stockwright.jobs.publishing import extract_stock_status
from stockwright.jobs.runs import Run
from stockwright.operators import reports
from stockwright.operators.reports import FilterValues
from stockwright.plans.defaults import CLOSING_DAY
from stockwright.schemas import PRODUCT_LOCATION_KEY
from stockwright.sources.warehouse import Warehouse


def _stock(spark: SparkSession, data_dir: str, **choices: FilterValues) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    return reports.enrich_stock(
        warehouse["inventory_master"],
        warehouse["products"],
        warehouse["locations"],
        **choices
    )


def inventory_status_report(
    spark: SparkSession,
    data_dir: str,
    location_names: FilterValues = None,
    categories: FilterValues = None,
    movement_dates: FilterValues = None,
) -> DataFrame:
    """Return the filtered inventory rows with subtotals by location and category."""
    stock = _stock(
        spark,
        data_dir,
        location_names=location_names,
        categories=categories,
        movement_dates=movement_dates,
    )
    return reports.build_status_report(stock)


def stock_trend_share(
    spark: SparkSession, data_dir: str, **choices: FilterValues
) -> DataFrame:
    """Return each product's share of its category's stock, per last movement timestamp."""
    return reports.compute_stock_shares(_stock(spark, data_dir, **choices))


def plant_status_extracts(
    spark: SparkSession, data_dir: str, as_of: date = CLOSING_DAY
) -> DataFrame:
    """Write and return each plant's month-to-date stock report for active categories."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    movement_dates = [
        datetime(as_of.year, as_of.month, day) for day in range(1, as_of.day + 1)
    ]
    extract_stock_status(
        sandbox,
        Run(datetime.combine(as_of, time())),
        location_names=reports.get_plant_names(sandbox["locations"]),
        categories=reports.get_active_categories(sandbox["products"]),
        movement_dates=movement_dates,
    )
    return sandbox["stock_status"]


def reorder_alert_report(
    spark: SparkSession, data_dir: str, location_names: FilterValues = None
) -> DataFrame:
    """Return order quantity and cost for stock below its reorder level, by location and product."""
    report = reports.build_reorder_report(
        _stock(spark, data_dir, location_names=location_names)
    )
    return report.orderBy("location_name", "product_name", "inventory_id")


def reorder_gap_ranking(
    spark: SparkSession,
    data_dir: str,
    location_names: FilterValues = None,
    product_names: FilterValues = None,
) -> DataFrame:
    """Rank the shortfalls in the reorder report, largest first."""
    report = reports.build_reorder_report(
        _stock(spark, data_dir, location_names=location_names)
    )
    return reports.rank_reorder_gaps(report, product_names)


def inventory_aging_detail(
    spark: SparkSession,
    data_dir: str,
    as_of: date = CLOSING_DAY,
    **choices: FilterValues
) -> DataFrame:
    """Return each inventory row's value and age, sorted by aging bucket and then oldest first."""
    stock_aging = reports.with_stock_aging(_stock(spark, data_dir, **choices), as_of)
    return stock_aging.orderBy(
        "aging_bucket", desc_nulls_first("days_in_inventory"), "inventory_id"
    )


def inventory_aging_report(
    spark: SparkSession,
    data_dir: str,
    as_of: date = CLOSING_DAY,
    location_names: FilterValues = None,
    movement_dates: FilterValues = None,
) -> DataFrame:
    """Return units per product by days since last movement, with category and location subtotals."""
    stock = _stock(
        spark, data_dir, location_names=location_names, movement_dates=movement_dates
    )
    return reports.build_aging_matrix(reports.with_stock_aging(stock, as_of))


def aging_bucket_totals(
    spark: SparkSession,
    data_dir: str,
    as_of: date = CLOSING_DAY,
    **choices: FilterValues
) -> DataFrame:
    """Return total units and stock value for each aging bucket."""
    return reports.compute_aging_totals(
        reports.with_stock_aging(_stock(spark, data_dir, **choices), as_of)
    )


def stock_value_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock value for each product and source location in the transfer requests."""
    warehouse = Warehouse(spark, data_dir)
    source_keys = (
        warehouse["transfer_requests"]
        .select("product_id", "from_location")
        .toDF(*PRODUCT_LOCATION_KEY)
    )
    return reports.stock_values(warehouse["inventory_master"], source_keys)


def executive_inventory_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventory KPIs at location, country and company level."""
    warehouse = Warehouse(spark, data_dir)
    return reports.compute_inventory_kpis(
        warehouse["inventory_master"], warehouse["locations"]
    )


def report_parameter_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six sorted lists of available report filter values."""
    warehouse = Warehouse(spark, data_dir)
    return reports.build_parameter_lists(
        warehouse["products"],
        warehouse["locations"],
        warehouse["inventory_master"],
        warehouse["supplier_performance"],
        warehouse["suppliers"],
    )
