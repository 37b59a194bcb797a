"""Supplier scores, ratings and the scorecard.

Queries that take ``**choices`` accept the scorecard's filters: ``months`` and ``countries``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from stockwright.jobs.deliveries import respell_booking_months
from stockwright.jobs.publishing import summarize_orders
from stockwright.jobs.runs import Run
from stockwright.operators import sketches, suppliers
from stockwright.operators.reports import FilterValues
from stockwright.plans.defaults import INGESTION_RUN_TIME
from stockwright.sources.warehouse import Warehouse


def _read_deliveries_and_suppliers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    warehouse = Warehouse(spark, data_dir)
    return warehouse["supplier_performance"], warehouse["suppliers"]


def _load_scored_deliveries(
    spark: SparkSession, data_dir: str, **choices: FilterValues
) -> DataFrame:
    return suppliers.score_deliveries(
        *_read_deliveries_and_suppliers(spark, data_dir), **choices
    )


def supplier_scoring_job(
    spark: SparkSession, data_dir: str, supplier_id: str | None = None
) -> DataFrame:
    """Return the score (out of 100) and tier for one or all suppliers, highest score first."""
    scores = suppliers.compute_supplier_scores(
        *_read_deliveries_and_suppliers(spark, data_dir), supplier_id
    )
    report = scores.select("supplier_id", "supplier_name", "avg_score", "category")
    return report.orderBy(desc("avg_score"), "supplier_id")


def best_and_worst_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five and bottom five suppliers in each country."""
    scores = suppliers.compute_supplier_scores(
        *_read_deliveries_and_suppliers(spark, data_dir)
    )
    return suppliers.get_top_and_bottom_suppliers(scores)


def supplier_ratings(
    spark: SparkSession, data_dir: str, month: str = "Jun-25"
) -> DataFrame:
    """Rate each supplier on quality, on-time delivery and acceptance, overall and for ``month``."""
    return suppliers.supplier_ratings(
        Warehouse(spark, data_dir)["supplier_performance"], month
    )


def delivery_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's quality score, on-time score and rating band."""
    id_columns = "performance_id", "supplier_id", "supplier_name"
    return _load_scored_deliveries(spark, data_dir).select(
        *id_columns, "quality_score", "on_time_score", "rating_band"
    )


def supplier_scorecard_report(
    spark: SparkSession,
    data_dir: str,
    months: FilterValues = None,
    countries: FilterValues = None,
) -> DataFrame:
    """Return the scorecard for the filtered deliveries at delivery, month and supplier level."""
    return suppliers.build_scorecard(
        _load_scored_deliveries(spark, data_dir, months=months, countries=countries)
    )


def supplier_average_quality(
    spark: SparkSession, data_dir: str, **choices: FilterValues
) -> DataFrame:
    """Return the mean quality rating of each supplier's deliveries."""
    return suppliers.compute_average_quality(
        *_read_deliveries_and_suppliers(spark, data_dir), **choices
    )


def supplier_score_mix(
    spark: SparkSession, data_dir: str, **choices: FilterValues
) -> DataFrame:
    """Break down each supplier's total score into quality and on-time components."""
    return suppliers.compute_score_breakdown(
        _load_scored_deliveries(spark, data_dir, **choices)
    )


def supplier_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier's monthly quality and on-time metrics with month-over-month change."""
    return suppliers.compute_monthly_trend(
        *_read_deliveries_and_suppliers(spark, data_dir)
    )


def month_key_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the month format in the delivery history and return the old and new values."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    original_deliveries = sandbox["supplier_performance"]
    respell_booking_months(sandbox, Run(INGESTION_RUN_TIME))
    old_months = suppliers.respell_months(original_deliveries).select(
        "performance_id", "old_month", "readable"
    )
    comparison = old_months.join(sandbox["supplier_performance"], "performance_id")
    return comparison.select(
        "performance_id", "old_month", "performance_month", "readable"
    )


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order counts by country and month, rolled up from stored sketches."""
    sandbox = Warehouse(spark, data_dir).sandbox()
    summarize_orders(sandbox, Run(INGESTION_RUN_TIME))
    return sketches.estimate_distinct_orders(sandbox["order_sketches"])
