"""Queries over the audit, alert, transfer, error and run logs."""

from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_first, row_number

from stockwright.functions.identifiers import trailing_number
from stockwright.functions.logic import all_of
from stockwright.operators.keyed import last_per_key
from stockwright.schemas import PRODUCT_LOCATION_KEY


def get_max_id_number(df: DataFrame, id_column: str) -> int:
    """Return the highest numeric id suffix, or 0 if there is none. New ids continue from it."""
    return df.agg(F.max(trailing_number(col(id_column)))).first()[0] or 0


def get_latest_runs(run_log: DataFrame) -> DataFrame:
    """Return the latest run per job and batch, so a restart can check the last attempt's outcome.

    A run with a null start time is treated as the latest. Ties are broken by the highest run id.
    """
    recency_order = [col("start_ts").isNull(), "start_ts", "run_id"]
    return last_per_key(run_log, ["package_name", "message"], recency_order)


def get_log_history(
    log: DataFrame,
    time_column: str,
    id_column: str,
    limit: int | None = None,
    **filters: Any
) -> DataFrame:
    """Return entries matching the equality ``filters``, newest first, up to ``limit`` if given."""
    entries = log.filter(
        all_of(col(column) == value for column, value in filters.items())
    )
    newest_first = entries.orderBy(
        desc_nulls_first(time_column), trailing_number(col(id_column)).desc()
    )
    return newest_first if limit is None else newest_first.limit(limit)


def alert_history(alerts: DataFrame, product_locations: DataFrame) -> DataFrame:
    """Return alerts for the given product-location pairs, with ``position`` 1 for a pair's latest.

    A run raises at most one alert per pair, so the window partitions are not skewed.
    """
    newest_first = desc("alerted_on"), trailing_number(col("alert_id")).desc()
    position = row_number().over(
        Window.partitionBy(*PRODUCT_LOCATION_KEY).orderBy(*newest_first)
    )
    return alerts.join(
        product_locations.select(*PRODUCT_LOCATION_KEY).distinct(),
        PRODUCT_LOCATION_KEY,
        "left_semi",
    ).select(
        *PRODUCT_LOCATION_KEY,
        position.alias("position"),
        "alert_id",
        "alerted_on",
        "current_stock",
        "reorder_level",
    )
