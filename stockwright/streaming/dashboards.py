"""Live dashboard tables. Each is a running aggregate updated by every micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from stockwright.functions.amounts import or_zero, total
from stockwright.functions.dates import truncate_to_hour, start_of_week
from stockwright.functions.logic import all_not_null, first_match
from stockwright.functions.scoring import is_on_time
from stockwright.functions.stock import stock_delta
from stockwright.jobs.movements import not_stored
from stockwright.jobs.runs import Run
from stockwright.operators.keyed import union_all
from stockwright.operators.suppliers import mean_rating
from stockwright.schemas import PRODUCT_LOCATION_KEY
from stockwright.sources.warehouse import Draft, Warehouse, get_partitions
from stockwright.streaming.runner import StreamOptions, start_stream

TRACKING_WEEKS = 4


def stream_live_stock(
    warehouse: Warehouse,
    transactions: DataFrame,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain ``live_stock``: stored stock plus net movements, with a status, per stock row."""
    movements = _select_stock_effects(transactions).filter(
        all_not_null(*PRODUCT_LOCATION_KEY, "effect")
    )
    return start_stream(
        warehouse, "stream_live_stock", movements, _update_live_stock, options
    )


def _select_stock_effects(transactions: DataFrame) -> DataFrame:
    delta = stock_delta().alias("effect")
    return transactions.select(
        "transaction_id", *PRODUCT_LOCATION_KEY, "transaction_date", delta
    )


def _record_new_movements(
    tables: Draft, movements: DataFrame, dedup_table: str
) -> DataFrame:
    """Deduplicate movements against ``dedup_table``, then append and return the new ones."""
    return tables.append(dedup_table, not_stored(tables, movements, dedup_table))


def _update_live_stock(tables: Draft, run: Run, batch: DataFrame) -> None:
    increments = _record_new_movements(tables, batch, "live_stock_movements").select(
        *PRODUCT_LOCATION_KEY,
        lit(1).alias("movements"),
        col("effect").alias("net_units"),
        col("transaction_date").alias("last_transaction"),
    )
    totals = (
        union_all([tables["live_stock"], increments])
        .groupBy(*PRODUCT_LOCATION_KEY)
        .agg(
            F.sum("movements").alias("movements"),
            F.sum("net_units").alias("net_units"),
            F.max("last_transaction").alias("last_transaction"),
        )
    )
    stock = or_zero("current_stock") + col("net_units")
    status = first_match(
        [
            (stock <= 0, "out"),
            (stock <= col("reorder_level"), "low"),
            (stock > col("max_stock_level"), "over"),
        ],
        "ok",
    )
    inventory = totals.join(tables["inventory_master"], PRODUCT_LOCATION_KEY)
    tables.replace(
        "live_stock", inventory.withColumns({"live_stock": stock, "status": status})
    )


def stream_plant_activity(
    warehouse: Warehouse,
    transactions: DataFrame,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain ``plant_activity``: movement counts and units in and out per location and hour."""
    movements = _select_stock_effects(transactions).filter(
        all_not_null("location_id", "transaction_date")
    )
    return start_stream(
        warehouse, "stream_plant_activity", movements, _update_activity, options
    )


def _update_activity(tables: Draft, run: Run, batch: DataFrame) -> None:
    dedup_table = "plant_activity_movements"
    delta = col("effect")
    movements = _record_new_movements(tables, batch, dedup_table)
    metrics = {
        "transactions": lit(1),
        "units_in": when(delta > 0, delta),
        "units_out": when(delta < 0, -delta),
    }
    increments = movements.withColumns(
        {"hour_start": truncate_to_hour(col("transaction_date")), **metrics}
    )
    months = get_partitions(dedup_table, movements)
    hourly_totals = (
        union_all([tables.read("plant_activity", months), increments])
        .groupBy("location_id", "hour_start")
        .agg(*(total(name).alias(name) for name in metrics))
        .join(tables["locations"], "location_id", "left_semi")
    )
    tables.replace_partitions("plant_activity", months, hourly_totals)


def stream_supplier_tracking(
    warehouse: Warehouse,
    deliveries: DataFrame,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain ``supplier_tracking``: supplier metrics in four-week windows starting on Mondays."""
    week_start = start_of_week(col("delivery_date"))
    window_starts = array(
        *(date_sub(week_start, 7 * weeks) for weeks in range(TRACKING_WEEKS))
    )
    windows = (
        deliveries.withColumn("window_start", explode(window_starts))
        .groupBy("supplier_id", "window_start")
        .agg(
            count("*").alias("deliveries"),
            count_if(is_on_time()).alias("on_time"),
            total("qty_delivered").alias("qty_delivered"),
            total("qty_rejected").alias("qty_rejected"),
            mean_rating().alias("avg_rating"),
        )
    )
    return start_stream(
        warehouse, "stream_supplier_tracking", windows, _update_tracking, options
    )


def _update_tracking(tables: Draft, run: Run, windows: DataFrame) -> None:
    tables.upsert("supplier_tracking", windows)
