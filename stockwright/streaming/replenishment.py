"""Incremental reorder point updates as movements arrive, between nightly runs."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from stockwright.jobs.movements import DEMAND, LEDGER, add_to_ledger
from stockwright.jobs.records import apply_stock_edits
from stockwright.jobs.replenishment import append_alerts
from stockwright.jobs.runs import Run, run_concurrently
from stockwright.operators import demand, replenishment
from stockwright.operators.replenishment import ReorderPolicy
from stockwright.schemas import PRODUCT_LOCATION_KEY
from stockwright.sources.scratch import pin
from stockwright.sources.warehouse import Draft, Warehouse
from stockwright.streaming.runner import StreamOptions, start_stream


def stream_reorder_points(
    warehouse: Warehouse,
    transactions: DataFrame,
    options: StreamOptions = StreamOptions(),
    policy: ReorderPolicy = ReorderPolicy(),
) -> StreamingQuery:
    """Append movements to ``movement_ledger`` and recalculate the affected reorder points.

    Only the first batch scans the full ledger. After that, each batch appends its daily demand per
    product-location pair to ``demand_increments``. Lead times are computed at stream startup. An
    alert is raised when a pair's stock becomes low and is not repeated while it stays low. Pairs
    without movements still need the nightly job, as their demand ages out of the lookback window.
    """
    orders = warehouse["purchase_orders"]
    line_items = warehouse["po_line_items"]
    lead_times = pin(demand.compute_lead_time_stats(orders, line_items))

    def process_batch(tables: Draft, run: Run, batch: DataFrame) -> None:
        if DEMAND not in tables:
            tables.append(DEMAND, demand.aggregate_daily_demand(tables[LEDGER]))
        affected_keys = pin(
            add_to_ledger(tables, batch).select(*PRODUCT_LOCATION_KEY).distinct()
        )
        _save_reorder_points(
            tables,
            run,
            _compute_reorder_points(tables, run, affected_keys, lead_times, policy),
        )

    return start_stream(
        warehouse, "stream_reorder_points", transactions, process_batch, options
    )


def _compute_reorder_points(
    tables: Draft,
    run: Run,
    keys: DataFrame,
    lead_times: DataFrame,
    policy: ReorderPolicy,
) -> DataFrame:
    lookback_start = run.at.date() - timedelta(days=policy.lookback_days)
    increments = tables.read(DEMAND, since=f"{lookback_start:%Y-%m}")
    recent_demand = increments.filter(col("demand_date") >= lookback_start)
    daily_demand = demand.combine_daily_demand(
        recent_demand.join(keys, PRODUCT_LOCATION_KEY, "left_semi")
    )
    stock = tables["inventory_master"].join(keys, PRODUCT_LOCATION_KEY, "left_semi")
    return pin(replenishment.reorder_points(stock, daily_demand, lead_times, policy))


def _save_reorder_points(tables: Draft, run: Run, reorder_points: DataFrame) -> None:
    not_yet_alerted = reorder_points.join(
        tables["reorder_points"].filter("alert"), "inventory_id", "left_anti"
    )
    run_concurrently(
        tables,
        lambda: apply_stock_edits(
            tables, run, replenishment.build_level_edits(reorder_points)
        ),
        lambda: append_alerts(tables, run, not_yet_alerted),
        lambda: tables.upsert("reorder_points", reorder_points),
    )
