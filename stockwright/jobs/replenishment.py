"""Daily replenishment jobs: the nightly reorder point recalculation and the morning stock check."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame

from stockwright.functions.identifiers import ALERT_ID
from stockwright.jobs.records import (
    append_with_sequential_ids,
    audit_stock_edits,
    apply_stock_edits,
)
from stockwright.jobs.runs import Run, restartable, run_concurrently
from stockwright.operators import demand, replenishment
from stockwright.operators.ordering import range_partition_and_sort
from stockwright.operators.replenishment import ReorderPolicy
from stockwright.schemas import PRODUCT_LOCATION_KEY
from stockwright.sources.scratch import pin
from stockwright.sources.warehouse import Draft, Warehouse

RECALCULATION_TIME = time(2)
CHECK_TIME = time(9)

# Source tables for demand: the raw feed and the ledgers maintained by jobs.
MOVEMENT_TABLES = ("inventory_transactions", "movement_ledger", "posted_transactions")
RAW_MOVEMENTS_TABLE = MOVEMENT_TABLES[0]


@restartable()
def recalculate_reorder_points(
    tables: Draft,
    run: Run,
    policy: ReorderPolicy = ReorderPolicy(),
    raise_alerts: bool = True,
    movements: str = RAW_MOVEMENTS_TABLE,
) -> None:
    """Recalculate the reorder level of every stock row as of the run date.

    The underlying metrics are written to ``reorder_points`` and every new level is audited. If
    ``raise_alerts`` is set, an alert is logged for each row at or below its new level.
    """
    daily_demand = _get_recent_demand(
        tables, movements, run.at.date(), policy.lookback_days
    )
    inventory = tables["inventory_master"]
    reorder_points = tables.replace(
        "reorder_points",
        _compute_reorder_points(tables, policy, inventory, daily_demand),
    )
    run_concurrently(
        tables,
        lambda: tables.replace(
            "inventory_master", replenishment.with_new_levels(reorder_points)
        ),
        lambda: audit_stock_edits(
            tables, run, replenishment.build_level_edits(reorder_points)
        ),
        lambda: append_alerts(tables, run, reorder_points) if raise_alerts else None,
    )


@restartable()
def recalculate_chosen_pairs(
    tables: Draft,
    run: Run,
    pairs: DataFrame,
    policy: ReorderPolicy = ReorderPolicy(),
    raise_alerts: bool = True,
    movements: str = RAW_MOVEMENTS_TABLE,
) -> None:
    """Recalculate reorder points for the given product-location pairs, skipping unstocked ones."""
    selected_stock = pin(
        tables["inventory_master"].join(
            pairs.select(*PRODUCT_LOCATION_KEY).distinct(),
            PRODUCT_LOCATION_KEY,
            "left_semi",
        )
    )
    daily_demand = _get_recent_demand(
        tables, movements, run.at.date(), policy.lookback_days
    )
    # Spark pushes this semi join down to the movements scan when few rows are selected.
    reorder_points = pin(
        _compute_reorder_points(
            tables,
            policy,
            selected_stock,
            daily_demand.join(selected_stock, PRODUCT_LOCATION_KEY, "left_semi"),
        )
    )
    run_concurrently(
        tables,
        lambda: tables.upsert("reorder_points", reorder_points),
        lambda: apply_stock_edits(
            tables, run, replenishment.build_level_edits(reorder_points)
        ),
        lambda: append_alerts(tables, run, reorder_points) if raise_alerts else None,
    )


def _get_recent_demand(
    tables: Draft, movements: str, as_of_date: date, lookback_days: int
) -> DataFrame:
    return demand.daily_demand(
        tables.recent_movements(as_of_date, lookback_days, movements),
        as_of_date,
        lookback_days,
    )


def _compute_reorder_points(
    tables: Draft, policy: ReorderPolicy, inventory: DataFrame, daily_demand: DataFrame
) -> DataFrame:
    lead_times = demand.compute_lead_time_stats(
        tables["purchase_orders"], tables["po_line_items"]
    )
    return replenishment.reorder_points(inventory, daily_demand, lead_times, policy)


def append_alerts(tables: Draft, run: Run, reorder_points: DataFrame) -> None:
    """Append the alerts triggered by the given reorder points to ``reorder_alerts``."""
    alerts = replenishment.build_alert_records(reorder_points, run.at, run.user)
    append_with_sequential_ids(
        tables,
        "reorder_alerts",
        range_partition_and_sort(alerts, PRODUCT_LOCATION_KEY),
        ALERT_ID,
    )


@restartable()
def check_reorder_levels(tables: Draft, run: Run) -> None:
    """Write a message to ``reorder_messages`` for all stock at or below its reorder level."""
    messages = replenishment.reorder_check(
        tables["inventory_master"], tables["products"], tables["locations"]
    )
    tables.replace("reorder_messages", messages)


def run_daily_schedule(
    warehouse: Warehouse,
    day: date,
    policy: ReorderPolicy = ReorderPolicy(),
    movements: str = RAW_MOVEMENTS_TABLE,
) -> None:
    """Run the recalculation, then the stock check. A rerun resumes at the first unfinished job."""
    nightly_run, morning_run = (
        Run(datetime.combine(day, run_time))
        for run_time in (RECALCULATION_TIME, CHECK_TIME)
    )
    recalculate_reorder_points(warehouse, nightly_run, policy, movements=movements)
    check_reorder_levels(warehouse, morning_run)
