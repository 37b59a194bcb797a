"""Jobs for downstream consumers: extracts, summaries, model training and table compaction."""

from contextlib import AbstractContextManager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from stockwright.jobs.runs import Run, restartable, run_concurrently
from stockwright.models.late_orders import LateOrderModel
from stockwright.models.weekly_demand import WeeklyDemandModel, weekly_issues
from stockwright.operators import production, reports, sketches
from stockwright.operators.reports import FilterValues
from stockwright.sources.extracts import (
    next_version,
    write_extract,
    write_partitioned_extracts,
)
from stockwright.sources.scratch import pin
from stockwright.sources.warehouse import Draft


def write_extracts(
    tables: Draft, output_dir: str | None, name: str, **extracts: DataFrame
) -> None:
    """Write a new version of an output, with one directory of CSV files per extract."""
    with _next_version(tables, output_dir, name) as version_dir:
        writes = (
            partial(write_extract, df, f"{version_dir}/{key}")
            for key, df in extracts.items()
        )
        run_concurrently(tables, *writes)


def _next_version(
    tables: Draft, output_dir: str | None, name: str
) -> AbstractContextManager[str]:
    return next_version(tables.spark, output_dir or tables.output_dir, name)


@restartable()
def extract_stock_status(
    tables: Draft,
    run: Run,
    location_names: FilterValues = None,
    categories: FilterValues = None,
    movement_dates: FilterValues = None,
    output_dir: str | None = None,
) -> None:
    """Write the filtered stock report to the ``stock_status`` output, partitioned by location name.

    Locations with the same name share a partition. The rows are also stored in the
    ``stock_status`` table.
    """
    stock = reports.enrich_stock(
        tables["inventory_master"],
        tables["products"],
        tables["locations"],
        location_names,
        categories,
        movement_dates,
    )
    stock_status = tables.replace("stock_status", reports.build_status_extract(stock))
    with _next_version(tables, output_dir, "stock_status") as version_dir:
        write_partitioned_extracts(stock_status, "location_name", version_dir)


@restartable()
def summarize_production(
    tables: Draft, run: Run, output_dir: str | None = None
) -> None:
    """Validate production receipts, summarize daily plant output and list the rejected receipts.

    Writes the ``summary`` and ``rejects`` extracts to the ``production_output`` output. The summary
    is also stored in the ``production_output`` table.
    """
    locations = tables["locations"]
    receipts = pin(
        production.validate_production_receipts(
            tables["inventory_transactions"],
            tables["inventory_master"],
            locations,
            tables["purchase_orders"],
        )
    )
    summary = tables.replace(
        "production_output", production.compute_daily_output(receipts, locations)
    )
    rejects = receipts.dropna(subset=["reject_reason"])
    write_extracts(
        tables, output_dir, "production_output", summary=summary, rejects=rejects
    )


@restartable()
def summarize_orders(tables: Draft, run: Run) -> None:
    """Write one mergeable order summary per country and month to ``order_sketches``."""
    summaries = sketches.order_sketches(
        tables["supplier_performance"], tables["suppliers"]
    )
    tables.replace("order_sketches", summaries)


@restartable()
def train_weekly_demand(
    tables: Draft, run: Run, first_week: date, output_dir: str | None = None
) -> None:
    """Train the ``weekly_demand`` model on the weeks before ``first_week`` (a Monday).

    The ledger is scanned once to build ``weekly_issues``, which can be reused for forecasting.
    """
    weekly = tables.replace(
        "weekly_issues", weekly_issues(tables["inventory_transactions"])
    )
    model = WeeklyDemandModel.fit(tables["products"], weekly, first_week)
    with _next_version(tables, output_dir, "weekly_demand") as version_dir:
        model.save(tables.spark, version_dir)


@restartable()
def train_late_orders(
    tables: Draft, run: Run, before: date, output_dir: str | None = None
) -> None:
    """Train the ``late_orders`` model on orders placed and received before the cutoff date."""
    model = LateOrderModel.fit(
        tables["purchase_orders"], tables["po_line_items"], tables["suppliers"], before
    )
    with _next_version(tables, output_dir, "late_orders") as version_dir:
        model.save(version_dir)


@restartable()
def compact_table(tables: Draft, run: Run, name: str) -> None:
    """Compact a table's small files, left by repeated appends, into evenly sized files."""
    tables.replace(name, tables[name].hint("rebalance"))
