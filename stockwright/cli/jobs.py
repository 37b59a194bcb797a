"""CLI commands for batch jobs."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date, datetime

from stockwright import schemas
from stockwright.cli.commands import CommandRegistry, Handler, add_inbound_options
from stockwright.jobs import (
    deliveries,
    files,
    movements,
    products,
    publishing,
    purchasing,
    replenishment,
    stock,
)
from stockwright.jobs.runs import Run
from stockwright.operators.replenishment import ReorderPolicy
from stockwright.operators.transfers import standing_outcomes
from stockwright.sources.inbound import open_inbound
from stockwright.sources.warehouse import Warehouse

FILE_JOBS = {
    "load-tables": files.load_tables,
    "merge-master-data": files.merge_master_data,
    "load-orders": files.load_purchase_orders,
    "summarize-products": files.summarize_products,
    "reconcile-stock": files.reconcile_stock,
    "import-deliveries": deliveries.import_deliveries,
    "validate-deliveries": deliveries.validate_deliveries,
    "stage-deliveries": deliveries.stage_deliveries,
}
FEED_JOBS = {
    "transfer-stock": (stock.transfer_stock, "transfer_requests"),
    "post-transactions": (movements.post_transactions, "inventory_transactions"),
    "correct-movements": (movements.correct_movements, "movement_corrections"),
    "store-movements": (movements.store_movements, "inventory_transactions"),
    "apply-changes": (stock.apply_inventory_changes, "inventory_changes"),
    "change-order-lines": (purchasing.change_order_lines, "order_line_changes"),
}
TABLE_JOBS = {
    "check-stock": replenishment.check_reorder_levels,
    "check-staging": deliveries.check_staged_deliveries,
    "purge-staging": deliveries.purge_staged_batch,
    "merge-staging": deliveries.merge_staged_deliveries,
    "respell-months": deliveries.respell_booking_months,
    "rename-products": products.rename_products,
    "delete-products": products.delete_products,
    "summarize-production": publishing.summarize_production,
    "summarize-orders": publishing.summarize_orders,
}
TRAINING_JOBS = {
    "train-weekly-demand": publishing.train_weekly_demand,
    "train-late-orders": publishing.train_late_orders,
}


def add_commands(registry: CommandRegistry) -> None:
    _add_replenishment_jobs(registry)
    _add_transfer_command(registry)
    for name, job in FILE_JOBS.items():
        add_inbound_options(_add(registry, name, job, _run_file_job))
    for name, (job, table) in FEED_JOBS.items():
        parser = _add(registry, name, job, _run_feed_job, table=table)
        parser.add_argument("--feed", help=f"Parquet path (default: the table {table})")
    for name, job in TABLE_JOBS.items():
        _add(registry, name, job, _run_table_job, operands=[])
    for name, job in TRAINING_JOBS.items():
        _add(registry, name, job, _run_table_job).add_argument(
            "operands", nargs=1, type=date.fromisoformat, metavar="day"
        )
    _add(registry, "compact", publishing.compact_table, _run_table_job).add_argument(
        "operands", nargs=1, choices=sorted(schemas.TABLES), metavar="table"
    )
    extract_parser = _add(
        registry, "extract-status", publishing.extract_stock_status, _run_status_extract
    )
    extract_parser.add_argument("--location", action="append", help="a location name")
    extract_parser.add_argument("--category", action="append")
    extract_parser.add_argument("--moved", action="append", type=datetime.fromisoformat)


def _add_replenishment_jobs(registry: CommandRegistry) -> None:
    schedule_parser = _add(
        registry,
        "daily-schedule",
        replenishment.run_daily_schedule,
        _run_daily_schedule,
    )
    recalculate_parser = _add(
        registry,
        "recalculate",
        replenishment.recalculate_reorder_points,
        _run_recalculation,
    )
    recalculate_parser.add_argument("--no-alerts", dest="alerts", action="store_false")
    recalculate_parser.add_argument(
        "--pair",
        nargs=2,
        action="append",
        metavar=("PRODUCT", "LOCATION"),
        help="only this pair",
    )
    default_policy = ReorderPolicy()
    for parser in (schedule_parser, recalculate_parser):
        parser.add_argument(
            "--lookback-days", type=int, default=default_policy.lookback_days
        )
        parser.add_argument(
            "--service-level", type=float, default=default_policy.service_level
        )
        parser.add_argument(
            "--default-lead-days", type=float, default=default_policy.default_lead_days
        )
        parser.add_argument("--cap-ratio", type=float, default=default_policy.cap_ratio)
        parser.add_argument(
            "--no-cap", dest="cap_ratio", action="store_const", const=None
        )
        parser.add_argument(
            "--movements",
            choices=replenishment.MOVEMENT_TABLES,
            default=replenishment.RAW_MOVEMENTS_TABLE,
            help="the table from which demand is taken",
        )


def _add_transfer_command(registry: CommandRegistry) -> None:
    parser = _add(registry, "move-stock", _run_single_transfer, _run_single_transfer)
    parser.add_argument(
        "request_seq", type=int, help="the request's place among all requests"
    )
    for name in ("product_id", "from_location", "to_location"):
        parser.add_argument(name)
    parser.add_argument("quantity", type=int)
    parser.add_argument("--approved-by")


def _add(
    registry: CommandRegistry, name: str, job: Callable, handler: Handler, **defaults
) -> ArgumentParser:
    parser = registry.writer(name, job, handler, **defaults)
    parser.add_argument(
        "--at",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="the run's time; give the same one to restart a run (default: now)",
    )
    if "output_dir" in inspect.signature(job).parameters:
        parser.add_argument("--output-dir", help="default: outputs/ in the warehouse")
    return parser


def _run_daily_schedule(warehouse: Warehouse, args: Namespace) -> None:
    replenishment.run_daily_schedule(
        warehouse, args.at.date(), _build_reorder_policy(args), args.movements
    )


def _run_recalculation(warehouse: Warehouse, args: Namespace) -> None:
    run = Run(args.at)
    job_args = (_build_reorder_policy(args), args.alerts, args.movements)
    if args.pair:
        pairs_df = warehouse.spark.createDataFrame(
            args.pair, schemas.PRODUCT_LOCATION_KEY
        )
        replenishment.recalculate_chosen_pairs(warehouse, run, pairs_df, *job_args)
    else:
        replenishment.recalculate_reorder_points(warehouse, run, *job_args)


def _run_single_transfer(warehouse: Warehouse, args: Namespace) -> None:
    """Process a single transfer request and exit with an error if it is rejected."""
    request_df = warehouse.spark.createDataFrame(
        [{**vars(args), "requested_at": args.at}], schemas.TRANSFER_REQUESTS.ddl
    )
    stock.transfer_stock(
        warehouse, Run(args.at, label=str(args.request_seq)), request_df
    )
    outcomes_df = standing_outcomes(warehouse["transfer_outcomes"])
    error_reason = (
        outcomes_df.filter(outcomes_df.request_seq == args.request_seq)
        .first()
        .error_reason
    )
    if error_reason:
        raise SystemExit(f"stockwright: refused with {error_reason}")


def _run_file_job(warehouse: Warehouse, args: Namespace) -> None:
    _start(warehouse, args, open_inbound(warehouse, args.inbound, args.encoding))


def _run_feed_job(warehouse: Warehouse, args: Namespace) -> None:
    reader = warehouse.spark.read.schema(schemas.TABLES[args.table].ddl)
    feed_df = reader.parquet(args.feed) if args.feed else warehouse[args.table]
    _start(warehouse, args, feed_df)


def _run_table_job(warehouse: Warehouse, args: Namespace) -> None:
    _start(warehouse, args, *args.operands)


def _run_status_extract(warehouse: Warehouse, args: Namespace) -> None:
    _start(warehouse, args, args.location, args.category, args.moved)


def _start(warehouse: Warehouse, args: Namespace, *operands) -> None:
    output_kwargs = {"output_dir": args.output_dir} if "output_dir" in args else {}
    args.function(warehouse, Run(args.at), *operands, **output_kwargs)


def _build_reorder_policy(args: Namespace) -> ReorderPolicy:
    return ReorderPolicy(
        args.lookback_days, args.service_level, args.default_lead_days, args.cap_ratio
    )
