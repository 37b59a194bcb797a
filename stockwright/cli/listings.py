"""Read-only CLI commands that print or export rows."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame

from stockwright import lookups, schemas
from stockwright.cli.commands import CommandRegistry
from stockwright.operators import integrity
from stockwright.operators.logs import get_latest_runs, get_log_history
from stockwright.operators.reports import FilterValues
from stockwright.plans.catalog import discover_queries
from stockwright.sources.extracts import write_extract
from stockwright.sources.warehouse import Warehouse
from stockwright.sql_access import register_sql

_READERS = {date: date.fromisoformat, datetime: datetime.fromisoformat, int: int}


def add_commands(registry: CommandRegistry) -> None:
    query_names = sorted(discover_queries())
    query_parser = _add(registry, "query", _run_query)
    query_parser.add_argument(
        "name", choices=query_names, metavar="name", help=", ".join(query_names)
    )
    query_parser.add_argument(
        "--arg",
        nargs="+",
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="an argument of the query; a filter takes several values",
    )
    _add(registry, "sql", _sql).add_argument("statement")
    table_names = [table.name for table in schemas.VALIDATED_TABLES]
    _add(registry, "violations", _list_violations).add_argument(
        "table", nargs="+", choices=table_names
    )
    _add(registry, "duplicates", _list_duplicates).add_argument(
        "table", nargs="+", choices=table_names
    )
    _add(registry, "alerts", _list_alerts).add_argument(
        "--pair",
        nargs=2,
        action="append",
        required=True,
        metavar=("PRODUCT", "LOCATION"),
    )
    _add(registry, "batch", _list_batch_records).add_argument("batch_id")
    _add(registry, "orphans", _list_orphan_keys)
    _add(registry, "paths", _list_table_paths)
    _add(registry, "runs", _runs)


def _add(
    registry: CommandRegistry, name: str, listing_fn: Callable[..., DataFrame]
) -> ArgumentParser:
    parser = registry.reader(name, listing_fn, _output_listing)
    parser.add_argument("--parquet", help="write all rows to this new folder")
    parser.add_argument("--csv", help="write all rows to this new folder")
    parser.add_argument(
        "--rows", type=int, default=20, help="otherwise, how many to print"
    )
    return parser


def _output_listing(warehouse: Warehouse, args: Namespace) -> None:
    result_df = args.function(warehouse, args)
    if args.parquet:
        result_df.write.parquet(args.parquet)
    if args.csv:
        write_extract(result_df, args.csv)
    if not (args.parquet or args.csv):
        result_df.show(args.rows, truncate=False)


def _run_query(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run a predefined query without modifying the warehouse."""
    query = discover_queries()[args.name]
    query_kwargs = {
        name: _parse_query_argument(query, name, raw_values)
        for name, *raw_values in args.arg
    }
    return query(warehouse.spark, warehouse.root.path, **query_kwargs)


def _parse_query_argument(query: Callable, name: str, raw_values: list[str]) -> Any:
    """Convert an argument's raw values to the type declared in the query's signature."""
    parameter = inspect.signature(query).parameters.get(name)
    if parameter is None or parameter.annotation == FilterValues:
        return (
            list(map(datetime.fromisoformat, raw_values))
            if name == "movement_dates"
            else raw_values
        )
    (raw_value,) = raw_values
    return _READERS.get(parameter.annotation, str)(raw_value)


def _sql(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """Run Spark SQL on the tables, with the functions stock_value() and supplier_rating()."""
    register_sql(warehouse)
    return warehouse.spark.sql(args.statement)


def _list_violations(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """List values that violate a validation rule in the given tables."""
    return integrity.find_rule_violations(
        warehouse, [schemas.TABLES[name] for name in args.table]
    )


def _list_duplicates(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """List unique key violations in the given tables."""
    return integrity.find_unique_key_violations(
        warehouse, [schemas.TABLES[name] for name in args.table]
    )


def _list_alerts(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """List reorder alerts for the given product-location pairs, newest first."""
    pairs_df = warehouse.spark.createDataFrame(args.pair, schemas.PRODUCT_LOCATION_KEY)
    return lookups.get_alert_history(warehouse, pairs_df).orderBy(
        *schemas.PRODUCT_LOCATION_KEY, "position"
    )


def _list_batch_records(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """List the staged rows and errors for a delivery batch."""
    return lookups.get_delivery_batch(warehouse, args.batch_id)


def _list_table_paths(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """List the directories used by published tables, which cleanup must not delete."""
    paths = [(path,) for path in warehouse.snapshot().paths_in_use()]
    return warehouse.spark.createDataFrame(paths, "path string")


def _list_orphan_keys(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """List foreign key values that are missing from the referenced table."""
    snapshot = warehouse.snapshot()
    existing_tables = [
        table for table in schemas.VALIDATED_TABLES if table.name in snapshot
    ]
    return integrity.find_foreign_key_orphans(snapshot, existing_tables)


def _runs(warehouse: Warehouse, args: Namespace) -> DataFrame:
    """List the status of the latest attempt for each job run, newest first."""
    return get_log_history(
        get_latest_runs(warehouse.run_log.read()), "start_ts", "run_id"
    )
