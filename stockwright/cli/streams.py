"""CLI commands for streaming jobs."""

from argparse import Namespace

from stockwright.cli.commands import CommandRegistry, add_inbound_options
from stockwright.sources.feeds import read_folder_stream
from stockwright.sources.inbound import open_inbound
from stockwright.sources.warehouse import Warehouse
from stockwright.streaming import dashboards
from stockwright.streaming.deliveries import stream_deliveries
from stockwright.streaming.replenishment import stream_reorder_points
from stockwright.streaming.runner import StreamOptions
from stockwright.streaming.stock import (
    stream_changes,
    stream_postings,
    stream_transfers,
)
from stockwright.streaming.transit import stream_leg_matches

FEED_STREAMS = {
    "stream-transfers": (stream_transfers, "transfer_requests"),
    "stream-changes": (stream_changes, "inventory_changes"),
    "stream-postings": (stream_postings, "inventory_transactions"),
    "stream-reorder-points": (stream_reorder_points, "inventory_transactions"),
    "stream-live-stock": (dashboards.stream_live_stock, "inventory_transactions"),
    "stream-plant-activity": (
        dashboards.stream_plant_activity,
        "inventory_transactions",
    ),
    "stream-leg-matches": (stream_leg_matches, "inventory_transactions"),
    "stream-supplier-tracking": (
        dashboards.stream_supplier_tracking,
        "supplier_performance",
    ),
}


def add_commands(registry: CommandRegistry) -> None:
    deliveries_parser = registry.writer(
        "stream-deliveries", stream_deliveries, _run_file_stream
    )
    add_inbound_options(deliveries_parser)
    parsers = [deliveries_parser]
    for name, (stream_fn, table) in FEED_STREAMS.items():
        parsers.append(registry.writer(name, stream_fn, _run_feed_stream, table=table))
        parsers[-1].add_argument(
            "feed", help=f"the folder in which Parquet files of {table} land"
        )
    for parser in parsers:
        parser.add_argument(
            "--every", help='keep running at this interval, such as "1 minute"'
        )


def _run_file_stream(warehouse: Warehouse, args: Namespace) -> None:
    inbound = open_inbound(warehouse, args.inbound, args.encoding)
    args.function(warehouse, inbound, StreamOptions(args.every)).awaitTermination()


def _run_feed_stream(warehouse: Warehouse, args: Namespace) -> None:
    feed_df = read_folder_stream(warehouse.spark, args.table, args.feed)
    args.function(warehouse, feed_df, StreamOptions(args.every)).awaitTermination()
