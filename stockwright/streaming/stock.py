"""Streaming jobs for the three stock feeds. Each micro-batch reuses the batch job's logic."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stockwright.jobs import movements, stock
from stockwright.sources.warehouse import Warehouse
from stockwright.streaming.runner import StreamOptions, start_stream


def stream_postings(
    warehouse: Warehouse,
    transactions: DataFrame,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Validate and post movements as they arrive, keeping ``posting_counts`` up to date."""
    handler = movements.post_transactions
    return start_stream(warehouse, "stream_postings", transactions, handler, options)


def stream_transfers(
    warehouse: Warehouse, requests: DataFrame, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Process transfer requests as they arrive. The stock table holds the state between batches."""
    return start_stream(
        warehouse, "stream_transfers", requests, stock.transfer_stock, options
    )


def stream_changes(
    warehouse: Warehouse, changes: DataFrame, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Apply the inventory change feed to the stock table."""
    handler = stock.apply_inventory_changes
    return start_stream(warehouse, "stream_changes", changes, handler, options)
