"""Streaming ingestion of delivery files from the inbound directory."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stockwright.jobs.deliveries import BATCH_PREFIX, import_records
from stockwright.jobs.runs import Run
from stockwright.sources.feeds import BatchSize
from stockwright.sources.inbound import DELIVERY_FILES, InboundSource, split_records
from stockwright.sources.warehouse import Draft, Warehouse
from stockwright.streaming.runner import StreamOptions, start_stream

NAME = "stream_deliveries"


def stream_deliveries(
    warehouse: Warehouse,
    inbound: InboundSource,
    options: StreamOptions = StreamOptions(),
    size: BatchSize = BatchSize(),
) -> StreamingQuery:
    """Import each new delivery file exactly once.

    A late-arriving file does not overwrite corrections from a file whose name sorts after it.
    """
    files = inbound.watch(DELIVERY_FILES, size)
    return start_stream(
        warehouse,
        NAME,
        files,
        _import_batch,
        options,
        BATCH_PREFIX,
        land=inbound.batch_lines,
    )


def _import_batch(tables: Draft, run: Run, lines: DataFrame) -> None:
    import_records(
        tables, run, split_records(lines, DELIVERY_FILES), NAME, keep_file_order=True
    )
