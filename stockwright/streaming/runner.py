"""Streaming query runner that commits each micro-batch to the warehouse exactly once."""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stockwright.jobs.runs import Run, run_once, running_user
from stockwright.session import temporary_settings
from stockwright.sources.scratch import pin, scratch_scope
from stockwright.sources.warehouse import Draft, Mark, Warehouse

# Late data is never dropped, so running aggregates have no watermark to evict their state. State
# is kept on disk in RocksDB, and each batch checkpoints only its own changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A query copies the session config at startup, so streams must start one at a time.
_start_lock = Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Streaming query options. ``every`` is a trigger interval such as ``"1 minute"``.

    If it is unset, the stream processes all available data and stops, which suits scheduled runs.
    """

    every: str | None = None
    clock: Callable[[], datetime] = datetime.now
    user: str = field(default_factory=running_user)


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    handler: Callable[[Draft, Run, DataFrame], None],
    options: StreamOptions,
    batch_prefix: str = "RUN",
    land: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``handler``, as a run of job ``name``.

    Each batch is first staged in scratch storage, using ``land`` if given. This computes it once,
    lets stateful operators commit even when a replayed batch is skipped, and moves it into the
    warehouse's session, where adaptive query execution can split skewed joins.

    The checkpoint is stored in the warehouse, so a restarted stream resumes where it stopped.
    """
    spark = warehouse.spark

    def process_batch(batch: DataFrame, epoch_id: int) -> None:
        run = Run(options.clock(), options.user, label=f"{epoch_id:06d}")
        # A new checkpoint resets epoch IDs but also gets a new query ID, keeping markers unique.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        batch_id = run.batch_id(batch_prefix)
        marker = Mark(f"{name}/{query_id}/{epoch_id}")
        with scratch_scope(spark):
            staged = land(batch) if land else pin(batch, reader=spark)
            run_once(
                warehouse,
                name,
                batch_id,
                marker,
                lambda tables: handler(tables, run, staged),
            )

    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{warehouse.root.path}/_streams/{name}")
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with _start_lock, temporary_settings(spark, STATE_SETTINGS):
        return writer.start()
