"""Incremental processing of ordered feeds with duplicate or late-arriving entries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stockwright.operators.keyed import last_per_key, rebalance
from stockwright.sources.scratch import pin


@dataclass(frozen=True)
class IncrementalBatch:
    """The entries to process in the current run.

    ``overruled`` holds the previous outcomes of the entries being reprocessed, or ``None`` if
    nothing arrived late. ``revision`` is higher than that of any of those outcomes.
    """

    entries: DataFrame
    overruled: DataFrame | None = None
    revision: int = 0


def build_incremental_batch(
    entries: DataFrame, history: DataFrame | None, sequence_col: str, key_col: str
) -> IncrementalBatch:
    """Skip entries already in ``history``, and replay those that follow a late-arriving entry.

    An entry affects only later entries with the same ``key_col`` value. The history is read from
    the batch's lowest sequence number on, so Parquet statistics skip all of it for in-order feeds.
    """
    if history is None:
        return IncrementalBatch(entries)
    min_sequence = entries.agg(F.min(sequence_col)).first()[0]
    recent_history = history.filter(col(sequence_col) >= lit(min_sequence))
    last_revision = recent_history.agg(F.max("revision")).first()[0]
    if last_revision is None:
        return IncrementalBatch(entries)
    new_entries = pin(entries.join(recent_history, sequence_col, "left_anti"))
    earliest_per_key = new_entries.groupBy(key_col).agg(
        F.min(sequence_col).alias("earliest")
    )
    superseded = pin(
        last_per_key(recent_history, [sequence_col], ["revision"])
        .join(rebalance(earliest_per_key), key_col)
        .filter(col(sequence_col) > col("earliest"))
        .drop("earliest")
    )
    if superseded.isEmpty():
        return IncrementalBatch(new_entries)
    replay_entries = superseded.select(*new_entries.columns)
    return IncrementalBatch(
        new_entries.unionByName(replay_entries), superseded, last_revision + 1
    )
