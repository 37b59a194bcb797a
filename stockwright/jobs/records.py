"""Shared job helpers for writing logs with sequential ids and applying audited stock edits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from stockwright.functions.identifiers import AUDIT_ID, IdFormat
from stockwright.jobs.runs import Run, run_concurrently
from stockwright.operators.arrivals import IncrementalBatch, build_incremental_batch
from stockwright.operators.edits import build_audit_columns, get_final_states
from stockwright.operators.logs import get_max_id_number
from stockwright.operators.ordering import (
    IndexedRows,
    SortedRows,
    range_partition_and_sort,
)
from stockwright.schemas import TABLES
from stockwright.sources.warehouse import Draft

Entries = SortedRows | IndexedRows


def last_number(tables: Draft, name: str) -> int:
    """Return a table's highest id number, scanning only if no high-water mark is stored."""
    if (high_water_mark := tables.last_number(name)) is not None:
        return high_water_mark
    return get_max_id_number(tables[name], *TABLES[name].key) if name in tables else 0


def append_with_sequential_ids(
    tables: Draft,
    log_table: str,
    entries: Entries,
    id_format: IdFormat,
    **extra_columns: Column,
) -> None:
    """Append entries to a log table with gapless ids that continue from its last id.

    ``extra_columns`` are computed at write time to keep them out of the sort.
    """
    if entries.count == 0:
        return
    (id_column,) = TABLES[log_table].key
    id_offset = last_number(tables, log_table)
    extra_columns[id_column] = id_format.render(col(id_column))
    tables.append(
        log_table, entries.numbered(id_column, id_offset).withColumns(extra_columns)
    )
    tables.set_last_number(log_table, id_offset + entries.count)


def audit_stock_edits(tables: Draft, run: Run, edits: DataFrame) -> None:
    """Audit edits (at most one per row) that the caller applies by rewriting the stock table."""
    _append_audit(tables, run, range_partition_and_sort(edits, ["inventory_id"]))


def apply_stock_edits(
    tables: Draft, run: Run, edits: DataFrame, order: Sequence[str] = ()
) -> None:
    """Apply and audit stock table edits. ``order`` is required if a row has multiple edits."""
    apply_sorted_stock_edits(
        tables, run, range_partition_and_sort(edits, [*order, "inventory_id"]), order
    )


def apply_sorted_stock_edits(
    tables: Draft, run: Run, edits: Entries, order: Sequence[str]
) -> None:
    """Like ``apply_stock_edits``, but for edits already in audit trail order."""
    if edits.count == 0:
        return
    final_states = get_final_states(edits.rows, order)
    run_concurrently(
        tables,
        lambda: tables.upsert("inventory_master", final_states, deleted=col("deleted")),
        lambda: _append_audit(tables, run, edits),
    )


def get_due_arrivals(
    tables: Draft,
    feed: DataFrame,
    log_table: str,
    sequence_column: str,
    key_column: str,
) -> IncrementalBatch:
    """Return the next incremental batch of an ordered feed, given the outcomes in ``log_table``."""
    return build_incremental_batch(
        feed,
        tables[log_table] if log_table in tables else None,
        sequence_column,
        key_column,
    )


def upsert_outcomes(
    tables: Draft, log_table: str, outcomes: DataFrame, batch: IncrementalBatch
) -> DataFrame:
    """Append outcomes as a new revision that supersedes earlier outcomes for the same entries."""
    return tables.append(
        log_table, outcomes.withColumn("revision", lit(batch.revision))
    )


def _append_audit(tables: Draft, run: Run, edits: Entries) -> None:
    audit_columns = build_audit_columns(edits.rows, run.at, run.user)
    append_with_sequential_ids(tables, "audit_trail", edits, AUDIT_ID, **audit_columns)
