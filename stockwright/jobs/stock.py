"""Jobs that ingest the two ordered stock feeds: transfer requests and row changes.

Both jobs are idempotent: they record the outcome of every processed entry, so resubmitting an entry
in the same run or a later one is a no-op.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stockwright.functions.dates import timestamp_literal
from stockwright.functions.identifiers import TRANSFER_ID
from stockwright.jobs.records import (
    append_with_sequential_ids,
    get_due_arrivals,
    apply_stock_edits,
    upsert_outcomes,
    apply_sorted_stock_edits,
)
from stockwright.jobs.runs import Run, restartable, run_concurrently
from stockwright.operators import changes, transfers
from stockwright.operators.keyed import union_all
from stockwright.operators.ordering import IndexedRows, range_partition_and_sort
from stockwright.sources.scratch import pin
from stockwright.sources.warehouse import Draft


@restartable()
def transfer_stock(
    tables: Draft, run: Run, requests: DataFrame, wave_size: int = transfers.WAVE_SIZE
) -> None:
    """Process transfer requests in order: update stock, log each transfer and audit both rows.

    Every request's outcome, including any rejection code and reason, is written to
    ``transfer_outcomes``. A late-arriving request is applied at its position in the sequence: the
    product's stock rows are rolled back to that point, subsequent requests are revalidated, and any
    that no longer pass are logged as ``REVERSED``.
    """
    inventory = tables["inventory_master"]
    batch = get_due_arrivals(
        tables, requests, "transfer_outcomes", "request_seq", "product_id"
    )
    opening_stock, rollback_edits = inventory, []
    if batch.overruled is not None:
        transfers_to_undo = batch.overruled.filter(transfers.is_accepted())
        opening_stock, rollback_edits = _roll_back_stock(
            run, inventory, transfers.rows_before_moves(inventory, transfers_to_undo)
        )
    processed = transfers.carry_out_transfers(batch.entries, opening_stock, wave_size)
    outcomes = upsert_outcomes(tables, "transfer_outcomes", processed, batch)
    transfer_log = range_partition_and_sort(
        transfers.net_moves(outcomes, batch.overruled), ["request_seq"]
    )

    def log_transfers() -> None:
        requested_at = col("requested_at")
        append_with_sequential_ids(
            tables,
            "stock_transfers",
            transfer_log,
            TRANSFER_ID,
            transfer_date=requested_at,
        )

    def update_stock() -> None:
        order = ["change_seq", "inbound"]
        if rollback_edits:
            edits = transfers.transfer_edits(
                inventory, outcomes.filter(transfers.is_accepted())
            )
            apply_stock_edits(tables, run, union_all([edits, *rollback_edits]), order)
        else:
            # Each logged transfer has two audit records, so reuse the log's sort to number them.
            edits = transfers.transfer_edits(
                inventory, transfer_log.numbered("move"), "move"
            )
            position = 2 * col("move") - 1 + col("inbound").cast("int")
            apply_sorted_stock_edits(
                tables, run, IndexedRows(edits, position, 2 * transfer_log.count), order
            )

    run_concurrently(tables, log_transfers, update_stock)


@restartable()
def apply_inventory_changes(tables: Draft, run: Run, feed: DataFrame) -> None:
    """Apply inserts, updates and deletes to the stock table in sequence order, auditing each.

    Every outcome is written to ``change_outcomes``, and rejected changes to ``refused_changes``.
    For a late-arriving change, the row is rolled back to that point in the sequence and its changes
    are replayed from there. The rollback is also audited.
    """
    inventory = tables["inventory_master"]
    batch = get_due_arrivals(
        tables, feed, "change_outcomes", "change_seq", "inventory_id"
    )
    opening_stock, rollback_edits = inventory, []
    if batch.overruled is not None:
        opening_stock, rollback_edits = _roll_back_stock(
            run, inventory, changes.rows_before(batch.overruled)
        )
    validated = changes.validate_changes(batch.entries, opening_stock)
    outcomes = upsert_outcomes(tables, "change_outcomes", validated, batch)
    edits = union_all([changes.build_change_edits(outcomes), *rollback_edits])
    run_concurrently(
        tables,
        lambda: apply_stock_edits(tables, run, edits, order=["change_seq"]),
        lambda: tables.append(
            "refused_changes", outcomes.filter(~changes.is_applied())
        ),
    )


def _roll_back_stock(
    run: Run, inventory: DataFrame, before_images: DataFrame
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the stock table with rows restored to ``before_images``, and the rollback edits.

    Rollback edits have no ``change_seq``, so they sort before all other edits.
    """
    before_images = pin(before_images)
    audit_columns = {
        "changed_by": lit(run.user),
        "changed_at": timestamp_literal(run.at),
    }
    edits = changes.build_rollback_edits(inventory, before_images).withColumns(
        audit_columns
    )
    return changes.roll_back_rows(inventory, before_images), [edits]
