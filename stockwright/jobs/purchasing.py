"""Maintain the purchase order lines that all lead time calculations depend on."""

from pyspark.sql import DataFrame

from stockwright.jobs.records import get_due_arrivals, upsert_outcomes
from stockwright.jobs.runs import Run, restartable, run_concurrently
from stockwright.operators import changes, order_lines
from stockwright.sources.warehouse import Draft


@restartable()
def change_order_lines(tables: Draft, run: Run, feed: DataFrame) -> None:
    """Apply order line inserts, updates and deletes in sequence order.

    Changes that violate a primary key, foreign key or validation rule are rejected. Every outcome
    is written to ``line_change_outcomes``, and rejected changes to ``refused_line_changes``.
    Already processed changes are skipped. A late-arriving change is applied at its position in the
    sequence, and subsequent changes to the same line are revalidated.
    """
    batch = get_due_arrivals(
        tables, feed, "line_change_outcomes", "change_seq", "line_id"
    )
    lines = tables["po_line_items"]
    if batch.overruled is not None:
        before_images = changes.rows_before(batch.overruled, "line_id")
        lines = changes.roll_back_rows(lines, before_images, "line_id")
    validated = order_lines.validate_line_changes(
        batch.entries, lines, tables["purchase_orders"], tables["products"]
    )
    outcomes = upsert_outcomes(tables, "line_change_outcomes", validated, batch)
    final_lines = order_lines.get_final_lines(outcomes)
    run_concurrently(
        tables,
        lambda: tables.upsert(
            "po_line_items", final_lines, deleted=final_lines["deleted"]
        ),
        lambda: tables.append(
            "refused_line_changes", outcomes.filter(~order_lines.is_applied())
        ),
    )
