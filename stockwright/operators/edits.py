"""Inventory edits: the common change record format that every job produces.

An edit has an ``inventory_id`` and the structs ``old_row`` (null for an insert) and ``new_row``
(null for a delete). The updated table and the audit trail are both derived from the same edits,
which keeps them consistent.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from stockwright.functions.dates import timestamp_literal
from stockwright.functions.logic import first_match
from stockwright.functions.stock import format_audit_image
from stockwright.operators.keyed import last_per_key
from stockwright.schemas import INVENTORY


def get_final_states(edits: DataFrame, order: Sequence[str] = ()) -> DataFrame:
    """Return the state of each edited row after its last edit, with a ``deleted`` flag.

    If ``order`` is omitted, there must be at most one edit per row.
    """
    states = edits.select("inventory_id", "new_row", *order)
    if order:
        states = last_per_key(states, ["inventory_id"], order)
    return states.select(
        "inventory_id", "new_row.*", col("new_row").isNull().alias("deleted")
    )


def build_audit_columns(
    edits: DataFrame, changed_at: datetime, user: str
) -> dict[str, Column]:
    """Build the audit record columns for each edit, including no-op edits.

    ``change_seq``, ``changed_by`` and ``changed_at`` are read from ``edits`` if those columns
    exist. Otherwise they default to null and the ``user`` and ``changed_at`` arguments.
    """

    def column_or_default(name: str, default: Column) -> Column:
        return col(name) if name in edits.columns else default

    old_row = col("old_row")
    new_row = col("new_row")
    operation = first_match(
        [(old_row.isNull(), "INSERT"), (new_row.isNull(), "DELETE")], "UPDATE"
    )
    return {
        "change_seq": column_or_default("change_seq", lit(None)),
        "table_name": lit(INVENTORY.name.upper()),
        "operation_type": operation,
        "old_values": format_audit_image(old_row),
        "new_values": format_audit_image(new_row),
        "changed_by": column_or_default("changed_by", lit(user)),
        "change_date": column_or_default("changed_at", timestamp_literal(changed_at)),
    }
