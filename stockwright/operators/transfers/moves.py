"""Apply moves (accepted transfer requests) to the inventory table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from stockwright.functions.amounts import or_zero, total
from stockwright.functions.stock import build_stock_struct
from stockwright.operators.keyed import last_per_key
from stockwright.operators.transfers.rules import is_accepted
from stockwright.schemas import PRODUCT_LOCATION_KEY

COMPLETED = "COMPLETED"
REVERSED = "REVERSED"


def stock_after(inventory: DataFrame, moves: DataFrame) -> DataFrame:
    """Return the inventory after applying moves, with ``units_in`` and ``units_out`` totals."""
    inbound = col("inbound")
    quantity = col("quantity")
    movement_totals = (
        _split_into_legs(moves)
        .groupBy(*PRODUCT_LOCATION_KEY)
        .agg(
            total(when(inbound, quantity)).alias("units_in"),
            total(when(~inbound, quantity)).alias("units_out"),
            max_by("requested_at", "request_seq").alias("moved_at"),
        )
    )
    units_in = or_zero("units_in")
    units_out = or_zero("units_out")
    updates = {
        "units_in": units_in,
        "units_out": units_out,
        "current_stock": col("current_stock") + units_in - units_out,
        "last_movement": coalesce("moved_at", "last_movement"),
    }
    return (
        inventory.join(movement_totals, PRODUCT_LOCATION_KEY, "left")
        .withColumns(updates)
        .drop("moved_at")
    )


def transfer_edits(
    inventory: DataFrame, moves: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return two stock change records per move, sequenced by ``change_seq`` and ``inbound``."""
    stock = col("stock")
    requested_at = col("requested_at")
    old_row = build_stock_struct(
        current_stock=stock - col("change"), last_movement=col("moved")
    )
    legs = _split_into_legs(moves).join(inventory, PRODUCT_LOCATION_KEY)
    return legs.select(
        "inventory_id",
        col("request_seq").alias("change_seq"),
        "inbound",
        requested_at.alias("changed_at"),
        old_row.alias("old_row"),
        build_stock_struct(current_stock=stock, last_movement=requested_at).alias(
            "new_row"
        ),
        *extra_cols,
    )


def rows_before_moves(inventory: DataFrame, moves: DataFrame) -> DataFrame:
    """Return each affected inventory row with the moves rolled back, as ``old_row``.

    The net change is subtracted from the current stock, so other changes since then are preserved.
    """
    original_last_movement = min_by("moved", struct("request_seq", "inbound"))
    net_changes = (
        _split_into_legs(moves)
        .groupBy(*PRODUCT_LOCATION_KEY)
        .agg(F.sum("change").alias("net"), original_last_movement.alias("moved"))
    )
    old_row = build_stock_struct(
        current_stock=col("current_stock") - col("net"), last_movement=col("moved")
    )
    return inventory.join(net_changes, PRODUCT_LOCATION_KEY).select(
        "inventory_id", old_row.alias("old_row")
    )


def _split_into_legs(moves: DataFrame) -> DataFrame:
    """Explode each move into debit and credit legs with the ``change``, resulting ``stock`` and
    previous movement time (``moved``). A move within one location is debited first."""
    quantity = col("quantity")
    same_location = col("from_location") == col("to_location")
    debit = {
        "location_id": col("from_location"),
        "inbound": lit(False),
        "change": -quantity,
        "stock": col("source_stock") - when(same_location, quantity).otherwise(0),
        "moved": col("source_moved"),
    }
    credit = {
        "location_id": col("to_location"),
        "inbound": lit(True),
        "change": quantity,
        "stock": col("destination_stock"),
        "moved": when(same_location, col("requested_at")).otherwise(
            col("destination_moved")
        ),
    }
    legs = (
        struct(*(value.alias(name) for name, value in leg.items()))
        for leg in (debit, credit)
    )
    return moves.select("*", inline(array(*legs)))


def standing_outcomes(history: DataFrame) -> DataFrame:
    """Return the latest revision of each request's outcome."""
    return last_per_key(history, ["request_seq"], ["revision"])


def _reverse_moves(moves: DataFrame) -> DataFrame:
    """Build compensating moves by swapping source and destination."""
    return moves.withColumns(
        {"from_location": col("to_location"), "to_location": col("from_location")}
    )


def net_moves(outcomes: DataFrame, superseded: DataFrame | None = None) -> DataFrame:
    """Return the moves needed to apply the outcomes, each with its log ``status``.

    ``superseded`` holds the previous outcomes of re-evaluated requests. Requests accepted both
    times have already been applied, and those accepted only the first time are reversed.
    """
    accepted = outcomes.filter(is_accepted())
    if superseded is None:
        return accepted.withColumn("status", lit(COMPLETED))
    previously_accepted = superseded.filter(is_accepted())
    newly_accepted = accepted.join(previously_accepted, "request_seq", "left_anti")
    reversals = _reverse_moves(
        previously_accepted.join(accepted, "request_seq", "left_anti")
    )
    return newly_accepted.withColumn("status", lit(COMPLETED)).unionByName(
        reversals.withColumn("status", lit(REVERSED))
    )
