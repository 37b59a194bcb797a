"""Transfer stock between locations, subject to safety stock and capacity limits."""

from stockwright.operators.transfers.moves import (
    net_moves,
    rows_before_moves,
    standing_outcomes,
    stock_after,
    transfer_edits,
)
from stockwright.operators.transfers.rules import is_accepted, precheck_transfers
from stockwright.operators.transfers.sequence import (
    WAVE_SIZE,
    carry_out_transfers,
    retry_transfers,
)

__all__ = [
    "WAVE_SIZE",
    "carry_out_transfers",
    "is_accepted",
    "net_moves",
    "precheck_transfers",
    "retry_transfers",
    "rows_before_moves",
    "standing_outcomes",
    "stock_after",
    "transfer_edits",
]
