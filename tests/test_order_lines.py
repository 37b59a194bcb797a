from decimal import Decimal

import pytest

from stockwright.jobs.purchasing import change_order_lines
from stockwright.operators.order_lines import build_change_report
from tests.rows import NEXT_RUN, RUN, collect_by_key, values


def change(operation, line_id, **overrides):
    return {
        "operation_type": operation,
        "line_id": line_id,
        "quantity": 2,
        "unit_price": 1.5,
        **overrides,
    }


CASES = [
    (change("INSERT", "new", quantity=0), "BAD_VALUE"),
    (change("UPDATE", "new"), "NOT_FOUND"),
    (change("INSERT", "new", unit_price=None), "APPLIED"),
    (change("INSERT", "new", product_id=None), "DUPLICATE_KEY"),
    (change("UPDATE", "new", product_id="P9", po_number="PO9"), "UNKNOWN_PRODUCT"),
    (change("UPDATE", "new", po_number=None), "UNKNOWN_ORDER"),
    (change("UPDATE", "new", quantity=7), "APPLIED"),
    (change("DELETE", "LN1", product_id=None), "APPLIED"),
    (change("DELETE", "LN1"), "NOT_FOUND"),
    (change("delete", "LN2"), "BAD_CHANGE"),
    (change("INSERT", None), "BAD_CHANGE"),
]
FEED = [{"change_seq": seq, **row} for seq, (row, _) in enumerate(CASES)]


@pytest.fixture
def warehouse(warehouse_with):
    lines = [{"quantity": 1}, {"quantity": 10**9, "unit_price": 10**4}]
    return warehouse_with(products=[{}], purchase_orders=[{}], po_line_items=lines)


@pytest.mark.parametrize("first", [FEED, FEED[3:]], ids=["resent", "late"])
def test_line_changes_are_applied_in_sequence_or_rejected_by_validation(
    warehouse, table, first
):
    for run, feed in ((RUN, first), (NEXT_RUN, FEED)):
        change_order_lines(warehouse, run, table("order_line_changes", feed))
    report_df = build_change_report(warehouse["line_change_outcomes"])
    assert values(report_df, "change_seq", "verdict") == [
        (n, case[1]) for n, case in enumerate(CASES)
    ]
    totals = collect_by_key(report_df, "change_seq", "quantity", "line_total")
    assert [totals[n] for n in (6, 7, 9)] == [
        (7, Decimal("10.5")),
        (None, None),
        (10**9, None),
    ]
    assert collect_by_key(warehouse["po_line_items"], "line_id", "quantity") == {
        "LN2": 10**9,
        "new": 7,
    }


def test_rejected_changes_are_quarantined(warehouse, table):
    change_order_lines(warehouse, RUN, table("order_line_changes", FEED))
    rejection_codes = sorted(status for _, status in CASES if status != "APPLIED")
    assert values(warehouse["refused_line_changes"], "verdict") == rejection_codes
