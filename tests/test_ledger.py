from datetime import date, datetime, timedelta

from stockwright.operators import ledger, transit
from tests.rows import NOON, collect_by_key, values


def make_movement(kind, quantity, day=None, **overrides):
    timestamp = datetime(2025, 1, day) if day else None
    return {
        "transaction_type": kind,
        "quantity": quantity,
        "transaction_date": timestamp,
        **overrides,
    }


def test_stock_card_sorts_null_dates_last_and_includes_all_movements(table):
    movements = [
        make_movement("RECEIPT", 4),
        make_movement("ISSUE", 30, day=2),
        make_movement("ADJUST", 99, day=2),
        make_movement("TRANSFER", -1, day=1),
    ]
    stock_card_df = ledger.build_stock_card(
        table("inventory_master", [{"current_stock": 10}]),
        table("inventory_transactions", movements),
    )
    assert values(stock_card_df, "position", "transaction_id", "balance") == [
        (1, "T4", 9),
        (2, "T2", -21),
        (3, "T3", -21),
        (4, "T1", -17),
    ]


def test_low_stock_episodes_span_days_without_movements_and_use_closing_balances(table):
    movements = [
        make_movement("ISSUE", 3, day=3),
        make_movement("RECEIPT", 20, day=5),
        make_movement("ISSUE", 100, day=7),
        make_movement("RECEIPT", 100, day=7),
        make_movement("ISSUE", 30, day=9),
        make_movement("RECEIPT", 100, day=21),
    ]
    episodes_df = ledger.low_stock_episodes(
        table("inventory_master", [{"current_stock": 10, "reorder_level": 10}]),
        table("inventory_transactions", movements),
        date(2025, 1, 1),
        date(2025, 1, 20),
    )
    assert values(episodes_df, "first_day", "days", "lowest_balance") == [
        (date(2025, 1, 1), 4, 7),
        (date(2025, 1, 9), 12, -3),
    ]


def test_abc_class_thresholds_are_inclusive(table):
    issues = [
        {"product_id": f"P{n}", "quantity": q}
        for n, q in enumerate([80, 15, 5], start=1)
    ]
    products_df = table("products", [{}] * 4)
    classes_df = ledger.assign_abc_classes(
        products_df, table("inventory_transactions", issues)
    )
    assert values(classes_df, "position", "abc_class") == list(
        enumerate("ABCC", start=1)
    )


def test_outbound_leg_matches_first_inbound_leg_within_a_week(table):
    def make_leg(transaction_id, reference_no, quantity, **time_offset):
        id_fields = {"transaction_id": transaction_id, "reference_no": reference_no}
        timestamp = NOON + timedelta(**time_offset)
        return make_movement(
            "TRANSFER", quantity, transaction_date=timestamp, **id_fields
        )

    legs = [
        make_leg("out 1", "tie", -5),
        make_leg("out 2", "tie", -9),
        make_leg("in b", "tie", 5),
        make_leg("in a", "tie", 4),
        make_leg("out 3", "edge", -5),
        make_leg("too early", "edge", 5, microseconds=-1),
        make_leg("just in time", "edge", 5, hours=168),
        make_leg("out 4", "lost", -5),
        make_leg("too late", "lost", 5, hours=168, microseconds=1),
    ]
    matches_df = transit.match_legs(
        transit.transfer_legs(table("inventory_transactions", legs))
    )
    assert collect_by_key(
        matches_df, "out_id", "in_id", "transit_seconds", "missing_units"
    ) == {
        "out 1": ("in a", 0, 1),
        "out 2": ("in a", 0, 5),
        "out 3": ("just in time", 168 * 3600, 0),
        "out 4": (None, None, 5),
    }
