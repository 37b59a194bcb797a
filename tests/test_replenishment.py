from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from stockwright.jobs import replenishment as jobs
from stockwright.operators import demand, replenishment, sharing
from stockwright.operators.replenishment import ReorderPolicy
from tests.rows import NEXT_RUN, NOON, RUN, TODAY, collect_by_key, values

# Daily demand of 10, 20 and 30: mean 20, standard deviation 10.
ISSUES = [
    {"quantity": -10 * n, "transaction_date": NOON - timedelta(n)} for n in (1, 2, 3)
]


def make_orders_with_lead_time(days):
    orders = [{"actual_date": TODAY + timedelta(days)}]
    return {"purchase_orders": orders, "po_line_items": [{}]}


@pytest.fixture
def point(table):
    """Return a function that computes the reorder point for a single inventory row."""

    def compute(movements=ISSUES, lead_days=16, max_stock=1000, policy=ReorderPolicy()):
        orders, lines = (
            table(name, rows)
            for name, rows in make_orders_with_lead_time(lead_days).items()
        )
        return replenishment.reorder_points(
            table(
                "inventory_master", [{"max_stock_level": max_stock, "current_stock": 0}]
            ),
            demand.daily_demand(table("inventory_transactions", movements), TODAY),
            demand.compute_lead_time_stats(orders, lines),
            policy,
        ).first()

    return compute


@pytest.mark.parametrize(
    ("maximum", "cap_ratio", "level"),
    [
        (1000, 0.9, 386),
        (400, 0.9, 360),
        (None, 0.9, 348),
        (100, None, 386),
        (100, 0.55, 55),
    ],
)
def test_reorder_level_covers_lead_time_demand_up_to_cap(
    point, maximum, cap_ratio, level
):
    assert (
        point(max_stock=maximum, policy=ReorderPolicy(cap_ratio=cap_ratio)).new_level
        == level
    )


@pytest.mark.parametrize(
    ("service_level", "factor"),
    [(0.5, 1.04), (0.899, 1.04), (0.9, 1.28), (0.97, 1.65), (0.975, 1.96), (1, 3.09)],
)
def test_safety_factor_uses_highest_service_level_threshold_met(service_level, factor):
    assert ReorderPolicy(service_level=service_level).safety_factor == factor


def test_reorder_level_is_zero_without_demand_and_null_for_negative_lead_time(point):
    no_demand = point(movements=[])
    negative_lead_time = point(lead_days=-3)
    assert (no_demand.new_level, no_demand.alert) == (0, True)
    assert (negative_lead_time.new_level, negative_lead_time.alert) == (None, False)


def test_demand_window_includes_lookback_start_and_has_no_upper_bound(table):
    start = datetime(2025, 6, 2)
    movements = [
        {"quantity": 1, "transaction_date": start - timedelta(microseconds=1)},
        {"quantity": 2, "transaction_date": start, "transaction_id": "resent"},
        {"quantity": 2, "transaction_date": start, "transaction_id": "resent"},
        {"quantity": -4, "transaction_date": start, "transaction_type": "TRANSFER"},
        {"quantity": 8, "transaction_date": start, "transaction_type": "TRANSFER"},
        {"quantity": 16, "transaction_type": "RECEIPT"},
        {"quantity": -32, "transaction_date": NOON + timedelta(9)},
    ]
    daily = demand.daily_demand(table("inventory_transactions", movements), TODAY)
    assert collect_by_key(daily, "demand_date", "qty_out") == {
        start.date(): 6,
        TODAY: 0,
        TODAY + timedelta(9): 32,
    }


@pytest.fixture
def warehouse(warehouse_with):
    defaults = {
        "reorder_level": 5,
        "max_stock_level": 1000,
        "safety_stock": 3,
        "last_movement": NOON,
    }
    return warehouse_with(
        products=[{}],
        locations=[{}, {}],
        inventory_master=[
            {"location_id": "L1", "current_stock": 386, **defaults},
            {"location_id": "L2", "current_stock": 4, **defaults},
        ],
        inventory_transactions=ISSUES,
        reorder_alerts=[{"alert_id": "ALR-00000041"}],
        **make_orders_with_lead_time(16),
    )


def test_recalculation_updates_levels_and_appends_to_alert_and_audit_logs(warehouse):
    unchanged_df = warehouse["inventory_master"].drop("reorder_level")
    for run in (RUN, RUN, NEXT_RUN):
        jobs.recalculate_reorder_points(warehouse, run)

    stock = warehouse["inventory_master"]
    assert collect_by_key(stock, "location_id", "reorder_level") == {"L1": 386, "L2": 0}
    assert values(stock, *unchanged_df.columns) == values(
        unchanged_df, *unchanged_df.columns
    )
    assert values(warehouse["reorder_alerts"], "alert_id", "alerted_on", "created_by")[
        1:
    ] == [
        ("ALR-00000042", RUN.at, "tester"),
        ("ALR-00000043", NEXT_RUN.at, "tester"),
    ]
    audit_rows = values(
        warehouse["audit_trail"], "audit_id", "old_values", "new_values"
    )
    assert [audit_id for audit_id, _, _ in audit_rows] == [
        f"AUD-{n:012d}" for n in (1, 2, 3, 4)
    ]
    assert audit_rows[0][2] == audit_rows[0][1].replace(
        "Reorder Level=5,", "Reorder Level=386,"
    )


def test_partial_recalculation_updates_only_selected_pairs(warehouse, table):
    pairs = table("inventory_master", [{}, {}, {"location_id": "unknown"}])
    jobs.recalculate_chosen_pairs(warehouse, RUN, pairs, raise_alerts=False)
    assert values(warehouse["inventory_master"], "reorder_level") == [5, 386]
    assert (warehouse["audit_trail"].count(), warehouse["reorder_alerts"].count()) == (
        1,
        1,
    )


def test_schedule_checks_new_levels_and_resumes_from_failed_step(
    warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(replenishment, "reorder_check", lambda *tables: 1 / 0)
        jobs.run_daily_schedule(warehouse, TODAY)
    jobs.run_daily_schedule(warehouse, TODAY)

    assert values(warehouse["reorder_messages"], "message") == [
        "Product: P1 - Bolt at Location: L1 - North Works needs replenishment. "
        "Current stock: 386, Reorder level: 386"
    ]
    assert warehouse["audit_trail"].count() == 2
    statuses = [
        status for _, status in values(warehouse.run_log.read(), "run_id", "status")
    ]
    assert statuses == ["SUCCEEDED", "FAILED", "SKIPPED", "SUCCEEDED"]


def test_rebalancing_matches_unit_by_unit_allocation(table, spread_out):
    stock = [
        {"location_id": f"L{n:02d}", "current_stock": n * 7 % 23, "reorder_level": 10}
        for n in range(60)
    ]

    def expand_to_units(sign):
        amounts = sorted(
            (sign * (10 - row["current_stock"]), row["location_id"]) for row in stock
        )
        return [location for amount, location in amounts for _ in range(-amount)]

    expected = defaultdict(int)
    for route in zip(expand_to_units(1), expand_to_units(-1)):
        expected[route] += 1
    transfers = sharing.suggest_rebalancing_transfers(table("inventory_master", stock))
    assert values(transfers, "from_location", "to_location", "quantity") == sorted(
        (*route, quantity) for route, quantity in expected.items()
    )


def test_partial_recalculation_preserves_other_reorder_points(warehouse_with, table):
    warehouse = warehouse_with(
        inventory_master=[{"max_stock_level": 1000}, {"location_id": "L2"}],
        inventory_transactions=[{"quantity": 10}],
    )
    jobs.recalculate_reorder_points(warehouse, RUN)
    pairs = table("inventory_master", [{}])
    short_lead_policy = ReorderPolicy(default_lead_days=7)
    jobs.recalculate_chosen_pairs(warehouse, RUN, pairs, short_lead_policy)
    assert collect_by_key(warehouse["reorder_points"], "location_id", "new_level") == {
        "L1": 70,
        "L2": 0,
    }
