from datetime import datetime
from itertools import count
from random import Random
from time import perf_counter

import pytest

from stockwright.jobs.stock import transfer_stock
from stockwright.operators import transfers
from stockwright.plans.stock_control import transfer_results
from stockwright.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows
from tests.rows import NEXT_RUN, RUN, collect_by_key, values


def make_stock_row(location, stock, safety=None, maximum=None):
    limits = {"safety_stock": safety, "max_stock_level": maximum}
    return {"location_id": location, "current_stock": stock, **limits}


def make_transfer_request(source, destination, quantity, **overrides):
    return {
        "from_location": source,
        "to_location": destination,
        "quantity": quantity,
        **overrides,
    }


def test_precheck_reports_first_failed_validation(table):
    stock = [
        make_stock_row("A", 940, safety=438),
        make_stock_row("B", 458, maximum=700),
        make_stock_row("C", None, 5, 5),
    ]
    cases = [
        (make_transfer_request("A", "B", 242), None),
        (make_transfer_request("A", "B", 243), "ABOVE_MAX"),
        (make_transfer_request("A", "C", 502), None),
        (make_transfer_request("A", "nowhere", 503), "BELOW_SAFETY"),
        (make_transfer_request("A", "nowhere", 50), "NO_DESTINATION"),
        (make_transfer_request(None, "nowhere", 50), "NO_SOURCE"),
        (make_transfer_request("B", "A", 459), "CHECK_FAILED"),
        (make_transfer_request("B", "A", -1), "CHECK_FAILED"),
        (make_transfer_request("B", "A", None), "CHECK_FAILED"),
        (make_transfer_request("C", "A", 10**6), None),
        (make_transfer_request("B", "B", 243), "ABOVE_MAX"),
        (make_transfer_request("A", "A", 0), None),
    ]
    requests_df = table("transfer_requests", [request for request, _ in cases])
    outcomes_df = transfers.precheck_transfers(
        requests_df, table("inventory_master", stock)
    )
    assert values(outcomes_df, "request_seq", "error_reason") == [
        (request_seq, reason) for request_seq, (_, reason) in enumerate(cases, start=1)
    ]


def test_request_outcome_depends_on_earlier_transfers(table):
    stock_df = table(
        "inventory_master",
        [make_stock_row("A", 10), make_stock_row("B", 0), make_stock_row("C", 0)],
    )
    requests = [
        make_transfer_request("A", "B", 10),
        make_transfer_request("B", "C", 7),
        make_transfer_request("A", "C", 1),
        make_transfer_request("B", "B", 3),
    ]
    outcomes_df = transfers.carry_out_transfers(
        table("transfer_requests", requests), stock_df
    )
    assert values(
        outcomes_df, "request_seq", "error_code", "source_stock", "destination_stock"
    ) == [
        (1, 0, 0, 10),
        (2, 0, 3, 7),
        (3, -2290, 0, 7),
        (4, 0, 3, 3),
    ]


def test_batched_outcomes_match_unbatched(spark, awkward_dir, spread_out):
    warehouse = Warehouse(spark, awkward_dir)
    inputs = warehouse["transfer_requests"], warehouse["inventory_master"]
    assert_same_rows(
        transfers.carry_out_transfers(*inputs, wave_size=25),
        transfers.carry_out_transfers(*inputs),
    )


def test_skewed_requests_for_unstocked_products_need_no_batching(table):
    unstocked_requests = [
        make_transfer_request("A", "B", 1, product_id=product)
        for product in (None, "unknown")
    ] * 3
    requests_df = table(
        "transfer_requests", [*unstocked_requests, make_transfer_request("A", "B", 1)]
    )
    stock_df = table(
        "inventory_master", [make_stock_row("A", 1), make_stock_row("B", 0)]
    )
    outcomes_df = transfers.carry_out_transfers(requests_df, stock_df, wave_size=2)
    assert values(outcomes_df, "error_reason") == [None, *["NO_SOURCE"] * 6]


def reference_retry_rounds(requests, inventory):
    stock_by_key = {
        (row["product_id"], row["location_id"]): dict(row) for row in inventory
    }
    accepted_rounds = dict.fromkeys(request["request_seq"] for request in requests)

    def try_transfer(request):
        quantity = request["quantity"]
        source = stock_by_key.get((request["product_id"], request["from_location"]))
        destination = stock_by_key.get((request["product_id"], request["to_location"]))
        if not source or not destination or quantity is None or quantity < 0:
            return False
        source_stock = source["current_stock"]
        destination_stock = destination["current_stock"]
        if source_stock is not None and source_stock - quantity < max(
            source["safety_stock"] or 0, 0
        ):
            return False
        if None not in (destination_stock, destination["max_stock_level"]):
            if destination_stock + quantity > destination["max_stock_level"]:
                return False
        for row, delta in ((source, -quantity), (destination, quantity)):
            if row["current_stock"] is not None:
                row["current_stock"] += delta
        return True

    sorted_requests = sorted(requests, key=lambda request: request["request_seq"])
    for round_number in count(1):
        pending = [
            request
            for request in sorted_requests
            if accepted_rounds[request["request_seq"]] is None
        ]
        newly_accepted = {
            request["request_seq"]: round_number
            for request in pending
            if try_transfer(request)
        }
        if not newly_accepted:
            return accepted_rounds
        accepted_rounds |= newly_accepted


@pytest.mark.parametrize("wave_size", [100, transfers.WAVE_SIZE])
def test_retries_match_reference_implementation(table, awkward, wave_size):
    requests = awkward["transfer_requests"]
    inventory = awkward["inventory_master"]
    expected = reference_retry_rounds(requests, inventory)
    assert {None, 1, 2} <= set(expected.values())
    result_df = transfers.retry_transfers(
        table("transfer_requests", requests),
        table("inventory_master", inventory),
        wave_size,
    )
    assert collect_by_key(result_df, "request_seq", "accepted_round") == expected


def test_batched_retries_accept_requests_at_exact_stock_limits(table):
    stock = [
        make_stock_row("A", 5, 0, 10),
        make_stock_row("B", 7, 2, 10),
        make_stock_row("C", 8, 1, 9),
        make_stock_row("D", 0),
    ]
    requests = [
        make_transfer_request("B", "C", 8),
        make_transfer_request("B", "C", 9),
        make_transfer_request("A", "B", 3),
        make_transfer_request("C", "D", 7),
    ]
    result_df = transfers.retry_transfers(
        table("transfer_requests", requests),
        table("inventory_master", stock),
        wave_size=2,
    )
    assert collect_by_key(result_df, "request_seq", "accepted_round") == {
        1: 2,
        2: None,
        3: 1,
        4: 1,
    }


def test_retries_have_no_limit(table):
    hops = 300
    stock_df = table(
        "inventory_master",
        [make_stock_row(f"L{n}", int(n == hops)) for n in range(hops + 1)],
    )
    reversed_requests_df = table(
        "transfer_requests",
        [make_transfer_request(f"L{n + 1}", f"L{n}", 1) for n in range(hops)],
    )
    result = collect_by_key(
        transfers.retry_transfers(reversed_requests_df, stock_df),
        "request_seq",
        "accepted_round",
    )
    assert result == {n + 1: hops - n for n in range(hops)}


def test_retries_resolve_100k_dependent_requests_within_a_minute(table):
    round_trips = 50_000
    requests = [make_transfer_request("A", "B", 1)] * round_trips + [
        make_transfer_request("B", "A", 1)
    ] * round_trips
    inputs = table("transfer_requests", requests), table(
        "inventory_master", [make_stock_row("A", 1), make_stock_row("B", 0)]
    )
    start_time = perf_counter()
    result = collect_by_key(
        transfers.retry_transfers(*inputs), "request_seq", "accepted_round"
    )
    assert perf_counter() - start_time < 60
    assert result == {n + 1: n % round_trips + 1 for n in range(2 * round_trips)}


def test_retries_match_reference_with_few_low_capacity_locations(table):
    rng = Random(8)
    products = [f"P{n}" for n in range(30)]
    inventory = [
        {
            "product_id": product,
            **make_stock_row(location, rng.randint(0, 9), rng.choice([None, 1]), 9),
        }
        for product in products
        for location in "ABC"
    ]
    requests = [
        make_transfer_request(
            *rng.choices("ABC", k=2),
            rng.randint(1, 6),
            product_id=product,
            request_seq=n,
        )
        for n, product in enumerate(rng.choices(products, k=3000))
    ]
    expected = reference_retry_rounds(requests, inventory)
    assert max(filter(None, expected.values())) > 4
    result_df = transfers.retry_transfers(
        table("transfer_requests", requests), table("inventory_master", inventory)
    )
    assert collect_by_key(result_df, "request_seq", "accepted_round") == expected


def test_job_applies_logs_and_audits_each_request_once(warehouse_with, table):
    warehouse = warehouse_with(
        inventory_master=[
            make_stock_row("A", 940, 438),
            make_stock_row("B", 458, None, 3817),
        ]
    )
    first_batch = [
        make_transfer_request("A", "B", 200, approved_by="lead"),
        make_transfer_request("A", "B", 600),
    ]
    transfer_stock(warehouse, RUN, table("transfer_requests", first_batch))
    transfer_stock(
        warehouse,
        NEXT_RUN,
        table("transfer_requests", [*first_batch, make_transfer_request("B", "A", 8)]),
    )

    stock_by_location = collect_by_key(
        warehouse["inventory_master"], "location_id", "current_stock"
    )
    assert stock_by_location == {"A": 748, "B": 650}
    assert values(
        warehouse["stock_transfers"], "transfer_id", "request_seq", "approved_by"
    ) == [
        ("TRAN-001", 1, "lead"),
        ("TRAN-002", 3, None),
    ]
    assert values(warehouse["audit_trail"], "change_seq") == [1, 1, 3, 3]
    reasons = collect_by_key(
        warehouse["transfer_outcomes"], "request_seq", "error_reason"
    )
    assert reasons == {1: None, 2: "BELOW_SAFETY", 3: None}


def test_late_request_applies_in_sequence_and_reverses_invalidated_transfers(
    warehouse_with, table
):
    warehouse = warehouse_with(
        inventory_master=[
            make_stock_row("A", 10),
            make_stock_row("B", 0),
            make_stock_row("C", 0),
        ]
    )
    on_time_requests = [
        make_transfer_request("A", "B", 6, request_seq=2),
        make_transfer_request("C", "B", 1, request_seq=3),
    ]
    transfer_stock(warehouse, RUN, table("transfer_requests", on_time_requests))
    transfer_stock(
        warehouse,
        NEXT_RUN,
        table("transfer_requests", [make_transfer_request("A", "C", 7)]),
    )

    stock_by_location = collect_by_key(
        warehouse["inventory_master"], "location_id", "current_stock"
    )
    assert stock_by_location == {"A": 3, "B": 1, "C": 6}
    assert values(
        warehouse["stock_transfers"], "transfer_id", "request_seq", "status"
    ) == [
        ("TRAN-001", 2, "COMPLETED"),
        ("TRAN-002", 1, "COMPLETED"),
        ("TRAN-003", 2, "REVERSED"),
        ("TRAN-004", 3, "COMPLETED"),
    ]


def test_last_movement_reflects_latest_unreversed_transfer(warehouse_with, table):
    initial_ts = datetime(2025, 8, 1)
    earlier_ts = datetime(2025, 9, 1)
    later_ts = datetime(2025, 9, 10)
    stock = [
        make_stock_row("A", 10),
        make_stock_row("B", 0),
        {**make_stock_row("C", 0), "last_movement": initial_ts},
    ]
    warehouse = warehouse_with(inventory_master=stock)
    on_time_requests = [
        make_transfer_request("A", "B", 1, request_seq=2, requested_at=later_ts),
        make_transfer_request("A", "C", 9, request_seq=3, requested_at=later_ts),
    ]
    for run, batch in (
        (RUN, on_time_requests),
        (NEXT_RUN, [make_transfer_request("A", "B", 1, requested_at=earlier_ts)]),
    ):
        transfer_stock(warehouse, run, table("transfer_requests", batch))
    timestamps = collect_by_key(
        warehouse["inventory_master"], "location_id", "last_movement"
    )
    assert timestamps == {"A": later_ts, "B": later_ts, "C": initial_ts}


def test_outcomes_and_stock_do_not_depend_on_arrival_order(
    spark, table, awkward, awkward_dir
):
    full_load, incremental_load = (
        Warehouse(spark, awkward_dir).sandbox() for _ in range(2)
    )
    transfer_stock(full_load, RUN, full_load["transfer_requests"])
    shuffled_requests = Random(5).sample(awkward["transfer_requests"], 400)
    for run, batch in (
        (RUN, shuffled_requests[:250]),
        (NEXT_RUN, shuffled_requests[200:]),
    ):
        transfer_stock(incremental_load, run, table("transfer_requests", batch))

    assert_same_rows(transfer_results(incremental_load), transfer_results(full_load))
    stock_dfs = (
        warehouse["inventory_master"] for warehouse in (incremental_load, full_load)
    )
    assert_same_rows(*stock_dfs)
