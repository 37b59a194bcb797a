"""Check that streaming results match batch results regardless of arrival order or restarts."""

import os
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from stockwright.jobs.replenishment import recalculate_reorder_points
from stockwright.operators.transit import match_legs, transfer_legs
from stockwright.schemas import PRODUCT_LOCATION_KEY
from stockwright.sources.feeds import (
    BatchSize,
    read_folder_stream,
    read_ordered_stream,
    read_table_stream,
)
from stockwright.sources.inbound import InboundFolder
from stockwright.sources.warehouse import Mark, Warehouse
from stockwright.streaming import dashboards
from stockwright.streaming.deliveries import stream_deliveries
from stockwright.streaming.replenishment import stream_reorder_points
from stockwright.streaming.runner import StreamOptions, start_stream
from stockwright.streaming.transit import stream_leg_matches
from tests.comparison import assert_same_rows
from tests.rows import RUN, collect_by_key, land, values, write_file

OPTIONS = StreamOptions(clock=lambda: RUN.at)
YEARS_AGO = datetime(2015, 1, 1).timestamp()
MOVEMENTS = "inventory_transactions"


@contextmanager
def stopped(warehouse, after_publishing):
    """Inject a failure into the stream's next micro-batch, just before or after it publishes."""

    def failing_publish(*args):
        if after_publishing:
            Warehouse.publish(warehouse, *args)
        raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(warehouse, "publish", failing_publish)
        with pytest.raises(StreamingQueryException, match="power cut"):
            yield


def test_late_arriving_delivery_file_does_not_overwrite_newer_data(
    spark, warehouse_with, tmp_path
):
    warehouse = warehouse_with(suppliers=[{}], purchase_orders=[{}])
    landing_dir = tmp_path / "inbound" / "deliveries"

    def make_record(day, qty_delivered):
        return f",S1,PO1,2025-06-0{day},2025-06-01,4,{qty_delivered},0,"

    def run_stream():
        inbound = InboundFolder(spark, landing_dir.parent)
        stream_deliveries(warehouse, inbound, OPTIONS).awaitTermination()

    # Synthetic files; the last record is intentionally malformed.
    write_file(
        landing_dir / "Supplier_2.csv",
        make_record(1, 21),
        make_record(1, 22),
        make_record(2, 23),
        "broken",
    )
    write_file(landing_dir / "archive" / "Supplier_9.csv", make_record(1, 99))
    with stopped(warehouse, after_publishing=True):
        run_stream()
    write_file(landing_dir / "Supplier_1.csv", make_record(1, 11), make_record(3, 12))
    os.utime(landing_dir / "Supplier_1.csv", (YEARS_AGO, YEARS_AGO))
    write_file(landing_dir / "Supplier_3.csv", make_record(2, 31))
    run_stream()

    history = warehouse["supplier_performance"]
    assert collect_by_key(history, "delivery_date", "qty_delivered") == {
        date(2025, 6, 1): 22,
        date(2025, 6, 2): 31,
        date(2025, 6, 3): 12,
    }
    assert values(history, "performance_id") == [f"PERF-{n:010d}" for n in (1, 2, 3)]
    assert values(warehouse["etl_error_log"], "src_file", "line_no") == [
        ("Supplier_2.csv", 5)
    ]


def test_alert_is_raised_only_on_transition_to_low_stock(
    spark, warehouse_with, tmp_path
):
    warehouse = warehouse_with(
        inventory_master=[{"current_stock": 50, "max_stock_level": 1000}]
    )
    for i, units in enumerate([1, 9, 1]):
        land(
            tmp_path / "feed",
            MOVEMENTS,
            [{"transaction_id": f"T{i}", "quantity": units}],
        )
        feed = read_folder_stream(spark, MOVEMENTS, tmp_path / "feed")
        stream_reorder_points(warehouse, feed, OPTIONS).awaitTermination()
    assert values(warehouse["reorder_alerts"], "reorder_level") == [140]
    assert values(warehouse["inventory_master"], "reorder_level") == [154]
    assert warehouse["movement_ledger"].count() == 3


def test_stream_with_processing_time_trigger_keeps_running(
    spark, warehouse_with, tmp_path
):
    warehouse = warehouse_with(inventory_master=[{"current_stock": 9}])
    landing_dir = tmp_path / "feed"
    landing_dir.mkdir()
    feed = read_folder_stream(spark, MOVEMENTS, landing_dir)
    query = dashboards.stream_live_stock(
        warehouse, feed, StreamOptions(every="200 milliseconds")
    )
    try:
        for i, expected in enumerate([(4, "ok"), (-1, "out")]):
            land(landing_dir, MOVEMENTS, [{"transaction_id": f"T{i}", "quantity": 5}])
            query.processAllAvailable()
            assert values(warehouse["live_stock"], "live_stock", "status") == [expected]
    finally:
        query.stop()


def test_table_can_be_streamed_after_upsert(warehouse_with, table):
    table_name = "supplier_performance"
    quantities = []
    warehouse = warehouse_with(
        supplier_performance=[{"qty_delivered": 1}, {"qty_delivered": 2}]
    )
    draft = warehouse.draft()
    draft.upsert(table_name, table(table_name, [{"qty_delivered": 3}]))
    warehouse.publish(draft, Mark("correction"))

    def collect_batch(tables, run, batch):
        quantities.extend(values(batch, "qty_delivered"))

    feed = read_table_stream(warehouse, table_name, BatchSize(files=1))
    start_stream(warehouse, "backfill", feed, collect_batch, OPTIONS).awaitTermination()
    assert sorted(quantities) == [2, 3]


def test_stored_feed_is_replayed_in_ordered_micro_batches(spark, awkward, awkward_dir):
    warehouse = Warehouse(spark, awkward_dir).sandbox()
    batches = []

    def collect_batch(tables, run, batch):
        batches.append(values(batch, "request_seq"))

    feed = read_ordered_stream(warehouse, "transfer_requests", 4)
    start_stream(warehouse, "playback", feed, collect_batch, OPTIONS).awaitTermination()
    assert [len(batch) for batch in batches] == [100] * 4
    assert sum(batches, []) == sorted(
        row["request_seq"] for row in awkward["transfer_requests"]
    )


def stream_files(spark, stream_fn, warehouse, landing_dir, *batches):
    """Write each batch of movements to a file, then process one file per micro-batch."""
    for batch in batches:
        land(landing_dir, MOVEMENTS, batch)
    feed = read_folder_stream(spark, MOVEMENTS, landing_dir, BatchSize(files=1))
    stream_fn(warehouse, feed, OPTIONS).awaitTermination()


def make_transfer_leg(transaction_id, quantity, timestamp, reference_no="N1"):
    transfer = {"transaction_type": "TRANSFER", "reference_no": reference_no}
    return {
        "transaction_id": transaction_id,
        "quantity": quantity,
        "transaction_date": timestamp,
        **transfer,
    }


def test_legs_months_apart_preserve_intervening_matches(
    spark, warehouse_with, tmp_path
):
    matched_legs = [
        make_transfer_leg("OUT1", -10, datetime(2025, 1, 30)),
        make_transfer_leg("IN1", 10, datetime(2025, 2, 2)),
    ]
    surrounding_legs = [
        make_transfer_leg("OUT2", -1, datetime(2025, 1, 15)),
        make_transfer_leg("OUT3", -1, datetime(2025, 3, 15)),
    ]
    warehouse = warehouse_with()
    stream_files(
        spark,
        stream_leg_matches,
        warehouse,
        tmp_path / "feed",
        matched_legs,
        surrounding_legs,
    )
    matches = collect_by_key(
        warehouse["transfer_leg_matches"], "out_id", "in_id", "missing_units"
    )
    assert matches == {"OUT1": ("IN1", 0), "OUT2": (None, 1), "OUT3": (None, 1)}


@pytest.mark.parametrize("seed", [1, 2])
def test_sparse_leg_matching_is_independent_of_micro_batch_boundaries(
    spark, warehouse_with, tmp_path, seed
):
    rng, legs = Random(seed), []
    for i in range(8):
        sent_at = datetime(2025, rng.randint(2, 11), 1) - timedelta(rng.randint(0, 4))
        arrived_at = sent_at + timedelta(rng.randint(0, 8))
        legs += [
            make_transfer_leg(f"O{i}", -5, sent_at),
            make_transfer_leg(f"I{i}", 5, arrived_at),
        ]
    legs += [
        make_transfer_leg(f"lost{month}", -1, datetime(2025, month, 15))
        for month in (1, 4, 9, 12)
    ]
    rng.shuffle(legs)
    boundaries = [0, *sorted(rng.sample(range(12, len(legs)), 3)), len(legs)]
    batches = (legs[start:stop] for start, stop in zip(boundaries, boundaries[1:]))
    warehouse = warehouse_with()
    stream_files(spark, stream_leg_matches, warehouse, tmp_path / "feed", *batches)
    batch_result = match_legs(transfer_legs(spark.read.parquet(str(tmp_path / "feed"))))
    assert_same_rows(warehouse["transfer_leg_matches"], batch_result)
