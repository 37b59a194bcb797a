from datetime import datetime

from stockwright import lookups
from stockwright.jobs.deliveries import check_staged_deliveries, import_deliveries
from stockwright.operators.logs import get_latest_runs
from stockwright.sources.inbound import InboundFolder
from tests.rows import NOON, RUN, collect_by_key, values, write_file

EARLIER = datetime(2025, 8, 1)


def test_latest_runs_rank_null_start_first_and_break_ties_by_highest_id(spark):
    start_times_by_batch = {
        "plain": [NOON, EARLIER],
        "tied": [NOON, NOON],
        "open": [None, NOON],
        "both": [None, None],
    }
    runs = [
        ("load", batch_id, run_id, start_ts)
        for batch_id, start_times in start_times_by_batch.items()
        for run_id, start_ts in enumerate(start_times, start=1)
    ]
    run_log_df = spark.createDataFrame(
        runs, "package_name string, message string, run_id long, start_ts timestamp_ntz"
    )
    assert collect_by_key(get_latest_runs(run_log_df), "message", "run_id") == {
        "plain": 1,
        "tied": 2,
        "open": 1,
        "both": 2,
    }


def test_alert_history_filters_by_key_and_sorts_newest_first(warehouse_with, table):
    alerts = [
        {"alert_id": "ALR-99999999", "alerted_on": NOON},
        {"alert_id": "ALR-100000000", "alerted_on": NOON},
        {"alert_id": "ALR-100000001", "alerted_on": EARLIER},
        {"alert_id": "ALR-100000002", "alerted_on": NOON, "location_id": "L2"},
    ]
    keys_df = table(
        "inventory_master", [{}, {}, {"location_id": None}, {"location_id": "L9"}]
    )
    history_df = lookups.get_alert_history(
        warehouse_with(reorder_alerts=alerts), keys_df
    )
    assert collect_by_key(history_df, "position", "alert_id") == {
        1: "ALR-100000000",
        2: "ALR-99999999",
        3: "ALR-100000001",
    }


def test_batch_lookup_includes_staging_and_both_error_tables(
    spark, warehouse_with, tmp_path
):
    existing_rows = [{"batch_id": "SD_1", "po_number": "PO9"}] * 2 + [
        {"batch_id": None}
    ]
    warehouse = warehouse_with(
        suppliers=[{}], purchase_orders=[{}], stg_supplier_delivery=existing_rows
    )
    # Synthetic file; the last two records are deliberately corrupted.
    records = [f",S1,PO1,2025-06-01,2025-06-01,4,{units},0," for units in (5, "five")]
    write_file(tmp_path / "in" / "deliveries" / "Supplier_1.csv", *records, "broken")
    import_deliveries(warehouse, RUN, InboundFolder(spark, tmp_path / "in"))
    check_staged_deliveries(warehouse, RUN)

    def collect_batch_rows(batch_id):
        return values(
            lookups.get_delivery_batch(warehouse, batch_id),
            "source",
            "line_no",
            "err_column",
        )

    assert collect_batch_rows(RUN.batch_id("SD")) == [
        ("error", None, "qty_delivered_txt"),
        ("refused", 3, "qty_delivered"),
        ("refused", 4, None),
        *[("staging", None, None)] * 2,
    ]
    assert (
        collect_batch_rows("SD_1")
        == [("error", None, "po_number")] * 2 + [("staging", None, None)] * 2
    )
    assert collect_batch_rows("SD_2") == []
