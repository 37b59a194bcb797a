"""Tests for the delivery import, using synthetic files with deliberately corrupted records."""

from datetime import date

import pytest

from stockwright.jobs import deliveries as jobs
from stockwright.operators import deliveries
from stockwright.schemas import DELIVERIES
from stockwright.sources.inbound import InboundFolder
from tests.rows import NEXT_RUN, RUN, collect_by_key, values, write_file


def make_delivery_record(
    day="2025-06-01", delivered="10", supplier="S1", order="PO1", rating="4.0"
):
    return f"X1,{supplier},{order},{day},2025-06-01,{rating},{delivered},0,01/2020"


@pytest.fixture
def warehouse(warehouse_with):
    existing_row = {
        "delivery_date": date(2025, 6, 1),
        "quality_rating": 2,
        "qty_delivered": 1,
    }
    return warehouse_with(
        suppliers=[{}],
        purchase_orders=[{"supplier_id": "another"}],
        supplier_performance=[
            existing_row,
            existing_row,
            {"performance_id": "D70", "qty_delivered": 2},
        ],
        stg_supplier_delivery=[{"batch_id": "SD_1", "delivery_date_txt": "soon"}, {}],
    )


@pytest.fixture
def inbound(spark, tmp_path):
    folder = tmp_path / "inbound" / "deliveries"
    write_file(
        folder / "Supplier_1.csv",
        make_delivery_record(delivered="11"),
        make_delivery_record("2025-07-01", "12.5"),
        make_delivery_record() + ",extra",
        make_delivery_record(supplier="S" * 21),
        make_delivery_record(order="PO9", supplier="S9"),
        make_delivery_record(supplier="s1"),
        make_delivery_record("2025-02-30"),
        make_delivery_record("01.06.2025"),
        make_delivery_record(rating="5.05"),
    )
    write_file(
        folder / "Supplier_2.csv",
        make_delivery_record(delivered="14", rating=""),
        ending="\r\n",
    )
    write_file(folder / "Supplier_3.csv.tmp", make_delivery_record(delivered="99"))
    write_file(
        folder / "archive" / "Supplier_4.csv", make_delivery_record(delivered="99")
    )
    return InboundFolder(spark, folder.parent)


def test_import_merges_logs_and_stages(warehouse, inbound):
    jobs.import_deliveries(warehouse, RUN, inbound)

    columns = "qty_delivered", "quality_rating", "performance_month"
    assert collect_by_key(
        warehouse["supplier_performance"], "performance_id", *columns
    ) == {
        "D1": (14, None, "2025-06"),
        "D2": (14, None, "2025-06"),
        "D70": (2, None, "2025-08"),
        "PERF-0000000071": (13, 4, "2025-07"),
    }
    errors_df = warehouse["etl_error_log"]
    assert values(errors_df, "err_id", "line_no", "err_code", "err_column") == [
        (1, 4, "BAD_LAYOUT", None),
        (2, 5, "TOO_LONG", "supplier_id"),
        (3, 6, "UNKNOWN_PO", "po_number"),
        (4, 7, "UNKNOWN_SUPPLIER", "supplier_id"),
        (5, 8, "BAD_DATE", "delivery_date"),
        (6, 9, "BAD_DATE", "delivery_date"),
        (7, 10, "BAD_NUMBER", "quality_rating"),
    ]
    batch_id = "SD_20250831020000"
    assert set(
        values(errors_df, "package_name", "batch_id", "src_file", "logged_ts")
    ) == {("import_deliveries", batch_id, "Supplier_1.csv", RUN.at)}
    staged_df = warehouse.snapshot().read(jobs.STAGING_TABLE, [batch_id])
    assert values(staged_df, "delivery_date_txt") == [
        "2025-02-30",
        *["2025-06-01"] * 3,
        "2025-07-01",
    ]
    assert values(warehouse.run_log.read(), "message", "status") == [
        (batch_id, "SUCCEEDED")
    ]


def test_import_is_atomic_and_merge_is_idempotent(warehouse, inbound, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(deliveries, "delivery_upserts", lambda *dfs: 1 / 0)
        jobs.import_deliveries(warehouse, RUN, inbound)
    assert (
        warehouse["etl_error_log"].count(),
        warehouse[jobs.STAGING_TABLE].count(),
    ) == (0, 2)

    jobs.import_deliveries(warehouse, RUN, inbound)
    merged_rows = values(warehouse["supplier_performance"], *DELIVERIES.columns)
    assert (len(merged_rows), warehouse["etl_error_log"].count()) == (4, 7)
    jobs.import_deliveries(warehouse, NEXT_RUN, inbound)
    assert values(warehouse["supplier_performance"], *DELIVERIES.columns) == merged_rows


def test_stage_purge_and_merge_affect_only_target_batch(warehouse, inbound):
    def count_rows_by_batch():
        return collect_by_key(
            warehouse[jobs.STAGING_TABLE].groupBy("batch_id").count(),
            "batch_id",
            "count",
        )

    batch_id = RUN.batch_id(jobs.BATCH_PREFIX)
    jobs.stage_deliveries(warehouse, RUN, inbound)
    assert count_rows_by_batch() == {None: 1, "SD_1": 1, batch_id: 6}
    jobs.purge_staged_batch(warehouse, RUN)
    assert count_rows_by_batch() == {None: 1, "SD_1": 1, batch_id: 5}

    jobs.merge_staged_deliveries(warehouse, RUN, [batch_id])
    assert values(warehouse["supplier_performance"], "qty_delivered") == [2, 11, 11, 13]
    assert values(warehouse["etl_error_log"], "err_code") == ["BAD_DATE", "BAD_NUMBER"]


def test_month_normalization_changes_only_parseable_months_and_is_idempotent(
    warehouse_with,
):
    months = ["06/2025", "2025-06", "Jun-25", "Q2-25"]
    warehouse = warehouse_with(
        supplier_performance=[{"performance_month": m} for m in months]
    )
    unchanged_df = warehouse["supplier_performance"].drop("performance_month")
    for run in (RUN, NEXT_RUN):
        jobs.respell_booking_months(warehouse, run)
        history_df = warehouse["supplier_performance"]
        assert values(history_df, "performance_month") == [
            "Jun-25",
            "Jun-25",
            "Jun-25",
            "Q2-25",
        ]
        assert values(history_df, *unchanged_df.columns) == values(
            unchanged_df, *unchanged_df.columns
        )
