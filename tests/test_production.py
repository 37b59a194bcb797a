from datetime import date, datetime

from stockwright.jobs.publishing import summarize_production
from tests.rows import RUN, find_latest_complete_version, read_extract, values


def make_receipt(quantity, transaction_date=datetime(2025, 7, 31), **overrides):
    defaults = {"transaction_type": "RECEIPT", "reference_no": "WO-1", "unit_cost": 2}
    return {
        **defaults,
        "quantity": quantity,
        "transaction_date": transaction_date,
        **overrides,
    }


def test_summary_computes_month_to_date_output_and_exports_rejects(
    warehouse_with, tmp_path
):
    production_receipts = [
        *[make_receipt(10, datetime(2025, 7, 30), transaction_id="resent")] * 2,
        make_receipt(30, unit_cost=None),
        make_receipt(-1),
        make_receipt(999),
        make_receipt(5, datetime(2025, 8, 1)),
        make_receipt(7, None),
    ]
    excluded_receipts = [
        make_receipt(1, reference_no="PO1"),
        make_receipt(1, reference_no=None),
        make_receipt(1, location_id="L2"),
    ]
    warehouse = warehouse_with(
        locations=[{"capacity": 100}, {"location_type": "WAREHOUSE"}],
        inventory_master=[{"current_stock": 50, "max_stock_level": 500}],
        purchase_orders=[{}],
        inventory_transactions=production_receipts + excluded_receipts,
    )
    summarize_production(warehouse, RUN, tmp_path / "out")

    summary = warehouse["production_output"]
    assert values(summary, *summary.columns[1:]) == [
        (None, 0, 1, 0, 0, None, None),
        (date(2025, 7, 30), 1, 0, 10, 20, 10, 0.1),
        (date(2025, 7, 31), 1, 2, 30, 0, 40, 0.4),
        (date(2025, 8, 1), 1, 0, 5, 10, 5, 0.05),
    ]
    version = find_latest_complete_version(tmp_path / "out", "production_output")
    assert len(read_extract(version / "summary")) == 4
    reasons = sorted(
        record["reject_reason"] for record in read_extract(version / "rejects")
    )
    assert reasons == ["ABOVE_MAX", "CHECK_FAILED", "NOT_POSITIVE"]
