from datetime import timedelta

import pytest

from stockwright.cli import main
from tests.rows import NOON, land, read_extract, values, write_file


@pytest.fixture
def warehouse(warehouse_with):
    return warehouse_with(
        products=[{}],
        locations=[{}, {}],
        inventory_master=[
            {
                "location_id": location_id,
                "current_stock": 50,
                "reorder_level": 60,
                "unit_cost": 2,
            }
            for location_id in ("L1", "L2", "L9")
        ],
        inventory_transactions=[
            {"quantity": 10, "transaction_date": NOON - timedelta(100)}
        ],
        transfer_requests=[{"from_location": "L1", "to_location": "L2", "quantity": 5}],
    )


@pytest.fixture
def run(warehouse, capsys):
    """Return a helper that runs a CLI command against the warehouse and returns its stdout."""

    def run_command(name, *args):
        main([name, warehouse.root.path, *map(str, args)])
        return capsys.readouterr().out

    return run_command


def test_recalculate_uses_policy_from_cli_options(run, warehouse):
    policy = "--lookback-days", 120, "--default-lead-days", 7, "--no-cap", "--no-alerts"
    run("recalculate", "--at", "2025-08-31", "--pair", "P1", "L1", *policy)
    assert values(warehouse["inventory_master"], "reorder_level") == [60, 60, 70]
    assert warehouse["reorder_alerts"].isEmpty()


def test_queries_and_sql_read_published_job_output(run, tmp_path):
    run("transfer-stock")
    assert "110.00" in run("sql", "SELECT stock_value('P1', 'L2')")
    run("query", "reorder_alert_report", "--csv", tmp_path / "report")
    quantities = [
        record["suggested_reorder_qty"] for record in read_extract(tmp_path / "report")
    ]
    assert quantities == ["15", "5"]
    assert "transfer_stock" in run("runs")
    assert "SUCCEEDED" in run("sql", "SELECT status FROM etl_run_log")
    assert "/stock_transfers/000001-" in run("paths")


def test_move_stock_processes_single_transfer(run, warehouse):
    run("move-stock", 7, "P1", "L2", "L1", 20, "--approved-by", "lead")
    assert values(warehouse["inventory_master"], "current_stock") == [30, 50, 70]
    assert values(warehouse["stock_transfers"], "request_seq", "approved_by") == [
        (7, "lead")
    ]
    with pytest.raises(SystemExit, match="NO_DESTINATION"):
        run("move-stock", 8, "P1", "L2", "L3", 20)


def test_query_accepts_date_and_filter_arguments(run):
    assert "2025-05-23" not in run("query", "daily_demand")
    assert "2025-05-23" in run("query", "daily_demand", "--arg", "as_of", "2025-06-30")
    for name, should_match in (("North Works", True), ("South Store", False)):
        output = run(
            "query", "aging_bucket_totals", "--arg", "location_names", "Other", name
        )
        assert ("180+ Days" in output) == should_match


def test_file_job_accepts_input_and_output_directories(run, tmp_path):
    write_file(
        tmp_path / "in" / "products" / "a.csv", "P1,Bolt,FASTENERS,1,1,Y,,2024-01-01,"
    )
    run(
        "summarize-products",
        "--inbound",
        tmp_path / "in",
        "--output-dir",
        tmp_path / "out",
    )
    version_dir = tmp_path / "out" / "product_summary" / "v000001"
    assert [
        len(read_extract(version_dir / name)) for name in ("rejects", "summary")
    ] == [0, 1]


def test_stream_processes_available_files_and_stops(run, warehouse, tmp_path):
    land(tmp_path / "feed", "inventory_transactions", [{"quantity": 8}])
    run("stream-live-stock", tmp_path / "feed")
    run("compact", "live_stock")
    assert values(warehouse["live_stock"], "live_stock", "status") == [(42, "low")]


@pytest.mark.parametrize(
    "command",
    [
        ["daily-schedule", "--at", "2025-08-31", "--movements", "movement_ledger"],
        ["extract-status", "--location", "North Works", "--moved", "2025-08-31"],
        ["train-late-orders", "2025-06-01"],
        ["store-movements"],
        ["stage-deliveries"],
        ["purge-staging"],
        ["summarize-production"],
        ["merge-master-data"],
    ],
    ids=lambda command: command[0],
)
def test_other_job_commands_succeed(run, warehouse, command):
    run(*command)
    assert set(values(warehouse.run_log.read(), "status")) == {"SUCCEEDED"}


def test_alert_and_batch_logs_can_be_queried(run):
    run("recalculate", "--at", "2025-08-31", "--lookback-days", 120)
    assert "ALR-00000001" in run("alerts", "--pair", "P1", "L1")
    assert "ALR-" not in run("alerts", "--pair", "P1", "L2")
    assert "err_code" in run("batch", "SD_20250901000000")


def test_integrity_check_commands(run):
    assert "L9" in run("orphans")
    assert "P1" not in run("duplicates", "inventory_master", "products")
    assert "I1" not in run("violations", "inventory_master", "stock_transfers")


def test_missing_table_exits_with_one_line_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="no table inventory_master"):
        main(["check-stock", str(tmp_path)])
