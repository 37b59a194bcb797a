from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit

from stockwright.jobs.deliveries import import_deliveries
from stockwright.jobs.publishing import compact_table
from stockwright.jobs.runs import ReusedRunError, restartable
from stockwright.operators.logs import get_latest_runs, get_log_history
from stockwright.sources.feeds import read_table_stream
from stockwright.sources.inbound import InboundFolder
from stockwright.sources.scratch import pin, scratch_scope, get_checkpoint_dir
from stockwright.sources.warehouse import (
    ConcurrentChangeError,
    Mark,
    MissingTableError,
    UnreadFilesError,
    Warehouse,
)
from tests.rows import NEXT_RUN, RUN, collect_by_key, land, values, write_file


@restartable()
def add_stock(tables, run, units):
    stock_df = tables["inventory_master"].withColumn(
        "current_stock", col("current_stock") + units
    )
    tables.replace("inventory_master", stock_df)


@pytest.fixture
def warehouse(warehouse_with):
    return warehouse_with(inventory_master=[{"current_stock": 1}, {"current_stock": 2}])


def collect_stock_by_id(tables):
    return collect_by_key(tables["inventory_master"], "inventory_id", "current_stock")


def test_run_is_idempotent_across_restarts(spark, warehouse):
    with patch.object(warehouse, "publish", side_effect=RuntimeError("stopped")):
        with pytest.raises(RuntimeError, match="stopped"):
            add_stock(warehouse, RUN, 10)
    assert collect_stock_by_id(warehouse) == {"I1": 1, "I2": 2}

    for _ in range(2):
        add_stock(Warehouse(spark, warehouse.root.path), RUN, 10)
    assert collect_stock_by_id(warehouse) == {"I1": 11, "I2": 12}
    add_stock(warehouse, NEXT_RUN, 10)
    assert collect_stock_by_id(warehouse) == {"I1": 21, "I2": 22}

    runs_df = warehouse.run_log.read()
    assert values(runs_df, "run_id", "message", "status") == [
        (1, "RUN_20250831020000", "FAILED"),
        (2, "RUN_20250831020000", "SUCCEEDED"),
        (3, "RUN_20250831020000", "SKIPPED"),
        (4, "RUN_20250901020000", "SUCCEEDED"),
    ]
    assert runs_df.filter(col("end_ts") >= col("start_ts")).count() == 4
    assert values(get_latest_runs(runs_df), "run_id") == [3, 4]
    latest_success_df = get_log_history(
        runs_df, "start_ts", "run_id", limit=1, status="SUCCEEDED"
    )
    assert values(latest_success_df, "run_id") == [4]


def test_killed_run_keeps_started_status(warehouse):
    assert warehouse.run_log.read().isEmpty()
    warehouse.run_log.start("add_stock", "B1")
    assert values(warehouse.run_log.read(), "status", "end_ts") == [("STARTED", None)]


def test_snapshots_and_sandboxes_are_isolated(warehouse):
    add_stock(warehouse, RUN, 10)
    snapshot = warehouse.snapshot()
    sandbox = warehouse.sandbox()
    add_stock(warehouse, NEXT_RUN, 10)
    add_stock(sandbox, RUN, 100)
    assert [
        collect_stock_by_id(tables)["I1"] for tables in (snapshot, warehouse, sandbox)
    ] == [11, 21, 111]


def test_drafts_conflict_only_on_writes_to_same_table(warehouse, table):
    writer_draft = warehouse.draft()
    reader_draft = warehouse.draft()
    add_stock(writer_draft, RUN, 5)
    reader_draft.replace(
        "products", table("products", [{}] * len(collect_stock_by_id(reader_draft)))
    )
    add_stock(warehouse, RUN, 10)

    warehouse.publish(reader_draft, Mark("unrelated"))
    with pytest.raises(ConcurrentChangeError, match="inventory_master"):
        warehouse.publish(writer_draft, Mark("stale"))
    assert (collect_stock_by_id(warehouse)["I1"], warehouse["products"].count()) == (
        11,
        2,
    )


def test_job_with_write_conflict_commits_nothing_and_can_be_retried(warehouse):
    @restartable()
    def slow_job(tables, run):
        add_stock(tables, run, 5)
        add_stock(warehouse, run, 10)

    with pytest.raises(ConcurrentChangeError):
        slow_job(warehouse, RUN)
    assert collect_stock_by_id(warehouse)["I1"] == 11
    slow_job(warehouse, RUN)
    assert collect_stock_by_id(warehouse)["I1"] == 16


def test_reusing_any_completed_run_with_different_arguments_raises(warehouse):
    add_stock(warehouse, RUN, 10)
    add_stock(warehouse, NEXT_RUN, 10)
    for run in (RUN, NEXT_RUN):
        add_stock(warehouse, run, units=10)
        with pytest.raises(ReusedRunError, match=r"units=10.*units=7"):
            add_stock(warehouse, run, 7)
    assert collect_stock_by_id(warehouse)["I1"] == 21


def test_import_rewrites_only_affected_month_partitions(
    spark, warehouse_with, tmp_path
):
    warehouse = warehouse_with(suppliers=[{}], purchase_orders=[{}])

    def import_months(run, months, units):
        root = tmp_path / run.batch_id("in")
        records = (
            f",S1,PO1,2025-{month}-01,2025-06-01,4,{units},0," for month in months
        )
        write_file(root / "deliveries" / "Supplier_1.csv", *records)
        import_deliveries(warehouse, run, InboundFolder(spark, root))
        return set(warehouse["supplier_performance"].inputFiles())

    files_before = import_months(RUN, ["05", "06", "07"], 1)
    files_after = import_months(NEXT_RUN, ["06"], 2)
    assert (
        sorted(Path(file).parent.name for file in files_before ^ files_after)
        == ["month=2025-06"] * 2
    )
    assert values(warehouse["supplier_performance"], "qty_delivered") == [1, 1, 2]
    assert warehouse.snapshot().last_number("supplier_performance") == 3


def test_upserts_insert_update_and_delete_by_key(warehouse, table):
    draft = warehouse.draft()
    for changes in [
        {"I1": 5, "I3": 3},
        {"I2": None, "I3": 4},
        {"I2": 7, "I1": None},
        {},
    ]:
        rows = [
            {"inventory_id": key, "current_stock": units}
            for key, units in changes.items()
        ]
        delete_condition = col("current_stock").isNull()
        draft.upsert(
            "inventory_master", table("inventory_master", rows), delete_condition
        )
    warehouse.publish(draft, Mark("upserts"))
    assert collect_stock_by_id(warehouse) == {"I2": 7, "I3": 4}

    compact_table(warehouse, RUN, "inventory_master")
    assert collect_stock_by_id(warehouse) == {"I2": 7, "I3": 4}
    assert warehouse.snapshot().sole_path("inventory_master")


def test_defaults_fill_missing_columns_but_not_nulls(warehouse, table):
    draft = warehouse.draft()
    null_stock_df = table("inventory_master", [{}])
    draft.replace("inventory_master", null_stock_df)
    assert collect_stock_by_id(draft) == {"I1": None}
    draft.replace("inventory_master", null_stock_df.drop("current_stock"))
    assert collect_stock_by_id(draft) == {"I1": 0}


def test_missing_input_table_raises_and_missing_log_is_empty(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    assert warehouse["audit_trail"].isEmpty()
    with pytest.raises(MissingTableError, match="inventory_transactions"):
        warehouse["inventory_transactions"]


def test_reads_initial_table_with_custom_partitioning(spark, table, tmp_path):
    products_df = table("products", [{}])
    table_path = str(tmp_path / "products.parquet")
    products_df.withColumn("month", lit(8)).write.partitionBy(
        "month", "category"
    ).parquet(table_path)
    assert Warehouse(spark, tmp_path)["products"].collect() == products_df.collect()


@pytest.mark.parametrize("feed", ["inventory_transactions", "transfer_requests"])
def test_read_raises_when_source_files_arrive_after_compaction(spark, tmp_path, feed):
    warehouse = Warehouse(spark, tmp_path)
    source_path = tmp_path / f"{feed}.parquet"
    land(source_path, feed, [{}])
    compact_table(warehouse, RUN, feed)
    assert warehouse[feed].count() == 1
    land(source_path, feed, [{}, {}])
    with pytest.raises(UnreadFilesError, match=feed):
        warehouse[feed]
    with pytest.raises(UnreadFilesError, match=feed):
        read_table_stream(warehouse, feed)


def test_partitioned_table_supports_initial_data(warehouse_with, table):
    july, august = ({"transaction_date": datetime(2025, month, 1)} for month in (7, 8))
    draft = warehouse_with(movement_ledger=[july, august]).draft()
    draft.append(
        "movement_ledger", table("movement_ledger", [{**july, "transaction_id": "T3"}])
    )
    assert values(draft.read("movement_ledger", ["2025-07"]), "transaction_id") == [
        "T1",
        "T3",
    ]
    draft.replace_partitions(
        "movement_ledger", ["2025-07"], table("movement_ledger", [])
    )
    assert values(draft["movement_ledger"], "transaction_id") == ["T2"]


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    outer_file = get_first_input_file(pin(spark.range(1)))
    with scratch_scope(spark):
        scoped_file = get_first_input_file(pin(spark.range(1)))
        assert scoped_file.exists()
    assert outer_file.is_relative_to(get_checkpoint_dir(spark).removeprefix("file:"))
    assert outer_file.exists() and not scoped_file.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
