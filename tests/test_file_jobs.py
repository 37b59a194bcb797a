"""Tests for file-to-table and file-to-file jobs, using deliberately corrupted synthetic files."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from stockwright.jobs import files as jobs
from stockwright.sources.extracts import get_current_version_path, next_version
from stockwright.sources.inbound import InboundFolder
from stockwright.sources.warehouse import Warehouse
from tests.rows import (
    NEXT_RUN,
    RUN,
    find_latest_complete_version,
    read_extract,
    values,
    write_file,
)


@pytest.fixture
def root(tmp_path):
    return tmp_path / "inbound"


@pytest.fixture
def inbound(spark, root):
    return InboundFolder(spark, root)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "output")


def extract(warehouse, name, *columns):
    output_name, subdir = name.split("/")
    records = read_extract(
        find_latest_complete_version(warehouse.output_dir, output_name) / subdir
    )
    return sorted(tuple(record[column] for column in columns) for record in records)


def product(product_id="P1", cost="1.00", weight="1", grade="Y", created="2024-01-01"):
    return f"{product_id},Bolt, FASTENERS ,{cost},{weight},{grade},,{created},"


def stock(inventory_id, units, product_id="P1"):
    return f"{inventory_id},{product_id},L1,{units},150,250,200,02-01-2025,1.5"


def order(po_number, supplier_id="S1", amount="5", status="PENDING"):
    return f"{po_number},{supplier_id},2/1/2025,02/15/2025,,{amount},{status},buyer"


def test_products_are_summarized_or_rejected_with_first_validation_error(
    root, inbound, warehouse
):
    invalid_records = [
        product(" ", cost="-1"),
        product(cost="-0.005", weight="0"),
        product(weight="0.0004", grade="y"),
        product(grade="y", cost="n/a"),
        product(cost="n/a"),
        product(created="2024-02-30"),
        "P1,too short",
    ]
    valid_records = [product(cost="-0.004", weight="1.0005"), product(cost="0.01")]
    write_file(root / "products" / "a.csv", *invalid_records, *valid_records)
    jobs.summarize_products(warehouse, RUN, inbound)

    columns = (
        "category",
        "created_date",
        "total_weight",
        "avg_unit_cost",
        "total_products",
    )
    summary = extract(warehouse, "product_summary/summary", *columns)
    assert summary == [("FASTENERS", "2024-01-01", "2.001", "0.01", "2")]
    rejects = extract(
        warehouse, "product_summary/rejects", "line_no", "error_code", "raw_line"
    )
    assert [reject[1:] for reject in rejects] == list(zip("1234000", invalid_records))

    write_file(root / "products" / "a.csv", product())
    jobs.summarize_products(warehouse, NEXT_RUN, inbound)
    assert extract(warehouse, "product_summary/summary", "total_products") == [("1",)]
    assert extract(warehouse, "product_summary/rejects") == []


def test_reader_resolves_latest_complete_output_version(
    spark, root, inbound, warehouse, tmp_path
):
    output_dir = tmp_path / "exports"
    write_file(root / "products" / "a.csv", product())
    jobs.summarize_products(warehouse, RUN, inbound, output_dir)
    with pytest.raises(RuntimeError), next_version(
        spark, output_dir, "product_summary"
    ) as version_dir:
        spark.range(1).write.csv(f"{version_dir}/summary")
        raise RuntimeError("stopped")
    assert (
        get_current_version_path(spark, output_dir, "product_summary")
        == f"{output_dir}/product_summary/v000001"
    )

    jobs.summarize_products(warehouse, NEXT_RUN, inbound, output_dir)
    assert find_latest_complete_version(output_dir, "product_summary").name == "v000003"


def test_variance_at_threshold_is_not_flagged(root, inbound, warehouse):
    records = [stock(f"I{units}", units) for units in (99, 100, 300, 301, "1.0")]
    write_file(root / "inventory" / "a.csv", *records)
    jobs.reconcile_stock(warehouse, RUN, inbound)

    columns = "inventory_id", "variance", "reorder_flag", "overstock_flag"
    assert extract(warehouse, "stock_reconciliation/reconciled", *columns) == [
        ("I100", "-100", "Y", "N"),
        ("I300", "100", "N", "Y"),
    ]
    exceptions = extract(warehouse, "stock_reconciliation/exceptions", "variance")
    assert exceptions == [("-101",), ("101",)]
    assert extract(warehouse, "stock_reconciliation/rejects", "raw_line") == [
        (records[-1],)
    ]


def test_loads_parent_tables_first_and_keeps_first_valid_record_per_key(
    root, inbound, warehouse
):
    write_file(root / "locations" / "a.csv", "L1,North,PLANT,Northland,,12.5,")
    write_file(
        root / "suppliers" / "a.csv", "S1,Forge,Northland,OEM,4.45,7,net 30,none,Y"
    )
    write_file(root / "products" / "a.csv", product("P2", cost="n/a"), product(cost=""))
    write_file(root / "products" / "b.csv", product(cost="2"), product(cost="3"))
    write_file(root / "inventory" / "a.csv", stock("I1", 5, "P2"), stock("I1", 6), "I2")
    write_file(root / "purchase_orders" / "a.csv", order("PO1"), order("PO2", "S2"))
    for run in (RUN, NEXT_RUN):
        jobs.load_tables(warehouse, run, inbound)

    assert values(warehouse["locations"], "capacity", "active_status") == [(13, None)]
    assert values(warehouse["suppliers"], "quality_rating") == [Decimal("4.5")]
    assert values(warehouse["products"], "product_id", "unit_cost") == [("P1", 2)]
    stock_rows = values(warehouse["inventory_master"], "current_stock", "last_movement")
    assert stock_rows == [(6, datetime(2025, 1, 2))]
    assert values(warehouse["purchase_orders"], "order_date") == [date(2025, 2, 1)]
    assert values(warehouse["load_quarantine"], "folder", "verdict") == [
        ("inventory", "BAD_LAYOUT"),
        ("inventory", "UNKNOWN_PARENT"),
        ("products", "BAD_VALUE"),
        ("products", "DUPLICATE_KEY"),
        ("products", "MISSING_VALUE"),
        ("purchase_orders", "UNKNOWN_PARENT"),
    ]


def test_keeps_last_valid_record_per_order(root, inbound, warehouse):
    write_file(root / "purchase_orders" / "10.csv", order("PO1", amount="1"))
    invalid_records = [order("PO1", amount="-1"), order("PO1", status="Pending")]
    write_file(
        root / "purchase_orders" / "9.csv",
        order("PO1", amount="2.005"),
        *invalid_records,
    )
    jobs.load_purchase_orders(warehouse, RUN, inbound)
    assert values(warehouse["purchase_orders"], "total_amount") == [Decimal("2.01")]
    assert values(warehouse["order_quarantine"], "raw_line") == invalid_records


def test_spark_hidden_files_are_rejected_by_name(root, inbound, warehouse):
    for name in ("a.csv", "_b.csv", ".c.csv"):
        write_file(root / "products" / name, product())
    (root / "products" / "_SUCCESS").touch()
    jobs.summarize_products(warehouse, RUN, inbound)
    assert extract(warehouse, "product_summary/summary", "total_products") == [("1",)]
    assert extract(warehouse, "product_summary/rejects", "file_name") == [
        (".c.csv",),
        ("_b.csv",),
    ]


def test_merge_upserts_last_valid_record_in_dependency_order_and_is_idempotent(
    root, inbound, warehouse_with
):
    warehouse = warehouse_with(locations=[{}], products=[{}, {"unit_cost": -1}])
    write_file(root / "locations" / "a.csv", "L1,North Works,PLANT,Northland,,,")
    write_file(root / "suppliers" / "a.csv", "S1,Forge,Northland,OEM,4,7,net 30,none,Y")
    write_file(
        root / "products" / "a.csv", *(product(cost=cost) for cost in ("2", "3", "-4"))
    )
    write_file(root / "purchase_orders" / "a.csv", order("PO1"), order("PO2", "S2"))
    jobs.merge_master_data(warehouse, RUN, inbound)

    columns = "record_id", "line_no", "verdict", "changed_columns"
    assert values(warehouse["merge_verdicts"], *columns) == [
        ("L1", 2, "UNCHANGED", None),
        ("P1", 2, "SUPERSEDED", None),
        ("P1", 3, "UPDATED", 3),
        ("P1", 4, "RULE_BROKEN", None),
        ("PO1", 2, "INSERTED", None),
        ("PO2", 3, "UNKNOWN_PARENT", None),
        ("S1", 2, "INSERTED", None),
    ]
    assert values(warehouse["products"], "product_id", "unit_cost") == [
        ("P1", 3),
        ("P2", -1),
    ]
    assert values(warehouse["merge_quarantine"], "raw_line") == [
        product(cost="-4"),
        order("PO2", "S2"),
    ]
    jobs.merge_master_data(warehouse, NEXT_RUN, inbound)
    assert not {"INSERTED", "UPDATED"} & set(
        values(warehouse["merge_verdicts"], "verdict")
    )
