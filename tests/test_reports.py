from datetime import timedelta
from decimal import Decimal

import pytest

from stockwright.jobs.publishing import extract_stock_status
from stockwright.plans import replenishment, stock_reports
from stockwright.sql_access import register_sql
from tests.rows import (
    NEXT_RUN,
    NOON,
    RUN,
    collect_by_key,
    find_latest_complete_version,
    read_extract,
    values,
)


@pytest.fixture
def warehouse(warehouse_with):
    def stock(product_id, location_id, current_stock, **overrides):
        return {
            "product_id": product_id,
            "location_id": location_id,
            "current_stock": current_stock,
            **overrides,
        }

    return warehouse_with(
        products=[
            {"unit_cost": "2.50"},
            {"category": "SEALS", "product_name": ' Ring, "soft" '},
        ],
        locations=[
            {"location_name": name} for name in ("Süd/Ost", "Süd/Ost", "Sud Ost")
        ],
        inventory_master=[
            stock(
                "P1", "L1", 4, reorder_level=10, unit_cost="9.00", last_movement=NOON
            ),
            stock("P1", "L2", 10, reorder_level=10),
            stock("P2", "L3", 7, last_movement=NOON),
            stock("unknown", "L1", 1000, reorder_level=2000),
        ],
    )


def test_stock_at_reorder_level_triggers_alert_but_is_excluded_from_reorder_report(
    spark, warehouse
):
    warehouse_path = warehouse.root.path
    assert values(
        replenishment.morning_reorder_check(spark, warehouse_path), "location_id"
    ) == ["L1", "L2"]
    report_df = stock_reports.reorder_alert_report(spark, warehouse_path)
    assert values(report_df, "suggested_reorder_qty", "total_reorder_value") == [
        (6, 15)
    ]


@pytest.mark.parametrize(
    ("filters", "subtotals"),
    [
        ({}, [7, 14]),
        ({"location_names": ["Süd/Ost"]}, [14]),
        ({"categories": ["SEALS", "fasteners"]}, [7]),
        ({"movement_dates": [NOON]}, [4, 7]),
        ({"movement_dates": [NOON.date()]}, []),
        ({"categories": []}, []),
    ],
)
def test_filters_apply_before_subtotals(spark, warehouse, filters, subtotals):
    report_df = stock_reports.inventory_status_report(
        spark, warehouse.root.path, **filters
    )
    assert values(report_df.filter("level = 'subtotal'"), "current_stock") == subtotals


def test_aging_bucket_bounds_are_inclusive(spark, warehouse_with):
    bucket_by_age = {
        0: "0-060",
        60: "0-060",
        61: "061-120",
        120: "061-120",
        121: "121-180",
    }
    bucket_by_age |= {180: "121-180", 181: "180+", -1: "180+", None: "180+"}
    stock_rows = [
        {"last_movement": None if age is None else NOON - timedelta(age)}
        for age in bucket_by_age
    ]
    warehouse_path = warehouse_with(
        products=[{}], locations=[{}], inventory_master=stock_rows
    ).root.path
    aging_df = stock_reports.inventory_aging_detail(spark, warehouse_path)
    assert collect_by_key(aging_df, "days_in_inventory", "aging_bucket") == {
        age: f"{bucket} Days" for age, bucket in bucket_by_age.items()
    }
    ordered_ages = [row.days_in_inventory for row in aging_df.collect()]
    assert ordered_ages == [60, 0, 120, 61, 180, 121, None, 181, -1]


def test_writes_one_extract_per_location_name_and_replaces_extracts_on_rerun(warehouse):
    def read_latest_extracts():
        version_dir = find_latest_complete_version(warehouse.output_dir, "stock_status")
        columns = "location_name", "product_name", "category_stock"
        return sorted(
            [
                tuple(record[column] for column in columns)
                for record in read_extract(extract_dir)
            ]
            for extract_dir in version_dir.glob("extract=*")
        )

    extract_stock_status(warehouse, RUN)
    seal_row = ("Sud Ost", ' Ring, "soft" ', "7")
    bolt_row = ("Süd/Ost", "Bolt", "14")
    assert read_latest_extracts() == [[seal_row], [bolt_row, bolt_row]]
    extract_stock_status(warehouse, NEXT_RUN, categories=["SEALS"])
    assert read_latest_extracts() == [[seal_row]]


def test_stock_value_is_callable_from_sql(spark, warehouse):
    register_sql(warehouse)
    query = "SELECT stock_value('P1', 'L1'), stock_value('P1', 'L2'), stock_value('P1', 'L3')"
    assert tuple(spark.sql(f"{query}, stock_value(NULL, 'L1')").first()) == (
        36,
        None,
        0,
        0,
    )
    location_values_df = spark.sql(
        "SELECT location_id, stock_value('P1', location_id) AS v FROM locations"
    )
    assert collect_by_key(location_values_df, "location_id", "v") == {
        "L1": Decimal(36),
        "L2": None,
        "L3": 0,
    }
