"""Check physical plans for scalability: skew joins, predicate pushdown and partition pruning."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, pmod, when, xxhash64

from stockwright.functions.dates import format_month
from stockwright.models import keying_errors
from stockwright.operators import deliveries, ledger, purchasing, reports, transit
from stockwright.plans import replenishment, stock_control, stock_reports, suppliers
from stockwright.plans.catalog import discover_queries
from stockwright.session import temporary_settings
from stockwright.sources.scratch import pin
from stockwright.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows
from tests.rows import executed_plan
from tests.settings import SKEW_JOIN_SETTINGS

# Columns set to a single value in a third of each table's rows to simulate data skew.
SKEWED_COLUMNS = {
    "inventory_transactions": ["product_id", "location_id", "reference_no"],
    "po_line_items": ["po_number"],
    "stg_supplier_delivery": ["supplier_id"],
    "inventory_master": ["product_id", "location_id", "last_movement"],
}
WINDOWED_QUERIES = [
    "demand_statistics",
    "nightly_reorder_recalc",
    "reorder_spot_recalc",
    "service_level_comparison",
    "stockout_risk",
    "inventory_turnover",
    "low_stock_episodes",
    "demand_trend_forecast",
    "stock_policy_optimization",
]


@pytest.fixture(scope="module")
def usual(spark, sample_dir):
    return Warehouse(spark, sample_dir)


@pytest.fixture(scope="module")
def hot(usual):
    def add_skew(name, columns):
        df = usual[name]
        hot_key_row = df.dropna().first()
        is_skewed = pmod(xxhash64(*df.columns), 3) == 0
        replacements = {
            c: when(is_skewed, hot_key_row[c]).otherwise(col(c)) for c in columns
        }
        return pin(df.withColumns(replacements).repartition(16))

    return {name: add_skew(name, columns) for name, columns in SKEWED_COLUMNS.items()}


def movements(hot, usual):
    return ledger.join_stock_movements(
        usual["inventory_master"], hot["inventory_transactions"]
    )


def unusual_sizes(hot, usual):
    transactions = hot["inventory_transactions"]
    profiles = keying_errors.build_quantity_profiles(transactions)
    return keying_errors.find_quantity_outliers(
        transactions, usual["inventory_master"], profiles
    )


def affected_legs(hot, usual):
    legs = transit.transfer_legs(hot["inventory_transactions"])
    return transit.find_affected_legs(legs, legs)


def order_totals(hot, usual):
    return purchasing.compute_line_totals(
        hot["po_line_items"], usual["purchase_orders"]
    )


def staged_lookups(hot, usual):
    staged = hot["stg_supplier_delivery"]
    return deliveries.validate_staged_rows(
        staged, usual["purchase_orders"], usual["suppliers"]
    )


def named_stock(hot, usual):
    return reports.enrich_stock(
        hot["inventory_master"], usual["products"], usual["locations"]
    )


@pytest.mark.parametrize(
    "build",
    [
        movements,
        unusual_sizes,
        affected_legs,
        order_totals,
        staged_lookups,
        named_stock,
    ],
)
def test_hot_key_triggers_skew_join_optimization(spark, hot, usual, build):
    with temporary_settings(spark, SKEW_JOIN_SETTINGS):
        result = build(hot, usual)
        result.toArrow()
    assert "skew=true" in executed_plan(result)


@pytest.fixture
def scan_of(spark):
    """Return a function that extracts a table's untruncated FileScan from the executed plan."""

    def find_scan(df, table_name):
        with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            return re.search(
                rf"FileScan.*/{table_name}\.parquet.*", executed_plan(df)
            ).group()

    return find_scan


def test_daily_demand_uses_predicate_pushdown_and_column_pruning(
    spark, sample_dir, scan_of
):
    scan = scan_of(
        replenishment.daily_demand(spark, sample_dir), "inventory_transactions"
    )
    assert "GreaterThanOrEqual(transaction_date,2025-06-02" in scan
    assert "reference_no" not in scan


@pytest.fixture(scope="module")
def spoiled_past(spark, sample_dir, tmp_path_factory):
    """Build sample data with transactions partitioned by month and one corrupt old partition."""
    data_dir = tmp_path_factory.mktemp("months")
    transactions_path = data_dir / "inventory_transactions.parquet"
    for file in sample_dir.glob("*.parquet"):
        if file.name != transactions_path.name:
            (data_dir / file.name).symlink_to(file)
    transactions = Warehouse(spark, sample_dir)["inventory_transactions"]
    with_month = transactions.withColumn("month", format_month(col("transaction_date")))
    with_month.write.partitionBy("month").parquet(str(transactions_path))
    (transactions_path / "month=2024-06").mkdir()
    (transactions_path / "month=2024-06" / "part-0.parquet").write_text(
        "made-up damage, not Parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("name", WINDOWED_QUERIES)
def test_windowed_query_prunes_old_partitions(spark, spoiled_past, name):
    assert discover_queries()[name](spark, spoiled_past).toArrow().num_rows > 0


def test_partitioning_preserves_results_and_old_partitions_are_read_on_demand(
    spark, sample_dir, spoiled_past
):
    results = (
        replenishment.daily_demand(spark, path) for path in (spoiled_past, sample_dir)
    )
    assert_same_rows(*results)
    with pytest.raises(Exception, match="month=2024-06"):
        replenishment.daily_demand(spark, spoiled_past, date(2024, 8, 31)).collect()


def test_report_filters_are_pushed_down(spark, sample_dir, scan_of):
    report = stock_reports.inventory_status_report(
        spark, sample_dir, categories=["A", "B"]
    )
    assert "In(category, [A,B])" in scan_of(report, "products")
    supplier_scores = suppliers.supplier_scoring_job(spark, sample_dir, "S1")
    assert "EqualTo(supplier_id,S1)" in scan_of(supplier_scores, "supplier_performance")


def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir):
    plan = executed_plan(stock_control.newest_inventory_changes(spark, sample_dir))
    assert re.search(r"WindowGroupLimit.*Partial", plan)
