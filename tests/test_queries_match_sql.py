"""Run every query on sample, edge-case and empty tables and compare it with its reference SQL."""

from importlib import import_module

import pytest

from stockwright.plans.catalog import discover_queries
from stockwright.plans.deliveries_sql import REFUSED_DELIVERY_RECORDS
from stockwright.plans.replenishment_sql import REORDER_ALERTS
from stockwright.plans.stock_control_sql import TRANSFER_AUDIT_TRAIL
from stockwright.session import temporary_settings
from tests.comparison import assert_same_rows, run_sql
from tests.parallel import computed_ahead
from tests.rows import executed_plan, write_tables
from tests.settings import DISTRIBUTED_SETTINGS

QUERIES = discover_queries()

# Queries with columns that cannot be expressed in SQL; only the remaining columns are compared.
PARTIAL_SQL = {
    "delivery_error_log": REFUSED_DELIVERY_RECORDS,
    "reorder_alert_log": REORDER_ALERTS,
    "transfer_audit_trail": TRANSFER_AUDIT_TRAIL,
}

# Queries with no SQL equivalent; tested against reference loops, error bounds or held-out data.
WITHOUT_SQL = {
    "transfer_retry_rounds",
    "approx_busiest_products",
    "approx_distinct_orders",
    "approx_lead_time_percentiles",
    "weekly_demand_model",
    "late_order_model",
    "supplier_segments",
    "unusual_movement_detection",
    "stock_policy_optimization",
}

UNSCALABLE_OPERATORS = [
    "CartesianProduct",
    "NestedLoopJoin",
    "BatchEvalPython",
    "collect_list",
]

SETTINGS = {
    "sample": {},
    "awkward": {
        **DISTRIBUTED_SETTINGS,
        "spark.sql.session.timeZone": "America/Los_Angeles",
    },
    "empty": {},
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module", params=SETTINGS)
def results(request, spark):
    """Yield the dataset name, its directory and futures for the selected queries' results."""
    data_dir = str(request.getfixturevalue(f"{request.param}_dir"))

    def run_query(name):
        result = QUERIES[name](spark, data_dir)
        return result.toArrow(), executed_plan(result)

    with temporary_settings(spark, SETTINGS[request.param]):
        with computed_ahead(request, "name", run_query) as futures:
            yield request.param, data_dir, futures


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_and_matches_reference_sql(name, results):
    dataset, data_dir, futures = results
    result, plan = futures[name].result()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    assert result.num_rows > 0 or dataset == "empty"
    if name in PARTIAL_SQL:
        expected = run_sql(data_dir, PARTIAL_SQL[name])
        assert_same_rows(result.select(expected.column_names), expected)
    elif name not in WITHOUT_SQL:
        sql = getattr(import_module(f"{QUERIES[name].__module__}_sql"), name.upper())
        assert_same_rows(result, run_sql(data_dir, sql))
