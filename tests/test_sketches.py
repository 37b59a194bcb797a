"""Check that approximate queries match exact results within their error bounds."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, date_sub, lit, when

from stockwright.operators import sketches
from stockwright.plans.ledger import approx_busiest_products
from stockwright.plans.purchasing import approx_lead_time_percentiles
from stockwright.plans.suppliers import approx_distinct_orders
from tests.comparison import run_sql
from tests.rows import TODAY, collect_by_key


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return str(request.getfixturevalue(request.param))


def exact(data_dir, sql):
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def test_lead_time_percentiles_are_within_rank_error(spark, folder):
    groups = defaultdict(list)
    for category, country, days in exact(
        folder,
        """SELECT category, country, actual_date - order_date
        FROM po_line_items JOIN purchase_orders USING (po_number)
        JOIN products USING (product_id) JOIN suppliers USING (supplier_id)
        WHERE order_status = 'DELIVERED' AND actual_date IS NOT NULL""",
    ):
        groups[category, country].append(days)

    result = approx_lead_time_percentiles(spark, folder).collect()
    assert len(result) == len(groups)
    for row in result:
        days = groups[row.category, row.country]
        assert row.line_count == len(days)
        for name, quantile in sketches.PERCENTILES.items():
            assert row[name] in days
            assert sum(value <= row[name] for value in days) >= (
                quantile - 0.001
            ) * len(days)
            assert sum(value < row[name] for value in days) <= (quantile + 0.001) * len(
                days
            )


def test_distinct_order_rollup_does_not_double_count(spark, folder):
    groups = defaultdict(list)
    for country, month, order in exact(
        folder,
        """SELECT country, strftime(delivery_date, '%Y-%m'), po_number
        FROM supplier_performance JOIN suppliers USING (supplier_id)""",
    ):
        groups["country_month", country, month].append(order)
        groups["country", country, None].append(order)
        groups["month", None, month].append(order)
        groups["total", None, None].append(order)

    result = approx_distinct_orders(spark, folder).collect()
    assert len(result) == len(groups)
    for row in result:
        orders = groups[row.level, row.country, row.month]
        assert row.deliveries == len(orders)
        assert row.approx_orders == pytest.approx(len(set(orders)), rel=0.03)


def test_distinct_order_estimate_is_accurate_at_high_cardinality(spark, table):
    deliveries = spark.range(600_000).select(
        lit("S1").alias("supplier_id"),
        (col("id") % 250_000).cast("string").alias("po_number"),
        date_sub(lit(TODAY), (col("id") % 91).cast("int")).alias("delivery_date"),
    )
    sketches_df = sketches.order_sketches(deliveries, table("suppliers", [{}]))
    total = (
        sketches.estimate_distinct_orders(sketches_df).filter("level = 'total'").first()
    )
    assert total.approx_orders == pytest.approx(250_000, rel=0.03)


def test_finds_all_frequent_products(spark, folder):
    pairs = exact(
        folder,
        """SELECT location_id, product_id FROM (SELECT DISTINCT * FROM inventory_transactions)
        WHERE location_id IS NOT NULL AND product_id IS NOT NULL""",
    )
    counts = Counter(pairs)
    totals = Counter(location for location, _ in pairs)
    actual = {row[:2]: row for row in approx_busiest_products(spark, folder).collect()}
    assert {
        pair for pair in counts if counts[pair] >= 0.005 * totals[pair[0]]
    } <= actual.keys()
    for pair, row in actual.items():
        assert row.location_movements == totals[pair[0]]
        assert counts[pair] >= 0.004 * row.location_movements
        assert (
            abs(row.approx_movements - counts[pair]) <= 0.001 * row.location_movements
        )


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    bucket, num_rows = col("id") % 1000, 400_000
    product = (
        when(bucket < 333, "third")
        .when(bucket < 338, "just enough")
        .when(bucket < 342, "too rare")
        .otherwise(col("id").cast("string"))
    )
    movements = spark.range(num_rows).select(
        col("id").alias("transaction_id"),
        product.alias("product_id"),
        lit("L1").alias("location_id"),
    )
    actual = collect_by_key(
        sketches.find_frequent_products(movements), "product_id", "approx_movements"
    )
    expected = {"third": 0.333 * num_rows, "just enough": 0.005 * num_rows}
    assert actual == pytest.approx(expected, abs=sketches.COUNT_ERROR * num_rows)
