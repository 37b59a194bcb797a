from datetime import timedelta
from decimal import Decimal

from stockwright.operators import suppliers
from stockwright.plans.suppliers import supplier_scorecard_report, supplier_scoring_job
from stockwright.sql_access import register_sql
from tests.rows import TODAY, collect_by_key, values


def delivery(rating, days_late, qty_delivered, qty_rejected, **overrides):
    quantities = {"qty_delivered": qty_delivered, "qty_rejected": qty_rejected}
    promised_date = TODAY - timedelta(days_late)
    return {
        "quality_rating": rating,
        "promised_date": promised_date,
        **quantities,
        **overrides,
    }


def test_suppliers_are_sorted_by_weighted_score(spark, warehouse_with):
    deliveries = [
        delivery(3.5, 2, 560, 42),
        delivery(5, 0, 0, 0),
        delivery(5, -3, 10, 0, supplier_id="S2"),
        delivery(None, 0, 10, 0, supplier_id="S3"),
    ]
    data_dir = warehouse_with(
        suppliers=[{}] * 4, supplier_performance=deliveries
    ).root.path
    scores = (
        supplier_scoring_job(spark, data_dir)
        .select("supplier_id", "avg_score")
        .collect()
    )
    assert scores == [("S2", 100), ("S1", Decimal("79.75")), ("S3", None)]
    assert values(supplier_scoring_job(spark, data_dir, "S1"), "supplier_id") == ["S1"]


def test_average_score_rounds_half_up_with_repeating_decimals(table):
    # Three acceptance rates of 2/7 and one of 1/7 sum to exactly 1; the five scores sum to 385.025.
    repeating_rate_rows = [delivery(5, 0, 7, rejected) for rejected in (5, 5, 5, 6)]
    deliveries = table(
        "supplier_performance", [*repeating_rate_rows, delivery(5, 0, 1200, 999)]
    )
    scores = suppliers.compute_supplier_scores(deliveries, table("suppliers", [{}]))
    assert values(scores, "avg_score") == [Decimal("77.01")]


def test_zero_quantity_delivery_is_handled_differently_per_metric(table):
    deliveries = table(
        "supplier_performance", [delivery(5, 0, 10, 0), delivery(1, 9, 0, 0)]
    )
    suppliers_df = table("suppliers", [{}])
    assert values(
        suppliers.compute_supplier_scores(deliveries, suppliers_df), "avg_score"
    ) == [100]
    ratings = suppliers.supplier_ratings(deliveries, "Jan-25")
    assert values(ratings, "overall_rating", "month_rating") == [
        (Decimal("1.85"), None)
    ]
    assert values(
        suppliers.score_deliveries(deliveries, suppliers_df), "quality_score"
    ) == [0, 100]


def test_supplier_rating_sql_function_accepts_multiple_month_formats(
    spark, warehouse_with
):
    deliveries = [
        delivery(4, 0, 10, 0, performance_month="06/2025"),
        delivery(3, 1, 10, 5, performance_month="Jun-25"),
        delivery(2, 1, 10, 0, performance_month="Q2-25"),
    ]
    register_sql(warehouse_with(suppliers=[{}, {}], supplier_performance=deliveries))
    call_args = [
        "'S1'",
        "'S1', '2025-06'",
        "'S1', 'Jun-25'",
        "'S1', '06/2025'",
        "'S1', 'May-25'",
    ]
    result = spark.sql(
        "SELECT " + ", ".join(f"supplier_rating({args})" for args in call_args)
    )
    overall, june = Decimal("1.77"), Decimal("2.05")
    assert tuple(result.first()) == (overall, june, june, june, None)
    per_row = spark.sql(
        "SELECT supplier_id, supplier_rating(supplier_id) AS r FROM suppliers"
    )
    assert collect_by_key(per_row, "supplier_id", "r") == {"S1": overall, "S2": None}


def test_scorecard_counts_distinct_orders_and_filters_before_grouping(
    spark, warehouse_with
):
    deliveries = [
        delivery(4, 0, 10, 1, performance_month="May-25"),
        delivery(2, 1, 30, None, performance_month="06/2025"),
    ]
    data_dir = warehouse_with(suppliers=[{}], supplier_performance=deliveries).root.path

    def get_totals(**filters):
        report = supplier_scorecard_report(spark, data_dir, **filters).filter(
            "level = 'supplier'"
        )
        return values(
            report, "avg_rating", "avg_on_time_score", "rejection_pct", "total_orders"
        )

    assert get_totals() == [(3, 50, 2.5, 1)]
    assert get_totals(months=["2025-06"], countries=["Northland"]) == [(2, 0, None, 1)]
    assert get_totals(countries=["northland"]) == []
