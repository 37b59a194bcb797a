"""Tests that the trained models outperform their baselines on holdout data and are reproducible."""

from collections import defaultdict
from datetime import date, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from stockwright.models import keying_errors, segments
from stockwright.models.late_orders import LateOrderModel, was_late
from stockwright.models.stock_policy import (
    StockPolicyConfig,
    with_stock_costs,
    recommend_levels,
)
from stockwright.models.trend import forecast_trend
from stockwright.models.weekly_demand import WeeklyDemandModel, weekly_issues
from stockwright.operators import demand
from stockwright.plans import forecasts
from stockwright.schemas import PRODUCT_LOCATION_KEY
from stockwright.sources.warehouse import Warehouse
from tests.comparison import assert_same_rows, run_sql
from tests.rows import NOON, TODAY, collect_by_key, values

LEVELS = ("reorder_level", "max_stock_level")


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return Warehouse(spark, sample_dir)


def test_trend_extrapolates_linearly_and_clips_at_zero(table):
    declining_issues = [
        {"quantity": 10 + days_ago, "transaction_date": NOON - timedelta(days_ago)}
        for days_ago in range(-3, 100)
    ]
    forecast_df = forecast_trend(
        table("products", [{}]),
        table("inventory_transactions", declining_issues),
        TODAY,
    )
    assert collect_by_key(forecast_df, "forecast_date", "forecast_qty") == {
        TODAY + timedelta(days_ahead): max(10 - days_ahead, 0)
        for days_ahead in range(1, 31)
    }


@pytest.fixture(scope="module")
def weekly_forecast(spark, sample_dir):
    return forecasts.weekly_demand_model(spark, sample_dir)


def test_weekly_forecast_beats_naive_baseline(weekly_forecast, sample, sample_dir):
    weekly_totals = run_sql(
        sample_dir,
        """SELECT product_id, date_trunc('week', transaction_date)::DATE AS monday,
            coalesce(sum(abs(quantity)), 0)::BIGINT AS units
        FROM (SELECT DISTINCT * FROM inventory_transactions)
        WHERE transaction_type = 'ISSUE' GROUP BY ALL""",
    ).to_pylist()
    actuals = defaultdict(
        int, {(row["product_id"], row["monday"]): row["units"] for row in weekly_totals}
    )

    rows = weekly_forecast.collect()
    assert len(rows) == 4 * sample["products"].count()
    assert all(
        row.actual_qty == actuals[row[:2]] and row.forecast_qty >= 0 for row in rows
    )
    model_error = sum(abs(row.forecast_qty - row.actual_qty) for row in rows)
    baseline_error = sum(
        abs(actuals[row.product_id, date(2025, 7, 28)] - row.actual_qty) for row in rows
    )
    assert model_error < 0.9 * baseline_error


def test_weekly_forecast_is_independent_of_future_data_and_partitioning(
    weekly_forecast, sample
):
    cutoff = date(2025, 8, 4)
    products_df = sample["products"].repartition(3)
    history_df = sample["inventory_transactions"].where(
        col("transaction_date") < cutoff
    )
    weekly_df = weekly_issues(history_df.repartition(5))
    forecast_df = WeeklyDemandModel.fit(products_df, weekly_df, cutoff).forecast(
        products_df, weekly_df, cutoff
    )
    assert_same_rows(forecast_df, weekly_forecast.drop("actual_qty"))


@pytest.fixture(scope="module")
def lateness(spark, sample_dir):
    return forecasts.late_order_model(spark, sample_dir)


def test_late_probabilities_beat_constant_baseline(lateness):
    scored_pdf = lateness.toPandas()
    assert scored_pdf.late_probability.between(0, 1).all()
    labelled_pdf = scored_pdf.dropna()
    labels = labelled_pdf.was_late.astype(float)
    assert len(labelled_pdf) >= 200
    assert ((labelled_pdf.late_probability - labels) ** 2).mean() < 0.85 * labels.var(
        ddof=0
    )


def test_late_order_model_has_no_label_leakage(lateness, sample):
    cutoff = date(2025, 6, 1)
    is_outcome_known = (col("order_date") < cutoff) & (col("actual_date") < cutoff)
    orders_df = sample["purchase_orders"].repartition(5)
    masked_df = orders_df.withColumns(
        {
            "actual_date": when(is_outcome_known, col("actual_date")),
            "order_status": when(is_outcome_known, col("order_status")).otherwise(
                "PENDING"
            ),
        }
    )
    feature_tables = sample["po_line_items"], sample["suppliers"]
    model = LateOrderModel.fit(masked_df, *feature_tables, cutoff)
    scored_df = model.score(
        masked_df.where(col("order_date") >= cutoff), *feature_tables
    )
    assert_same_rows(
        scored_df.select("po_number", "late_probability"), lateness.drop("was_late")
    )


def test_late_label_is_null_for_undelivered_orders(table):
    orders = [
        {"actual_date": TODAY},
        {"actual_date": TODAY + timedelta(1)},
        {"actual_date": None},
        {"actual_date": TODAY + timedelta(1), "order_status": "PENDING"},
    ]
    labelled_df = table("purchase_orders", orders).withColumn("was_late", was_late())
    assert [label for _, label in values(labelled_df, "po_number", "was_late")] == [
        False,
        True,
        None,
        None,
    ]


def test_late_probability_defaults_to_half_without_history(table):
    tables = (
        table("purchase_orders", [{}]),
        table("po_line_items", []),
        table("suppliers", []),
    )
    assert values(
        LateOrderModel.fit(*tables, TODAY).score(*tables), "late_probability"
    ) == [0.5]


def test_supplier_features_use_only_rated_deliveries_with_positive_quantity(table):
    late_fields = {"delivery_date": TODAY + timedelta(1)}
    deliveries = [
        {"quality_rating": 5, "qty_delivered": 10, "qty_rejected": 1},
        {
            "quality_rating": 4,
            "qty_delivered": 30,
            "delivery_date": TODAY - timedelta(1),
        },
        {"quality_rating": 3, "qty_delivered": 20, "qty_rejected": 0},
        {"quality_rating": 2, "qty_delivered": 40, "qty_rejected": 7, **late_fields},
        {
            "quality_rating": None,
            "qty_delivered": 50,
            "qty_rejected": 50,
            **late_fields,
        },
        {"quality_rating": 1, "qty_delivered": 0, **late_fields},
        {"quality_rating": 1, "qty_delivered": 5, "supplier_id": "unknown"},
    ]
    features_df = segments.compute_supplier_features(
        table("supplier_performance", deliveries), table("suppliers", [{}])
    )
    assert values(features_df, *segments.FEATURE_COLUMNS) == [(0.75, 3.5, 0.08)]


def test_segments_are_compact_ordered_and_reproducible(spark, sample, sample_dir):
    segments_df = forecasts.supplier_segments(spark, sample_dir)
    suppliers_pdf = segments_df.toPandas()
    points = suppliers_pdf[segments.FEATURE_COLUMNS] / suppliers_pdf[
        segments.FEATURE_COLUMNS
    ].std(ddof=0)
    centroids = points.groupby(suppliers_pdf.segment).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    within_cluster_sq_distances = sq_distances[
        np.arange(len(points)), suppliers_pdf.segment
    ]

    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.avg_rating.is_monotonic_decreasing
    )
    assert (sq_distances.argmin(axis=1) == suppliers_pdf.segment).mean() >= 0.99
    assert (
        within_cluster_sq_distances.sum()
        <= 0.4 * ((points - points.mean()) ** 2).to_numpy().sum()
    )
    shuffled_df = sample["supplier_performance"].repartition(7)
    features_df = segments.compute_supplier_features(
        shuffled_df, sample["suppliers"]
    ).repartition(3)
    assert_same_rows(segments.segment_suppliers(features_df), segments_df)


@pytest.mark.parametrize(
    ("ratings", "expected"), [([4, 4], [0, 0]), ([2, 5, 2], [1, 0, 1])]
)
def test_segmentation_handles_fewer_distinct_points_than_clusters(
    table, ratings, expected
):
    deliveries = [
        {"supplier_id": f"S{number}", "quality_rating": rating, "qty_delivered": 10}
        for number, rating in enumerate(ratings, start=1)
    ]
    features_df = segments.compute_supplier_features(
        table("supplier_performance", deliveries), table("suppliers", [{}] * 3)
    )
    assignments = values(
        segments.segment_suppliers(features_df), "supplier_id", "segment"
    )
    assert [segment for _, segment in assignments] == expected


def test_detects_injected_keying_errors_without_false_positives(table):
    rng = Random(2)
    normal_rows = [
        {
            "product_id": product_id,
            "quantity": -round(median_qty * rng.lognormvariate(0, 0.35)),
        }
        for product_id, median_qty in (("P1", 12), ("P2", 900))
        for _ in range(400)
    ]
    injected_errors = {
        "zeros": {"quantity": -1200},
        "doubled": {"quantity": 1313, "transaction_type": "RECEIPT"},
        "dropped": {"quantity": -9, "product_id": "P2"},
        "refused anyway": {"quantity": -120_000},
    }
    receipts = [{"transaction_type": "RECEIPT", "quantity": 120 + n} for n in range(20)]
    edge_cases = [
        {"quantity": None},
        {"quantity": 0},
        {"product_id": None, "quantity": 9999},
    ]
    error_rows = [
        {"transaction_id": name, "unit_cost": 2, **row}
        for name, row in injected_errors.items()
    ]
    movements_df = table(
        "inventory_transactions", normal_rows + receipts + edge_cases + error_rows * 2
    )
    stock_rows = [{"product_id": f"P{n}", "current_stock": 10_000} for n in (1, 2)]

    outliers_df = keying_errors.find_quantity_outliers(
        movements_df,
        table("inventory_master", stock_rows),
        keying_errors.build_quantity_profiles(movements_df),
    )
    assert collect_by_key(outliers_df, "transaction_id", "likely_slip") == {
        "zeros": "extra zero",
        "doubled": "repeated digits",
        "dropped": "dropped digit",
    }
    metrics = collect_by_key(
        outliers_df, "transaction_id", "usual_quantity", "value_at_stake"
    )
    assert metrics["zeros"] == (12, 2376)


@pytest.mark.parametrize("sizes", [[5000], [25, 5000]])
def test_detects_outlier_for_product_with_sparse_history(table, sizes):
    rng = Random(3)
    normal_rows = [
        {"quantity": round(20 * rng.lognormvariate(0, 0.6))} for _ in range(300)
    ]
    sparse_product_rows = [{"product_id": "P2", "quantity": units} for units in sizes]
    movements_df = table("inventory_transactions", normal_rows + sparse_product_rows)
    stock_df = table("inventory_master", [{"product_id": "P2"}])
    profiles_df = keying_errors.build_quantity_profiles(movements_df)
    outliers_df = keying_errors.find_quantity_outliers(
        movements_df, stock_df, profiles_df
    )
    assert values(outliers_df, "quantity", "movements_seen") == [(5000, len(sizes))]


def test_receipts_matching_ordered_quantity_are_rarely_flagged(spark, sample_dir):
    warehouse = Warehouse(spark, sample_dir.with_name("sf0.1"))
    lines_df = warehouse["po_line_items"].withColumnRenamed("po_number", "reference_no")
    matched_receipts_df = warehouse["inventory_transactions"].join(
        lines_df, ["reference_no", "product_id", "quantity"]
    )
    flagged_ids = set(
        values(
            forecasts.unusual_movement_detection(spark, warehouse.root.path),
            "transaction_id",
        )
    )
    false_positives = flagged_ids & set(values(matched_receipts_df, "transaction_id"))
    assert len(flagged_ids) > 50 and len(false_positives) <= 0.03 * len(flagged_ids)


def replay_policy(reorder_levels, max_levels, lead_days, daily_demand):
    """Simulate a min/max inventory policy; return units fulfilled and mean on-hand stock per row."""
    num_rows, num_days = daily_demand.shape
    on_hand = np.ceil((reorder_levels + max_levels) / 2)
    inventory_position = on_hand.copy()
    fulfilled = np.zeros(num_rows)
    avg_on_hand = np.zeros(num_rows)
    scheduled_receipts = np.zeros((num_rows, num_days + lead_days.max() + 1))
    for day in range(num_days):
        on_hand += scheduled_receipts[:, day]
        fulfilled += np.clip(on_hand, 0, daily_demand[:, day])
        on_hand -= daily_demand[:, day]
        inventory_position -= daily_demand[:, day]
        order_qty = np.where(
            inventory_position <= reorder_levels, max_levels - inventory_position, 0
        )
        scheduled_receipts[np.arange(num_rows), day + lead_days] += order_qty
        inventory_position += order_qty
        avg_on_hand += np.maximum(on_hand, 0) / num_days
    return fulfilled, avg_on_hand


def test_recommended_levels_maintain_fill_rate_and_reduce_stock_value_on_holdout(
    spark, sample_dir
):
    # The default policy config was tuned on demand up to this date.
    as_of, holdout_days = date(2025, 5, 31), 92
    warehouse = Warehouse(spark, sample_dir.with_name("sf0.1"))
    inventory_df = warehouse["inventory_master"]
    movements_df = warehouse["inventory_transactions"]
    orders_df = warehouse["purchase_orders"]
    lines_df = warehouse["po_line_items"]
    stock_df = with_stock_costs(
        inventory_df,
        warehouse["products"],
        warehouse["locations"],
        warehouse["location_costs"],
    )
    recommendations_df = recommend_levels(
        stock_df, movements_df, orders_df, lines_df, as_of
    )
    assert recommendations_df.count() == inventory_df.count()
    costs_df = inventory_df.select(
        *PRODUCT_LOCATION_KEY, col("unit_cost").cast("double")
    )
    policy_pdf = (
        demand.with_lead_time(
            recommendations_df.join(costs_df, PRODUCT_LOCATION_KEY),
            demand.compute_lead_time_stats(orders_df, lines_df),
        )
        .where("unit_cost > 0 AND max_stock_level > reorder_level")
        .toPandas()
    )
    index_by_key = {
        key: index
        for index, key in enumerate(zip(policy_pdf.product_id, policy_pdf.location_id))
    }
    holdout_demand = np.zeros((len(policy_pdf), holdout_days))
    for row in demand.daily_demand(movements_df, TODAY, holdout_days - 1).collect():
        if row[:2] in index_by_key and row.demand_date <= TODAY:
            holdout_demand[
                index_by_key[row[:2]], (row.demand_date - as_of).days - 1
            ] = row.qty_out

    def evaluate_policy(prefix, daily_demand=holdout_demand):
        levels = (policy_pdf[f"{prefix}{level}"].to_numpy(float) for level in LEVELS)
        fulfilled, avg_on_hand = replay_policy(
            *levels, policy_pdf.lead_time.clip(1).round().to_numpy(int), daily_demand
        )
        return fulfilled.sum() / daily_demand.sum(), avg_on_hand @ policy_pdf.unit_cost

    (fill_rate, stock_value), (new_fill_rate, new_stock_value) = evaluate_policy(
        ""
    ), evaluate_policy("new_")
    assert new_fill_rate >= fill_rate - 0.005
    assert new_stock_value <= 0.8 * stock_value
    trial_pdf = policy_pdf[policy_pdf.trial_demand > 0]
    reported_fill_rate = (
        trial_pdf.new_fill_rate @ trial_pdf.trial_demand / trial_pdf.trial_demand.sum()
    )
    simulated_fill_rate, _ = evaluate_policy(
        "new_", holdout_demand[:, : StockPolicyConfig().trial_days]
    )
    assert reported_fill_rate == pytest.approx(simulated_fill_rate, abs=0.005)


def test_high_cost_locations_hold_less_stock_and_slow_movers_use_pooled_demand(table):
    levels = {"safety_stock": 1, "reorder_level": 2, "max_stock_level": 3}
    costs = {"L1": 1, "L2": 100, "L3": 1, "L4": 1, "L5": 1, "L6": 1}
    stock_rows = [
        {"location_id": location_id, "unit_cost": cost, **levels}
        for location_id, cost in costs.items()
    ]
    issues = [
        {
            "location_id": location_id,
            "quantity": 10,
            "transaction_date": NOON - timedelta(days_ago),
        }
        for location_id, num_days in (("L1", 150), ("L2", 150), ("L3", 2), ("L6", 150))
        for days_ago in range(num_days)
    ]
    stock_df = with_stock_costs(
        table("inventory_master", [*stock_rows, {"product_id": "unknown", **levels}]),
        table("products", [{}]),
        table("locations", [{}, {}, {}, {"active_status": "N"}, {}, {}]),
        table(
            "location_costs",
            [{"location_id": "L6", "order_cost": 0, "carrying_rate": 0.25}],
        ),
    )
    order_tables = table("purchase_orders", []), table("po_line_items", [])
    config = StockPolicyConfig(planned_fill_rate=0.99)
    recommendations_df = recommend_levels(
        stock_df, table("inventory_transactions", issues), *order_tables, TODAY, config
    )
    (
        low_cost,
        high_cost,
        slow_mover,
        inactive,
        no_demand,
        zero_order_cost,
        missing_cost,
    ) = recommendations_df.orderBy(*PRODUCT_LOCATION_KEY).collect()
    assert low_cost.new_safety_stock > high_cost.new_safety_stock > 0
    assert zero_order_cost.new_max_stock_level < low_cost.new_max_stock_level
    assert (low_cost.trial_demand, low_cost.new_fill_rate) == (
        600,
        1,
    ) and low_cost.fill_rate < 0.01
    assert (
        low_cost.new_reorder_level
        > slow_mover.new_reorder_level
        > no_demand.new_reorder_level
        > 0
    )
    assert (slow_mover.basis, no_demand.basis) == (
        "optimized",
        "pooled",
    ) and no_demand.new_carrying_cost > 0
    assert (inactive.basis, inactive.new_max_stock_level) == ("run_down", 0)
    assert (missing_cost.basis, missing_cost.new_reorder_level) == ("no_cost", 2)
