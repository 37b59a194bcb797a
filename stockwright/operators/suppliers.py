"""Supplier performance metrics: weighted score, rating and scorecard.

Each handles a delivery with no units differently: its weighted score is null, it is excluded from
only the acceptance component of the rating, and it scores 0 for quality on the scorecard.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    grouping_id,
    lit,
    try_divide,
    when,
)

from stockwright.functions import scoring
from stockwright.functions.amounts import precise_mean, round_score
from stockwright.functions.dates import booking_month, month_index, named_month
from stockwright.operators.keyed import top_per_group, union_all
from stockwright.operators.reports import FilterValues, filter_by_values

# Supplier rating weights: mean quality rating, on-time rate, mean acceptance rate.
RATING_WEIGHTS = (Decimal("0.5"), Decimal("0.3"), Decimal("0.2"))


def compute_supplier_scores(
    deliveries: DataFrame, suppliers: DataFrame, supplier_id: str | None = None
) -> DataFrame:
    """Compute ``deliveries``, ``avg_score`` and ``category`` per known supplier with deliveries."""
    if supplier_id is not None:
        suppliers = suppliers.filter(col("supplier_id") == supplier_id)
    scores = (
        deliveries.select("supplier_id", scoring.weighted_score().alias("score"))
        .groupBy("supplier_id")
        .agg(
            count("*").alias("deliveries"),
            round_score(precise_mean(col("score"))).alias("avg_score"),
        )
    )
    scored_suppliers = suppliers.join(scores, "supplier_id")
    return scored_suppliers.withColumn(
        "category", scoring.classify_tier(col("avg_score"))
    )


def compare_scores(
    before: DataFrame, after: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Compare each supplier's score and tier between two versions of the delivery history."""

    def compute_suffixed_scores(deliveries: DataFrame, suffix: str) -> DataFrame:
        scored_suppliers = compute_supplier_scores(deliveries, suppliers)
        return scored_suppliers.select("supplier_id", "deliveries", "avg_score").toDF(
            "supplier_id", f"deliveries_{suffix}", f"score_{suffix}"
        )

    tier_changed = scoring.classify_tier(col("score_before")) != scoring.classify_tier(
        col("score_after")
    )
    return (
        compute_suffixed_scores(after, "after")
        .join(compute_suffixed_scores(before, "before"), "supplier_id", "left")
        .fillna({"deliveries_before": 0})
        .select(
            "supplier_id",
            "deliveries_before",
            "deliveries_after",
            "score_before",
            "score_after",
            tier_changed.alias("category_changed"),
        )
    )


def get_top_and_bottom_suppliers(scores: DataFrame, n: int = 5) -> DataFrame:
    """Return the top and bottom ``n`` rows of ``compute_supplier_scores`` output per country."""
    score = col("avg_score")
    candidates = scores.filter(score.isNotNull()).withColumn(
        "side", explode(lit(["best", "worst"]))
    )
    sort_key = when(col("side") == "best", -score).otherwise(score)
    ranked = top_per_group(
        candidates, ["country", "side"], [sort_key, "supplier_id"], n
    )
    return ranked.select(
        "country", "side", "position", "supplier_id", "supplier_name", score
    )


def compute_rating_components(deliveries: DataFrame) -> DataFrame:
    """Return the supplier rating components and booking month of each delivery."""
    return deliveries.select(
        "supplier_id",
        booking_month(col("performance_month")).alias("month"),
        "quality_rating",
        scoring.is_on_time().cast("int").alias("on_time"),
        scoring.acceptance().alias("acceptance"),
    )


def rating(condition: Column | None = None) -> Column:
    """Aggregate ``compute_rating_components`` output into a weighted rating of at most 3.

    If ``condition`` is given, only matching rows are included. The rating is null if any of the
    three components has no non-null values.
    """
    components = map(col, ("quality_rating", "on_time", "acceptance"))
    if condition is not None:
        components = (when(condition, component) for component in components)
    quality, on_time, acceptance = (
        precise_mean(component) * lit(weight)
        for component, weight in zip(components, RATING_WEIGHTS)
    )
    return round_score(quality + on_time + acceptance)


def supplier_ratings(deliveries: DataFrame, month: str) -> DataFrame:
    """Rate each supplier with deliveries, overall and for ``month`` (in any supported format)."""
    in_month = col("month") == booking_month(lit(month))
    return (
        compute_rating_components(deliveries)
        .groupBy("supplier_id")
        .agg(rating().alias("overall_rating"), rating(in_month).alias("month_rating"))
    )


def score_deliveries(
    deliveries: DataFrame,
    suppliers: DataFrame,
    months: FilterValues = None,
    countries: FilterValues = None,
) -> DataFrame:
    """Return deliveries from known suppliers with their scorecard metrics and booking ``month``.

    Optionally filter by ``months`` (``yyyy-MM``) and ``countries``.
    """
    filtered_suppliers = filter_by_values(suppliers, country=countries).select(
        "supplier_id", "supplier_name", "supplier_type", "country"
    )
    scored_deliveries = deliveries.withColumns(
        {
            "month": booking_month(col("performance_month")),
            "quality_score": scoring.quality_score(),
            "on_time_score": scoring.on_time_score(),
            "rating_band": scoring.rating_band(col("quality_rating")),
        }
    )
    return filter_by_values(scored_deliveries, month=months).join(
        filtered_suppliers, "supplier_id"
    )


def mean_rating() -> Column:
    """Return the mean quality rating, using an exact sum so it does not depend on row order."""
    return try_divide(F.sum("quality_rating").cast("double"), count("quality_rating"))


def build_scorecard(scored_deliveries: DataFrame) -> DataFrame:
    """Build quality, on-time, rejection and order metrics per delivery, month and supplier name.

    An order delivered across several months counts once per month and once in the supplier total.
    """
    group_keys = ["supplier_name", "supplier_type", "month", "country"]
    rejected = col("qty_rejected")
    delivered = col("qty_delivered")
    deliveries = scored_deliveries.select(
        lit("delivery").alias("level"),
        *group_keys,
        "performance_id",
        col("quality_rating").cast("double").alias("avg_rating"),
        col("quality_score").alias("avg_quality_score"),
        col("on_time_score").cast("double").alias("avg_on_time_score"),
        try_divide(100.0 * rejected, delivered).alias("rejection_pct"),
        lit(1).cast("bigint").alias("total_orders"),
    )
    summaries = scored_deliveries.groupingSets(
        [group_keys, group_keys[:1]], *group_keys
    ).agg(
        when(grouping_id() == 0, "month").otherwise("supplier").alias("level"),
        mean_rating().alias("avg_rating"),
        avg("quality_score").alias("avg_quality_score"),
        avg("on_time_score").alias("avg_on_time_score"),
        try_divide(100.0 * F.sum(rejected), F.sum(delivered)).alias("rejection_pct"),
        count_distinct("po_number").alias("total_orders"),
    )
    return union_all([deliveries, summaries])


def compute_average_quality(
    deliveries: DataFrame,
    suppliers: DataFrame,
    months: FilterValues = None,
    countries: FilterValues = None,
) -> DataFrame:
    """Compute the mean quality rating per known supplier, grouping by id rather than name."""
    with_month = deliveries.withColumn("month", booking_month(col("performance_month")))
    return (
        filter_by_values(with_month, month=months)
        .groupBy("supplier_id")
        .agg(
            count("quality_rating").alias("rated_deliveries"),
            mean_rating().alias("avg_rating"),
        )
        .join(
            filter_by_values(suppliers, country=countries), "supplier_id", "left_semi"
        )
    )


def compute_score_breakdown(scored_deliveries: DataFrame) -> DataFrame:
    """Sum quality and on-time scores by supplier name, with their shares of the combined total."""
    totals = scored_deliveries.groupBy("supplier_name").agg(
        F.sum("quality_score").alias("quality_total"),
        F.sum("on_time_score").alias("on_time_total"),
    )
    combined_total = col("quality_total") + col("on_time_total")
    # Negative quality scores can cancel out the total, leaving only floating-point error.
    divisor = when(F.round(combined_total, 9) != 0, combined_total)
    return totals.select(
        "*",
        (col("quality_total") / divisor).alias("quality_share"),
        (col("on_time_total") / divisor).alias("on_time_share"),
    )


def compute_monthly_trend(deliveries: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Compute monthly quality and on-time scores per known supplier, with month-over-month change."""
    monthly_scores = (
        deliveries.groupBy(
            "supplier_id", booking_month(col("performance_month")).alias("month")
        )
        .agg(
            count("*").alias("deliveries"),
            avg(scoring.quality_score()).alias("avg_quality"),
            avg(scoring.on_time_score()).alias("avg_on_time"),
        )
        .filter(col("month").isNotNull())
        .join(suppliers, "supplier_id", "left_semi")
    )
    supplier_window = Window.partitionBy("supplier_id").orderBy(
        month_index(col("month"))
    )

    def compute_change(metric: str) -> Column:
        return F.round(
            col(metric) - F.max(metric).over(supplier_window.rangeBetween(-1, -1)), 9
        )

    return monthly_scores.withColumns(
        {
            "quality_change": compute_change("avg_quality"),
            "on_time_change": compute_change("avg_on_time"),
        }
    )


def respell_months(deliveries: DataFrame) -> DataFrame:
    """Normalize booking months to the ``Jun-25`` format, keeping the original in ``old_month``.

    Unparseable values are left unchanged, with ``readable`` set to false.
    """
    original_month = col("old_month")
    normalized_month = named_month(booking_month(original_month))
    return deliveries.withColumn("old_month", col("performance_month")).withColumns(
        {
            "performance_month": coalesce(normalized_month, original_month),
            "readable": normalized_month.isNotNull(),
        }
    )
