"""Per-delivery metrics, supplier tiers and rating bands."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, lit, when

from stockwright.functions.amounts import or_zero, precise_ratio
from stockwright.functions.logic import first_match

# Weights of the three delivery score components, each on a 0-100 scale.
QUALITY_WEIGHT = Decimal("0.4")
TIMELINESS_WEIGHT = Decimal("0.3")
ACCEPTANCE_WEIGHT = Decimal("0.3")
POINTS_PER_RATING_STEP = 20

# Maps maximum days late to timeliness points. Later deliveries score 0.
TIMELINESS_POINTS = {0: 100, 2: 80, 5: 50}

# Supplier tiers as (min score, max score, label). Scores in no range, such as 89.5, get POOR_TIER.
TIERS = (
    (90, 100, "Excellent supplier, priority for future orders"),
    (75, 89, "Good supplier, occasional checks needed"),
    (60, 74, "Average performance, needs improvement plan"),
)
POOR_TIER = "Poor performance, review supplier relationship"

# Rating bands as (min rating, max rating, label). Ratings from 4.5 to 4.9 have no band.
RATING_BANDS = (
    ("3.0", "3.4", "3 - 3.5"),
    ("3.5", "3.9", "3.5 - 4"),
    ("4.0", "4.4", "4 - 4.5"),
    ("5.0", "5.0", "5"),
)


def is_on_time() -> Column:
    return col("delivery_date") <= col("promised_date")


def on_time_score() -> Column:
    return when(is_on_time(), 100).otherwise(0)


def quality_score() -> Column:
    """Return the scorecard's percentage of accepted units, or 0 if nothing was delivered."""
    qty_delivered = col("qty_delivered")
    qty_accepted = qty_delivered - or_zero("qty_rejected")
    return when(qty_delivered > 0, 100.0 * qty_accepted / qty_delivered).otherwise(0.0)


def acceptance() -> Column:
    """Return the decimal acceptance rate, or null for a null quantity or zero delivered units."""
    return precise_ratio(
        col("qty_delivered") - col("qty_rejected"), col("qty_delivered")
    )


def weighted_score() -> Column:
    """Return a delivery's score out of 100, or null if its rating or acceptance rate is null."""
    days_late = datediff("delivery_date", "promised_date")
    timeliness_score = first_match(
        (
            (days_late <= max_days, points)
            for max_days, points in TIMELINESS_POINTS.items()
        ),
        0,
    )
    return (
        col("quality_rating") * lit(QUALITY_WEIGHT * POINTS_PER_RATING_STEP)
        + timeliness_score * lit(TIMELINESS_WEIGHT)
        + acceptance() * lit(ACCEPTANCE_WEIGHT * 100)
    )


def classify_tier(score: Column) -> Column:
    """Map a score to its supplier tier and recommendation. A null score maps to ``POOR_TIER``."""
    return first_match(
        ((score.between(low, high), label) for low, high, label in TIERS), POOR_TIER
    )


def rating_band(rating: Column) -> Column:
    """Map a quality rating to its band, or null if no band matches."""
    return first_match(
        (rating.between(Decimal(low), Decimal(high)), label)
        for low, high, label in RATING_BANDS
    )
