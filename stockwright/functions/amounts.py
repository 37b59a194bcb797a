"""Exact decimal arithmetic for monetary amounts and for scores rounded before comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide

MONEY_TYPE = "decimal(38,2)"
SCORE_TYPE = "decimal(18,2)"


def calculate_value(
    quantity: Column | str, unit_cost: Column | str = "unit_cost"
) -> Column:
    """Return the exact product of quantity and unit cost, or null if either is null."""
    quantity, unit_cost = (
        F.col(col) if isinstance(col, str) else col for col in (quantity, unit_cost)
    )
    return (quantity * unit_cost).cast(MONEY_TYPE)


def or_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def total(values: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return or_zero(F.sum(values))


def precise_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide a decimal by an integer to 18 decimal places. Division by zero returns null."""
    return try_divide(
        numerator.cast("decimal(38,18)"), denominator.cast("decimal(19,0)")
    )


def precise_mean(values: Column) -> Column:
    """Return the mean to 18 decimal places; ``avg`` only increases the input scale by four."""
    return precise_ratio(F.sum(values), count(values))


def round_score(score: Column) -> Column:
    """Round a score built from precise ratios to two decimal places, using half-up rounding.

    Repeating decimals such as thirds can sum to just below an exact tie. Rounding to 13 places
    first removes that error, so the tie rounds up as it would in exact arithmetic.
    """
    return F.round(F.round(score, 13), 2).cast(SCORE_TYPE)
