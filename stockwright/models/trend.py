"""Daily demand forecasting by linear trend extrapolation."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
)

from stockwright.functions.amounts import or_zero, precise_ratio
from stockwright.functions.dates import in_last_days
from stockwright.functions.stock import demand_units, is_demand
from stockwright.operators.keyed import deduplicate_transactions


def forecast_trend(
    products: DataFrame,
    transactions: DataFrame,
    as_of: date,
    lookback_days: int = 90,
    horizon_days: int = 30,
) -> DataFrame:
    """Forecast each product's daily demand for ``horizon_days`` after ``as_of``, floored at 0.

    The trend is a least-squares fit over the last ``lookback_days``, counting days without demand
    as 0. Those days add nothing to the two sums that define the fit, so they need no rows.
    """

    def centred_offset(days_ahead: Column) -> Column:
        """Return the offset from the window's midpoint, doubled so that it is an integer."""
        return 2 * days_ahead + (lookback_days - 1)

    recent_demand = transactions.filter(
        is_demand() & in_last_days(col("transaction_date"), as_of, lookback_days)
    )
    offset = centred_offset(datediff(col("transaction_date").cast("date"), lit(as_of)))
    regression_sums = (
        deduplicate_transactions(
            recent_demand,
            "product_id",
            offset.alias("offset"),
            demand_units().alias("units"),
        )
        .groupBy("product_id")
        .agg(
            F.sum("units").alias("level"),
            F.sum(col("offset") * col("units")).alias("tilt"),
        )
    )
    sum_y, sum_xy = (or_zero(name).cast("decimal(19,0)") for name in ("level", "tilt"))
    variance_factor = lookback_days * lookback_days - 1
    prediction = precise_ratio(
        sum_y * variance_factor + 3 * sum_xy * centred_offset(col("ahead")),
        lit(lookback_days * variance_factor),
    )
    return (
        products.join(regression_sums, "product_id", "left")
        .withColumn("ahead", explode(sequence(lit(1), lit(horizon_days))))
        .select(
            "product_id",
            date_add(lit(as_of), col("ahead")).alias("forecast_date"),
            greatest(F.round(prediction, 9).cast("double"), lit(0.0)).alias(
                "forecast_qty"
            ),
        )
    )
