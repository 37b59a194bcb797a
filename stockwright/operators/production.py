"""Plant production output, based on receipts from work orders rather than purchase orders."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when

from stockwright.functions.amounts import MONEY_TYPE, total, calculate_value
from stockwright.functions.dates import format_month
from stockwright.functions.logic import all_not_null
from stockwright.functions.stock import has_movement_type
from stockwright.operators.keyed import rebalance
from stockwright.operators.postings import judge_transactions

NOT_POSITIVE = "NOT_POSITIVE"


def validate_production_receipts(
    transactions: DataFrame,
    inventory: DataFrame,
    locations: DataFrame,
    orders: DataFrame,
) -> DataFrame:
    """Return deduplicated production receipts with a ``reject_reason`` (null if valid).

    A valid receipt passes the stock posting checks and has a positive quantity.
    """
    plants = locations.filter(col("location_type") == "PLANT")
    po_references = orders.select(col("po_number").alias("reference_no"))
    receipts = (
        transactions.filter(has_movement_type("RECEIPT") & all_not_null("reference_no"))
        .join(plants, "location_id", "left_semi")
        .join(po_references, "reference_no", "left_anti")
    )
    reject_reason = coalesce("error_reason", when(col("quantity") <= 0, NOT_POSITIVE))
    validated = judge_transactions(rebalance(receipts).distinct(), inventory)
    return validated.select(*transactions.columns, reject_reason.alias("reject_reason"))


def compute_daily_output(receipts: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate validated receipts by plant and day, with month-to-date capacity utilization.

    Receipts with a null date are grouped into one row per plant, with null month-to-date metrics.
    """
    is_valid = col("reject_reason").isNull()
    daily_output = receipts.groupBy(
        "location_id", col("transaction_date").cast("date").alias("output_date")
    ).agg(
        count_if(is_valid).alias("good_receipts"),
        count_if(~is_valid).alias("rejected_receipts"),
        total(when(is_valid, col("quantity"))).alias("units"),
        total(when(is_valid, calculate_value("quantity")))
        .cast(MONEY_TYPE)
        .alias("output_value"),
    )
    month_window = Window.partitionBy(
        "location_id", format_month(col("output_date"))
    ).orderBy("output_date")
    capacity_share = when(col("capacity") > 0, col("month_units") / col("capacity"))
    return (
        daily_output.withColumn(
            "month_units",
            when(all_not_null("output_date"), F.sum("units").over(month_window)),
        )
        .join(locations.select("location_id", "capacity"), "location_id")
        .withColumn("capacity_share", capacity_share)
        .drop("capacity")
    )
