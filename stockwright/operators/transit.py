"""Match outbound and inbound transfer legs to find stock that is lost or delayed in transit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, make_dt_interval, struct, when

from stockwright.functions.amounts import or_zero
from stockwright.functions.dates import format_month
from stockwright.functions.logic import all_not_null
from stockwright.functions.stock import has_movement_type
from stockwright.operators.keyed import rebalance
from stockwright.operators.ordering import range_partition_and_sort

MAX_TRANSIT_HOURS = 168

# Both legs of a transfer share the product and the transfer note's reference number.
TRANSFER_NOTE_KEY = ["product_id", "reference_no"]


def _is_outbound() -> Column:
    return col("quantity") < 0


def _hours_interval(hours: int) -> Column:
    return make_dt_interval(hours=lit(hours))


def transfer_legs(transactions: DataFrame) -> DataFrame:
    """Return the transactions that are valid transfer legs."""
    is_valid_leg = (
        has_movement_type("TRANSFER")
        & all_not_null(*TRANSFER_NOTE_KEY, "transaction_date")
        & (col("quantity") != 0)
    )
    return transactions.filter(is_valid_leg).select(
        "transaction_id", *TRANSFER_NOTE_KEY, "quantity", "transaction_date"
    )


def match_legs(legs: DataFrame, max_hours: int = MAX_TRANSIT_HOURS) -> DataFrame:
    """Match each outbound leg to the first arrival on its transfer note within ``max_hours``.

    ``legs`` must be deduplicated. This is a sort-based as-of join: scanning in reverse time order,
    each outbound leg takes the last arrival seen. This avoids a Cartesian product, no matter how
    many legs share a transfer note.
    """
    event_time = col("transaction_date")
    descending_order = [event_time.desc(), _is_outbound(), desc("transaction_id")]
    arrival = when(
        ~_is_outbound(), struct("transaction_id", "transaction_date", "quantity")
    )
    outbound_legs = (
        range_partition_and_sort(legs, descending_order, within=TRANSFER_NOTE_KEY)
        .running(previous={"next_arrival": arrival})
        .rows.filter(_is_outbound())
    )
    within_limit = col("next_arrival.transaction_date") <= event_time + _hours_interval(
        max_hours
    )
    match = when(within_limit, col("next_arrival"))
    transit_seconds = (
        (match["transaction_date"] - event_time).cast("interval second").cast("bigint")
    )
    return outbound_legs.select(
        col("transaction_id").alias("out_id"),
        match["transaction_id"].alias("in_id"),
        transit_seconds.alias("transit_seconds"),
        (-col("quantity") - or_zero(match["quantity"])).alias("missing_units"),
        event_time.alias("sent_at"),
    )


def find_affected_legs(
    legs: DataFrame, new_legs: DataFrame, max_hours: int = MAX_TRANSIT_HOURS
) -> DataFrame:
    """Return distinct outbound legs that ``new_legs`` may affect, and their candidate arrivals."""
    event_time = col("transaction_date")
    max_transit = _hours_interval(max_hours)
    # Build one time range per month so that only legs close to the new ones are selected.
    time_ranges = new_legs.groupBy(
        *TRANSFER_NOTE_KEY, format_month(event_time).alias("month")
    ).agg(
        (F.min(event_time) - max_transit).alias("earliest"),
        F.max(event_time).alias("latest"),
    )
    upper_bound = when(_is_outbound(), col("latest")).otherwise(
        col("latest") + max_transit
    )
    candidates = legs.join(rebalance(time_ranges), TRANSFER_NOTE_KEY).filter(
        event_time.between(col("earliest"), upper_bound)
    )
    return rebalance(candidates.select(*legs.columns)).distinct()
