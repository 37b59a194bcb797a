"""Streaming job that matches outbound transfer legs to their inbound legs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, make_dt_interval
from pyspark.sql.streaming import StreamingQuery

from stockwright.functions.dates import format_month
from stockwright.jobs.runs import Run
from stockwright.operators import transit
from stockwright.sources.warehouse import Draft, Warehouse
from stockwright.streaming.runner import StreamOptions, start_stream


def stream_leg_matches(
    warehouse: Warehouse,
    transactions: DataFrame,
    options: StreamOptions = StreamOptions(),
) -> StreamingQuery:
    """Maintain ``transfer_leg_matches``: each outbound leg with its matching inbound leg, if any.

    Legs can arrive out of order and arbitrarily late, which rules out a stream-stream join.
    Instead, legs are stored by month and each batch rematches those close in time to its own.
    """
    legs = transit.transfer_legs(transactions)
    return start_stream(warehouse, "stream_leg_matches", legs, _match_batch, options)


def _match_batch(tables: Draft, run: Run, batch: DataFrame) -> None:
    new_legs = tables.append("transfer_legs", batch.distinct())
    candidate_legs = tables.read("transfer_legs", _months_in_transit_window(new_legs))
    matches = transit.match_legs(transit.find_affected_legs(candidate_legs, new_legs))
    tables.upsert("transfer_leg_matches", matches)


def _months_in_transit_window(legs: DataFrame) -> list[str]:
    """Return the months within the maximum transit time (assumed under a month) of any leg."""
    ts = col("transaction_date")
    max_transit = make_dt_interval(hours=lit(transit.MAX_TRANSIT_HOURS))
    months = legs.select(
        explode(array(format_month(ts - max_transit), format_month(ts + max_transit)))
    )
    return [month for (month,) in months.distinct().collect()]
