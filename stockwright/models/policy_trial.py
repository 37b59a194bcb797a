"""Backtest reorder and maximum stock levels against historical demand."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def simulate_units_served(
    daily_demand: Column, reorder_level: Column, max_level: Column, lead_days: Column
) -> Column:
    """Simulate the units of ``daily_demand`` filled from stock; null if a level is missing.

    Each row starts with stock midway between its levels. At the end of each day, if the inventory
    position (on hand plus on order) is at or below the reorder level, an order raises it to the
    maximum. Unmet demand is backordered. All demand arrays must have the same length, because the
    simulation is vectorized across the rows of a batch.
    """

    @arrow_udf("double")
    def simulate(
        daily: pa.Array, reorder: pa.Array, maximum: pa.Array, lead: pa.Array
    ) -> pa.Array:
        demand = daily.flatten().to_numpy().reshape(len(daily), -1)
        low, high = (
            level.to_numpy(zero_copy_only=False) for level in (reorder, maximum)
        )
        rows, days = demand.shape
        high = np.maximum(low, high)
        delay = np.clip(np.rint(lead.to_numpy()), 1, days).astype(int)
        on_hand = np.ceil((low + high) / 2)
        position = on_hand.copy()
        served = np.zeros(rows)
        receipts = np.zeros((2 * days, rows))
        for day, demand_qty in enumerate(demand.T):
            on_hand += receipts[day]
            served += np.clip(on_hand, 0, demand_qty)
            on_hand = on_hand - demand_qty
            position = position - demand_qty
            order_qty = np.where(position <= low, high - position, 0)
            receipts[day + delay, np.arange(rows)] += order_qty
            position += order_qty
        return pa.array(served, mask=np.isnan(served))

    return simulate(daily_demand, reorder_level, max_level, lead_days)
