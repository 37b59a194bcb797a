"""Stock sharing between locations: rebalancing transfers and inventory pools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, greatest, least, lit, when

from stockwright.functions.amounts import total
from stockwright.functions.logic import all_not_null
from stockwright.functions.stock import has_movement_type
from stockwright.operators.components import find_connected_components
from stockwright.operators.keyed import rebalance
from stockwright.operators.ordering import range_partition_and_sort
from stockwright.schemas import PRODUCT_LOCATION_KEY
from stockwright.sources.scratch import pin


def suggest_rebalancing_transfers(inventory: DataFrame) -> DataFrame:
    """Suggest transfers that allocate each product's surpluses to its shortfalls, largest first.

    The running totals of a product's surpluses and of its shortfalls define interval boundaries.
    Each interval between adjacent boundaries that falls within both a surplus and a shortfall is
    one transfer, so sources and destinations are matched with a sort instead of a cross join.
    """
    stock = col("current_stock")
    is_source = col("gives")
    surplus = stock - greatest("reorder_level", "safety_stock")
    shortfall = least("reorder_level", "max_stock_level") - stock
    imbalances = (
        inventory.filter(all_not_null("current_stock", "reorder_level"))
        .select(
            *PRODUCT_LOCATION_KEY,
            (surplus > 0).alias("gives"),
            greatest(surplus, shortfall).alias("units")
        )
        .filter(col("units") > 0)
    )
    end_offsets = (
        range_partition_and_sort(
            imbalances, [desc("units"), "location_id"], within=["product_id", "gives"]
        )
        .running(totals={"end": col("units")})
        .rows
    )
    zero_offsets = (
        imbalances.filter(is_source)
        .select("product_id", lit(0).alias("end"))
        .distinct()
    )
    boundaries = end_offsets.unionByName(zero_offsets, allowMissingColumns=True)
    intervals = (
        range_partition_and_sort(boundaries, [desc("end")], within=["product_id"])
        .running(
            previous={
                "from_location": when(is_source, col("location_id")),
                "to_location": when(~is_source, col("location_id")),
                "upper_end": col("end"),
            }
        )
        .rows.withColumn("quantity", col("upper_end") - col("end"))
    )
    return intervals.filter(
        all_not_null("from_location", "to_location") & (col("quantity") > 0)
    ).select("product_id", "from_location", "to_location", "quantity")


def find_sharing_pools(inventory: DataFrame, transactions: DataFrame) -> DataFrame:
    """Group each product's inventory rows into pools (connected components of past transfers).

    Two rows are connected when both have a transfer with the same reference number. ``pool_id`` is
    the pool's smallest inventory id, and ``pool_headroom`` is its net stock above reorder levels.
    Negative headroom means the pool cannot cover its own shortages.
    """
    components = find_connected_components(
        _build_transfer_edges(inventory, transactions)
    )
    members = pin(
        inventory.join(
            components.toDF("inventory_id", "group"), "inventory_id", "left"
        ).select(
            "inventory_id",
            coalesce("group", "inventory_id").alias("group"),
            (col("current_stock") - col("reorder_level")).alias("headroom"),
        )
    )
    pools = members.groupBy("group").agg(
        F.min("inventory_id").alias("pool_id"),
        count("*").alias("pool_size"),
        total("headroom").alias("pool_headroom"),
    )
    return members.join(rebalance(pools), "group").drop("group", "headroom")


def _build_transfer_edges(inventory: DataFrame, transactions: DataFrame) -> DataFrame:
    """Connect a transfer's inventory rows with an edge from each to the smallest inventory id."""
    transfer_key = ["product_id", "reference_no"]
    transfer_legs = pin(
        transactions.filter(
            has_movement_type("TRANSFER") & all_not_null("reference_no")
        )
        .select(*PRODUCT_LOCATION_KEY, "reference_no")
        .distinct()
        .join(
            inventory.select("inventory_id", *PRODUCT_LOCATION_KEY),
            PRODUCT_LOCATION_KEY,
        )
        .select(*transfer_key, col("inventory_id").alias("a"))
    )
    min_ids = transfer_legs.groupBy(*transfer_key).agg(F.min("a").alias("b"))
    return transfer_legs.join(rebalance(min_ids), transfer_key).select("a", "b")
