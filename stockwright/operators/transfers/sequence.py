"""Process transfer requests in sequence order.

Products are independent, so requests are partitioned by product. Within a product, each request
depends on the earlier ones. Skewed products, those with more than ``wave_size`` requests, are split
into sequential batches (waves), each starting from the stock materialized by the previous wave.
No task receives more than one wave of a product, and losing an executor costs at most that wave.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count
from math import ceil

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from stockwright.operators.keyed import union_all
from stockwright.operators.ordering import range_partition_and_sort
from stockwright.operators.transfers import replay
from stockwright.operators.transfers.moves import stock_after
from stockwright.operators.transfers.rules import (
    evaluate_requests,
    is_accepted,
    with_bounds,
    filter_feasible_requests,
)
from stockwright.sources.scratch import pin, new_scratch_path

cloudpickle.register_pickle_by_value(replay)

WAVE_SIZE = 500_000


def carry_out_transfers(
    requests: DataFrame, inventory: DataFrame, wave_size: int = WAVE_SIZE
) -> DataFrame:
    """Process requests in ``request_seq`` order and return the outcome of each.

    An outcome is the request with ``error_code``, ``error_reason``, the resulting ``source_stock``
    and ``destination_stock``, and the previous movement times ``source_moved`` and
    ``destination_moved``. Each request is evaluated against the stock after earlier accepted ones.
    """
    workload = _Workload.of(requests, inventory, wave_size)
    outcomes = _replay_within_partitions(workload.calm, inventory)
    if workload.busy is None:
        return outcomes
    return outcomes.unionByName(_replay_in_waves(workload, wave_size))


def retry_transfers(
    requests: DataFrame, inventory: DataFrame, wave_size: int = WAVE_SIZE
) -> DataFrame:
    """Retry rejected requests in rounds until a round accepts none.

    Other transfers free up stock and capacity, so a rejected request may succeed later. Returns
    ``request_seq`` and the 1-based ``accepted_round``, which is null for requests never accepted.
    """
    accepted, pending, stock = [], requests, inventory
    for completed_rounds in count():
        # A product is retried in waves only until its pending requests fit in a single task.
        workload = _Workload.of(pending, stock, wave_size)
        accepted.append(
            _retry_within_partitions(workload.calm, stock, completed_rounds)
        )
        if workload.busy is None:
            break
        outcomes = _replay_in_waves(workload, wave_size)
        moves = outcomes.filter(is_accepted())
        if moves.isEmpty():
            break
        accepted.append(
            moves.select(
                "request_seq", lit(completed_rounds + 1).alias("accepted_round")
            )
        )
        stock = pin(stock_after(workload.busy_stock, moves).select(*inventory.columns))
        pending = filter_feasible_requests(outcomes.filter(~is_accepted()), stock)
    return requests.select("request_seq").join(
        union_all(accepted), "request_seq", "left"
    )


@dataclass(frozen=True)
class _Workload:
    """Deduplicated requests, split into non-skewed (``calm``) and skewed (``busy``) products."""

    calm: DataFrame
    busy: DataFrame | None = None
    busy_stock: DataFrame | None = None
    waves: int = 1

    @classmethod
    def of(cls, requests: DataFrame, inventory: DataFrame, wave_size: int) -> _Workload:
        oversized_groups = (
            requests.groupBy("product_id").count().filter(col("count") > wave_size)
        )
        requests = requests.distinct()
        if oversized_groups.isEmpty():
            return cls(requests)
        skewed_products = pin(
            oversized_groups.join(
                inventory.select("product_id").distinct(), "product_id"
            )
        )
        max_request_count = skewed_products.agg(F.max("count")).first()[0]
        if max_request_count is None:
            return cls(requests)
        return cls(
            calm=requests.join(skewed_products, "product_id", "left_anti"),
            busy=requests.join(skewed_products, "product_id", "left_semi"),
            busy_stock=inventory.join(skewed_products, "product_id", "left_semi"),
            waves=ceil(max_request_count / wave_size),
        )


def _replay_in_waves(workload: _Workload, wave_size: int) -> DataFrame:
    ordered = range_partition_and_sort(
        workload.busy, ["request_seq"], within=["product_id"]
    )
    numbered = ordered.running(totals={"turn": lit(1)}).rows
    by_wave = pin(
        numbered.withColumn("wave", expr(f"(turn - 1) div {wave_size:d}")), "wave"
    )
    spark = by_wave.sparkSession
    stock = workload.busy_stock
    scratch_dir = new_scratch_path(spark, "waves")
    for wave in range(workload.waves):
        outcomes = _replay_within_partitions(by_wave.filter(col("wave") == wave), stock)
        outcomes.write.parquet(f"{scratch_dir}/{wave}")
        moves = (
            spark.read.schema(outcomes.schema)
            .parquet(f"{scratch_dir}/{wave}")
            .filter(is_accepted())
        )
        stock = pin(stock_after(stock, moves).select(*stock.columns))
    return spark.read.parquet(scratch_dir, recursiveFileLookup=True)


def _replay_within_partitions(requests: DataFrame, inventory: DataFrame) -> DataFrame:
    ordered = _partition_by_product(with_bounds(requests, inventory))
    schema = (
        f"{ordered.schema.toDDL()}, source_gain bigint, destination_gain bigint, "
        "source_stamp timestamp_ntz, destination_stamp timestamp_ntz"
    )
    prior_state = {}
    for role in ("source", "destination"):
        prior_state[f"{role}_stock"] = col(f"{role}_stock") + col(f"{role}_gain")
        prior_state[f"{role}_moved"] = coalesce(f"{role}_stamp", f"{role}_moved")
    return evaluate_requests(
        ordered.mapInArrow(replay.with_gains, schema).withColumns(prior_state)
    )


def _retry_within_partitions(
    requests: DataFrame, stock: DataFrame, completed_rounds: int
) -> DataFrame:
    return (
        _partition_by_product(with_bounds(requests, stock).filter("possible"))
        .select("product_id", "request_seq", *replay.MOVE)
        .mapInArrow(replay.accepted_rounds, "request_seq bigint, accepted_round int")
        .withColumn("accepted_round", col("accepted_round") + completed_rounds)
    )


def _partition_by_product(requests: DataFrame) -> DataFrame:
    """Repartition by product and sort. Requests with no inventory match can go to any partition."""
    has_inventory = col("has_source") | col("has_destination")
    partition_key = coalesce(
        when(has_inventory, col("product_id")), col("request_seq").cast("string")
    )
    return requests.repartition(partition_key).sortWithinPartitions(
        "product_id", "request_seq"
    )
