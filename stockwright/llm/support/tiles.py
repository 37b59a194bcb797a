"""Tiled pairwise comparison within buckets of any size.

Each bucket is split into blocks of bounded size. A *tile* contains one or two blocks, so each pair
of members is compared in exactly one tile, and the tiles of a skewed bucket are distributed across
the cluster. Members already known to be in the same group are flagged by the ``hosts`` column. They
are compared with the unflagged members (*guests*) but not with each other, so the cost of a large
group is linear in its size rather than quadratic.
"""

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from stockwright.llm.support.execution import (
    Columns,
    broadcast_if_small,
    map_groups,
    settle,
)


def with_seats(
    members: DataFrame, block_rows: int, key: Sequence[str] = ("bucket",)
) -> DataFrame:
    """Assign each row of ``members(id, hosts)`` a ``block`` and ``partners`` (blocks to compare to).

    The numeric ``key`` columns identify the bucket. Members that need no comparison are dropped.
    """

    def count_blocks(condition: Column) -> Column:
        return ceil(count_if(condition) / block_rows)

    is_host = col("hosts")
    num_guest_blocks = col("of_guests")
    num_host_blocks = col("of_hosts")
    bucket_sizes = members.groupBy(*key).agg(
        count_blocks(~is_host).alias("of_guests"),
        count_blocks(is_host).alias("of_hosts"),
        (count("*") > 1).alias("has_pairs"),
    )
    host_block = when(is_host, num_guest_blocks + pmod(F.hash("id"), num_host_blocks))
    block_columns = {
        "block": host_block.otherwise(pmod(F.hash("id"), num_guest_blocks)),
        "partners": sequence(
            lit(0), num_guest_blocks + when(is_host, 0).otherwise(num_host_blocks) - 1
        ),
    }
    active_buckets = settle(
        bucket_sizes.filter(col("has_pairs") & (num_guest_blocks > 0)).drop("has_pairs")
    )
    assigned = members.join(broadcast_if_small(active_buckets), list(key)).withColumns(
        block_columns
    )
    return assigned.drop("hosts", "of_guests", "of_hosts")


def compare_in_tiles(
    members: DataFrame,
    compare_fn: Callable[[pa.RecordBatch, pa.RecordBatch], Iterable[Columns]],
    schema: str,
    key: Sequence[str] = ("bucket",),
) -> DataFrame:
    """Call ``compare_fn`` on each tile's pair of blocks, as assigned by ``with_seats``.

    The lower-numbered block is passed first. For a self-comparison, both arguments are the same object.
    """
    tiled = (
        members.withColumn("partner", explode("partners"))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop("partner", "partners")
    )

    def compare_tile(tile: pa.RecordBatch) -> Iterable[Columns]:
        low = tile["low"][0].as_py()
        high = tile["high"][0].as_py()
        if low == high:
            return compare_fn(tile, tile) if len(tile) > 1 else ()
        is_low = tile["block"].to_numpy() == low
        left = tile.filter(is_low)
        right = tile.filter(~is_low)
        return compare_fn(left, right) if len(left) and len(right) else ()

    return map_groups(tiled, [*key, "low", "high"], compare_tile, schema)
