"""Row numbers and running aggregates over groups of any size, up to a whole table.

A window function processes each group in a single task. This module instead range-partitions the
rows evenly, so a large group spans many partitions (slices). Each partition is processed
independently, and one summary row per partition provides the starting state for the next.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from stockwright.functions.amounts import or_zero
from stockwright.operators.keyed import null_safe_join
from stockwright.sources.scratch import pin

_GROUP = "_group"
_SLICE = "_slice"
_PLACE = "_place"
_CARRIED = "_carried"


class RangePartition(NamedTuple):
    """Partition metadata. Row ids are consecutive, and the last group starts at ``tail_place``."""

    number: int
    rows: int
    first_place: int
    tail_place: int


def range_partition_and_sort(
    df: DataFrame, order: Sequence[Column | str], within: Sequence[str] = ()
) -> SortedRows:
    """Sort rows by ``order`` within the groups defined by ``within``, or globally if it is empty.

    The partitions are materialised because their range boundaries are sampled and must stay stable
    across passes. Their number is at most the number of shuffle partitions.
    """
    id_columns = {_SLICE: spark_partition_id(), _PLACE: monotonically_increasing_id()}
    sorted_df = df.repartitionByRange(*within, *order).sortWithinPartitions(
        *within, *order
    )
    if within:
        partitioned = pin(sorted_df.withColumns(id_columns))
        tail_start_agg = max_by(_PLACE, struct(*within, -col(_PLACE)))
    else:
        partitioned = pin(sorted_df.withColumns({**id_columns, _GROUP: lit(0)}))
        tail_start_agg = F.min(_PLACE)
    partition_stats = partitioned.groupBy(_SLICE).agg(
        F.count("*"), F.min(_PLACE), tail_start_agg
    )
    partitions = sorted(map(RangePartition._make, partition_stats.collect()))
    tail_start = _lookup_by_partition(
        {part.number: part.tail_place for part in partitions}
    )
    tails = partitioned.filter(col(_PLACE) >= tail_start)
    return SortedRows(partitioned, tails, list(within or [_GROUP]), partitions)


@dataclass(frozen=True, eq=False)
class SortedRows:
    """Range-partitioned rows, sorted within each partition.

    ``tails`` holds the rows of each partition's last group, the only group that can continue into
    the next partition.
    """

    sliced: DataFrame
    tails: DataFrame
    keys: list[str]
    slices: list[RangePartition]

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_GROUP, _SLICE, _PLACE)

    @property
    def count(self) -> int:
        return sum(part.rows for part in self.slices)

    def numbered(self, name: str, after: int = 0) -> DataFrame:
        """Add consecutive row numbers starting at ``after + 1``, without an extra shuffle."""
        offsets = {}
        for part in self.slices:
            offsets[part.number] = after + 1 - part.first_place
            after += part.rows
        numbered = self.sliced.withColumn(
            name, col(_PLACE) + _lookup_by_partition(offsets)
        )
        return numbered.drop(_GROUP, _SLICE, _PLACE)

    def running(
        self,
        totals: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
    ) -> SortedRows:
        """Add running aggregate columns that reset for each group.

        ``totals`` are cumulative sums including the current row, treating null as 0. ``previous``
        columns hold the last non-null value before the current row, or null if there is none.
        """
        totals, previous = totals or {}, previous or {}
        window = Window.partitionBy(*self.keys, _SLICE).orderBy(_PLACE)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        columns = {
            name: or_zero(F.sum(value).over(running_window))
            for name, value in totals.items()
        }
        columns |= {
            name: last(value, True).over(preceding_window)
            for name, value in previous.items()
        }
        dfs = self.sliced, self.tails
        if len(self.slices) > 1:
            columns |= {
                name: columns[name] + or_zero(f"{_CARRIED}.{name}") for name in totals
            }
            columns |= {
                name: coalesce(columns[name], f"{_CARRIED}.{name}") for name in previous
            }
            carried_state = broadcast(self._carried(totals, previous))
            dfs = (
                null_safe_join(df, carried_state, [*self.keys, _SLICE], "left")
                for df in dfs
            )
        partitioned, tails = (df.withColumns(columns).drop(_CARRIED) for df in dfs)
        return replace(self, sliced=partitioned, tails=tails)

    def _carried(
        self, totals: Mapping[str, Column], previous: Mapping[str, Column]
    ) -> DataFrame:
        """Return the state carried into each partition: one row each, regardless of data size."""
        summaries = self.tails.groupBy(*self.keys, _SLICE).agg(
            *(F.sum(value).alias(name) for name, value in totals.items()),
            *(
                max_by(value, when(value.isNotNull(), col(_PLACE))).alias(name)
                for name, value in previous.items()
            ),
        )
        running_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        state = struct(
            *(F.sum(name).over(running_window).alias(name) for name in totals),
            *(last(name, True).over(running_window).alias(name) for name in previous),
        )
        next_partition = _lookup_by_partition(
            dict(pairwise(part.number for part in self.slices))
        )
        return summaries.select(
            *self.keys, state.alias(_CARRIED), next_partition.alias(_SLICE)
        )


@dataclass(frozen=True, eq=False)
class IndexedRows:
    """Rows whose ``position``, from 1 to ``count``, is known without sorting them."""

    rows: DataFrame
    position: Column
    count: int

    def numbered(self, name: str, after: int = 0) -> DataFrame:
        """Add consecutive row numbers starting at ``after + 1``."""
        return self.rows.withColumn(name, self.position + after)


def _lookup_by_partition(values: Mapping[int, int]) -> Column:
    """Look up each row's partition id in ``values``, returning null if it is missing."""
    lookup = [
        values.get(partition_id) for partition_id in range(max(values, default=0) + 1)
    ]
    # Pass the list as JSON so it reaches the JVM in one call; Spark constant-folds it to an array.
    return get(from_json(lit(json.dumps(lookup)), "array<bigint>"), col(_SLICE))
