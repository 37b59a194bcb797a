"""Sequential replay of transfer requests, the only step that Spark's built-ins cannot express.

Whether a request is accepted depends on which earlier ones were, so a running sum is not enough.
These functions run inside tasks, over Arrow batches sorted by product and request. Spark has
already reduced the rules to two bounds, computed before any request is applied: the available
stock at the source (``spare``) and the free capacity at the destination (``room``).

The module is pickled by value for the executors, so it must not import the rest of the package.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import groupby, islice
from math import inf
from operator import itemgetter

import pyarrow as pa

ROWS_PER_BATCH = 10_000

# Request columns needed for replay. All but the last identify the route.
MOVE = ["from_location", "to_location", "spare", "room", "units"]

Route = tuple[str, str, int, int]
StockDeltas = defaultdict[str | None, int]


def with_gains(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append the state of the source and destination just before each request: the cumulative
    net stock change and the timestamp of the last accepted request at each location."""
    current_product = None
    deltas = defaultdict(int)
    last_moved_at = {}
    for batch in batches:
        states = []
        timestamps = batch["requested_at"].cast(pa.int64()).to_pylist()
        for (product, is_possible, *route, units), timestamp in zip(
            _iter_rows(batch, "product_id", "possible", *MOVE), timestamps
        ):
            if product != current_product:
                current_product = product
                deltas = defaultdict(int)
                last_moved_at = {}
            source, destination = route[:2]
            states.append(
                (
                    deltas[source],
                    deltas[destination],
                    last_moved_at.get(source),
                    last_moved_at.get(destination),
                )
            )
            if is_possible and _try_transfer(deltas, route, units):
                last_moved_at[source] = last_moved_at[destination] = timestamp
        names = "source_gain", "destination_gain", "source_stamp", "destination_stamp"
        dtypes = (
            pa.int64(),
            pa.int64(),
            batch["requested_at"].type,
            batch["requested_at"].type,
        )
        for name, dtype, values in zip(names, dtypes, zip(*states)):
            batch = batch.append_column(name, pa.array(values, dtype))
        yield batch


def accepted_rounds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``request_seq`` and ``accepted_round`` for requests that are eventually accepted."""
    rows = (
        row
        for batch in batches
        for row in _iter_rows(batch, "product_id", "request_seq", *MOVE)
    )
    accepted = (
        result
        for _, requests in groupby(rows, itemgetter(0))
        for result in _replay_with_retries(requests)
    )
    schema = pa.schema({"request_seq": pa.int64(), "accepted_round": pa.int32()})
    while results := list(islice(accepted, ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*results)), schema=schema)


class _PendingRequestTree:
    """Min segment tree over the quantities of one route's pending requests, in request order."""

    def __init__(self, requests: list[tuple[int, int]]):
        self.numbers, self.units = zip(*requests)
        self._leaves = 1 << len(requests).bit_length()
        self._fewest = [inf] * (2 * self._leaves)
        self._fewest[self._leaves : self._leaves + len(requests)] = self.units
        for node in range(self._leaves - 1, 0, -1):
            self._fewest[node] = min(self._fewest[2 * node], self._fewest[2 * node + 1])

    def first_fitting(self, start: int, capacity: int) -> int | None:
        """Return the first index at or after ``start`` with at most ``capacity`` units, or None."""
        if self._fewest[1] > capacity:
            return None
        node = self._leaves + start
        while self._fewest[node] > capacity:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node + (self._fewest[2 * node] > capacity)
        return node - self._leaves

    def remove(self, index: int) -> None:
        node = self._leaves + index
        self._fewest[node] = inf
        while node := node // 2:
            self._fewest[node] = min(self._fewest[2 * node], self._fewest[2 * node + 1])


def _replay_with_retries(requests: Iterable[tuple]) -> Iterator[tuple[int, int]]:
    """Replay one product's requests once, then retry only the pending ones that can be accepted.

    A priority queue holds each route's next request that fits its capacity. A route is rescheduled
    when that request is processed, or when a move adds stock at its source or frees capacity at
    its destination.
    """
    deltas = defaultdict(int)
    pending = defaultdict(list)
    for _, request_seq, *route, units in requests:
        if _try_transfer(deltas, route, units):
            yield request_seq, 1
        else:
            pending[tuple(route)].append((request_seq, units))
    queues = {
        route: _PendingRequestTree(rejected) for route, rejected in pending.items()
    }
    outbound_routes = defaultdict(list)
    inbound_routes = defaultdict(list)
    for route in queues:
        outbound_routes[route[0]].append(route)
        inbound_routes[route[1]].append(route)
    retry_heap, scheduled = [], {}

    def schedule_retry(route: Route, round_number: int, after_seq: float) -> None:
        queue = queues[route]
        capacity = _route_capacity(deltas, route)
        index = queue.first_fitting(bisect_right(queue.numbers, after_seq), capacity)
        if index is None:
            index = queue.first_fitting(0, capacity)
            round_number = round_number + 1
        entry = (
            None
            if index is None
            else (round_number, queue.numbers[index], index, route)
        )
        if entry and entry != scheduled.get(route):
            heappush(retry_heap, entry)
        scheduled[route] = entry

    for route in queues:
        schedule_retry(route, 1, inf)
    while retry_heap:
        entry = round_number, request_seq, index, route = heappop(retry_heap)
        if entry != scheduled[route]:
            continue
        affected_routes = [route]
        if _try_transfer(deltas, route, queues[route].units[index]):
            yield request_seq, round_number
            queues[route].remove(index)
            affected_routes += outbound_routes[route[1]] + inbound_routes[route[0]]
        for affected_route in affected_routes:
            schedule_retry(affected_route, round_number, request_seq)


def _iter_rows(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    return zip(
        *(batch[column].to_numpy(zero_copy_only=False).tolist() for column in columns)
    )


def _route_capacity(deltas: StockDeltas, route: Route) -> int:
    """Return the maximum quantity that can currently be transferred on the route."""
    source, destination, available_stock, free_capacity = route
    return min(available_stock + deltas[source], free_capacity - deltas[destination])


def _try_transfer(deltas: StockDeltas, route: Route, units: int) -> bool:
    """Apply the transfer to ``deltas`` if the route has capacity. Return whether it was applied."""
    accepted = units <= _route_capacity(deltas, route)
    if accepted:
        deltas[route[0]] -= units
        deltas[route[1]] += units
    return accepted
