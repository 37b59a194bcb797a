"""Shuffle small per-word records without the overhead of one Spark row per word.

Texts are read in *segments* of a few megabytes, and keys are hash-partitioned into *shards* of
similar size. All fixed-width records from one segment to one shard are packed into a binary *packet*.
Segments pre-aggregate by key before sending, so hot keys do not cause shard skew.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from stockwright.llm.support.arrays import to_binary_array, flatten_bytes, run_offsets
from stockwright.llm.support.execution import (
    ARROW_BATCH_BYTES,
    Columns,
    map_groups,
    map_partitions,
    text_batch_slices,
)

PACKETS = "segment long, shard long, payload binary"
SEGMENT_BYTES = ARROW_BATCH_BYTES * 9 // 8
# Shard size bounds, measured in bytes of input text.
MIN_SHARD_BYTES = 256 << 10
MAX_SHARD_BYTES = 4 << 20


def shard_count(texts: DataFrame) -> int:
    """Choose a shard count for the ``text`` column that bounds shard size and keeps parallelism."""
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        max(
            total_bytes // MAX_SHARD_BYTES,
            min(partitions, total_bytes // MIN_SHARD_BYTES),
        )
        + 1
    )


def hash_to_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Map 64-bit hashes to shard ids monotonically, using only the upper 32 bits."""
    return ((hashes >> 32) * np.uint64(shards) >> 32).view(np.int64)


def send_segments(
    texts: DataFrame, send_fn: Callable[[int, pa.RecordBatch], Iterable[Columns]]
) -> DataFrame:
    """Build packets by calling ``send_fn(segment_id, rows)`` per segment. Requires ``text``."""
    return map_partitions(
        texts,
        lambda batches: (
            packets
            for segment in iter_segments(batches)
            for packets in send_fn(*segment)
        ),
        PACKETS,
    )


def iter_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split a partition into segments with ids that are unique across partitions."""
    segments = (
        batch[chunk]
        for batch in batches
        for chunk in text_batch_slices(batch["text"], SEGMENT_BYTES)
    )
    return enumerate(segments, TaskContext.get().partitionId() << 32)


def to_shards(segment: int, shards: np.ndarray, records: np.ndarray) -> Columns:
    """Pack a segment's records into one request packet per target shard."""
    targets, payloads = _pack_by_target(shards, records)
    return np.full(len(targets), segment), targets, payloads


def to_segments(shard: int, senders: np.ndarray, records: np.ndarray) -> Columns:
    """Pack a shard's records into one reply packet per source segment."""
    targets, payloads = _pack_by_target(senders, records)
    return targets, np.full(len(targets), shard), payloads


def build_state_packet(segment: int, state: object) -> Columns:
    """Build a packet holding the serialized state a segment needs to process its replies."""
    return [segment], [~segment], [cloudpickle.dumps(state)]


def unpack_records(packets: pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Unpack all packet payloads into a single array of records."""
    return flatten_bytes(packets["payload"])[0].view(dtype)


def unpack_senders(packets: pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Return the source segment id of each record."""
    payload_sizes = np.diff(flatten_bytes(packets["payload"])[1])
    return np.repeat(packets["segment"].to_numpy(), payload_sizes // dtype.itemsize)


def scatter_gather(
    requests: DataFrame,
    shard_fn: Callable[[int, pa.RecordBatch], Columns],
    gather_fn: Callable[[object, pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Run ``shard_fn`` on each shard's packets, then ``gather_fn(state, replies)`` per segment.

    Each segment must send one state packet and have a stable row order (``with_deterministic_order``).
    """

    def process_shard(packets: pa.RecordBatch) -> Iterator[Columns]:
        shard = packets["shard"][0].as_py()
        yield packets.columns if shard < 0 else shard_fn(shard, packets)

    def process_segment(packets: pa.RecordBatch) -> Iterator[Columns]:
        is_state = packets["shard"].to_numpy() < 0
        state = cloudpickle.loads(
            packets["payload"][int(is_state.argmax())].as_buffer()
        )
        yield gather_fn(state, packets.filter(~is_state))

    replies = map_groups(requests, ["shard"], process_shard, PACKETS)
    return map_groups(replies, ["segment"], process_segment, schema)


def _pack_by_target(
    targets: np.ndarray, records: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Group records by target and return the distinct targets and their binary payloads."""
    # Downcast so that NumPy can use radix sort, which applies only to narrow integer types.
    order = np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(targets[order])
    return targets[order[offsets[:-1]]], to_binary_array(records.take(order), offsets)
