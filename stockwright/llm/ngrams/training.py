"""N-gram model training: count every n-gram exactly and store the counts in a Bloom filter.

The model is smoothed by absolute discounting with a discount of one: one count from each n-gram is
redistributed to the lower-order model. A singleton n-gram therefore needs no entry of its own and
contributes only to its context's follower count. No count cutoff is applied.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from stockwright.llm.ngrams.bloom import FilterShape, build_slice
from stockwright.llm.ngrams.counting import NgramCounts, map_ngram_counts
from stockwright.llm.ngrams.tokens import EMPTY_CONTEXT, tokenize_and_hash
from stockwright.llm.support import exchange
from stockwright.llm.support.arrays import count_distinct, group_by_key, row_sums
from stockwright.llm.support.execution import Columns, map_groups, settle

KEY_COUNT_DTYPE = np.dtype([("key", "<u8"), ("count", "<i8")])
# Count packets sent to the filter slices reuse the segment field to identify the count type.
OCCURRENCES, FOLLOWER_REPEATS = range(2)


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model backed by a Bloom filter of ``size`` bytes, split into ``shards`` slices.

    ``slices`` holds the materialized (``shard``, ``payload``) rows. ``tokens`` and ``types`` are the
    total and distinct token counts of the training corpus.
    """

    slices: DataFrame
    shards: int
    size: int
    order: int
    shape: FilterShape
    tokens: int
    types: int


def train_ngram_model(
    documents: DataFrame,
    order: int = 3,
    shape: FilterShape = FilterShape(),
    text_column: str = "text",
) -> NgramModel:
    """Train a model on all n-grams of up to ``order`` tokens in the corpus.

    A null text is treated as empty, and duplicate rows are each counted. Empty input produces a
    model that assigns probability 1 to every token. Other columns are not read.
    """
    if order < 1:
        raise ValueError("the order must be positive")
    texts = documents.select(col(text_column).cast("string").alias("text"))
    shards = exchange.shard_count(texts)
    emit_packets = partial(_emit_count_packets, shards=shards)
    packets_df = settle(
        map_ngram_counts(texts, order, shards, emit_packets, exchange.PACKETS)
    )
    slices_df = settle(
        map_groups(
            packets_df,
            ["shard"],
            partial(_build_filter_slice, shape=shape),
            "shard long, payload binary, size long, tokens long, types long",
        )
    )
    totals_df = slices_df.agg(
        *(coalesce(F.sum(name), lit(0)) for name in ("size", "tokens", "types"))
    )
    size, tokens, types = totals_df.first()
    return NgramModel(
        slices_df.select("shard", "payload"), shards, size, order, shape, tokens, types
    )


def send_tokens(segment: int, rows: pa.RecordBatch, shards: int) -> Iterator[Columns]:
    """Yield packets containing a segment's token counts."""
    yield _send_counts_to_shards(
        segment, *count_distinct(tokenize_and_hash(rows["text"])[0]), shards
    )


def sum_counts_by_key(packets: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys in the count packets and the total count of each."""
    records = exchange.unpack_records(packets, KEY_COUNT_DTYPE)
    keys = np.ascontiguousarray(records["key"])
    sort_indices, offsets = group_by_key(keys)
    return keys[sort_indices[offsets[:-1]]], row_sums(
        records["count"][sort_indices], offsets
    )


def _send_counts_to_shards(
    sender: int, keys: np.ndarray, counts: np.ndarray, shards: int
) -> Columns:
    records = np.rec.fromarrays([keys, counts], KEY_COUNT_DTYPE).view(np.ndarray)
    return exchange.to_shards(sender, exchange.hash_to_shard(keys, shards), records)


def _emit_count_packets(grams: NgramCounts, shards: int) -> Iterator[Columns]:
    """Yield per-slice count packets for the repeated n-grams of one length and their contexts."""
    if grams.length == 1:
        root_key = np.array([EMPTY_CONTEXT])
        total = grams.counts.sum(keepdims=True)
        yield _send_counts_to_shards(OCCURRENCES, root_key, total, shards)
    is_repeated = grams.counts > 1
    contexts = grams.contexts[is_repeated]
    counts = grams.counts[is_repeated]
    yield _send_counts_to_shards(OCCURRENCES, grams.keys[is_repeated], counts, shards)

    sort_indices, offsets = group_by_key(contexts)
    repeats = row_sums(counts[sort_indices] - 1, offsets)
    yield _send_counts_to_shards(
        FOLLOWER_REPEATS, contexts[sort_indices[offsets[:-1]]], repeats, shards
    )


def _build_filter_slice(
    packets: pa.RecordBatch, shape: FilterShape
) -> Iterator[Columns]:
    count_types = packets["segment"].to_numpy()
    keys, occurrences = sum_counts_by_key(packets.filter(count_types == OCCURRENCES))
    contexts, totals = sum_counts_by_key(
        packets.filter(count_types == FOLLOWER_REPEATS)
    )
    # A context's count is the sum of its followers' counts, so it is among the repeated keys.
    follower_repeats = np.zeros_like(occurrences)
    follower_repeats[np.searchsorted(keys, contexts)] = totals
    followers = occurrences - follower_repeats
    counts = [occurrences - 1, follower_repeats, followers * (follower_repeats > 0)]
    words = build_slice(keys, counts, shape)
    is_root = keys == EMPTY_CONTEXT
    row = (
        words.tobytes(),
        words.nbytes,
        occurrences[is_root].sum(),
        followers[is_root].sum(),
    )
    yield packets["shard"][:1], *([value] for value in row)
