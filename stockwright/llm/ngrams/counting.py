"""Exact counting of n-grams of all lengths with a single shuffle.

An n-gram's count is the sum of the counts of its extensions. It is therefore aggregated from those
counts in the same shard, and is only shuffled itself when it ends a text. The extensions of a
*frequent* n-gram would skew that shard, so they are partitioned by their own keys and the frequent
n-gram is shuffled explicitly. The set of frequent n-grams affects only where a count is computed,
never its value.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stockwright.llm.ngrams.tokens import (
    EMPTY_CONTEXT,
    tokenize_and_hash,
    ngram_keys,
    ngrams_by_order,
)
from stockwright.llm.support import exchange
from stockwright.llm.support.arrays import (
    count_distinct,
    group_by_key,
    to_list_array,
    row_sums,
    run_offsets,
)
from stockwright.llm.support.execution import (
    Columns,
    map_groups,
    map_partitions,
    settle,
)

# An n-gram is frequent if it accounts for over 1/32 of a slice's share of the corpus. Regardless of
# corpus size, at most ``MAX_FREQUENT`` n-grams of each length qualify (1 MB of keys).
FREQUENT_PER_SLICE, MAX_FREQUENT = 32, 1 << 17
# N-grams are shuffled as individual tokens, taking up to twice the space of their keys and contexts.
SHARDS_PER_SLICE = 2


class NgramCounts(NamedTuple):
    """Distinct n-grams of one length and their corpus-wide counts."""

    length: int
    keys: np.ndarray
    contexts: np.ndarray
    counts: np.ndarray


def map_ngram_counts(
    texts: DataFrame,
    order: int,
    slices: int,
    map_func: Callable[[NgramCounts], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``map_func`` to the counts of all n-grams of up to ``order`` tokens, in ``slices`` tasks."""
    frequent_keys_bc = texts.sparkSession.sparkContext.broadcast(
        find_frequent_ngrams(texts, order - 1, slices)
    )

    def emit_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, rows in exchange.iter_segments(batches):
            yield from _send_ngrams(
                rows["text"], order, frequent_keys_bc.value, SHARDS_PER_SLICE * slices
            )

    def aggregate_shard(batch: pa.RecordBatch) -> Iterator[Columns]:
        return chain.from_iterable(
            map(map_func, _aggregate_ngram_counts(batch, order, frequent_keys_bc.value))
        )

    ending_fields = "".join(
        f", ending_{position} array<int>" for position in range(1, order)
    )
    partial_counts_df = map_partitions(
        texts,
        emit_partial_counts,
        f"shard long, length int, counts array<int>, first array<long>{ending_fields}",
    )
    return map_groups(
        partial_counts_df, ["shard"], aggregate_shard, schema, partitions=slices
    )


def find_frequent_ngrams(texts: DataFrame, longest: int, slices: int) -> pa.Array:
    """Return the keys of n-grams of up to ``longest`` tokens that are frequent both within
    segments and across the corpus."""
    threshold_divisor = min(FREQUENT_PER_SLICE * slices, MAX_FREQUENT)

    def emit_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for _, rows in exchange.iter_segments(batches):
            tokens, offsets = tokenize_and_hash(rows["text"])
            yield [int(EMPTY_CONTEXT)], [len(tokens)]
            for grams in islice(ngrams_by_order(tokens, offsets), longest):
                keys, counts = count_distinct(grams.keys[grams.exists])
                is_frequent = counts > max(len(tokens) // threshold_divisor, 1)
                yield keys[is_frequent].view(np.int64), counts[is_frequent]

    candidates_df = map_partitions(texts, emit_candidates, "key long, count long")
    totals_df = settle(candidates_df.groupBy("key").agg(F.sum("count").alias("count")))
    total_tokens = (
        totals_df.filter(col("key") == int(EMPTY_CONTEXT)).select("count").scalar()
    )
    frequent_ngrams = (
        totals_df.filter(col("count") > total_tokens / threshold_divisor)
        .select("key")
        .toArrow()
    )
    return pa.array(frequent_ngrams["key"].to_numpy().view(np.uint64))


def _send_ngrams(
    texts: pa.Array, order: int, frequent_keys: pa.Array, shards: int
) -> Iterator[Columns]:
    """Yield, per shard and length, the n-grams whose counts cannot be derived from longer ones."""
    tokens, offsets = tokenize_and_hash(texts)
    target_shards = np.zeros(len(tokens), np.min_scalar_type(shards))
    is_frequent = True
    for length, grams in enumerate(islice(ngrams_by_order(tokens, offsets), order), 1):
        key_shards = exchange.hash_to_shard(grams.keys, shards).astype(
            target_shards.dtype
        )
        target_shards = np.where(
            np.roll(is_frequent, 1), key_shards, np.roll(target_shards, 1)
        )
        needs_shuffle = np.full(len(tokens), length == order)
        if length < order:
            is_frequent = _is_in(grams.keys, frequent_keys)
            # The end-token unigram does have extensions: it is the context of a text's first token.
            needs_shuffle[offsets[1:] - 1] = length > 1
            needs_shuffle |= is_frequent
        ends, counts = _count_distinct_with_positions(
            grams.keys, grams.exists & needs_shuffle
        )
        columns = _partition_ngrams_by_shard(
            tokens, length, ends, counts, target_shards[ends]
        )
        yield *columns, *[pa.nulls(len(columns[0]))] * (order - length)


def _count_distinct_with_positions(
    keys: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one position and the count of each distinct key selected by ``mask``."""
    sort_indices, offsets = group_by_key(keys[mask])
    positions = np.flatnonzero(mask).astype(np.int32)
    return positions[sort_indices][offsets[:-1]], np.diff(offsets).astype(np.int32)


def _partition_ngrams_by_shard(
    tokens: np.ndarray,
    length: int,
    ends: np.ndarray,
    counts: np.ndarray,
    target_shards: np.ndarray,
) -> Columns:
    """Partition the n-grams ending at ``ends`` by shard, sorted by first token to aid compression."""
    sort_indices = np.argsort(tokens[ends - length + 1])
    sort_indices = sort_indices[np.argsort(target_shards[sort_indices], kind="stable")]
    ends, counts, target_shards = (
        ends[sort_indices],
        counts[sort_indices],
        target_shards[sort_indices],
    )
    del sort_indices
    first_tokens = tokens[ends - length + 1].view(np.int64)
    endings = (
        tokens.astype(np.int32)[ends - lag] for lag in reversed(range(length - 1))
    )
    offsets = run_offsets(target_shards)
    list_columns = (
        to_list_array(values, offsets) for values in (counts, first_tokens, *endings)
    )
    return target_shards[offsets[:-1]], np.full(len(offsets) - 1, length), *list_columns


def _aggregate_ngram_counts(
    batch: pa.RecordBatch, order: int, frequent_keys: pa.Array
) -> Iterator[NgramCounts]:
    """Yield the aggregated counts of a shard's n-grams, longest first."""
    counts, *tokens = _unpack_ngram_counts(batch, order)
    for length in range(order, 0, -1):
        counts, *tokens = _sum_by_ngram(counts, tokens)
        keys, contexts = _compute_keys_and_contexts(*tokens)
        yield NgramCounts(length, keys, contexts, counts)
        is_context_local = ~_is_in(contexts, frequent_keys)
        del keys, contexts
        if length > 1:
            counts, *tokens = (
                np.concatenate([derived[is_context_local], received])
                for derived, received in zip(
                    [counts, *tokens[:-1]], _unpack_ngram_counts(batch, length - 1)
                )
            )


def _unpack_ngram_counts(batch: pa.RecordBatch, length: int) -> list[np.ndarray]:
    """Return the counts of the shuffled n-grams of one length, followed by their token columns."""
    received = batch.filter(pc.equal(batch["length"], length)).drop_columns(
        ["shard", "length"]
    )
    return [column.flatten().to_numpy() for column in received.columns[: length + 1]]


def _sum_by_ngram(counts: np.ndarray, tokens: list[np.ndarray]) -> list[np.ndarray]:
    """Return the total count of each distinct n-gram, followed by the token columns."""
    sort_indices, offsets = group_by_key(_compute_keys_and_contexts(*tokens)[0])
    totals = row_sums(counts[sort_indices], offsets, np.int64)
    positions = sort_indices[offsets[:-1]]
    return [totals, *(column[positions] for column in tokens)]


def _compute_keys_and_contexts(
    first_tokens: np.ndarray, *endings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = first_tokens.view(np.uint64)
    contexts = np.broadcast_to(EMPTY_CONTEXT, len(first_tokens))
    for ending in endings:
        keys, contexts = ngram_keys(keys, ending.view(np.uint32)), keys
    return keys, contexts


def _is_in(keys: np.ndarray, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(keys, value_set).to_numpy(zero_copy_only=False)
