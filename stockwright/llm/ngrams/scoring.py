"""Smoothed n-gram probabilities from Bloom filter lookups, computed by either broadcasting the
filter or shuffling the lookup keys to its shards."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit

from stockwright.llm.ngrams.bloom import (
    FOLLOWER_REPEATS,
    FOLLOWERS,
    REPEATS,
    STATISTICS,
    BloomFilter,
    FilterShape,
)
from stockwright.llm.ngrams.tokens import tokenize_and_hash, ngrams_by_order
from stockwright.llm.ngrams.training import NgramModel
from stockwright.llm.support import exchange
from stockwright.llm.support.arrays import (
    count_distinct,
    flatten_bytes,
    lengths_to_offsets,
    row_sums,
)
from stockwright.llm.support.execution import (
    Columns,
    add_computed_columns,
    with_deterministic_order,
    text_batch_slices,
)

LevelLookup = Callable[[int, np.ndarray], np.ndarray]
Scorer = Callable[[pa.Array, LevelLookup], Columns]

SCORES_SCHEMA = "n_tokens long, score double"
MAX_BROADCAST_BYTES = 128 << 20
KEY_DTYPE = np.dtype("<u8")
RESPONSE_DTYPE = np.dtype([("key", KEY_DTYPE), ("levels", "u1", len(STATISTICS))])
FILTER_SENDER = -1


def score_texts(
    documents: DataFrame,
    model: NgramModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's id, ``n_tokens`` and ``score``, the log10 probability of its full text.

    A filter of up to ``max_broadcast_bytes`` is broadcast to avoid a shuffle. A larger one stays
    sharded and the lookup keys are shuffled to it. Both strategies produce the same scores.

    A null text is treated as empty and contains only the end token. Rows are scored independently,
    even if their ids are null or duplicated. Other columns are not read. Empty input returns no rows.
    """
    texts = documents.select(
        col(id_column).alias("id"), col(text_column).cast("string").alias("text")
    )
    score = partial(
        log_probabilities,
        order=model.order,
        shape=model.shape,
        total=model.tokens,
        types=model.types,
    )
    if model.size > max_broadcast_bytes:
        scored_df = _score_with_sharded_filter(
            with_deterministic_order(texts), model, score
        )
    else:
        filter_bc = documents.sparkSession.sparkContext.broadcast(
            collect_bloom_filter(model)
        )
        scored_df = add_computed_columns(
            texts,
            col("text"),
            lambda batch: score(batch, filter_bc.value.levels),
            SCORES_SCHEMA,
        )
    return scored_df.select(col("id").alias(id_column), "n_tokens", "score")


def collect_bloom_filter(model: NgramModel) -> BloomFilter:
    """Collect the model's slices into a single filter on the driver, one partition at a time."""
    sizes = np.ones(model.shards, np.int64)
    for shard, size in model.slices.select("shard", length("payload")).collect():
        sizes[shard] = size // KEY_DTYPE.itemsize
    bloom = BloomFilter(np.zeros(sizes.sum(), KEY_DTYPE), lengths_to_offsets(sizes))
    for shard, payload in model.slices.toLocalIterator(prefetchPartitions=True):
        bloom.words[bloom.offsets[shard] : bloom.offsets[shard + 1]] = np.frombuffer(
            payload, KEY_DTYPE
        )
    return bloom


def log_probabilities(
    texts: pa.Array,
    levels: LevelLookup,
    order: int,
    shape: FilterShape,
    total: int,
    types: int,
) -> Columns:
    """Return the token count and log10 probability of each text.

    P(w | h) = (repeats(hw) + followers(h) P(w | shorter h)) / (follower_repeats(h) + followers(h)).
    The base case is a uniform distribution over the vocabulary plus one unknown token. An n-gram is
    looked up only if its sub-n-grams were found, and its count is capped at theirs, which removes
    most false positives.
    """

    def lookup_counts(statistic: int, keys: np.ndarray) -> np.ndarray:
        codes, unique_keys = pd.factorize(keys)
        return shape.count_of(levels(statistic, unique_keys))[codes]

    tokens, offsets = tokenize_and_hash(texts)
    repeats = np.minimum(lookup_counts(REPEATS, tokens), total - types)
    probs = (repeats + types / (types + 1)) / total if total else np.ones(len(tokens))
    for grams in islice(ngrams_by_order(tokens, offsets), 1, order):
        positions = np.flatnonzero(grams.exists & (np.roll(repeats, 1) > 0))
        follower_repeats = lookup_counts(FOLLOWER_REPEATS, grams.contexts[positions])
        positions = positions[follower_repeats > 0]
        follower_repeats = follower_repeats[follower_repeats > 0]
        backoff_mass = np.maximum(
            lookup_counts(FOLLOWERS, grams.contexts[positions]), 1
        )
        ngram_repeats = np.minimum(repeats[positions], follower_repeats)
        nonzero = np.flatnonzero(ngram_repeats)
        ngram_repeats[nonzero] = np.minimum(
            ngram_repeats[nonzero],
            lookup_counts(REPEATS, grams.keys[positions[nonzero]]),
        )
        probs[positions] = (ngram_repeats + backoff_mass * probs[positions]) / (
            follower_repeats + backoff_mass
        )
        repeats = np.zeros(len(tokens))
        repeats[positions] = ngram_repeats
    return np.diff(offsets), row_sums(np.log10(probs), offsets)


def _score_with_sharded_filter(
    texts: DataFrame, model: NgramModel, score: Scorer
) -> DataFrame:
    requests_df = exchange.send_segments(
        texts, partial(_send_lookup_requests, order=model.order, shards=model.shards)
    )
    slices_df = model.slices.withColumn("segment", lit(FILTER_SENDER).cast("long"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, {SCORES_SCHEMA}"
    score_segment = partial(_score_from_responses, score=score)
    return exchange.scatter_gather(
        requests_df.unionByName(slices_df),
        _handle_lookup_requests,
        score_segment,
        schema,
    )


def _send_lookup_requests(
    segment: int, rows: pa.RecordBatch, order: int, shards: int
) -> Iterator[Columns]:
    yield exchange.build_state_packet(segment, pa.concat_batches([rows]))
    for grams in islice(ngrams_by_order(*tokenize_and_hash(rows["text"])), order):
        keys, _ = count_distinct(grams.keys[grams.exists])
        yield exchange.to_shards(segment, exchange.hash_to_shard(keys, shards), keys)


def _handle_lookup_requests(shard: int, packets: pa.RecordBatch) -> Columns:
    is_slice = packets["segment"].to_numpy() == FILTER_SENDER
    words = flatten_bytes(packets["payload"].filter(is_slice))[0].view(KEY_DTYPE)
    requests = packets.filter(~is_slice)
    keys = exchange.unpack_records(requests, KEY_DTYPE)
    responses = np.zeros(len(keys), RESPONSE_DTYPE)
    responses["key"] = keys
    for statistic in STATISTICS if len(words) else ():
        shard_filter = BloomFilter(words, np.array([0, len(words)]))
        responses["levels"][:, statistic] = shard_filter.levels(statistic, keys)
    is_hit = responses["levels"].any(axis=1)
    return exchange.to_segments(
        shard, exchange.unpack_senders(requests, KEY_DTYPE)[is_hit], responses[is_hit]
    )


def _score_from_responses(
    rows: pa.RecordBatch, replies: pa.RecordBatch, score: Scorer
) -> Columns:
    responses = exchange.unpack_records(replies, RESPONSE_DTYPE)
    keys, first_indices = np.unique(responses["key"], return_index=True)
    key_index = pd.Index(keys)
    # A key with no response gets index -1, which selects the trailing row of zeros.
    level_table = np.pad(responses["levels"][first_indices], ((0, 1), (0, 0)))

    def lookup_levels(statistic: int, query_keys: np.ndarray) -> np.ndarray:
        return level_table[key_index.get_indexer(query_keys), statistic]

    results = [
        score(rows["text"][batch_slice], lookup_levels)
        for batch_slice in text_batch_slices(rows["text"])
    ]
    return rows["id"], *map(np.concatenate, zip(*results))
