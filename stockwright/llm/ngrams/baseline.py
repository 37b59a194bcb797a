"""Exact unigram scores, used as a baseline for the n-gram model.

The vocabulary is unbounded. Counts for the most frequent tokens, which would be hot keys in a join,
are broadcast; occurrences of the remaining tokens are joined to their counts.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    size,
)

from stockwright.llm.ngrams.tokens import tokenize_and_hash
from stockwright.llm.ngrams.training import sum_counts_by_key, send_tokens
from stockwright.llm.support import exchange
from stockwright.llm.support.arrays import to_list_array, lengths_to_offsets, row_sums
from stockwright.llm.support.execution import (
    Columns,
    add_computed_columns,
    map_groups,
    settle,
)

SMOOTHING_PSEUDOCOUNT = 0.5


def unigram_scores(
    documents: DataFrame,
    training_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_broadcast_tokens: int = 1 << 20,
) -> DataFrame:
    """Return the id, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` for every row.

    The score sums log10((c + 0.5) / (N + 0.5 (V + 1))) over a text's tokens, where c is the token's
    count in ``training_df``, which has N tokens and vocabulary size V. Tokens with c > 0 are known.
    Nulls, duplicate rows and other columns are handled as in ``score_texts``.
    """
    text = col(text_column).cast("string").alias("text")
    counts_df = _count_tokens(training_df.select(text))
    total_tokens, vocab_size, min_common_count = _compute_vocabulary_stats(
        counts_df, max_broadcast_tokens
    )
    common_counts = counts_df.where(col("count") >= min_common_count).toArrow()
    broadcast_log_counts = documents.sparkSession.sparkContext.broadcast(
        pd.Series(
            np.log10(common_counts["count"].to_numpy() + SMOOTHING_PSEUDOCOUNT),
            common_counts["token"].to_numpy(),
        )
    )
    partial_scores_df = add_computed_columns(
        documents.select(col(id_column).alias("id"), text),
        col("text"),
        lambda texts: _score_common_tokens(texts, broadcast_log_counts.value),
        "n_tokens long, common_sum double, rare array<long>",
    )
    partial_scores_df = settle(
        partial_scores_df.drop("text").withColumn("row", monotonically_increasing_id())
    )
    rare_scores_df = (
        partial_scores_df.select("row", explode("rare").alias("token"))
        .join(counts_df, "token")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            # Sum as decimals so the result does not depend on aggregation order.
            F.sum(
                log10(col("count") + SMOOTHING_PSEUDOCOUNT).cast("decimal(16, 13)")
            ).alias("rare_sum"),
        )
    )
    n_unknown = size("rare") - coalesce("rare_known", lit(0))
    score = (
        col("common_sum")
        + coalesce(col("rare_sum").cast("double"), lit(0.0))
        + n_unknown * np.log10(SMOOTHING_PSEUDOCOUNT).item()
        - col("n_tokens")
        * np.log10(total_tokens + SMOOTHING_PSEUDOCOUNT * (vocab_size + 1)).item()
    )
    return partial_scores_df.join(rare_scores_df, "row", "left").select(
        col("id").alias(id_column),
        "n_tokens",
        (col("n_tokens") - n_unknown).alias("n_known"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        score.alias("base_score"),
    )


def _count_tokens(texts_df: DataFrame) -> DataFrame:
    def merge_counts(packets: pa.RecordBatch) -> list[Columns]:
        tokens, counts = sum_counts_by_key(packets)
        return [(tokens.view(np.int64), counts)]

    packets_df = exchange.send_segments(
        texts_df, partial(send_tokens, shards=exchange.shard_count(texts_df))
    )
    return settle(
        map_groups(packets_df, ["shard"], merge_counts, "token long, count long")
    )


def _compute_vocabulary_stats(
    counts_df: DataFrame, max_common: int
) -> tuple[int, int, int]:
    """Return total tokens, vocabulary size and a count cutoff met by at most ``max_common``."""
    bit_length = length(F.bin("count")).alias("bits")
    histogram = counts_df.groupBy(bit_length).agg(F.sum("count"), count("*")).collect()
    total_tokens = 0
    vocab_size = 0
    min_common_count = 1
    for bit_length, n_tokens, n_distinct in sorted(histogram, reverse=True):
        total_tokens = total_tokens + n_tokens
        vocab_size = vocab_size + n_distinct
        if vocab_size > max_common:
            min_common_count = max(min_common_count, 1 << bit_length)
    return total_tokens, vocab_size, min_common_count


def _score_common_tokens(texts: pa.Array, log_counts: pd.Series) -> Columns:
    tokens, offsets = tokenize_and_hash(texts)
    tokens = tokens.view(np.int64)
    indices = log_counts.index.get_indexer(tokens)
    is_rare = indices < 0
    token_log_counts = np.zeros(len(tokens))
    token_log_counts[~is_rare] = log_counts.to_numpy()[indices[~is_rare]]
    rare_tokens = to_list_array(
        tokens[is_rare], lengths_to_offsets(row_sums(is_rare, offsets, np.int64))
    )
    return np.diff(offsets), row_sums(token_log_counts, offsets), rare_tokens
