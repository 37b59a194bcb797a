"""Cross-document substring deduplication by iteratively doubling the window length.

Every sub-window of a duplicate window is also a duplicate. The first level therefore fingerprints
all short windows in the corpus, and each later level doubles the length, scanning only the ranges
fully covered by duplicates at the previous level. The search stops when no candidate ranges remain
or the full window length is reached; longer duplicates are unions of full windows.

Intermediate levels shuffle 8 bytes per window, batched into packets. A hash collision there only
passes an extra candidate to the next level. The final level compares 64 additional bits within a
bounded-size shard, so its false positive rate (about 1e-13 per window) does not grow with the corpus.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrays_zip, coalesce, col, xxhash64

from stockwright.llm.support import exchange
from stockwright.llm.support.arrays import (
    combine_hashes,
    flatten_lists,
    group_by_key,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_numbers,
    positions_to_rows,
    row_sums,
    run_offsets,
)
from stockwright.llm.support.execution import (
    Columns,
    broadcast_if_small,
    map_partitions,
    with_deterministic_order,
    settle,
    text_batch_slices,
)
from stockwright.llm.support.words import VERBATIM, split_words

ROW_KEY = ["id", "text_hash"]
WORD_RANGES_SCHEMA = "id long, text_hash long, starts array<long>, ends array<long>"
SHORT_WINDOW_DTYPE = np.dtype([("fingerprint", "<u4"), ("position", "<u4")])
FULL_WINDOW_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("position", "<u4"), ("id", "<i8")]
)
POSITION_DTYPE = np.dtype("<u4")


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 50,
    first_length: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Duplicates are detected
    on the original input, and repeats within a single document are kept. Each output row has the
    integer id, ``n_words``, ``n_removed``, ``kept_text`` (the remaining words, joined by single
    spaces) and the ``removed`` word ranges (``start``, ``end``).

    Null text is treated as empty. Rows with the same id are not deduplicated against each other.
    Rows with a null id are excluded from matching and keep all their words. Other columns are not
    read. Empty input produces an empty result.
    """
    if min(window, first_length) < 1:
        raise ValueError("window lengths must be positive")
    text = col(text_column).cast("string")
    texts = with_deterministic_order(
        documents.select(col(id_column).cast("long"), text).toDF("id", "text")
    )
    texts = texts.withColumn("text_hash", xxhash64("text"))
    repeated_ranges = broadcast_if_small(
        _find_repeated_ranges(texts, window, first_length)
    )
    deduplicated = map_partitions(
        texts.join(repeated_ranges, ROW_KEY, "left"),
        lambda batches: (
            _remove_word_ranges(batch[chunk])
            for batch in batches
            for chunk in text_batch_slices(batch["text"])
        ),
        "id long, n_words long, n_removed long, kept binary, start array<long>, end array<long>",
    )
    return deduplicated.select(
        col("id").alias(id_column),
        "n_words",
        "n_removed",
        col("kept").cast("string").alias("kept_text"),
        coalesce(arrays_zip("start", "end"), array()).alias("removed"),
    )


def level_lengths(first_length: int, window: int) -> list[int]:
    """Return each level's window length, doubling from ``first_length`` up to ``window``."""
    if first_length >= window:
        return [window]
    return [first_length, *level_lengths(2 * first_length, window)]


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` hashes by combining pairs of shorter windows."""
    for prev_length, next_length in pairwise(level_lengths(1, length)):
        step = next_length - prev_length
        hashes = combine_hashes(hashes[:-step], hashes[step:])
    return hashes


def _find_repeated_ranges(
    texts: DataFrame, window: int, first_length: int
) -> DataFrame:
    """Return the word ranges to remove, omitting rows that have none."""
    candidates = texts.filter(col("id").isNotNull())
    *short_lengths, _ = level_lengths(first_length, window)
    for length in short_lengths:
        ranges = _run_level(candidates, length, window)
        if ranges.isEmpty():
            return ranges
        candidates = candidates.drop("starts", "ends").join(
            broadcast_if_small(ranges), ROW_KEY
        )
        candidates = settle(candidates)
    return _run_level(candidates, window, window)


def _run_level(candidates: DataFrame, length: int, window: int) -> DataFrame:
    """Find ranges of at least ``window`` words covered by duplicate ``length``-word windows."""
    layout = FULL_WINDOW_DTYPE if length == window else SHORT_WINDOW_DTYPE
    send_fn = partial(
        _send_windows_to_shards,
        length=length,
        layout=layout,
        shards=exchange.shard_count(candidates),
    )
    ranges = exchange.scatter_gather(
        exchange.send_segments(candidates, send_fn),
        partial(_find_shard_duplicates, layout=layout),
        partial(_merge_marked_windows, length=length, window=window),
        WORD_RANGES_SCHEMA,
    )
    return settle(ranges.dropDuplicates(ROW_KEY))


def _mark_duplicate_windows(
    keys: np.ndarray, windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of duplicate windows and the index of one representative window per key.

    A short window is a duplicate if its key repeats; a full window only if a smaller id has its key.
    """
    order, offsets = group_by_key(keys)
    group_sizes = np.diff(offsets)
    is_duplicate = np.zeros(len(keys), bool)
    if windows.dtype == SHORT_WINDOW_DTYPE:
        is_duplicate[order[np.repeat(group_sizes > 1, group_sizes)]] = True
    else:
        ids = windows["id"][order]
        is_duplicate[order] = ids > np.repeat(
            np.minimum.reduceat(ids, offsets[:-1]), group_sizes
        )
    return is_duplicate, order[offsets[:-1]]


def _send_windows_to_shards(
    segment: int, rows: pa.RecordBatch, length: int, layout: np.dtype, shards: int
) -> Iterator[Columns]:
    """Mark duplicates within a segment, then send the rest and one window per key to the shards."""
    words = split_words(rows["text"], VERBATIM)
    word_offsets = words.offsets
    hashes = words.hashes()
    del words
    starts, ends = _get_word_ranges(rows, word_offsets)
    positions = concat_ranges(starts, np.maximum(ends - starts - length + 1, 0))
    keys = window_hashes(hashes, length)[positions]
    target_shards = exchange.hash_to_shard(keys, shards)
    windows = np.empty(len(positions), layout)
    if layout == FULL_WINDOW_DTYPE:
        keys = window_hashes(mix64(hashes), length)[positions]
        windows["id"] = rows["id"].to_numpy()[
            positions_to_rows(word_offsets, positions)
        ]
    windows["fingerprint"], windows["position"] = keys, positions
    del hashes, positions

    is_duplicate, representatives = _mark_duplicate_windows(keys, windows)
    should_send = ~is_duplicate
    should_send[representatives] = True
    row_keys = [rows[name].to_numpy() for name in ROW_KEY]
    yield exchange.build_state_packet(
        segment, (row_keys, word_offsets, windows["position"][is_duplicate])
    )
    yield exchange.to_shards(
        segment, target_shards[should_send], windows.compress(should_send)
    )


def _find_shard_duplicates(
    shard: int, packets: pa.RecordBatch, layout: np.dtype
) -> Columns:
    windows = exchange.unpack_records(packets, layout)
    is_duplicate, _ = _mark_duplicate_windows(
        np.ascontiguousarray(windows["fingerprint"]), windows
    )
    senders = exchange.unpack_senders(packets, layout)
    return exchange.to_segments(
        shard, senders[is_duplicate], windows["position"][is_duplicate]
    )


def _merge_marked_windows(
    memo: tuple, replies: pa.RecordBatch, length: int, window: int
) -> Columns:
    """Merge a segment's duplicate windows into per-document word ranges."""
    row_keys, word_offsets, local_positions = memo
    positions = np.concatenate(
        [local_positions, exchange.unpack_records(replies, POSITION_DTYPE)]
    )
    positions = np.flatnonzero(np.bincount(positions))
    row_indices = positions_to_rows(word_offsets, positions)
    runs = run_offsets(positions + row_indices - np.arange(len(positions)))
    starts, ends, row_indices = (
        positions[runs[:-1]],
        positions[runs[1:] - 1] + length,
        row_indices[runs[:-1]],
    )
    is_long = ends - starts >= window
    starts, ends, row_indices = starts[is_long], ends[is_long], row_indices[is_long]

    overlapping = np.flatnonzero(starts[1:] < ends[:-1])
    starts, row_indices = np.delete(starts, overlapping + 1), np.delete(
        row_indices, overlapping + 1
    )
    ends = np.delete(ends, overlapping)
    offsets = run_offsets(row_indices)
    return (
        *(key[row_indices[offsets[:-1]]] for key in row_keys),
        to_list_array(starts - word_offsets[row_indices], offsets),
        to_list_array(ends - word_offsets[row_indices], offsets),
    )


def _get_word_ranges(
    rows: pa.RecordBatch, word_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return batch-relative word ranges, or each text's full range if ``starts`` is absent."""
    if "starts" not in rows.column_names:
        return word_offsets[:-1], word_offsets[1:]
    starts, offsets = flatten_lists(rows["starts"])
    base_offsets = word_offsets[row_numbers(offsets)]
    return starts + base_offsets, flatten_lists(rows["ends"])[0] + base_offsets


def _remove_word_ranges(rows: pa.RecordBatch) -> Columns:
    words = split_words(rows["text"], VERBATIM)
    starts, ends = _get_word_ranges(rows, words.offsets)
    keep_mask = np.ones(len(words.starts), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    n_kept = row_sums(keep_mask, words.offsets, np.int64)
    kept_words = to_list_array(
        words.spellings().filter(keep_mask), lengths_to_offsets(n_kept)
    )
    kept_text = pc.binary_join(kept_words, pa.scalar(b" ", pa.large_binary()))
    return (
        rows["id"],
        words.counts,
        words.counts - n_kept,
        kept_text,
        rows["starts"],
        rows["ends"],
    )
