"""Phrase and proximity search for sliding windows of benchmark items in a positional index."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_set,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stockwright.llm.decontamination.index import (
    POSITION_BITS,
    indexed_documents,
    unpack_postings,
)
from stockwright.llm.support.arrays import (
    lengths_to_offsets,
    batch_slices,
    concat_ranges,
    positions_to_rows,
)
from stockwright.llm.support.execution import Columns, map_groups, settle
from stockwright.llm.support.words import ALPHANUMERIC, split_words

BLOCK_BYTES = 2 << 20
CANDIDATE_BATCH_SIZE = 1 << 19
MISSING_POSITION = (1 << POSITION_BITS) - 1


@dataclass(frozen=True)
class Windows:
    """Sliding word windows over a block of benchmark items.

    Window ``w`` spans ``lengths[w]`` words starting at ``starts[w]`` in item
    ``item_ids[items[w]]``. ``terms[w]`` holds its term IDs; short windows are padded by repeating
    the last ID.
    """

    item_ids: pa.Array
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray


class PostingLists:
    """One segment's posting lists for a block of benchmark items, indexed by term ID."""

    def __init__(self, rows: pa.RecordBatch, num_terms: int):
        rows = rows.sort_by("number")
        term_ids = rows["number"].to_numpy()
        self.positions, offsets = unpack_postings(rows["postings"])
        self.sizes = np.zeros(num_terms, np.int32)
        self.sizes[term_ids] = np.diff(offsets)
        self._offsets = lengths_to_offsets(self.sizes)
        entries = (
            np.repeat(term_ids << POSITION_BITS, np.diff(offsets)) | self.positions
        )
        self._entries = np.append(entries, np.iinfo(np.int64).max)

    def of(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given terms."""
        return self.positions[
            concat_ranges(self._offsets[term_ids], self.sizes[term_ids])
        ]

    def next_from(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one, or ``MISSING_POSITION``."""
        base_keys = term_ids.astype(np.int64) << POSITION_BITS
        next_entries = self._entries[
            np.searchsorted(self._entries, base_keys + positions)
        ]
        return np.minimum(next_entries - base_keys, MISSING_POSITION)


def find_matches(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 2,
    id_column: str = "item_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find all occurrences of benchmark item windows, allowing up to ``slop`` inserted words.

    A window is ``window`` consecutive words, or the whole item if it is shorter. Null or empty
    items have no windows. Each output row identifies the document (``segment``, ``row``,
    ``doc_id``), the window (``item_id``, ``item_start``), the matched word span ``[start, end)`` in
    the document, and the number of inserted words (``gap``, 0 for an exact phrase match). Items are
    deduplicated, and their IDs may be null.

    The benchmark is broadcast in blocks of about ``block_bytes``. Each block reads only the
    posting lists of its own terms.
    """
    if window < 1 or slop < 0:
        raise ValueError("the window must be positive and the slop not negative")
    items = benchmark.select(
        col(id_column).alias("id"), col(text_column).cast("string").alias("text")
    )
    num_blocks = (
        items.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    item_block = when(col("text") != "", pmod(xxhash64("id", "text"), lit(num_blocks)))
    block_matches = (
        _search_block(
            index, items.filter(item_block == block_id).distinct(), window, slop
        )
        for block_id in range(num_blocks)
    )
    return reduce(DataFrame.unionByName, map(settle, block_matches))


def contamination_report(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Aggregate matches into one row per indexed document, including unmatched documents.

    ``n_hit`` counts how many of the document's ``n_words`` are covered by an exact match, and
    ``contaminated`` is true if any are. ``item_ids`` lists the items with an exact match and
    ``near_item_ids`` those with only proximity matches, both sorted. Items with a null ID count
    towards ``n_hit`` but are omitted from both lists.
    """
    is_exact = col("gap") == 0
    document_stats = matches.groupBy("segment", "row").agg(
        _span_union_length(collect_set(when(is_exact, struct("start", "end")))).alias(
            "n_hit"
        ),
        sort_array(collect_set(when(is_exact, col("item_id")))).alias("exact"),
        sort_array(collect_set("item_id")).alias("any"),
    )
    n_hit = coalesce("n_hit", lit(0))
    return (
        indexed_documents(index)
        .join(document_stats, ["segment", "row"], "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            (n_hit > 0).alias("contaminated"),
            coalesce("exact", array()).alias("item_ids"),
            coalesce(array_except("any", "exact"), array()).alias("near_item_ids"),
        )
    )


def _span_union_length(spans: Column) -> Column:
    """Return the number of words covered by the spans, counting overlaps once."""

    def make_accumulator(word_count: Column, max_end: Column) -> Column:
        return struct(
            word_count.cast("long").alias("words"), max_end.cast("long").alias("reach")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        return make_accumulator(
            acc["words"] + max_end - greatest(acc["reach"], span["start"]), max_end
        )

    return aggregate(sort_array(spans), make_accumulator(lit(0), lit(0)), merge_span)[
        "words"
    ]


def _search_block(
    index: DataFrame, items: DataFrame, window: int, slop: int
) -> DataFrame:
    spark = index.sparkSession
    vocabulary, windows = _build_windows(items.toArrow(), window)
    query_terms = pa.table({"term": vocabulary, "number": np.arange(len(vocabulary))})
    filtered_index = (
        index.join(broadcast(spark.createDataFrame(query_terms)), "term", "left")
        .filter(col("number").isNotNull() | col("ids").isNotNull())
        .drop("term")
    )
    broadcast_windows = spark.sparkContext.broadcast(windows)
    doc_id_type = index.schema["ids"].dataType.elementType.simpleString()
    item_id_type = items.schema["id"].dataType.simpleString()
    return map_groups(
        filtered_index,
        ["segment"],
        lambda rows: _search_segment(rows, broadcast_windows.value, slop),
        f"segment long, row int, doc_id {doc_id_type}, item_id {item_id_type}, item_start long, "
        "start long, end long, gap long",
    )


def _build_windows(items: pa.Table, window: int) -> tuple[pa.Array, Windows]:
    """Return the distinct terms and sliding windows of the given items."""
    words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
    encoded = words.spellings().dictionary_encode()
    window_counts = np.maximum(words.counts - window + 1, words.counts > 0)
    item_indices = np.repeat(np.arange(len(items)), window_counts)
    starts = concat_ranges(np.zeros_like(window_counts), window_counts)
    lengths = np.minimum(words.counts, window)[item_indices]
    term_offsets = np.minimum(np.arange(window), lengths[:, None] - 1)
    term_ids = encoded.indices.to_numpy()[
        (words.offsets[item_indices] + starts)[:, None] + term_offsets
    ]
    windows = Windows(
        items["id"].combine_chunks(), item_indices, starts, lengths, term_ids
    )
    return encoded.dictionary.cast(pa.binary()), windows


def _search_segment(
    rows: pa.RecordBatch, windows: Windows, slop: int
) -> Iterator[Columns]:
    metadata = rows.filter(rows["ids"].is_valid())
    doc_offsets = lengths_to_offsets(metadata["lengths"].flatten().to_numpy())
    postings = PostingLists(
        rows.filter(rows["number"].is_valid()), windows.terms.max(initial=0) + 1
    )
    min_term_counts = postings.sizes[windows.terms].min(axis=1)
    candidate_windows = np.flatnonzero(min_term_counts)
    for batch in batch_slices(
        min_term_counts[candidate_windows], CANDIDATE_BATCH_SIZE // (slop + 1)
    ):
        window_ids, starts = _intersect_postings(
            postings, windows, candidate_windows[batch], slop
        )
        ends = _find_earliest_ends(postings, windows, window_ids, starts)
        gaps = ends - starts - windows.lengths[window_ids]
        doc_indices = positions_to_rows(doc_offsets, starts)
        is_match = (gaps <= slop) & (ends <= doc_offsets[doc_indices + 1])
        window_ids = window_ids[is_match]
        doc_indices = doc_indices[is_match]
        yield (
            np.full(len(window_ids), rows["segment"][0].as_py()),
            doc_indices,
            metadata["ids"].flatten().take(doc_indices),
            windows.item_ids.take(windows.items[window_ids]),
            windows.starts[window_ids],
            starts[is_match] - doc_offsets[doc_indices],
            ends[is_match] - doc_offsets[doc_indices],
            gaps[is_match],
        )


def _intersect_postings(
    postings: PostingLists, windows: Windows, window_ids: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window IDs and start positions of candidate matches.

    Every term must occur at most ``slop`` words after its expected position. Candidates come from
    the rarest term's posting list, shifted back by that term's offset in the window. They are then
    filtered against the remaining posting lists in ascending order of term frequency.
    """
    term_ids = windows.terms[window_ids]
    frequency_order = np.minimum(
        np.argsort(postings.sizes[term_ids]), windows.lengths[window_ids, None] - 1
    )
    rarest_terms = term_ids[np.arange(len(window_ids)), frequency_order[:, 0]]
    batch_rows = np.repeat(np.arange(len(window_ids)), postings.sizes[rarest_terms])
    starts = (postings.of(rarest_terms) - frequency_order[batch_rows, 0])[
        :, None
    ] - np.arange(slop + 1)
    candidates = np.unique(
        ((batch_rows[:, None] << POSITION_BITS) + starts)[starts >= 0]
    )
    batch_rows = candidates >> POSITION_BITS
    starts = candidates & MISSING_POSITION
    for term_offsets in frequency_order.T[1:]:
        expected_pos = starts + term_offsets[batch_rows]
        within_slop = (
            postings.next_from(
                term_ids[batch_rows, term_offsets[batch_rows]], expected_pos
            )
            <= expected_pos + slop
        )
        batch_rows = batch_rows[within_slop]
        starts = starts[within_slop]
    first_term_matches = postings.next_from(term_ids[batch_rows, 0], starts) == starts
    return window_ids[batch_rows[first_term_matches]], starts[first_term_matches]


def _find_earliest_ends(
    postings: PostingLists, windows: Windows, window_ids: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return each window's earliest exclusive end by greedily matching its terms in order."""
    ends = starts + 1
    for term_offset in range(1, windows.terms.shape[1]):
        next_ends = postings.next_from(windows.terms[window_ids, term_offset], ends) + 1
        ends = np.where(term_offset < windows.lengths[window_ids], next_ends, ends)
    return ends
