"""Positional inverted index of a corpus, stored as a DataFrame.

The index is partitioned by document, as in a search engine: each *segment* of a few megabytes has
its own posting list per term. This avoids a shuffle and keeps posting lists short even for the most
frequent terms. Word positions are consecutive across the documents of a segment. Each segment has
one metadata row, with a null term, that holds its document IDs and lengths.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, posexplode

from stockwright.llm.support.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    run_offsets,
)
from stockwright.llm.support.exchange import iter_segments
from stockwright.llm.support.execution import Columns, map_partitions, settle
from stockwright.llm.support.words import ALPHANUMERIC, split_words

POSITION_BITS = 32


def build_index(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Build a positional inverted index that can be saved and searched later.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each row
    is a separate document, even if its ID is null or duplicated. Null or empty text has no words.
    Other columns are ignored. Empty input produces an empty index.
    """
    texts = documents.select(
        col(id_column).alias("id"), col(text_column).cast("string").alias("text")
    )
    id_type = texts.schema["id"].dataType.simpleString()
    return settle(
        map_partitions(
            texts,
            lambda batches: (
                columns
                for segment in iter_segments(batches)
                for columns in _build_inverted_index(*segment)
            ),
            "segment long, term binary, postings binary, "
            f"ids array<{id_type}>, lengths array<long>",
        )
    )


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``segment``, ``row``, ``doc_id`` and ``n_words`` for each indexed document."""
    entries = posexplode(arrays_zip("ids", "lengths")).alias("row", "entry")
    return (
        index.filter(col("ids").isNotNull())
        .select("segment", entries)
        .select("segment", "row", "entry.ids", "entry.lengths")
        .toDF("segment", "row", "doc_id", "n_words")
    )


def pack_postings(positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode sorted posting lists as varints (7 data bits, 1 continuation bit per byte)."""
    deltas = np.diff(positions, prepend=0)
    deltas[offsets[:-1]] = positions[offsets[:-1]]
    varint_sizes = np.ones(len(deltas), np.uint8)
    for bits in range(7, POSITION_BITS, 7):
        varint_sizes += deltas >= 1 << bits
    varint_offsets = lengths_to_offsets(varint_sizes)
    packed = np.empty(varint_offsets[-1], np.uint8)
    write_offsets = varint_offsets[:-1]
    while len(write_offsets):
        has_more = deltas > 0x7F
        packed[write_offsets] = (deltas & 0x7F) | (has_more << 7)
        write_offsets = write_offsets[has_more] + 1
        deltas = deltas[has_more] >> 7
    return to_binary_array(packed, varint_offsets[offsets])


def unpack_postings(postings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_postings`` into the original positions and offsets."""
    packed, byte_offsets = flatten_bytes(postings)
    varint_offsets = np.concatenate([[0], np.flatnonzero(packed < 0x80) + 1])
    deltas = (packed[varint_offsets[:-1]] & 0x7F).astype(np.int64)
    varint_sizes = np.diff(varint_offsets)
    for byte_index in range(1, varint_sizes.max(initial=0)):
        active = np.flatnonzero(varint_sizes > byte_index)
        deltas[active] |= (packed[varint_offsets[active] + byte_index] & 0x7F).astype(
            np.int64
        ) << 7 * byte_index
    offsets = np.searchsorted(varint_offsets, byte_offsets)
    prefix_sums = lengths_to_offsets(deltas)
    return (
        prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets)),
        offsets,
    )


def _build_inverted_index(segment_id: int, texts: pa.RecordBatch) -> Iterator[Columns]:
    words = split_words(texts["text"], ALPHANUMERIC)
    segment_bounds = np.array([0, len(texts)])
    yield [segment_id], [None], [None], to_list_array(
        texts["id"], segment_bounds
    ), to_list_array(words.counts, segment_bounds)

    encoded = words.spellings().dictionary_encode()
    postings = encoded.indices.to_numpy().astype(np.int64) << POSITION_BITS
    postings |= np.arange(len(postings))
    postings.sort()
    offsets = run_offsets(postings >> POSITION_BITS)
    postings &= (1 << POSITION_BITS) - 1
    terms = encoded.dictionary
    nulls = pa.nulls(len(terms))
    yield np.full(len(terms), segment_id), terms, pack_postings(
        postings, offsets
    ), nulls, nulls
