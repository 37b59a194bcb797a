"""BPE encoding and decoding of DataFrame columns, using a broadcast vocabulary and no shuffle."""

from collections.abc import Iterator
from itertools import count, pairwise
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stockwright.llm.bpe.transducers import Decoder, Encoder
from stockwright.llm.bpe.vocabulary import Vocabulary
from stockwright.llm.support.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
)
from stockwright.llm.support.execution import (
    Columns,
    add_computed_columns,
    to_valid_utf8,
)

CHUNK_SIZE = 8192
PACKED_ID_DTYPE = np.dtype("<u4")


def encode_texts(
    documents: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    verify: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add ``ids`` and ``n_tokens`` columns, matching the ``tokenizers`` library on each full text.

    ``ids`` is an array, or a binary of little-endian unsigned 32-bit integers if ``packed`` is set.
    Special tokens in the text are recognised, but none are added. If ``verify`` is set, the ids are
    decoded in the same pass and ``decodes_exactly`` reports whether the text round-trips.

    Null or empty text produces no ids. Duplicate rows and other columns are preserved, except that
    existing columns with the output names are overwritten. Empty input returns no rows.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(column: pa.Array) -> Columns:
        texts = column.fill_null("").to_pylist()
        ids, offsets = encode_all(texts, broadcast_vocab.value)
        ids_per_row = (
            to_binary_array(ids.astype(PACKED_ID_DTYPE), offsets)
            if packed
            else to_list_array(ids, offsets)
        )
        round_trip_checks = (
            [list(map(eq, decode_all(ids, offsets, broadcast_vocab.value), texts))]
            if verify
            else []
        )
        return ids_per_row, np.diff(offsets), *round_trip_checks

    schema = f"ids {'binary' if packed else 'array<int>'}, n_tokens long"
    if verify:
        schema += ", decodes_exactly boolean"
    return add_computed_columns(documents, to_valid_utf8(text_column), encode, schema)


def decode_tokens(
    df: DataFrame, vocabulary: Vocabulary, ids_column: str = "ids"
) -> DataFrame:
    """Decode packed or unpacked token ids into a ``decoded`` column, keeping special tokens.

    A null input decodes to an empty string. Null or unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD. Duplicate rows and other columns are preserved, except that an existing
    ``decoded`` column is overwritten.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(column: pa.Array) -> Columns:
        return [list(decode_all(*_flatten_ids(column), broadcast_vocab.value))]

    return add_computed_columns(df, col(ids_column), decode, "decoded string")


def encode_all(
    texts: list[str], vocabulary: Vocabulary, chunk_size: int = CHUNK_SIZE
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts ``chunk_size`` characters at a time and return flattened ids and row offsets."""
    encoder = Encoder(vocabulary, len(texts))
    id_chunks = [[] for _ in texts]
    active_rows = list(range(len(texts)))
    for stop in count(chunk_size, chunk_size):
        chunks = [texts[row][stop - chunk_size : stop] for row in active_rows]
        is_last_chunk = [len(texts[row]) <= stop for row in active_rows]
        for row, ids in zip(
            active_rows, encoder.feed(active_rows, chunks, is_last_chunk)
        ):
            id_chunks[row].append(ids)
        active_rows = [row for row in active_rows if len(texts[row]) > stop]
        if not active_rows:
            break
    offsets = lengths_to_offsets([sum(map(len, parts)) for parts in id_chunks])
    return np.concatenate([part for parts in id_chunks for part in parts]), offsets


def decode_all(
    ids: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> Iterator[str]:
    """Yield the text of each row, decoding its token ids one chunk at a time."""
    decoder = Decoder(vocabulary)
    for start, end in pairwise(offsets.tolist()):
        yield "".join(
            decoder.feed(
                ids[pos : min(pos + CHUNK_SIZE, end)], ended=pos + CHUNK_SIZE >= end
            )
            for pos in range(start, end, CHUNK_SIZE)
        )


def _flatten_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if pa.types.is_nested(column.type):
        offsets = lengths_to_offsets(column.value_lengths().fill_null(0).to_numpy())
        return column.flatten().fill_null(-1).to_numpy(), offsets
    data, offsets = flatten_bytes(column)
    if (offsets % PACKED_ID_DTYPE.itemsize).any():
        raise ValueError("packed ids must have four bytes each")
    return data.view(PACKED_ID_DTYPE), offsets // PACKED_ID_DTYPE.itemsize
