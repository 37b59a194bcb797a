"""Vectorized word tokenization and hashing that avoids allocating a Python object per word.

All separators are ASCII, so texts are processed directly as UTF-8 bytes.
"""

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from stockwright.llm.support.arrays import (
    to_binary_array,
    combine_hashes,
    flatten_bytes,
    lengths_to_offsets,
)

SPACE = 0x20
WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def _build_translation_table(separators: bytes, lower_case: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower_case else table


# Tokenization modes: VERBATIM splits on whitespace, LOWER_CASE also lowercases A-Z, and
# ALPHANUMERIC extracts lowercased runs of ASCII letters, digits and non-ASCII characters.
VERBATIM = _build_translation_table(WHITESPACE, lower_case=False)
LOWER_CASE = _build_translation_table(WHITESPACE, lower_case=True)
ALPHANUMERIC = _build_translation_table(ASCII_NON_ALPHANUMERIC, lower_case=True)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word ``w`` is ``data[starts[w]:ends[w]]``; ``offsets`` group words by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes."""
        lengths = self.ends - self.starts
        if prefix_bytes:
            lengths = np.minimum(lengths, prefix_bytes)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))

        def read_block(
            word_indices: np.ndarray | slice, byte_offset: int
        ) -> np.ndarray:
            masks = _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offset, 8)]
            return uint64_view[self.starts[word_indices] + byte_offset] & masks

        hashes = combine_hashes(lengths.astype(np.uint64), read_block(slice(None), 0))
        pending = np.arange(len(lengths))
        for byte_offset in range(8, _LONG_WORD_BYTES, 8):
            pending = pending[lengths[pending] > byte_offset]
            hashes[pending] = combine_hashes(
                hashes[pending], read_block(pending, byte_offset)
            )
        for word_index in pending[lengths[pending] > _LONG_WORD_BYTES]:
            word_bytes = self.data[self.starts[word_index] :][: lengths[word_index]]
            hashes[word_index] = int.from_bytes(
                blake2b(word_bytes, digest_size=8).digest()
            )
        return hashes

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return to_binary_array(
            self.data[self.data != SPACE], lengths_to_offsets(self.ends - self.starts)
        )


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Tokenize texts using one of this module's translation tables, treating nulls as empty."""
    data, text_offsets = flatten_bytes(texts)
    normalized = (
        np.insert(data, text_offsets[:-1], SPACE).tobytes().translate(translation_table)
    )
    data = np.frombuffer(normalized + b" " * 8, np.uint8)
    in_word = data != SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    word_offsets = np.searchsorted(starts, text_offsets + np.arange(len(text_offsets)))
    return Words(data, starts, ends, word_offsets)
