"""Compact sketches of shingle sets, and exact Jaccard comparison of two texts."""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise
from math import comb

import numpy as np
import pyarrow as pa

from stockwright.llm.support.arrays import (
    combine_hashes,
    count_distinct,
    flatten_lists,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_numbers,
)
from stockwright.llm.support.execution import PORTION_ROW_BITS, Columns
from stockwright.llm.support.words import LOWER_CASE, Words, split_words

SKETCH_SCHEMA = "n_shingles long, digest binary, halves array<long>, bitmap array<long>"
SHINGLE_BITS = 64 - PORTION_ROW_BITS
BITMAP_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class Banding:
    """Similarity threshold and LSH banding parameters for near-duplicate detection.

    Each of ``halves`` half-keys hashes ``rows`` minhashes, and each pair of half-keys keys one LSH
    table (Andoni and Indyk, E2LSH; Christiani, "Fast locality-sensitive hashing frameworks",
    2019). The defaults use 66 minhashes for 231 tables, where standard banding would need 1,386.
    """

    shingle_words: int = 5
    min_percent: int = 80
    halves: int = 22
    rows: int = 3

    def __post_init__(self) -> None:
        sizes = self.shingle_words, self.rows, self.halves - 1, self.min_percent
        if min(sizes) < 1 or self.min_percent > 100:
            raise ValueError(f"impossible parameters: {self}")

    @property
    def tables(self) -> int:
        return comb(self.halves, 2)

    @property
    def miss_chance(self) -> float:
        """The probability that two texts exactly at the threshold share no LSH key."""
        match_prob = (self.min_percent / 100) ** self.rows
        return (1 - match_prob + self.halves * match_prob) * (1 - match_prob) ** (
            self.halves - 1
        )


def sketch(texts: pa.Array, banding: Banding) -> Columns:
    """Compute the size, digest, half-keys and parity bitmap of each shingle set in a batch."""
    shingles, offsets = _build_shingle_sets(
        split_words(texts, LOWER_CASE), banding.shingle_words
    )
    digests = [
        blake2b(shingles[a:b], digest_size=16).digest() for a, b in pairwise(offsets)
    ]
    half_keys = _compute_half_keys(shingles, offsets, banding)
    return (
        np.diff(offsets),
        digests,
        half_keys,
        _build_parity_bitmaps(shingles, offsets),
    )


def symmetric_difference_lower_bounds(
    left: pa.RecordBatch, right: pa.RecordBatch
) -> np.ndarray:
    """Return a lower bound on the symmetric difference size for each left/right sketch pair.

    Each shingle in only one set flips one bit in the XOR of the bitmaps (Sandes et al., "Bitmap
    filter", 2020). The difference in set sizes is also a lower bound.
    """
    sizes = left["n_shingles"].to_numpy(), right["n_shingles"].to_numpy()
    bounds = np.abs(np.subtract.outer(*sizes))
    right_groups = list(_group_bitmaps_by_width(right["bitmap"]))
    for rows, left_bitmaps in _group_bitmaps_by_width(left["bitmap"]):
        for columns, right_bitmaps in right_groups:
            width = min(left_bitmaps.shape[1], right_bitmaps.shape[1])
            hamming_distances = np.zeros((len(rows), len(columns)), np.int32)
            for left_word, right_word in zip(
                _fold_bitmaps(left_bitmaps, width).T,
                _fold_bitmaps(right_bitmaps, width).T,
            ):
                hamming_distances += np.bitwise_count(left_word[:, None] ^ right_word)
            cells = np.ix_(rows, columns)
            bounds[cells] = np.maximum(bounds[cells], hamming_distances)
    return bounds


def shingle_set(text: bytes, shingle_words: int) -> set[tuple[bytes, ...]]:
    """Return a text's distinct shingles. A non-blank text with too few words is one shingle."""
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))))


def meets_jaccard_threshold(left: set, right: set, min_percent: int) -> bool:
    """Return whether the Jaccard similarity meets the threshold, using integer arithmetic."""
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= min_percent * (
        len(left) + len(right) - overlap
    )


def _build_shingle_sets(
    words: Words, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingle hashes of each text, and their offsets."""
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    stops = np.repeat(words.offsets[1:], counts)
    hashes = words.hashes()
    shingles = hashes[starts]
    for shift in range(1, shingle_words):
        next_hashes = hashes.take(starts + shift, mode="clip") * (
            starts + shift < stops
        )
        shingles = combine_hashes(shingles, next_hashes)
    rows = row_numbers(lengths_to_offsets(counts), np.uint64)
    keys, _ = count_distinct((rows << SHINGLE_BITS) | (shingles >> PORTION_ROW_BITS))
    offsets = np.searchsorted(
        keys >> SHINGLE_BITS, np.arange(len(counts) + 1, dtype=np.uint64)
    )
    return keys & ((1 << SHINGLE_BITS) - 1), offsets


def _compute_half_keys(
    shingles: np.ndarray, offsets: np.ndarray, banding: Banding
) -> pa.Array:
    non_empty = offsets[1:] > offsets[:-1]
    values = shingles.astype(np.uint32)
    permuted = np.empty_like(values)
    seeds = mix64(np.arange(1, banding.halves * banding.rows + 1, dtype=np.uint64))
    half_keys = []
    for key_seeds in seeds.reshape(banding.halves, banding.rows).tolist():
        half_key = np.full(non_empty.sum(), key_seeds[0], np.uint64)
        for seed in key_seeds:
            np.multiply(values, np.uint32(seed >> 32 | 1), out=permuted)
            permuted += np.uint32(seed & 0xFFFFFFFF)
            half_key = combine_hashes(
                half_key, np.minimum.reduceat(permuted, offsets[:-1][non_empty])
            )
        half_keys.append(half_key)
    keys = np.stack(half_keys, axis=1).ravel().view(np.int64)
    return to_list_array(keys, lengths_to_offsets(non_empty * banding.halves))


def _build_parity_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build bitmaps with a power-of-two word count; each shingle flips the bit it hashes to."""
    sizes = np.diff(offsets)
    min_widths = np.maximum(sizes * BITMAP_BITS_PER_SHINGLE / 64, 4)
    widths = 1 << np.ceil(np.log2(min_widths)).astype(np.int64)
    bit_offsets = lengths_to_offsets(widths) * 64
    bits = shingles.view(np.int64) & np.repeat(widths * 64 - 1, sizes)
    flip_counts = np.bincount(
        bits + np.repeat(bit_offsets[:-1], sizes), minlength=bit_offsets[-1]
    )
    words = np.packbits(flip_counts & 1, bitorder="little").view(np.int64)
    return to_list_array(words, bit_offsets // 64)


def _group_bitmaps_by_width(
    bitmaps: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    words, offsets = flatten_lists(bitmaps)
    widths = np.diff(offsets)
    for width in set(widths.tolist()):
        rows = np.flatnonzero(widths == width)
        yield rows, words[offsets[rows, None] + np.arange(width)].view(np.uint64)


def _fold_bitmaps(bitmaps: np.ndarray, width: int) -> np.ndarray:
    """XOR-fold the bitmaps to ``width`` words, equivalent to building them at that width."""
    return np.bitwise_xor.reduce(bitmaps.reshape(len(bitmaps), -1, width), axis=1)
