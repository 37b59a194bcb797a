"""The log-frequency Bloom filter of Talbot and Osborne (EMNLP 2007).

A count is quantised to a level on a logarithmic scale, and its key is inserted once for every level
up to that one. A lookup probes successive levels until one is missing, so it never underestimates
the level, and the probability of overestimating falls exponentially with the error.

The filter is sharded by key into slices, each built by one task and sized for its own entries. All
bits of an entry are stored in a single 64-bit word.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import count
from math import ceil, log

import numpy as np

from stockwright.llm.support.arrays import GOLDEN_RATIO, mix64
from stockwright.llm.support.exchange import hash_to_shard

# Statistics stored per key. As an n-gram: its occurrences beyond the first. As a context: the sum
# of those repeats over the n-grams that extend it, and the number of distinct such n-grams.
STATISTICS = REPEATS, FOLLOWER_REPEATS, FOLLOWERS = range(3)
MAX_LEVEL = 255
BITS_PER_MASK = 5
MASK_CHOICE_BITS = 13


def _build_hash_matrix(rows: int, columns: int) -> np.ndarray:
    return mix64(
        np.arange(1, rows * columns + 1, dtype=np.uint64) * GOLDEN_RATIO
    ).reshape(rows, -1)


# Keys are already hashed, so one multiplication selects both an entry's word and its bit mask.
_MULTIPLIERS = _build_hash_matrix(MAX_LEVEL + 1, len(STATISTICS)) | 1
_MASKS = np.bitwise_or.reduce(
    1 << (_build_hash_matrix(1 << MASK_CHOICE_BITS, BITS_PER_MASK) & 63), axis=1
)


@dataclass(frozen=True)
class FilterShape:
    """Log quantisation ``base`` and filter size. 12 bits per entry gives 1% false positives."""

    base: float = 2.0
    bits_per_entry: int = 12

    def __post_init__(self) -> None:
        if self.base < 1.2 or self.bits_per_entry < 4:
            raise ValueError(
                "the base must be 1.2 or more, and an entry needs 4 bits or more"
            )

    @cached_property
    def _floors(self) -> np.ndarray:
        """The minimum count of each level, starting at level 1."""
        return np.unique(
            np.ceil(self.base ** np.arange(ceil(log(2**63, self.base)) + 1.0))
        )

    def level_of(self, counts: np.ndarray) -> np.ndarray:
        """Quantise each count to a level. A count of 0 maps to level 0."""
        return np.searchsorted(self._floors, counts, side="right")

    def count_of(self, levels: np.ndarray) -> np.ndarray:
        """Estimate each level's count as the geometric mean of its minimum and maximum."""
        estimates = np.sqrt(self._floors[:-1] * (self._floors[1:] - 1))
        return np.concatenate([[0], estimates]).take(levels, mode="clip")


@dataclass(frozen=True)
class BloomFilter:
    """A sharded Bloom filter in which slice ``s`` is ``words[offsets[s]:offsets[s+1]]``."""

    words: np.ndarray
    offsets: np.ndarray

    def levels(self, statistic: int, keys: np.ndarray) -> np.ndarray:
        """Return the number of consecutive levels present for each key, starting at level 1."""
        shards = hash_to_shard(keys, len(self.offsets) - 1)
        starts, sizes = (
            self.offsets[shards],
            np.diff(self.offsets).astype(np.uint64)[shards],
        )
        levels = np.zeros(len(keys), np.uint8)
        active_indices = np.arange(len(keys))
        for level in range(1, MAX_LEVEL + 1):
            word_indices, masks = _entries(keys, statistic, level, sizes)
            hits = np.flatnonzero(
                self.words.take(starts + word_indices) & masks == masks
            )
            if not len(hits):
                break
            active_indices, keys, starts, sizes = (
                array.take(hits) for array in (active_indices, keys, starts, sizes)
            )
            levels[active_indices] = level
        return levels


def build_slice(
    keys: np.ndarray, counts: list[np.ndarray], shape: FilterShape
) -> np.ndarray:
    """Build the words of one filter slice from the keys and their counts for each statistic."""
    levels = [shape.level_of(stat_counts) for stat_counts in counts]
    size = (
        int(sum(stat_levels.sum() for stat_levels in levels))
        * shape.bits_per_entry
        // 64
        + 1
    )
    words = np.zeros(size, np.uint64)
    for statistic in STATISTICS:
        active_indices = np.arange(len(keys))
        for level in count(1):
            active_indices = active_indices[levels[statistic][active_indices] >= level]
            if not len(active_indices):
                break
            np.bitwise_or.at(
                words,
                *_entries(keys[active_indices], statistic, level, np.uint64(size))
            )
    return words


def _entries(
    keys: np.ndarray, statistic: int, level: int, slice_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index within its slice and the bit mask for each key's entry."""
    hashes = keys * _MULTIPLIERS[level, statistic]
    masks = _MASKS.take(
        (hashes >> (32 - MASK_CHOICE_BITS)).view(np.int64) & (len(_MASKS) - 1)
    )
    hashes >>= 32
    hashes *= slice_sizes
    hashes >>= 32
    return hashes.view(np.int64), masks
