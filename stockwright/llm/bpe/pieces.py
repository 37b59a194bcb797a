"""Pre-tokenize text into pieces and apply BPE merges in batches. Tokens never span pieces."""

import sys
from functools import cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stockwright.llm.bpe.vocabulary import Vocabulary
from stockwright.llm.support.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

OTHER, LETTER, NUMBER, SPACE = range(4)
# Code points with the Unicode White_Space property.
WHITE_SPACE = [
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
]
# Suffixes that form a separate piece together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Maximum lookahead, in characters, needed to determine where a piece ends.
PIECE_LOOKAHEAD = 2
LONG_PIECE_BYTES = 96


def byte_offsets(code_points: np.ndarray) -> np.ndarray:
    """Return the UTF-8 start offset of each code point, followed by the final end offset."""
    sizes = np.ones(len(code_points), np.uint8)
    for threshold in (0x80, 0x800, 0x10000):
        sizes += code_points >= threshold
    return lengths_to_offsets(sizes)


def find_piece_boundaries(
    code_points: np.ndarray, text_boundaries: np.ndarray
) -> np.ndarray:
    r"""Return a boolean mask of piece boundaries. ``text_boundaries`` delimits the input texts.

    Equivalent to the standard byte-level pre-tokenization regex:
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
    """
    char_classes = _build_character_class_table()[code_points]
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_boundaries] = True
    is_piece_boundary = is_text_boundary.copy()
    is_piece_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

    last_spaces = np.flatnonzero(
        (char_classes[:-1] == SPACE)
        & (char_classes[1:] != SPACE)
        & ~is_text_boundary[1:-1]
    )
    is_piece_boundary[last_spaces] = True
    is_piece_boundary[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_piece_boundary[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_piece_boundary[matches + 1] = False
        is_piece_boundary[matches + 1 + len(suffix)] = True
    return is_piece_boundary


def merge_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    """Return the concatenated token ids of all pieces, merging each distinct piece only once."""
    encoded = pieces.dictionary_encode()
    data, offsets = flatten_bytes(encoded.dictionary)
    starts, sizes = offsets[:-1], np.diff(offsets)
    ids_by_offset = np.full(len(data), -1, np.int32)

    special_tokens = pa.array(
        [token.encode() for token in vocabulary.specials], pieces.type
    )
    special_ids = pa.array(list(vocabulary.specials.values()), pa.int32())
    ids_by_offset[starts] = special_ids.take(
        pc.index_in(encoded.dictionary, special_tokens)
    ).fill_null(-1)
    is_ordinary = ids_by_offset[starts] < 0
    is_short = sizes <= LONG_PIECE_BYTES
    for piece in np.flatnonzero(is_ordinary & ~is_short):
        span = slice(offsets[piece], offsets[piece + 1])
        ids_by_offset[span] = _merge_with_heap(
            vocabulary.byte_ids[data[span]].tolist(), vocabulary
        )
    is_short &= is_ordinary
    _merge_vectorized(
        data, starts[is_short], sizes[is_short], vocabulary, ids_by_offset
    )

    token_starts = np.flatnonzero(ids_by_offset >= 0)
    token_offsets = np.searchsorted(token_starts, offsets)
    piece_indices = encoded.indices.to_numpy()
    return ids_by_offset[token_starts][
        concat_ranges(
            token_offsets[piece_indices], np.diff(token_offsets)[piece_indices]
        )
    ]


def _merge_vectorized(
    data: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    vocabulary: Vocabulary,
    ids_by_offset: np.ndarray,
) -> None:
    """Apply each piece's lowest-rank merge per pass, writing its final ids to ``ids_by_offset``."""
    no_merge_rank = len(vocabulary.merges)
    positions = concat_ranges(starts, sizes)
    ids = vocabulary.byte_ids[data[positions]]
    is_last = np.zeros(len(ids), bool)
    is_last[np.cumsum(sizes) - 1] = True
    ranks = np.full(len(ids), -1, np.int32)
    while len(ids):
        ends = np.flatnonzero(is_last) + 1
        sizes = np.diff(ends, prepend=0)
        ranks[ends - 1] = no_merge_rank
        stale_indices = np.flatnonzero(ranks < 0)
        ranks[stale_indices] = vocabulary.ranks(
            ids[stale_indices], ids[stale_indices + 1]
        )
        min_ranks = np.repeat(np.minimum.reduceat(ranks, ends - sizes), sizes)
        is_active = min_ranks < no_merge_rank
        finished_indices = np.flatnonzero(~is_active)
        ids_by_offset[positions[finished_indices]] = ids[finished_indices]

        merge_indices = _select_non_overlapping_pairs(
            np.flatnonzero((ranks == min_ranks) & is_active)
        )
        ids[merge_indices] = vocabulary.merges[ranks[merge_indices], 2]
        is_last[merge_indices] = is_last[merge_indices + 1]
        ranks[merge_indices] = ranks[merge_indices - 1] = -1
        is_active[merge_indices + 1] = False
        active_indices = np.flatnonzero(is_active)
        ids, positions, ranks, is_last = (
            array[active_indices] for array in (ids, positions, ranks, is_last)
        )


def _select_non_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Select pairs to merge, resolving overlaps (as in ``aaa``) greedily from left to right."""
    runs = run_offsets(positions - np.arange(len(positions)))
    return positions[
        (positions - np.repeat(positions[runs[:-1]], np.diff(runs))) & 1 == 0
    ]


def _merge_with_heap(ids: list[int], vocabulary: Vocabulary) -> list[int]:
    """Merge one long piece in ``O(n log n)``. Return the token id starting at each byte, or -1."""
    size = len(ids)
    ids = [*ids, -1]
    next_pos = list(range(1, size + 2))
    prev_pos = list(range(-1, size))
    heap = []

    def get_rank(pos: int) -> int | None:
        return vocabulary.rank_by_pair.get((ids[pos], ids[next_pos[pos]]))

    def push_candidate(pos: int) -> None:
        if pos >= 0 and (rank := get_rank(pos)) is not None:
            heappush(heap, (rank, pos))

    for pos in range(size):
        push_candidate(pos)
    while heap:
        rank, pos = heappop(heap)
        if get_rank(pos) == rank:
            ids[pos], ids[next_pos[pos]] = int(vocabulary.merges[rank, 2]), -1
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            push_candidate(prev_pos[pos])
            push_candidate(pos)
    return ids[:size]


@cache
def _build_character_class_table() -> np.ndarray:
    """Classify every code point using Arrow's Unicode tables, which are newer than Python's."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    code_points[0xD800:0xE000] = 0
    utf8_bytes = np.frombuffer(
        code_points.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    chars = to_binary_array(utf8_bytes, byte_offsets(code_points)).cast(
        pa.large_string()
    )
    char_classes = np.full(len(code_points), OTHER, np.uint8)
    char_classes[pc.utf8_is_alpha(chars).to_numpy(zero_copy_only=False)] = LETTER
    char_classes[pc.utf8_is_numeric(chars).to_numpy(zero_copy_only=False)] = NUMBER
    char_classes[WHITE_SPACE] = SPACE
    return char_classes
