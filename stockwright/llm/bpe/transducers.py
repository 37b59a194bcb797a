"""Streaming BPE encoder and decoder."""

import codecs
import re
from collections.abc import Iterator, Sequence

import numpy as np

from stockwright.llm.bpe.pieces import (
    PIECE_LOOKAHEAD,
    byte_offsets,
    merge_pieces,
    find_piece_boundaries,
)
from stockwright.llm.bpe.vocabulary import Vocabulary
from stockwright.llm.support.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    positions_to_rows,
)

MAX_CHARACTER_BYTES = 4


class Encoder:
    """Incrementally encode a batch of text streams, emitting each token ID once it is stable.

    A token is stable when its piece is known to be complete, or when it is followed by at least
    the vocabulary's lookahead within that piece. Each stream buffers only the text after its last
    stable token, so memory use is constant even for an arbitrarily long word.
    """

    def __init__(self, vocabulary: Vocabulary, num_streams: int):
        self._vocabulary = vocabulary
        special_tokens = sorted(vocabulary.specials, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        # Number of trailing characters that may still join another piece or a special token.
        self._undecided = PIECE_LOOKAHEAD + max(map(len, special_tokens), default=0)
        self._lookahead = max(
            vocabulary.lookahead, MAX_CHARACTER_BYTES * (self._undecided + 1)
        )
        self.pending = [""] * num_streams
        # A token can end mid-character, so count the emitted bytes of the first pending character.
        self._bytes_out = np.zeros(num_streams, np.int64)

    def feed(
        self, stream_ids: Sequence[int], chunks: Sequence[str], ended: Sequence[bool]
    ) -> list[np.ndarray]:
        """Append a chunk to each given stream and return its newly stable token IDs."""
        buffers = [
            self.pending[stream_id] + chunk
            for stream_id, chunk in zip(stream_ids, chunks)
        ]
        text = "".join(buffers)
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        char_to_byte = byte_offsets(code_points)
        bounds = lengths_to_offsets([len(buffer) for buffer in buffers])
        resume_offsets = char_to_byte[bounds[:-1]] + self._bytes_out[stream_ids]

        special_spans = np.array(list(self._special_spans(buffers, bounds)), np.int64)
        is_boundary = find_piece_boundaries(
            code_points, np.append(bounds, special_spans)
        )
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        piece_offsets = char_to_byte[np.flatnonzero(is_boundary)]
        mid_char_offsets = resume_offsets[self._bytes_out[stream_ids] > 0]
        piece_offsets = np.insert(
            piece_offsets,
            np.searchsorted(piece_offsets, mid_char_offsets),
            mid_char_offsets,
        )
        pieces = to_binary_array(np.frombuffer(text.encode(), np.uint8), piece_offsets)
        token_ids = merge_pieces(pieces, self._vocabulary)

        safe_char_ends = np.maximum(
            bounds[1:] - np.where(ended, 0, self._undecided), bounds[:-1]
        )
        safe_byte_ends = np.maximum(char_to_byte[safe_char_ends], resume_offsets)
        stable_ends = np.maximum(
            piece_offsets[positions_to_rows(piece_offsets, safe_byte_ends)],
            safe_byte_ends - self._lookahead,
        )
        token_offsets = lengths_to_offsets(self._vocabulary.lengths[token_ids])
        emit_starts = positions_to_rows(token_offsets, resume_offsets)
        emit_ends = positions_to_rows(token_offsets, stable_ends)
        pending_starts = positions_to_rows(char_to_byte, token_offsets[emit_ends])
        self._bytes_out[stream_ids] = (
            token_offsets[emit_ends] - char_to_byte[pending_starts]
        )
        for stream_id, start, end in zip(stream_ids, pending_starts, bounds[1:]):
            self.pending[stream_id] = text[start:end]
        return [token_ids[start:end] for start, end in zip(emit_starts, emit_ends)]

    def _special_spans(
        self, buffers: list[str], bounds: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        for buffer, start in zip(buffers, bounds):
            for match in self._special.finditer(buffer):
                yield start + match.start(), start + match.end()


class Decoder:
    """Incrementally decode token IDs, buffering up to three bytes of an incomplete character.

    Invalid UTF-8 sequences are replaced with U+FFFD, and out-of-vocabulary IDs are skipped.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokens = vocabulary.tokens
        self._utf8 = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def feed(self, token_ids: np.ndarray, ended: bool = False) -> str:
        """Return the characters completed by these IDs. The decoder is reusable after ``ended``."""
        valid_ids = token_ids[(token_ids >= 0) & (token_ids < len(self._tokens))]
        return self._utf8.decode(
            flatten_bytes(self._tokens.take(valid_ids))[0].tobytes(), ended
        )
