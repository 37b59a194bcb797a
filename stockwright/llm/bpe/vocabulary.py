"""Byte-level BPE vocabulary: tokens, merge rules and the lookahead required for streaming."""

import json
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Tokenizer files map printable bytes to themselves and the rest to U+0100 onwards, in order.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_TO_UNICODE = [
    chr(byte if byte in _PRINTABLE else 0x100 + _UNPRINTABLE.index(byte))
    for byte in range(256)
]


@dataclass
class Vocabulary:
    """``tokens`` maps token IDs to bytes. ``merges[r]`` holds the left, right and merged IDs of
    the rule with rank ``r``. ``specials`` maps special tokens, which are never split, to IDs.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    merges: np.ndarray
    specials: dict[str, int]
    lookahead: int

    @cached_property
    def lengths(self) -> np.ndarray:
        """Token lengths in bytes, indexed by token ID."""
        return pc.binary_length(self.tokens).to_numpy()

    @cached_property
    def rank_by_pair(self) -> dict[tuple[int, int], int]:
        return {
            (left, right): rank
            for rank, (left, right, _) in enumerate(self.merges.tolist())
        }

    @cached_property
    def _pairs(self) -> pd.Index:
        return pd.Index(self.merges[:, 0] * len(self.tokens) + self.merges[:, 1])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each ID pair, or ``len(merges)`` if it has no merge rule."""
        pair_ranks = self._pairs.get_indexer(
            left.astype(np.int64) * len(self.tokens) + right
        )
        return np.where(pair_ranks < 0, len(self.merges), pair_ranks)


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a byte-level BPE ``tokenizers`` JSON file; raise ``ValueError`` for other tokenizers.

    The file's truncation, padding and post-processing settings are ignored.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    _validate_byte_level_config(config)
    token_to_id = config["model"]["vocab"]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair
        for pair in config["model"]["merges"]
    )
    merges = [
        (token_to_id[left], token_to_id[right], token_to_id[left + right])
        for left, right in pairs
    ]
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}

    unicode_to_byte = {ord(char): byte for byte, char in enumerate(BYTE_TO_UNICODE)}
    id_to_bytes = {
        token_id: content.encode() for content, token_id in special_tokens.items()
    }
    for token_text, token_id in token_to_id.items():
        if token_id not in id_to_bytes:
            id_to_bytes[token_id] = token_text.translate(unicode_to_byte).encode(
                "latin-1"
            )
    tokens = [
        id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
    ]
    byte_ids = [token_to_id[char] for char in BYTE_TO_UNICODE]
    return Vocabulary(
        pa.array(tokens, pa.large_binary()),
        np.array(byte_ids, np.int32),
        np.array(merges, np.int64).reshape(-1, 3),
        special_tokens,
        compute_required_lookahead(merges, byte_ids),
    )


def compute_required_lookahead(
    merges: list[tuple[int, int, int]], byte_ids: list[int]
) -> int:
    """Return the number of bytes that must follow a token so that further input cannot change it.

    The token at the end of the available input is unstable. A merge ``(a, b)`` propagates that
    instability one token to the left, to ``a``, if earlier merges could have extended the unstable
    token into ``b``. Merges apply in rank order, so instability propagates only along chains of
    increasing rank, and the longest chain bounds the lookahead (Berglund and van der Merwe,
    "Formalizing BPE tokenization", 2023). The bound requires each merged token to be produced by
    exactly one merge before it is used; merge lists that violate this raise ``ValueError``.
    """
    lengths = dict.fromkeys(byte_ids, 1)
    prefixes = {byte_id: (byte_id,) for byte_id in byte_ids}
    lookahead = dict.fromkeys(byte_ids, 0)
    for left, right, merged in merges:
        if left not in lengths or right not in lengths or merged in lengths:
            raise ValueError(
                f"the merge that makes token {merged} is repeated or out of order"
            )
        lookahead[left] = max(
            lookahead[left], lengths[left] + max(map(lookahead.get, prefixes[right]))
        )
        lengths[merged], lookahead[merged] = lengths[left] + lengths[right], 0
        prefixes[merged] = (*prefixes[left], merged)
    return max(lookahead.values())


def _validate_byte_level_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(any(map(token.get, token_options)) for token in config["added_tokens"])
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
