"""Tokenization of texts into hashed tokens and n-grams.

A text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended. The end token
also serves as the only context of the first word.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stockwright.llm.support.arrays import combine_hashes, concat_ranges
from stockwright.llm.support.words import LOWER_CASE, split_words

END = np.uint64(0xE0D0_F7E8_7E0D_0F7E)
EMPTY_CONTEXT = np.uint64(1)


class Ngrams(NamedTuple):
    """The n-gram ending at each token position, valid where ``exists`` is true.

    Its key is a hash of its context and 32 bits of its last token (``endings``), so counting needs
    only those two values. A unigram has an empty context and its key is the full token hash.
    """

    keys: np.ndarray
    contexts: np.ndarray
    endings: np.ndarray
    exists: np.ndarray


def tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes and per-text offsets. A null text contains only the end token."""
    words = split_words(texts, LOWER_CASE)
    tokens = np.insert(words.hashes(), words.offsets[1:], END)
    return tokens, words.offsets + np.arange(len(words.offsets))


def ngram_keys(contexts: np.ndarray, endings: np.ndarray) -> np.ndarray:
    """Compute the keys of n-grams with two or more tokens."""
    return combine_hashes(contexts, endings)


def ngrams_by_order(tokens: np.ndarray, offsets: np.ndarray) -> Iterator[Ngrams]:
    """Yield the unigrams, then the bigrams, and so on indefinitely."""
    endings = tokens.astype(np.uint32)
    lengths = np.diff(offsets)
    grams = Ngrams(
        tokens,
        np.broadcast_to(EMPTY_CONTEXT, len(tokens)),
        endings,
        np.ones(len(tokens), bool),
    )
    for min_position in count():
        yield grams
        contexts = np.roll(grams.keys, 1)
        exists = np.ones(len(tokens), bool)
        exists[concat_ranges(offsets[:-1], np.minimum(lengths, min_position))] = False
        grams = Ngrams(ngram_keys(contexts, endings), contexts, endings, exists)
