"""Synthetic text generators for tests."""

from random import Random
from zlib import crc32


def numbered(prefix: str, count: int, start: int = 0) -> str:
    """Return a string of distinct, sequentially numbered words, e.g. ``a0 a1 a2``."""
    return " ".join(f"{prefix}{i}" for i in range(start, start + count))


def generate_text(
    rng: Random, n_words: int, syllables: str = "ba do ki lu me no ra si tu ve"
) -> str:
    """Generate random text in which each word has one to three of the given syllables."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def get_fold(doc_id: int, n_folds: int) -> int:
    return crc32(str(doc_id).encode()) % n_folds
