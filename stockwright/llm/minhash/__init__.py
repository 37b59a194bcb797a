"""Near-duplicate detection using MinHash LSH with tensored banding and exact verification."""

from stockwright.llm.minhash.grouping import near_duplicate_groups
from stockwright.llm.minhash.sketches import Banding

__all__ = ["Banding", "near_duplicate_groups"]
