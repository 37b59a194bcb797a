"""Brute-force reference implementations used to verify the corpus operators."""

import re
from collections import defaultdict
from collections.abc import Iterable
from hashlib import sha256
from itertools import combinations

WHITESPACE_TOKEN_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
WORD_TOKEN_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def ngrams(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def shingles(words: list[str], size: int) -> list[tuple[str, ...]]:
    return ngrams(words, min(size, len(words))) if words else []


def smallest_linked(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def compute_contamination(
    texts: dict, items: dict, size: int = 10
) -> dict[int, tuple[int, int, set]]:
    """Return each document's word count, contaminated word count and matched benchmark item ids."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items.items():
        for ngram in shingles(WORD_TOKEN_PATTERN.findall(lower_ascii(text)), size):
            item_ids_by_ngram[ngram].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    report = {}
    for doc_id, text in texts.items():
        words = WORD_TOKEN_PATTERN.findall(lower_ascii(text))
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start, ngram in enumerate(ngrams(words, length)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[ngram]
        report[doc_id] = len(words), len(hit_positions), item_ids
    return report


def find_near_duplicates(
    texts: dict, size: int, threshold_pct: int = 80
) -> dict[int, tuple[int, int]]:
    """Return each document's distinct shingle count and component id, using all-pairs Jaccard."""
    shingle_sets = {
        doc_id: set(shingles(WHITESPACE_TOKEN_PATTERN.findall(lower_ascii(text)), size))
        for doc_id, text in texts.items()
    }

    def is_similar(smaller: set, larger: set) -> bool:
        if not 0 < threshold_pct * len(larger) <= 100 * len(smaller):
            return False
        overlap = len(smaller & larger)
        return 100 * overlap >= threshold_pct * (len(smaller) + len(larger) - overlap)

    ids_by_size = sorted(shingle_sets, key=lambda doc_id: len(shingle_sets[doc_id]))
    edges = [
        (a, b)
        for a, b in combinations(ids_by_size, 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    return {
        doc_id: (len(shingle_sets[doc_id]), component)
        for doc_id, component in smallest_linked(shingle_sets, edges).items()
    }


def without_repeats(texts: dict, size: int) -> dict[int, tuple[int, int, str]]:
    """Remove words covered by an n-gram that appears in an earlier document.

    Return each document's original word count, removed word count and remaining text.
    """
    seen, result = set(), {}
    for doc_id in sorted(texts):
        words = WHITESPACE_TOKEN_PATTERN.findall(texts[doc_id] or "")
        doc_ngrams = ngrams(words, size)
        removed_positions = {
            pos
            for start, ngram in enumerate(doc_ngrams)
            if ngram in seen
            for pos in range(start, start + size)
        }
        seen.update(doc_ngrams)
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        result[doc_id] = len(words), len(removed_positions), deduplicated_text
    return result
