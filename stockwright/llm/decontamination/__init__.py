"""Detect benchmark contamination in training documents using a positional inverted index."""

from stockwright.llm.decontamination.index import build_index, indexed_documents
from stockwright.llm.decontamination.search import contamination_report, find_matches

__all__ = ["build_index", "contamination_report", "find_matches", "indexed_documents"]
