"""Score texts with an n-gram language model stored in a log-frequency Bloom filter."""

from stockwright.llm.ngrams.baseline import unigram_scores
from stockwright.llm.ngrams.bloom import FilterShape
from stockwright.llm.ngrams.scoring import score_texts
from stockwright.llm.ngrams.training import NgramModel, train_ngram_model

__all__ = [
    "FilterShape",
    "NgramModel",
    "score_texts",
    "train_ngram_model",
    "unigram_scores",
]
