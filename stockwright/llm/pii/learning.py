"""Estimate labeler accuracies from votes and train a span classifier on the resulting soft labels."""

import re
from dataclasses import dataclass
from zlib import crc32

import numpy as np

from stockwright.llm.pii.labelers import LABELERS, Mention
from stockwright.llm.pii.spans import KINDS
from stockwright.llm.support.arrays import SparseRows, lengths_to_offsets, row_numbers

# Each kind hashes its features into a separate index range, so kinds never share weights.
SLOTS_PER_KIND = 1 << 15
FEATURES = len(KINDS) * SLOTS_PER_KIND
# Prior probability that a span is PII when all labelers abstain.
NO_VOTE_PROBABILITY = 0.25
# Pseudocounts for the prior on labeler accuracy: 17 correct votes out of 20.
PRIOR_RIGHT, PRIOR_VOTES = 17, 20
EM_STEPS = 200
DESCENT_STEPS = 150
LEARNING_RATE = 0.5
L2 = 1.0


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression on a span's votes, shape and context words.

    ``reliability`` holds each labeler's estimated accuracy per kind, and ``vote_weights`` holds the
    learned vote coefficients, which are initialised from those accuracies.
    """

    reliability: np.ndarray
    vote_weights: np.ndarray
    weights: np.ndarray

    def chance(self, mention: Mention, votes: list[int]) -> float:
        """Return the probability that a span is PII."""
        kind = KINDS.index(mention.kind)
        vote_score = self.vote_weights[kind] @ votes
        feature_score = self.weights[_slots(kind, looks_of(mention))].sum()
        return float(_sigmoid(_logit(NO_VOTE_PROBABILITY) + vote_score + feature_score))


def looks_of(mention: Mention) -> str:
    """Return a span's features, excluding votes, as a space-separated string."""
    shape = re.sub(r"\d", "9", re.sub(r"[^\W\d_]+", "a", mention.text[:32])).replace(
        " ", "_"
    )
    features = [
        f"shape={shape}",
        f"size={len(mention.text).bit_length()}",
        *(
            f"has={word}"
            for word in re.findall(r"\b[^\W\d_]{3,}\b", mention.text[:64].lower())
        ),
        *(
            f"before{distance}={word}"
            for distance, word in enumerate(reversed(mention.before))
        ),
        *(f"after{distance}={word}" for distance, word in enumerate(mention.after)),
    ]
    return " ".join(dict.fromkeys(features))


def estimate_reliability(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy per kind from the counts of each vote pattern.

    Uses expectation-maximisation with the true label as a latent variable (Dawid and Skene, 1979).
    A single vote carries no information about accuracy, so only spans with multiple votes are used.
    """
    has_multiple_votes = np.count_nonzero(votes, axis=1) > 1
    kinds = kinds[has_multiple_votes]
    votes = votes[has_multiple_votes]
    counts_by_kind = np.eye(len(KINDS))[kinds].T * counts[has_multiple_votes]
    accuracy = np.full((len(KINDS), len(LABELERS)), PRIOR_RIGHT / PRIOR_VOTES)
    class_prior = np.full(len(KINDS), 0.5)
    for _ in range(EM_STEPS):
        pii_probs = _posterior(accuracy, kinds, votes, class_prior[kinds])[:, None]
        expected_correct = (votes > 0) * pii_probs + (votes < 0) * (1 - pii_probs)
        accuracy = (counts_by_kind @ expected_correct + PRIOR_RIGHT) / (
            counts_by_kind @ (votes != 0) + PRIOR_VOTES
        )
        accuracy = np.maximum(accuracy, 0.5)
        class_prior = (counts_by_kind @ pii_probs[:, 0] + 1) / (
            counts_by_kind.sum(axis=1) + 2
        )
    return accuracy


def fit_classifier(
    reliability: np.ndarray, kinds: np.ndarray, votes: np.ndarray, looks: list[str]
) -> SpanClassifier:
    """Fit a classifier to soft labels derived from the votes and ``reliability``.

    The classifier is initialised from that label model. Each span is also included once with its
    votes masked, so that shape and context features can classify spans on which all labelers abstain.
    """
    targets = np.tile(_posterior(reliability, kinds, votes, NO_VOTE_PROBABILITY), 2)
    feature_indices = list(map(_slots, kinds.tolist(), looks)) * 2
    kinds = np.tile(kinds, 2)
    votes = np.concatenate([votes, np.zeros_like(votes)])
    columns = np.array([index for row in feature_indices for index in row], np.int64)
    vectors = SparseRows(
        lengths_to_offsets(list(map(len, feature_indices))),
        columns,
        np.ones(len(columns)),
    )
    row_indices = row_numbers(vectors.offsets)
    kind_one_hot = np.eye(len(KINDS))[kinds].T

    base_weights = _logit(reliability)
    parameters = np.zeros(FEATURES + base_weights.size)
    sum_squared_grads = np.ones(FEATURES + base_weights.size)
    weights = parameters[:FEATURES]
    corrections = parameters[FEATURES:].reshape(base_weights.shape)
    for _ in range(DESCENT_STEPS):
        vote_scores = ((base_weights + corrections)[kinds] * votes).sum(axis=1)
        logits = (
            _logit(NO_VOTE_PROBABILITY) + vote_scores + vectors.dot(weights[None])[:, 0]
        )
        errors = _sigmoid(logits) - targets
        gradient = L2 * parameters
        gradient[:FEATURES] += np.bincount(columns, errors[row_indices], FEATURES)
        gradient[FEATURES:] += (kind_one_hot @ (votes * errors[:, None])).ravel()
        sum_squared_grads += gradient**2
        parameters -= LEARNING_RATE * gradient / np.sqrt(sum_squared_grads)
    return SpanClassifier(reliability, base_weights + corrections, weights)


def _posterior(
    accuracy: np.ndarray,
    kinds: np.ndarray,
    votes: np.ndarray,
    prior: np.ndarray | float,
) -> np.ndarray:
    return _sigmoid(_logit(prior) + (_logit(accuracy)[kinds] * votes).sum(axis=1))


def _slots(kind: int, looks: str) -> list[int]:
    offset = kind * SLOTS_PER_KIND
    return [
        offset + crc32(feature) % SLOTS_PER_KIND for feature in looks.encode().split()
    ]


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
