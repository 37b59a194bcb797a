"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a linear weight and a small latent factor vector. Every pair of terms in a text adds
the dot product of their vectors to the score (Rendle, "Factorization machines", ICDM 2010), so an
insult and a group name can be harmless separately but toxic together.

The terms of a text are its distinct words and their stems. A term's feature value is its
*salience*, the evidence that it is more frequent in toxic texts (following Wang and Manning,
"Baselines and bigrams", ACL 2012), plus a length-normalized component. A slur therefore counts as
much in a long text as in a short one, while thousands of ordinary words do not inflate the score.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stockwright.llm.support.arrays import (
    SparseRows,
    count_distinct,
    lengths_to_offsets,
    row_numbers,
    row_sums,
)
from stockwright.llm.support.execution import (
    PORTION_ROW_BITS,
    add_computed_columns,
    to_valid_utf8,
    text_batch_slices,
)
from stockwright.llm.support.training import balanced_sample, iter_minibatches
from stockwright.llm.support.words import ALPHANUMERIC, split_words

TERM_BITS = 64 - PORTION_ROW_BITS
STEM_BYTES = (4, 5)
# Number of standard errors subtracted from a term's log odds ratio when computing its salience.
CAUTION = 1.5


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. ``max_rows`` and ``max_bytes`` cap the sample, ``max_terms`` the model."""

    max_rows: int = 10_000
    max_bytes: int = 24 << 20
    max_terms: int = 1 << 17
    factors: int = 8
    learning_rate: float = 0.3
    factor_learning_rate: float = 0.1
    l1: float = 0.002
    l2: float = 0.002
    epochs: int = 3
    batch_rows: int = 32
    min_steps: int = 400


@dataclass
class ToxicityModel:
    """A fitted factorization machine.

    ``salience``, ``weights`` and each row of ``factors`` have one value per term.
    """

    terms: np.ndarray
    salience: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    @cached_property
    def _slots(self) -> pd.Index:
        return pd.Index(self.terms)

    def vectors(self, terms: SparseRows) -> SparseRows:
        """Convert hashed terms to sparse feature vectors, dropping out-of-vocabulary terms."""
        indices = self._slots.get_indexer(terms.columns)
        in_vocab = indices >= 0
        indices = indices[in_vocab]
        offsets = lengths_to_offsets(row_sums(in_vocab, terms.offsets, np.int64))
        return SparseRows(
            offsets, indices, terms.values[in_vocab] + self.salience[indices]
        )

    def evaluate(self, vectors: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the toxicity probability and the per-factor sums for each text."""
        sums, squares = [], np.zeros_like(vectors.values)
        for factor in self.factors:
            scaled = factor.take(vectors.columns) * vectors.values
            squares += scaled * scaled
            sums.append(row_sums(scaled, vectors.offsets, np.float64))
        sums = np.stack(sums)
        term_effects = self.weights.take(vectors.columns) * vectors.values - squares / 2
        logits = (
            row_sums(term_effects, vectors.offsets, np.float64)
            + (sums**2).sum(axis=0) / 2
        )
        return (1 + np.tanh((logits + self.bias) / 2)) / 2, sums

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability for each text in a single batch."""
        return self.evaluate(self.vectors(hash_terms(texts)))[0]


def train_toxicity_model(
    examples: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train the model on a size-limited sample, where a label of 1 or true means toxic.

    Rows with a missing text or label are skipped, and duplicates count once. If there are no toxic
    examples, the model scores every text as 0.
    """
    labelled = examples.select(
        to_valid_utf8(text_column).alias("text"),
        (col(label_column).cast("int") == 1).alias("label"),
    )
    sample = balanced_sample(labelled, config.max_rows, config.max_bytes)
    labels = sample["label"].to_numpy().astype(bool)
    return fit_factorization_machine(
        sample["text"].combine_chunks(), labels, sample["weight"].to_numpy(), config
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``score`` in [0, 1] for each full text, and ``predicted`` (1 if score >= threshold).

    Null and empty texts are scored from the bias alone. Duplicate rows and other columns are
    preserved, and existing columns with the output names are overwritten. The broadcast model has
    at most ``max_terms`` terms. Empty input returns no rows.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    scored = add_computed_columns(
        documents,
        to_valid_utf8(text_column),
        lambda texts: [model_bc.value.score(texts)],
        "score double",
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def hash_terms(texts: pa.Array) -> SparseRows:
    """Hash the distinct words and stems of each text in a single batch into a unit-norm vector."""
    words = split_words(texts, ALPHANUMERIC)
    row_prefixes = row_numbers(words.offsets, np.uint64) << TERM_BITS
    keys = [row_prefixes | (words.hashes() >> PORTION_ROW_BITS)]
    for stem_bytes in STEM_BYTES:
        is_longer = words.ends - words.starts > stem_bytes
        keys.append(
            (row_prefixes | (words.hashes(stem_bytes) >> PORTION_ROW_BITS))[is_longer]
        )
    keys, _ = count_distinct(np.concatenate(keys))
    offsets = np.searchsorted(
        keys >> TERM_BITS, np.arange(len(texts) + 1, dtype=np.uint64)
    )
    term_counts = np.diff(offsets)
    inverse_norms = (1 / np.sqrt(np.maximum(term_counts, 1))).astype(np.float32)
    return SparseRows(
        offsets, keys & ((1 << TERM_BITS) - 1), np.repeat(inverse_norms, term_counts)
    )


def fit_factorization_machine(
    texts: pa.Array,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    config: ToxicityTrainingConfig,
) -> ToxicityModel:
    """Fit the model. ``sample_weights`` is the number of labelled rows each text represents."""
    if not labels.any():
        empty = np.zeros(0, np.float32)
        return ToxicityModel(np.zeros(0, np.uint64), empty, empty, empty[None], -np.inf)
    batches = [
        hash_terms(texts[batch_slice]) for batch_slice in text_batch_slices(texts)
    ]
    terms, salience = _vocabulary(SparseRows.stack(batches), labels, config.max_terms)
    factors = np.random.default_rng(0).normal(0, 0.01, (config.factors, len(terms)))
    sample_log_odds = _log_odds(labels, np.ones(len(labels)))
    model = ToxicityModel(
        terms,
        salience,
        np.zeros_like(salience),
        factors.astype(np.float32),
        sample_log_odds,
    )
    _run_adagrad(
        model, SparseRows.stack([model.vectors(b) for b in batches]), labels, config
    )
    bias = model.bias + _log_odds(labels, sample_weights) - sample_log_odds
    return ToxicityModel(terms, salience, model.weights, model.factors, bias)


def _vocabulary(
    texts: SparseRows, labels: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``size`` terms that occur in at least two texts, and their salience.

    Terms are ranked by salience, then by document frequency.
    """
    terms, counts = count_distinct(texts.columns)
    toxic_terms, toxic_counts = count_distinct(
        texts.take(np.flatnonzero(labels)).columns
    )
    n_toxic = np.zeros(len(terms))
    n_toxic[np.searchsorted(terms, toxic_terms)] = toxic_counts
    n_toxic, n_clean = n_toxic + 0.5, counts - n_toxic + 0.5
    log_odds_ratio = np.log(n_toxic / n_clean) - _log_odds(labels, np.ones(len(labels)))
    salience = np.maximum(
        log_odds_ratio - CAUTION * np.sqrt(1 / n_toxic + 1 / n_clean) - 1, 0
    )
    top_indices = np.lexsort((-counts, -salience))
    top_indices = top_indices[counts[top_indices] > 1][:size]
    return terms[top_indices], salience[top_indices].astype(np.float32)


def _run_adagrad(
    model: ToxicityModel,
    vectors: SparseRows,
    labels: np.ndarray,
    config: ToxicityTrainingConfig,
) -> None:
    """Minimize logistic loss in place using AdaGrad, with L1 on weights and L2 on factors."""
    weight_grad_sq = np.ones_like(model.weights)
    factor_grad_sq = np.ones_like(model.factors)
    bias_grad_sq = 1.0
    rows = np.arange(len(labels))
    for batch_indices in iter_minibatches(
        rows, config.batch_rows, config.epochs, config.min_steps
    ):
        batch = vectors.take(batch_indices)
        codes, active = pd.factorize(batch.columns)
        row_ids = row_numbers(batch.offsets)
        probabilities, factor_sums = model.evaluate(batch)
        errors = probabilities - labels[batch_indices]
        term_grads = errors[row_ids] * batch.values

        bias_grad_sq += errors.sum() ** 2
        model.bias -= config.learning_rate * errors.sum() / np.sqrt(bias_grad_sq)

        gradient = np.bincount(codes, term_grads)
        weight_grad_sq[active] += gradient**2
        step = config.learning_rate / np.sqrt(weight_grad_sq[active])
        updated = model.weights[active] - step * gradient
        model.weights[active] = np.sign(updated) * np.maximum(
            np.abs(updated) - step * config.l1, 0
        )

        shrinkage = config.l2 - np.bincount(codes, term_grads * batch.values)
        for factor, grad_sq, sums in zip(model.factors, factor_grad_sq, factor_sums):
            gradient = (
                np.bincount(codes, term_grads * sums[row_ids])
                + factor[active] * shrinkage
            )
            grad_sq[active] += gradient**2
            factor[active] -= (
                config.factor_learning_rate * gradient / np.sqrt(grad_sq[active])
            )


def _log_odds(labels: np.ndarray, weights: np.ndarray) -> float:
    return float(np.log((weights[labels].sum() + 0.5) / (weights[~labels].sum() + 0.5)))
