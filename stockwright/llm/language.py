"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts are encoded as TF-IDF vectors of hashed n-grams. The weights are trained by follow-the-
regularised-leader (FTRL) with L1 and L2 penalties (McMahan et al., "Ad click prediction: a view
from the trenches", KDD 2013), and the probabilities are then calibrated by temperature scaling
(Guo et al., "On calibration of modern neural networks", ICML 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stockwright.llm.support.arrays import (
    SparseRows,
    flatten_bytes,
    lengths_to_offsets,
    row_numbers,
    row_sums,
    run_offsets,
)
from stockwright.llm.support.execution import (
    Columns,
    add_computed_columns,
    to_valid_utf8,
    map_partitions,
    text_batch_slices,
)
from stockwright.llm.support.training import balanced_sample, iter_minibatches

UNDETERMINED = "und"
LONGEST_NGRAM = 3
FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
# Sentinel for an n-gram that would extend past the end of its text.
NO_FEATURE = FEATURES
# Arrays of this size fit in the CPU cache, and their memory is reused rather than remapped.
CHARACTERS_AT_ONCE = 1 << 17
EXCERPT_LENGTHS = (8, 16, 32, 64, 128)
CALIBRATE_ON_EVERY = 5

_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageTraining:
    """Training hyperparameters. ``max_rows`` and ``max_bytes`` limit the training sample."""

    max_rows: int = 6000
    max_bytes: int = 16 << 20
    learning_rate: float = 2.0
    damping: float = 0.1
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 3
    batch_rows: int = 32
    min_steps: int = 200


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``weights`` has a row per language, a column per ``active`` feature."""

    languages: list[str]
    idf: np.ndarray
    active: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, vectors: SparseRows) -> np.ndarray:
        """Return logits with one row per TF-IDF vector and one column per language."""
        feature_to_column = np.full(FEATURES, len(self.active))
        feature_to_column[self.active] = np.arange(len(self.active))
        weights = np.pad(self.weights, ((0, 0), (0, 1)))
        return (
            vectors._replace(columns=feature_to_column[vectors.columns]).dot(weights)
            / self.temperature
        )

    def predict(self, texts: pa.Array) -> Columns:
        """Return the most likely language of each text and its probability."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        probs = _softmax(self.logits(tf_idf(count_ngrams(texts), self.idf)))
        has_letter = [any(map(str.isalpha, text or "")) for text in texts.to_pylist()]
        predictions = pa.array(self.languages).take(probs.argmax(axis=1))
        return (
            pc.if_else(has_letter, predictions, UNDETERMINED),
            probs.max(axis=1) * has_letter,
        )


def train_language_model(
    documents: DataFrame,
    config: LanguageTraining = LanguageTraining(),
    text_column: str = "text",
    language_column: str = "lang",
) -> LanguageModel:
    """Train a language classifier on the rows with a non-null text and language.

    Document frequencies are computed over all those rows; the weights are fitted on a bounded,
    deduplicated sample. If there are no such rows, the returned model has no languages.
    """
    examples_df = documents.select(
        to_valid_utf8(text_column).alias("text"),
        col(language_column).cast("string").alias("label"),
    ).dropna()
    sample = balanced_sample(examples_df, config.max_rows, config.max_bytes)
    idf = _compute_idf(examples_df)
    if not len(sample):
        return LanguageModel([], idf, np.zeros(0, int), np.zeros((0, 0)))

    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    texts = sample["text"].combine_chunks()
    texts = pa.concat_arrays([texts, _sample_excerpts(texts)])
    vectors = SparseRows.stack(
        [
            tf_idf(count_ngrams(texts[batch_slice]), idf)
            for batch_slice in text_batch_slices(texts)
        ]
    )
    is_holdout = np.tile(_select_calibration_rows(labels), 2)
    labels = np.tile(labels, 2)

    active, weights = fit_ftrl(vectors, labels, np.flatnonzero(~is_holdout), config)
    uncalibrated_model = LanguageModel(languages.tolist(), idf, active, weights)
    logits = uncalibrated_model.logits(vectors.take(np.flatnonzero(is_holdout)))
    temperature = fit_temperature(logits, labels[is_holdout])
    return LanguageModel(
        uncalibrated_model.languages, idf, active, weights, temperature
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to every row, based on the full text.

    A text that is null or has no letters gets ``und`` and 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. Duplicate rows are preserved, other
    columns pass through, and existing output columns are overwritten. The broadcast model has at
    most one weight per language and feature. Empty input produces no rows.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return add_computed_columns(
        documents,
        to_valid_utf8(text_column),
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )


def count_ngrams(texts: pa.Array) -> SparseRows:
    """Count the hashed n-grams of each lower-cased text in a batch."""
    chunks = [
        texts[chunk_slice]
        for chunk_slice in text_batch_slices(texts, CHARACTERS_AT_ONCE)
    ]
    return SparseRows.stack([_count_batch_ngrams(chunk) for chunk in chunks or [texts]])


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Return L2-normalised TF-IDF vectors using sublinear (logarithmic) term frequency."""
    values = (1 + np.log(counts.values)) * idf[counts.columns]
    norms = np.sqrt(row_sums(values * values, counts.offsets))
    return counts._replace(values=values / np.repeat(norms, np.diff(counts.offsets)))


def fit_ftrl(
    vectors: SparseRows, labels: np.ndarray, rows: np.ndarray, config: LanguageTraining
) -> tuple[np.ndarray, np.ndarray]:
    """Fit on ``rows`` and return the features with a non-zero weight and their class weights."""
    is_observed = np.bincount(vectors.columns, minlength=FEATURES) > 0
    vectors = vectors._replace(
        columns=(np.cumsum(is_observed, dtype=np.int32) - 1)[vectors.columns]
    )
    linear_acc = np.zeros((labels.max() + 1, is_observed.sum()), np.float32)
    sq_grad_acc = np.zeros_like(linear_acc)

    def compute_weights(linear: np.ndarray, sq_grad: np.ndarray) -> np.ndarray:
        quadratic = (
            config.damping + np.sqrt(sq_grad)
        ) / config.learning_rate + config.l2
        return -np.sign(linear) * np.maximum(np.abs(linear) - config.l1, 0) / quadratic

    for row_indices in iter_minibatches(
        rows, config.batch_rows, config.epochs, config.min_steps
    ):
        batch = vectors.take(row_indices)
        batch_features, columns = np.unique(batch.columns, return_inverse=True)
        old_sq_grad = sq_grad_acc[:, batch_features]
        weights = compute_weights(linear_acc[:, batch_features], old_sq_grad)
        errors = _softmax(batch._replace(columns=columns).dot(weights))
        errors[np.arange(len(row_indices)), labels[row_indices]] -= 1
        row_ids = row_numbers(batch.offsets)
        gradient = np.stack(
            [np.bincount(columns, err[row_ids] * batch.values) for err in errors.T]
        )
        new_sq_grad = old_sq_grad + gradient**2
        sigma = (np.sqrt(new_sq_grad) - np.sqrt(old_sq_grad)) / config.learning_rate
        linear_acc[:, batch_features] += gradient - sigma * weights
        sq_grad_acc[:, batch_features] = new_sq_grad

    weights = compute_weights(linear_acc, sq_grad_acc)
    is_active = weights.any(axis=0)
    return np.flatnonzero(is_observed)[is_active], weights[:, is_active]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that maximises the label likelihood, or 1 if there are no labels.

    Labels are smoothed with one uniform pseudo-observation, so that a perfectly classified sample
    does not make the model overconfident.
    """
    n_rows, n_classes = logits.shape
    if not n_rows:
        return 1.0
    targets = (np.eye(n_classes)[labels] * n_rows + 1 / n_classes) / (n_rows + 1)
    temperatures = np.geomspace(0.05, 20, 121)
    log_likelihoods = [
        (targets * np.log(_softmax(logits / t) + 1e-300)).sum() for t in temperatures
    ]
    return float(temperatures[np.argmax(log_likelihoods)])


def _count_batch_ngrams(texts: pa.Array) -> SparseRows:
    """Count the n-grams of a small batch in one pass, or of a single long text in chunks."""
    code_points, offsets = _to_padded_code_points(texts)
    if len(texts) > 1 or len(code_points) <= CHARACTERS_AT_ONCE:
        return _count_chunk_features(_features(code_points, offsets), offsets)
    totals = np.zeros(FEATURES + 1, np.int64)
    for start in range(0, len(code_points), CHARACTERS_AT_ONCE):
        chunk = code_points[start : start + CHARACTERS_AT_ONCE + LONGEST_NGRAM - 1]
        features = _features(chunk, lengths_to_offsets([len(chunk)]))[
            :CHARACTERS_AT_ONCE
        ]
        totals += np.bincount(features.ravel(), minlength=len(totals))
    columns = np.flatnonzero(totals[:FEATURES]).astype(np.int32)
    return SparseRows(
        lengths_to_offsets([len(columns)]), columns, totals[columns].astype(np.float32)
    )


def _to_padded_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case each text, pad it with a space on each side; return code points and offsets."""
    empty, space = pa.array(["", " "], texts.type)
    padded = pc.binary_join_element_wise(
        space, pc.utf8_lower(texts).fill_null(""), space, empty
    )
    code_points = str(flatten_bytes(padded)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(code_points, np.uint32), lengths_to_offsets(
        pc.utf8_length(padded).to_numpy()
    )


def _features(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row per character, with the feature indices of the n-grams starting there."""
    code_points = np.maximum(code_points, ord(" "))
    features = np.empty((len(code_points), LONGEST_NGRAM), np.int32)
    hashes = np.zeros(len(code_points), np.uint32)
    for position in range(LONGEST_NGRAM):
        hashes ^= hashes >> 15
        hashes += code_points[position:]
        hashes *= _MULTIPLIER
        features[: len(hashes), position] = hashes >> (32 - FEATURE_BITS)
        hashes = hashes[:-1]
    for remaining_chars in range(1, LONGEST_NGRAM):
        features[offsets[1:] - remaining_chars, remaining_chars:] = NO_FEATURE
    return features


def _count_chunk_features(features: np.ndarray, offsets: np.ndarray) -> SparseRows:
    """Count the features of each text, sorting them in place."""
    features = features.ravel()
    offsets = offsets * LONGEST_NGRAM
    for start, stop in pairwise(offsets.tolist()):
        features[start:stop].sort()
    # Every text now ends in one run of ``NO_FEATURE``, so runs never span adjacent texts.
    runs = run_offsets(features)
    columns = features[runs[:-1]]
    counts = np.diff(runs).astype(np.float32)
    is_valid = columns != NO_FEATURE
    row_offsets = np.searchsorted(runs, offsets) - np.arange(len(offsets))
    return SparseRows(row_offsets, columns[is_valid], counts[is_valid])


def _compute_idf(examples_df: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # The last element holds the total document count.
        totals = np.zeros(FEATURES + 1, np.int64)
        for texts in (batch["text"] for batch in batches):
            totals[FEATURES] += len(texts)
            for batch_slice in text_batch_slices(texts):
                totals += np.bincount(
                    count_ngrams(texts[batch_slice]).columns, minlength=FEATURES + 1
                )
        yield np.flatnonzero(totals), totals[totals > 0]

    partial_df = map_partitions(
        examples_df.select("text"), count_doc_freqs, "feature long, documents long"
    )
    doc_freqs = (
        partial_df.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    totals = np.zeros(FEATURES + 1)
    totals[doc_freqs["feature"].to_numpy()] = doc_freqs["documents"].to_numpy()
    return (1 + np.log((1 + totals[FEATURES]) / (1 + totals[:FEATURES]))).astype(
        np.float32
    )


def _sample_excerpts(texts: pa.Array) -> pa.Array:
    """Sample a short random substring of each text, so the model also trains on short inputs."""
    rng = np.random.default_rng(0)
    excerpts = []
    for text, length in zip(texts.to_pylist(), rng.choice(EXCERPT_LENGTHS, len(texts))):
        start = rng.integers(max(len(text) - length, 0) + 1)
        excerpts.append(text[start : start + length])
    return pa.array(excerpts, texts.type)


def _select_calibration_rows(labels: np.ndarray) -> np.ndarray:
    """Hold out every fifth example per language, so even the rarest retains training examples."""
    mask = np.zeros(len(labels), bool)
    for label in range(labels.max() + 1):
        mask[
            np.flatnonzero(labels == label)[
                CALIBRATE_ON_EVERY - 1 :: CALIBRATE_ON_EVERY
            ]
        ] = True
    return mask


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits.astype(np.float64) - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
