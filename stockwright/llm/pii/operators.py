"""DataFrame operators for training a span classifier and for detecting or redacting PII."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stockwright.llm.pii.labelers import LABELERS, extract_mention, votes_on
from stockwright.llm.pii.learning import (
    SpanClassifier,
    estimate_reliability,
    fit_classifier,
    looks_of,
)
from stockwright.llm.pii.spans import KINDS, Span, find_candidate_spans
from stockwright.llm.support.execution import (
    Columns,
    add_computed_columns,
    to_valid_utf8,
    map_partitions,
    settle,
)
from stockwright.llm.support.training import balanced_sample

SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, score: double, base: boolean>>"
EXAMPLE_BYTES = 512


def train_span_classifier(
    documents: DataFrame, max_examples: int = 20_000, text_column: str = "text"
) -> SpanClassifier:
    """Train a classifier from the labelers' votes on the candidate spans of all texts.

    Labeler accuracies are estimated from all spans; the classifier is fitted on at most
    ``max_examples``. A corpus with no candidates produces a classifier that weights all labelers
    equally.
    """

    def label_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            texts = filter(None, batch["text"].to_pylist())
            mentions = [
                extract_mention(text, span)
                for text in texts
                for span in find_candidate_spans(text)
            ]
            kinds = [KINDS.index(mention.kind) for mention in mentions]
            yield kinds, list(map(votes_on, mentions)), list(map(looks_of, mentions))

    texts = documents.select(to_valid_utf8(text_column).alias("text"))
    spans_df = settle(
        map_partitions(texts, label_spans, "label long, votes array<long>, text string")
    )
    # Safe to collect: there is at most one row per kind and vote pattern.
    vote_patterns = (
        spans_df.groupBy("label", "votes")
        .count()
        .coalesce(1)
        .sort("label", "votes")
        .toArrow()
    )
    reliability = estimate_reliability(
        *_extract_kinds_and_votes(vote_patterns), vote_patterns["count"].to_numpy()
    )
    sample = balanced_sample(spans_df, max_examples, max_examples * EXAMPLE_BYTES)
    return fit_classifier(
        reliability, *_extract_kinds_and_votes(sample), sample["text"].to_pylist()
    )


def find_personal_data(
    documents: DataFrame,
    classifier: SpanClassifier,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``spans`` column with the PII in each full text, sorted by start and then by kind.

    A span has a ``kind``, a code point range [``start``, ``end``), and the classifier's ``score``.
    Valid email addresses, IPv4 addresses, card numbers and international phone numbers are ``base``
    spans, which are always included and may overlap each other. Other spans must meet the threshold
    and never overlap another span. A null or empty text has no spans. Duplicate rows are preserved,
    other columns pass through, and an existing ``spans`` column is replaced. Empty input returns
    no rows.
    """
    classifier_bc = documents.sparkSession.sparkContext.broadcast(classifier)

    def find_spans(texts: pa.Array) -> Columns:
        spans_by_text = (
            detect_pii_spans(text or "", classifier_bc.value, threshold)
            for text in texts.to_pylist()
        )
        return [
            [
                [(*span, score, span.is_base) for span, score in spans]
                for spans in spans_by_text
            ]
        ]

    return add_computed_columns(
        documents, to_valid_utf8(text_column), find_spans, SPANS_SCHEMA
    )


def redact_personal_data(
    documents: DataFrame,
    classifier: SpanClassifier,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``redacted`` column with each PII span replaced by a placeholder such as ``[EMAIL]``.

    Overlapping spans share the first span's placeholder, and a null text stays null. Rows and other
    columns are handled as in ``find_personal_data``.
    """
    classifier_bc = documents.sparkSession.sparkContext.broadcast(classifier)

    def redact(text: str) -> str:
        parts, last_end = [], 0
        for span, _ in detect_pii_spans(text, classifier_bc.value, threshold):
            if span.start >= last_end:
                parts += text[last_end : span.start], f"[{span.kind.upper()}]"
            last_end = max(last_end, span.end)
        return "".join([*parts, text[last_end:]])

    return add_computed_columns(
        documents,
        to_valid_utf8(text_column),
        lambda texts: [[text and redact(text) for text in texts.to_pylist()]],
        "redacted string",
    )


def detect_pii_spans(
    text: str, classifier: SpanClassifier, threshold: float
) -> Iterator[tuple[Span, float]]:
    """Yield each PII span in a text with its score."""
    last_end = 0
    for span in find_candidate_spans(text):
        mention = extract_mention(text, span)
        score = classifier.chance(mention, votes_on(mention))
        if span.is_base or (score >= threshold and span.start >= last_end):
            last_end = max(last_end, span.end)
            yield span, score


def _extract_kinds_and_votes(spans: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    votes = np.array(spans["votes"].to_pylist(), np.int64).reshape(-1, len(LABELERS))
    return spans["label"].to_numpy(), votes
