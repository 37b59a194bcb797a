"""Predefined queries that run each corpus operator on the Parquet tables in a data directory."""

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from stockwright.llm.bpe import Vocabulary, decode_tokens, encode_texts, load_vocabulary
from stockwright.llm.decontamination import (
    build_index,
    contamination_report,
    find_matches,
)
from stockwright.llm.embeddings import near_duplicate_vectors
from stockwright.llm.language import identify_languages, train_language_model
from stockwright.llm.minhash import Banding, near_duplicate_groups
from stockwright.llm.ngrams import score_texts, train_ngram_model, unigram_scores
from stockwright.llm.pii import find_personal_data, train_span_classifier
from stockwright.llm.pii.spans import BASE_KINDS
from stockwright.llm.substrings import remove_repeated_passages
from stockwright.llm.support.execution import broadcast_if_small
from stockwright.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from stockwright.llm.warc import (
    page_chunks,
    page_id_in,
    read_archives,
    record_summaries,
    write_archives,
)
from stockwright.sources.scratch import new_scratch_path

VOCABULARY_FILE = "byte_bpe_50k.json"
ARCHIVE_CHUNK_BYTES = 64 << 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for documents whose ``doc_id`` hashes to the given holdout fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding 25% of the documents out of training."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    model = train_language_model(documents.filter(~col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and report the matching items."""
    index = build_index(read_table(spark, data_dir, "documents"))
    matches = find_matches(index, read_table(spark, data_dir, "benchmark"), window=10)
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination_report(index, matches).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        size("near_item_ids").cast("long").alias("n_near_items"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a word-bigram similarity threshold of 80%."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(documents, Banding(shingle_words=2, min_percent=80))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows found in an earlier document and summarize the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=50
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def read_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level BPE vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return load_vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    vocabulary = read_vocabulary(tokenizer_dir)
    encoded = encode_texts(
        read_table(spark, data_dir, "documents"), vocabulary, packed=True
    )
    return decode_tokens(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label using a cosine similarity threshold of 0.98."""
    return near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with a count per base kind."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    documents = read_table(spark, data_dir, "documents")
    return find_personal_data(documents, train_span_classifier(documents)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(format_spans(F.filter("spans", lambda span: span.base)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def train_toxicity_from_labels(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the ``labels`` table, holding out 25% of the labels."""
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~in_fold(2, 4))
        .select("doc_id", "toxic")
    )
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return train_toxicity_model(texts.join(broadcast_if_small(labels), "doc_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and classify scores of 0.3 or higher as toxic."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        documents, train_toxicity_from_labels(spark, data_dir), threshold=0.3
    )
    return scored.select(
        "doc_id", in_fold(2, 4).alias("held_out"), "score", "predicted"
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in scratch storage and summarize the records read back."""
    archive_dir = new_scratch_path(spark, "archives")
    pages = read_table(spark, data_dir, "pages")
    write_archives(
        page_chunks(pages, datetime.now(UTC), 1000, ARCHIVE_CHUNK_BYTES), archive_dir
    )
    return record_summaries(
        read_archives(spark, archive_dir, ARCHIVE_CHUNK_BYTES)
    ).select(
        page_id_in(col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_id_in(col("refers_to")).alias("refers_to"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's trigram and unigram log10 probability, using an 80% train split."""
    key = struct(
        "doc_id", in_fold(1, 5).alias("held_out"), xxhash64("text").alias("text_hash")
    )
    documents = read_table(spark, data_dir, "documents").select(
        key.alias("key"), "text"
    )
    train_df = documents.filter(~col("key.held_out"))
    scores = score_texts(
        documents, train_ngram_model(train_df, order=3), id_column="key"
    )
    return (
        unigram_scores(documents, train_df, id_column="key")
        .join(scores.groupBy("key").agg(F.min("score").alias("score")), "key")
        .select(
            "key.doc_id",
            "key.held_out",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
        )
    )
