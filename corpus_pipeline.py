"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last preserve their input columns, regardless of column names. Every stage
handles null or empty text and returns an empty DataFrame for empty input.
"""

from argparse import ArgumentParser
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, struct, when, xxhash64

from stockwright.llm.bpe import encode_texts
from stockwright.llm.decontamination import build_index, find_matches
from stockwright.llm.minhash import Banding, near_duplicate_groups
from stockwright.llm.pii import redact_personal_data, train_span_classifier
from stockwright.llm.queries import (
    train_toxicity_from_labels,
    read_table,
    read_vocabulary,
)
from stockwright.llm.support.execution import broadcast_if_small, settle
from stockwright.llm.toxicity import score_toxicity
from stockwright.session import build_session
from stockwright.sources.scratch import scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring 0.3 or higher on a toxicity model trained on the ``labels`` table.

    The score depends only on the text, so duplicate rows are either all kept or all dropped.
    """
    scored_df = score_toxicity(
        _wrap_documents(docs), train_toxicity_from_labels(spark, sf_dir), threshold=0.3
    )
    return scored_df.filter(col("predicted") == 0).select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts sharing 80% of their five-word shingles, keeping the lowest ``doc_id``.

    Rows with the same ID and text are reduced to one. Rows with a null ID or no words are never
    treated as near-duplicates and are kept.
    """
    groups_df = near_duplicate_groups(docs, Banding(shingle_words=5, min_percent=80))
    id_stats_df = groups_df.groupBy("doc_id").agg(
        F.min("kept").alias("kept"), count("*").alias("rows")
    )
    affected_ids_df = settle(id_stats_df.filter(~col("kept") | (col("rows") > 1)))
    unaffected_df = docs.join(
        broadcast_if_small(affected_ids_df), "doc_id", "left_anti"
    )
    duplicates_df = docs.join(
        broadcast_if_small(affected_ids_df.filter("kept")), "doc_id", "left_semi"
    )
    return unaffected_df.unionByName(
        duplicates_df.dropDuplicates(["doc_id", "text"])
    ).to(docs.schema)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item, or contain a shorter
    item in full. Each row is matched on its own text, even if its ID is null or duplicated.
    """
    join_key = struct(col("document.doc_id"), xxhash64("text").alias("text_hash"))
    keyed_df = _wrap_documents(docs).withColumn("doc_id", join_key)
    matches_df = find_matches(
        build_index(keyed_df), read_table(spark, sf_dir, "benchmark"), 10, slop=0
    )
    contaminated_df = broadcast_if_small(settle(matches_df.select("doc_id").distinct()))
    return keyed_df.join(contaminated_df, "doc_id", "left_anti").select("document.*")


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII in each document with placeholders and update ``n_chars`` if present."""
    redacted_df = redact_personal_data(
        _wrap_documents(docs), train_span_classifier(docs)
    )
    redacted_doc = col("document").withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        n_chars = length("redacted").cast(docs.schema["n_chars"].dataType)
        redacted_doc = redacted_doc.withField("n_chars", n_chars)
    output_doc = when(col("redacted") != col("text"), redacted_doc).otherwise(
        col("document")
    )
    return redacted_df.select(output_doc.alias("document")).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, adding ``ids``, ``n_tokens`` and a ``decodes_exactly`` flag.

    Existing columns with these names are overwritten. Null text is treated as empty.
    """
    return encode_texts(docs, read_vocabulary(), verify=True)


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii", redact),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline, write the result as Parquet and clean up intermediate tables."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the result")
    args, spark = parser.parse_args(), build_session()
    with scratch_scope(spark):
        run(spark, args.tables).write.parquet(args.output)


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the row in a ``document`` struct to avoid column name collisions."""
    return docs.select("text", struct("*").alias("document"))


if __name__ == "__main__":
    main()
