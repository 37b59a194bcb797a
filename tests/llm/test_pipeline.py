"""The insult and personal data in these tests are synthetic."""

from random import Random

import pytest
from pyspark.sql.functions import col, size

import corpus_pipeline
from tests.llm.texts import generate_text, numbered
from tests.rows import collect_by_key, values

LEAKED_BENCHMARK_TEXT = numbered("q", 10)
INSULT = "you grublet"


@pytest.fixture(scope="module")
def folder(documents, tmp_path_factory):
    """Write a corpus of 200 documents (every fifth one toxic) plus one test case per stage."""
    root = tmp_path_factory.mktemp("corpus")
    rng = Random(1)
    labels = [int(i % 5 == 0) for i in range(200)]
    clean = [generate_text(rng, 150) for _ in labels]
    texts = [
        f"{text} {INSULT}" if label else text for text, label in zip(clean, labels)
    ]
    texts += [
        f"{clean[1]} again",
        clean[0],
        f"see {LEAKED_BENCHMARK_TEXT.upper()}.",
        "write to jo@example.com",
    ]
    tables = {
        "documents": documents(texts, n_chars=list(map(len, texts))),
        "labels": documents(clean, toxic=labels).drop("text"),
        "benchmark": documents([LEAKED_BENCHMARK_TEXT]).toDF("item_id", "text"),
    }
    for name, df in tables.items():
        df.write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_each_stage_processes_previous_stage_output(spark, folder):
    result = corpus_pipeline.run(spark, folder)
    output_docs = collect_by_key(result, "doc_id", "text", "n_chars")
    # Document 201 is retained because its earlier near-duplicate was already removed as toxic.
    assert sorted(output_docs) == [
        *(doc_id for doc_id in range(200) if doc_id % 5),
        201,
        203,
    ]
    assert output_docs[203] == ("write to [EMAIL]", 16)
    assert result.filter(
        ~col("decodes_exactly") | (size("ids") != col("n_tokens"))
    ).isEmpty()


@pytest.mark.parametrize(
    ("stage", "gone"),
    list(
        zip((stage for _, stage in corpus_pipeline.STAGES), [[6], [3], [7, 8], [], []])
    ),
)
def test_stages_handle_edge_case_rows_column_name_collisions_and_empty_input(
    spark, documents, folder, stage, gone
):
    texts = [
        None,
        "",
        "",
        "ba do",
        "ba do",
        "ba do",
        INSULT,
        LEAKED_BENCHMARK_TEXT,
        LEAKED_BENCHMARK_TEXT,
        numbered("w", 200_000),
    ]
    markers = [0, 1, 2, 3, 3, 5, 6, 7, 8, 9]
    colliding = dict.fromkeys(
        ["score", "predicted", "kept", "rows", "document", "redacted"], markers
    )
    df = documents(texts, doc_id=[0, 1, 2, 3, 3, None, None, None, 0, 9], **colliding)
    result = stage(spark, df, folder)
    assert result.dtypes[: len(df.columns)] == df.dtypes
    assert result.dtypes == df.dtypes or stage is corpus_pipeline.tokenize
    assert sorted(values(result, "score") + gone) == markers
    assert stage(spark, df.limit(0), folder).collect() == []
