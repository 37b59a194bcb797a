from collections.abc import Callable, Iterable

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame


@pytest.fixture(scope="session")
def documents(spark) -> Callable[..., DataFrame]:
    """Return a factory for document DataFrames. ``doc_id`` defaults to sequential ids from 0."""

    def make_documents(texts: Iterable[str | None], **columns: list) -> DataFrame:
        texts = pa.array(texts, pa.string())
        ids = pa.array(columns.pop("doc_id", range(len(texts))), pa.int64())
        return spark.createDataFrame(
            pa.table({"doc_id": ids, "text": texts, **columns})
        )

    return make_documents


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    table = pq.read_table(sample_dir / "documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
