"""Tests for posting and correcting movements in bulk, where shuffle cost is significant."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id
from stockwright.operators import keyed
from tests.rows import collect_by_key, values

JULY = {"transaction_date": datetime(2025, 7, 1)}


@pytest.fixture
def shuffled(monkeypatch, spark):
    """Capture the input columns of every shuffle upstream of a Parquet write, as plan text."""
    shuffle_inputs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        query = writer._df._jdf.queryExecution()
        plan = spark._jvm.PythonSQLUtils.explainString(query, "formatted")
        shuffle_inputs.extend(re.findall(r"\) Exchange\nInput (.*)", plan))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return shuffle_inputs


def test_salting_distributes_hot_key_and_joins_each_row_once(spark, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_TASK_ROWS", 3000)
    df = spark.range(10_000).selectExpr("id", "if(id % 2 = 0, 0, id % 500) AS key")
    lookup_df = spark.range(500).selectExpr("id AS key", "string(id) AS name")
    salted_df, replicated_df = keyed.salt_for_join(
        df.union(df), lookup_df, ["key"], "id"
    )
    joined_df = salted_df.distinct().join(replicated_df, ["key", keyed.LANE])
    assert collect_by_key(joined_df, "id", "name") == {
        row.id: str(row.key) for row in df.collect()
    }
    assert max(values(salted_df.groupBy(spark_partition_id()).count(), "count")) < 6000
