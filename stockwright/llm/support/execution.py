"""Run vectorized functions on DataFrames in batches that bound per-task memory usage."""

import ctypes
import os
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import stockwright
from stockwright.llm.support.arrays import batch_slices
from stockwright.session import temporary_settings
from stockwright.sources.scratch import pin

Columns = Sequence[np.ndarray | pa.Array | list]

ARROW_BATCH_BYTES = 8 << 20
PORTION_BYTES = 1 << 20
# Number of bits operators use to encode a row's index within its batch slice.
PORTION_ROW_BITS = 12
BROADCAST_FILE_BYTES = 4 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_LIBRARY_FOLDER = str(Path(stockwright.__file__).resolve().parents[1])


def settle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared scratch storage and clean up the upstream shuffle files."""
    with temporary_settings(rows.sparkSession, _FREE_SHUFFLE_FILES):
        return pin(rows)


def with_deterministic_order(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` if needed so that task retries read them in the same order."""
    query = rows._jdf.queryExecution()
    has_stable_order = query.analyzed().deterministic() and "Exchange" not in str(
        query.executedPlan()
    )
    return rows if has_stable_order else settle(rows)


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized table's files are small; otherwise joins shuffle it."""
    size_bytes = int(
        str(stored._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    return broadcast(stored) if size_bytes <= BROADCAST_FILE_BYTES else stored


def text_batch_slices(
    texts: pa.Array, max_bytes: int = PORTION_BYTES
) -> Iterator[slice]:
    """Slice texts or token lists into size-bounded batches without splitting any row."""
    sizes = (
        texts.value_lengths()
        if pa.types.is_nested(texts.type)
        else pc.binary_length(texts)
    )
    return batch_slices(sizes.fill_null(0).to_numpy(), max_bytes, 1 << PORTION_ROW_BITS)


def to_valid_utf8(column: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(col(column).cast("string"))


def add_computed_columns(
    rows: DataFrame,
    source: Column,
    compute_fn: Callable[[pa.Array], Columns],
    schema: str,
) -> DataFrame:
    """Add the columns ``compute_fn`` derives from ``source``, replacing any with the same names.

    Only ``source`` is serialized to the Python workers.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            results = (compute_fn(texts[chunk]) for chunk in text_batch_slices(texts))
            result_batches = [
                _to_record_batch(columns, arrow_schema) for columns in results
            ]
            yield pa.concat_batches(result_batches).to_struct_array()
        _release_memory()

    _configure_workers(rows.sparkSession)
    # Mark the UDF nondeterministic so that filter pushdown does not evaluate it twice.
    compute_udf = arrow_udf(compute_partition, spark_schema).asNondeterministic()
    temp_column = "_" * max(map(len, rows.columns)) + "result"
    return (
        rows.withColumn(temp_column, compute_udf(source))
        .withColumns({name: col(temp_column)[name] for name in spark_schema.names})
        .drop(temp_column)
    )


def map_partitions(
    rows: DataFrame,
    transform_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``transform_fn`` to each partition's batches. It yields columns in ``schema`` order."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform_fn(batches):
            yield _to_record_batch(columns, arrow_schema)
        _release_memory()

    _configure_workers(rows.sparkSession)
    return rows.mapInArrow(transform_partition, spark_schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    transform_fn: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    partitions: int | None = None,
) -> DataFrame:
    """Apply ``transform_fn`` to each group of rows. Grouping keys must be numeric and non-null.

    Unlike ``applyInArrow``, this sends many small groups to Python in one batch. The caller must
    choose keys with bounded group sizes. If ``partitions`` is not set, Spark chooses the count.
    """
    partitioned = (
        rows.repartition(partitions, *keys) if partitions else rows.repartition(*keys)
    )
    return map_partitions(
        partitioned.sortWithinPartitions(*keys),
        lambda batches: (
            columns
            for group in _iter_groups(batches, keys)
            for columns in transform_fn(group)
        ),
        schema,
    )


def _configure_workers(spark: SparkSession) -> None:
    """Set a small Arrow batch size if none is set, and add this library to the worker PYTHONPATH.

    The path only applies to local workers. Remote workers get the library through ``--py-files``.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, ARROW_BATCH_BYTES)
    environment = spark.sparkContext.environment
    paths = [*environment.get("PYTHONPATH", "").split(os.pathsep), _LIBRARY_FOLDER]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def _release_memory() -> None:
    """Return unused memory to the OS so reused workers do not stay at peak usage between tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _iter_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    buffer, current_key = [], None
    for batch in filter(len, batches):
        key_values = np.stack([batch[key].to_numpy() for key in keys], axis=1)
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            key = key_values[start].tolist()
            if buffer and key != current_key:
                group, buffer = pa.concat_batches(buffer), []
                yield group
            buffer.append(batch[start:stop])
            current_key = key
    if buffer:
        yield pa.concat_batches(buffer)
