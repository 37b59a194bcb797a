"""Streaming sources: Parquet landing folders and replays of stored tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, percentile_approx
from pyspark.sql.streaming import DataStreamReader

from stockwright.schemas import TABLES
from stockwright.sources.scratch import new_scratch_path
from stockwright.sources.warehouse import Warehouse

# A replayed batch is written as one file per core, subject to these limits on rows per file.
MIN_FILE_ROWS, MAX_FILE_ROWS = 10_000, 1_000_000


@dataclass(frozen=True)
class BatchSize:
    """The input limit per micro-batch: a file count if set, otherwise a byte count."""

    files: int | None = None
    bytes: int = 256 * 2**30


def create_stream_reader(
    spark: SparkSession, batch_size: BatchSize
) -> DataStreamReader:
    """Create a reader that reads each file once, at any age; by default Spark skips week-old ones."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    if batch_size.files:
        return reader.option("maxFilesPerTrigger", batch_size.files)
    return reader.option("maxBytesPerTrigger", batch_size.bytes)


def read_folder_stream(
    spark: SparkSession, table_name: str, path: str, batch_size: BatchSize = BatchSize()
) -> DataFrame:
    """Stream Parquet files from a landing folder using the schema of ``table_name``."""
    return (
        create_stream_reader(spark, batch_size)
        .schema(TABLES[table_name].ddl)
        .parquet(str(path))
    )


def read_table_stream(
    tables: Warehouse, table_name: str, batch_size: BatchSize = BatchSize()
) -> DataFrame:
    """Stream a stored table to backfill a streaming job, reading its files in place if possible."""
    path = tables.snapshot().sole_path(table_name)
    if path is None:
        path = new_scratch_path(tables.spark, table_name)
        tables[table_name].write.parquet(path)
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    parent, _, basename = path.rpartition("/")
    return read_folder_stream(
        tables.spark, table_name, f"{parent}/{{{basename}}}", batch_size
    )


def read_ordered_stream(
    tables: Warehouse, table_name: str, num_batches: int
) -> DataFrame:
    """Replay a stored table in key order as approximately ``num_batches`` micro-batches."""
    df, (sequence_column,) = tables[table_name], TABLES[table_name].key
    percentiles = [
        (batch_index + 1) / num_batches for batch_index in range(num_batches)
    ]
    row_count, upper_bounds = df.agg(
        count("*"), percentile_approx(sequence_column, percentiles)
    ).first()
    boundaries = sorted(set((upper_bounds or [])[:-1]))
    batch_index_expr = sum(
        ((col(sequence_column) > boundary).cast("int") for boundary in boundaries),
        lit(0),
    )
    min_files, max_files = (
        row_count // (num_batches * rows_per_file) + 1
        for rows_per_file in (MAX_FILE_ROWS, MIN_FILE_ROWS)
    )
    files_per_batch = max(
        min_files, min(max_files, tables.spark.sparkContext.defaultParallelism)
    )
    landing_path = new_scratch_path(tables.spark, table_name)
    # Write the batches sequentially, because the file source processes older files first.
    for batch_index in range(len(boundaries) + 1):
        batch_df = df.filter(batch_index_expr == batch_index).repartition(
            files_per_batch
        )
        batch_df.write.mode("append").parquet(landing_path)
    return read_folder_stream(
        tables.spark, table_name, landing_path, BatchSize(files=files_per_batch)
    )
