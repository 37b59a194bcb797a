"""Scratch storage for intermediate results, in the cluster's shared checkpoint directory.

Results are written as Parquet so that they survive executor loss, later steps benefit from column
pruning, and Spark chooses between broadcast and shuffle joins based on their actual size.
"""

import atexit
import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stockwright.sources.filesystem import Location

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="stockwright-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared scratch storage."""
    return f"{_scope.get() or get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store a ``with`` block's scratch tables in a new directory and delete it on exit."""
    scratch_dir = Location(spark, get_checkpoint_dir(spark)).new_folder("scratch")
    token = _scope.set(scratch_dir.path)
    try:
        yield
    finally:
        _scope.reset(token)
        scratch_dir.remove()


def pin(
    rows: DataFrame,
    *partition_by: str,
    reader: SparkSession | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Materialize a DataFrame as Parquet and read it back, truncating its lineage.

    ``reader`` is the session that reads the result and defaults to the DataFrame's own.
    ``compression`` overrides the session's Parquet codec.
    """
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark, "pinned")
    rows.write.partitionBy(*partition_by).parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)
