"""Versioned CSV extracts for consumers that do not read Parquet.

Each job run writes a new folder (``<output_dir>/<name>/v000001``, ``v000002`` and so on) and
commits it with an empty ``_COMPLETE`` marker file. The highest version with a marker is current.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, regexp_replace, sha2, substring

from stockwright.sources.filesystem import Location

COMPLETION_MARKER = "_COMPLETE"
VERSION_DIGITS = 6

# Write a header, use RFC 4180 quoting and preserve whitespace, which Spark trims by default.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


@contextmanager
def next_version(spark: SparkSession, output_dir: str, name: str) -> Iterator[str]:
    """Yield the path of an output's next version and mark it complete on successful exit."""
    output_root = Location(spark, output_dir) / name
    latest_version = max(
        (int(version[1:]) for version in _list_versions(output_root)), default=0
    )
    folder = output_root / f"v{latest_version + 1:0{VERSION_DIGITS}d}"
    yield folder.path
    (folder / COMPLETION_MARKER).create_text("")


def get_current_version_path(spark: SparkSession, output_dir: str, name: str) -> str:
    """Return the path of the latest complete version of an output."""
    output_root = Location(spark, output_dir) / name
    for version in reversed(_list_versions(output_root)):
        if (output_root / version / COMPLETION_MARKER).exists():
            return (output_root / version).path
    raise FileNotFoundError(f"no complete version in {output_root.path}")


def _list_versions(output_root: Location) -> list[str]:
    return output_root.names("v" + "[0-9]" * VERSION_DIGITS)


def write_extract(rows: DataFrame, folder: str) -> None:
    """Write rows to a new folder as CSV files, one per task, each with a header."""
    rows.write.options(**CSV_OPTIONS).csv(folder)


def write_partitioned_extracts(
    rows: DataFrame, partition_column: str, folder: str
) -> None:
    """Write CSV files partitioned by a string column into ``extract=<name>`` subfolders.

    Rebalancing gives a small extract a single file and spreads a large one over many tasks.
    """
    rebalanced_df = rows.withColumn(
        "extract", _safe_folder_name(col(partition_column))
    ).hint("rebalance", "extract")
    rebalanced_df.write.partitionBy("extract").options(**CSV_OPTIONS).csv(folder)


def _safe_folder_name(value: Column) -> Column:
    """Build a readable, portable folder name with a hash suffix to avoid collisions."""
    sanitized = substring(regexp_replace(value, "[^A-Za-z0-9]+", "_"), 1, 60)
    return concat_ws("-", sanitized, substring(sha2(value, 256), 1, 12))
