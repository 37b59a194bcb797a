"""A directory of Parquet tables with atomic multi-table commits.

A warehouse's initial ("opening") tables are at ``<root>/<table>.parquet``. Files are never modified
or deleted: a job writes new directories for the tables or partitions it changes, then commits one
small manifest that lists the active directories and identifies the run. A job that stops before
committing changes nothing, and one restarted after committing finds its own commit marker.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date, timedelta
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from stockwright.schemas import FEEDS, TABLES, TRANSACTIONS, Field, Table
from stockwright.sources.filesystem import Location, NumberedFiles
from stockwright.sources.run_log import RunLog
from stockwright.sources.scratch import new_scratch_path

# zstd compresses ledgers and logs better than Spark's default codec.
COMPRESSION = "zstd"


class MissingTableError(LookupError):
    """An input table is not in the warehouse."""


class UnreadFilesError(RuntimeError):
    """New files arrived in a feed's initial directory after a job rewrote the feed elsewhere."""


class ConcurrentChangeError(RuntimeError):
    """A concurrent job modified a table that this job also modifies. It is safe to retry."""


@dataclass(frozen=True)
class TableFiles:
    """A table's data paths: table-wide ``folders`` plus the directories of its ``partitions``.

    Rows in ``folders`` are ignored if their partition is listed in ``replaced``. For a rewritten
    feed, ``opening_files`` is the file count of its initial directory at the time of the rewrite.
    """

    folders: list[str] = field(default_factory=list)
    partitions: dict[str, list[str]] = field(default_factory=dict)
    replaced: list[str] = field(default_factory=list)
    last_number: int | None = None
    opening_files: int | None = None


@dataclass(frozen=True)
class Mark:
    """Identifies a job run or micro-batch and records the arguments it ran with."""

    work: str
    arguments: str = ""


@dataclass(frozen=True)
class Manifest:
    """A committed warehouse version and the commit marker of the run that produced it."""

    opening: str
    version: int = 0
    tables: dict[str, TableFiles] = field(default_factory=dict)
    mark: Mark | None = None

    @classmethod
    def parse(cls, text: str) -> Manifest:
        data = json.loads(text)
        tables = {name: TableFiles(**files) for name, files in data["tables"].items()}
        return cls(data["opening"], data["version"], tables, Mark(**data["mark"]))


class Warehouse:
    """The tables under one root directory. ``warehouse["products"]`` reads the current rows."""

    def __init__(self, spark: SparkSession, root: str, initial_dir: str | None = None):
        """``initial_dir`` is the directory of the initial tables and defaults to ``root``."""
        self.spark = spark
        self.root = Location(spark, root).absolute()
        self.run_log = RunLog(self.root / "_runs")
        self._manifests = NumberedFiles(self.root / "_manifests", ".json")
        self._known = Manifest(Location(spark, initial_dir or root).absolute().path)

    def __getitem__(self, name: str) -> DataFrame:
        return self.snapshot()[name]

    @property
    def output_dir(self) -> str:
        """The default output directory for extracts and models."""
        return f"{self.root.path}/outputs"

    def snapshot(self) -> Snapshot:
        """Return a snapshot of all tables, isolated from later commits."""
        return Snapshot(self.spark, self._newest())

    def draft(self) -> Draft:
        """Begin a write transaction."""
        return Draft(self, self._newest())

    def sandbox(self) -> Warehouse:
        """Create a shallow clone of this warehouse in scratch storage, for dry runs."""
        latest = self._newest()
        clone = Warehouse(self.spark, new_scratch_path(self.spark, "warehouse"))
        clone._known = Manifest(latest.opening, tables=latest.tables)
        return clone

    def publish(self, txn: Draft, marker: Mark) -> None:
        """Commit a transaction and its marker atomically by creating a single manifest file."""
        while True:
            latest = self._newest()
            if latest.mark:
                # Each manifest holds only its own marker, so persist the previous one first.
                self._mark_file(latest.mark.work).try_create(latest.mark.arguments)
            manifest = Manifest(
                latest.opening, latest.version + 1, txn.on_top_of(latest), marker
            )
            if self._manifests[manifest.version].try_create(
                json.dumps(asdict(manifest))
            ):
                return

    def finished(self, work_id: str) -> Mark | None:
        """Return the commit marker for ``work_id``, or ``None`` if it has not been committed."""
        latest_marker = self._newest().mark
        marker_file = self._mark_file(work_id)
        if latest_marker and latest_marker.work == work_id:
            return latest_marker
        return Mark(work_id, marker_file.read_text()) if marker_file.exists() else None

    def _mark_file(self, work_id: str) -> Location:
        return self.root / "_finished" / f"{quote(work_id)}.txt"

    def _newest(self) -> Manifest:
        version = self._manifests.highest()
        if version != self._known.version:
            self._known = Manifest.parse(self._manifests[version].read_text())
        return self._known


class Snapshot:
    """A consistent, read-only view of a warehouse."""

    def __init__(self, spark: SparkSession, manifest: Manifest):
        self.spark = spark
        self._opening = manifest.opening
        self._tables = dict(manifest.tables)

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def __contains__(self, name: str) -> bool:
        return name in self._tables or bool(self._files(name).folders)

    def read(
        self, name: str, partitions: Collection[str] | None = None, since: str = ""
    ) -> DataFrame:
        """Read a table, optionally restricted to the given ``partitions``.

        ``since`` prunes earlier partition directories, including those of a partitioned initial
        table. The caller must filter out earlier rows stored in other files.
        """
        table = TABLES[name]
        files = self._complete_files(name)
        if not (table.starts_empty or files.folders or name in self._tables):
            raise MissingTableError(f"no table {name} in {self._opening}")
        if not table.partitioning:
            return self._scan(table, files.folders)
        selected = files.partitions.keys() & (
            files.partitions if partitions is None else partitions
        )
        paths = [
            path
            for value in sorted(selected)
            if value >= since
            for path in files.partitions[value]
        ]
        if not files.folders:
            return self._scan(table, paths)
        initial_df = self._opening_rows(table, files, partitions, since)
        return initial_df.unionByName(self._scan(table, paths)) if paths else initial_df

    def recent_movements(
        self, as_of: date, days: int, name: str = TRANSACTIONS.name
    ) -> DataFrame:
        """Read a movements table, pruning months that ended more than ``days`` before ``as_of``."""
        return self.read(name, since=f"{as_of - timedelta(days=days):%Y-%m}")

    def sole_path(self, name: str) -> str | None:
        """Return the single file or directory that holds exactly the table's rows, if any."""
        files = self._complete_files(name)
        has_single_path = len(files.folders) == 1 and not (
            files.partitions or files.replaced
        )
        return files.folders[0] if has_single_path else None

    def paths_in_use(self) -> list[str]:
        """Return the paths referenced by the committed tables. Older versions are not needed."""
        return sorted(
            path
            for files in self._tables.values()
            for paths in (files.folders, *files.partitions.values())
            for path in paths
        )

    def last_number(self, name: str) -> int | None:
        """Return the last sequence number this warehouse assigned in a table, if any."""
        return self._files(name).last_number

    def _files(self, name: str) -> TableFiles:
        return self._tables.get(name) or TableFiles(self._opening_folders(name))

    def _complete_files(self, name: str) -> TableFiles:
        files = self._files(name)
        if (
            files.opening_files is not None
            and self._count_opening(name) > files.opening_files
        ):
            raise UnreadFilesError(
                f"files have landed in {self._opening}/{name}.parquet since a job rewrote that "
                "table; move them to a folder of their own and pass that as the feed"
            )
        return files

    def _opening_folders(self, name: str) -> list[str]:
        location = Location(self.spark, f"{self._opening}/{name}.parquet")
        return [location.path] if location.exists() else []

    def _count_opening(self, name: str) -> int:
        return len(self._scan(TABLES[name], self._opening_folders(name)).inputFiles())

    def _scan(self, table: Table, paths: Sequence[str]) -> DataFrame:
        # The select drops partition columns Spark infers from an initial table's subdirectories.
        return (
            self.spark.read.schema(table.ddl).parquet(*paths).selectExpr(*table.columns)
        )

    def _opening_rows(
        self,
        table: Table,
        files: TableFiles,
        partitions: Collection[str] | None,
        since: str,
    ) -> DataFrame:
        df = self.spark.read.schema(table.ddl).parquet(*files.folders)
        partition_expr = expr(table.partitioning.expression)
        if (table.partitioning.name, "string") in df.dtypes:
            # Rows without a partition value go to Spark's default partition, which reads as null.
            column = col(table.partitioning.name)
            predicate = (
                column >= since if partitions is None else column.isin(list(partitions))
            )
            df = df.filter(column.isNull() | predicate)
        if partitions is not None:
            df = df.filter(partition_expr.isin(list(partitions)))
        if files.replaced:
            df = df.filter(
                partition_expr.isNull() | ~partition_expr.isin(files.replaced)
            )
        return df.selectExpr(*table.columns)


class Draft(Snapshot):
    """Staged changes that are visible only to their own job until they are committed.

    Each write runs eagerly into a new directory and returns the written rows, so downstream steps
    read them back instead of recomputing them.

    Rows are rebalanced to keep the file count per partition low. Passing ``sorted_by`` skips that
    shuffle: each task writes its own files, so tasks should be large enough to avoid small files.
    """

    def __init__(self, warehouse: Warehouse, manifest: Manifest):
        super().__init__(warehouse.spark, manifest)
        self.output_dir = warehouse.output_dir
        self._root = warehouse.root.path
        self._base = manifest

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``df``."""
        file_count = self._count_opening(name) if TABLES[name] in FEEDS else None
        empty_table = TableFiles(
            last_number=self.last_number(name), opening_files=file_count
        )
        return self._add(name, df, empty_table)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table."""
        return self._add(name, df, self._files(name))

    def append_split(
        self,
        df: DataFrame,
        condition: Column,
        pass_table: str,
        fail_table: str,
        sorted_by: Sequence[str] = (),
    ) -> tuple[DataFrame, DataFrame]:
        """Append rows to one of two identically partitioned tables, in a single write."""
        directory = self._new_folder(pass_table)
        routed = df.withColumn(
            "table", when(condition, pass_table).otherwise(fail_table)
        )
        _write_parquet(
            TABLES[pass_table], routed, directory, "table", sorted_by=sorted_by
        )
        return tuple(
            self._register(name, f"{directory}/table={name}", self._files(name))
            for name in (pass_table, fail_table)
        )

    def replace_partitions(
        self,
        name: str,
        values: Collection[str],
        df: DataFrame,
        sorted_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite only the given partitions, using the rows of ``df`` that belong to them."""
        files = self._files(name)
        partition_expr = expr(TABLES[name].partitioning.expression)
        retained_files = replace(
            files,
            partitions={
                key: paths
                for key, paths in files.partitions.items()
                if key not in values
            },
            replaced=sorted({*files.replaced, *values}) if files.folders else [],
        )
        new_rows = _conform_to_schema(TABLES[name], df).filter(
            partition_expr.isin(list(values))
        )
        return self._add(name, new_rows, retained_files, sorted_by)

    def upsert(self, name: str, df: DataFrame, deleted: Column | None = None) -> None:
        """Upsert rows by key, expecting one row per key. Rows matching ``deleted`` are deletes.

        For a partitioned table, only the partitions present in ``df`` are rewritten, so a key must
        not move between partitions.
        """
        table = TABLES[name]
        partitions = (
            get_partitions(name, df) if table.partitioning and name in self else None
        )
        merged = _conform_to_schema(
            table, df if deleted is None else df.filter(~deleted)
        )
        if name in self:
            unchanged = self.read(name, partitions).join(
                df, list(table.key), "left_anti"
            )
            merged = merged.unionByName(unchanged)
        if partitions is None:
            self.replace(name, merged)
        elif partitions:
            self.replace_partitions(name, partitions, merged)

    def set_last_number(self, name: str, number: int) -> None:
        """Record a table's last assigned sequence number, so jobs do not have to scan for it."""
        self._tables[name] = replace(self._files(name), last_number=number)

    def on_top_of(self, latest: Manifest) -> dict[str, TableFiles]:
        """Rebase this transaction's changes onto ``latest``, raising on a write conflict."""
        base = self._base.tables
        changed = {
            name: files
            for name, files in self._tables.items()
            if files != base.get(name)
        }
        if conflicts := [
            name for name in changed if latest.tables.get(name) != base.get(name)
        ]:
            raise ConcurrentChangeError(
                f"changed by another job: {', '.join(conflicts)}"
            )
        return latest.tables | changed

    def _new_folder(self, name: str) -> str:
        return f"{self._root}/{name}/{self._base.version + 1:06d}-{uuid4().hex[:12]}"

    def _add(
        self, name: str, df: DataFrame, files: TableFiles, sorted_by: Sequence[str] = ()
    ) -> DataFrame:
        table = TABLES[name]
        directory = self._new_folder(name)
        _write_parquet(
            table, _conform_to_schema(table, df), directory, sorted_by=sorted_by
        )
        return self._register(name, directory, files)

    def _register(self, name: str, directory: str, files: TableFiles) -> DataFrame:
        """Register ``files`` plus a new directory as the table's data and return the new rows."""
        table = TABLES[name]
        if not table.partitioning:
            self._tables[name] = replace(files, folders=[*files.folders, directory])
            return self._scan(table, [directory])
        prefix = f"{table.partitioning.name}="
        new_paths = {
            unquote(entry.removeprefix(prefix)): f"{directory}/{entry}"
            for entry in Location(self.spark, directory).names(f"{prefix}*")
        }
        updated = {
            key: [*files.partitions.get(key, []), path]
            for key, path in new_paths.items()
        }
        self._tables[name] = replace(files, partitions=files.partitions | updated)
        return self._scan(table, list(new_paths.values()))


def get_partitions(name: str, df: DataFrame) -> list[str]:
    """Return the table's distinct partition values, such as months, that occur in ``df``."""
    partition_values = df.selectExpr(TABLES[name].partitioning.expression).distinct()
    return [value for (value,) in partition_values.collect()]


def _write_parquet(
    table: Table,
    df: DataFrame,
    path: str,
    *partition_by: str,
    sorted_by: Sequence[str] = (),
) -> None:
    if table.partitioning:
        partition_by = (*partition_by, table.partitioning.name)
        keyed_df = df.withColumn(
            table.partitioning.name, expr(table.partitioning.expression)
        )
        if sorted_by:
            df = keyed_df.sortWithinPartitions(*partition_by, *sorted_by)
        else:
            # Rebalance so the file count depends on partition size, not on the number of tasks.
            df = keyed_df.hint("rebalance", *partition_by)
    df.write.partitionBy(*partition_by).parquet(path, compression=COMPRESSION)


def _conform_to_schema(table: Table, df: DataFrame) -> DataFrame:
    """Cast ``df`` to the table's schema. Defaults fill missing columns, never null values."""
    input_columns = set(df.columns)

    def build_cast_expr(column: Field) -> str:
        value = (
            column.name
            if column.name in input_columns
            else column.default or column.name
        )
        return f"CAST({value} AS {column.type}) AS {column.name}"

    return df.selectExpr(*map(build_cast_expr, table.fields))
