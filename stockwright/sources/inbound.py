"""Readers for the CSV files that sites and suppliers drop into the inbound folders.

Files are read as text lines and then split, rather than parsed with the CSV reader, because the
error logs need each record's file name, line number and raw text. Lines are read either directly
from the folders or from a table of captured lines.
"""

import codecs
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    decode,
    explode,
    get,
    greatest,
    left,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    replace,
    size,
    split,
    translate,
    url_decode,
    when,
)

from stockwright import schemas
from stockwright.functions.parsing import DAY_FIRST_DATE, ISO_DATE, US_DATE
from stockwright.sources.feeds import BatchSize, create_stream_reader, read_table_stream
from stockwright.sources.filesystem import Location
from stockwright.sources.scratch import pin
from stockwright.sources.warehouse import Warehouse

# Unique key and sort order for the records in a folder. Later records supersede earlier ones.
FILE_ORDER = ["file_name", "line_no"]
FIRST_RECORD_LINE = 2
MAX_FIELD_LENGTH = 50
HIDDEN_FILE_NOTICE = (
    "<file not read: its name must not start with an underscore or a dot>"
)


@dataclass(frozen=True)
class FileLayout:
    """The file name pattern, field order and date format for one inbound folder."""

    folder: str
    table: schemas.Table
    date_spelling: str = ISO_DATE
    prefix: str = ""
    suffix: str = ""
    field_names: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.field_names or self.table.columns)

    @property
    def glob(self) -> str:
        return f"{self.prefix}*{self.suffix}"


DELIVERY_FILES = FileLayout(
    "deliveries",
    schemas.DELIVERIES,
    prefix="Supplier_",
    suffix=".csv",
    field_names=schemas.DELIVERY_TEXT_COLUMNS,
)
LOCATION_FILES = FileLayout("locations", schemas.LOCATIONS)
SUPPLIER_FILES = FileLayout("suppliers", schemas.SUPPLIERS)
PRODUCT_FILES = FileLayout("products", schemas.PRODUCTS)
STOCK_FILES = FileLayout("inventory", schemas.INVENTORY, DAY_FIRST_DATE)
ORDER_FILES = FileLayout("purchase_orders", schemas.PURCHASE_ORDERS, US_DATE)


def split_records(lines_df: DataFrame, layout: FileLayout) -> DataFrame:
    """Parse numbered lines into records with one string column per field of the layout.

    The header and empty lines are skipped. Lines are split on every comma, with no quote handling
    or trimming, and empty fields become null. ``fits_layout`` is true if the field count matches;
    ``well_formed`` also requires that no field exceeds ``MAX_FIELD_LENGTH``.
    """
    fields = col("fields")
    fits_layout = size(fields) == len(layout.columns)
    values = [get(fields, index) for index in range(len(layout.columns))]
    within_max_length = greatest(*map(length, values)) <= MAX_FIELD_LENGTH
    return (
        lines_df.filter(
            (col("line_no") >= FIRST_RECORD_LINE) & ~col("line_text").isin("", "\r")
        )
        .select(*FILE_ORDER, _strip_carriage_return(col("line_text")).alias("raw_line"))
        # A generator (explode) stops Spark from inlining and re-evaluating the split in later filters.
        .withColumn("fields", explode(array(split("raw_line", ","))))
        .select(
            *FILE_ORDER,
            "raw_line",
            fits_layout.alias("fits_layout"),
            (fits_layout & within_max_length).alias("well_formed"),
            *(
                when(value != "", value).alias(name)
                for name, value in zip(layout.columns, values)
            ),
        )
    )


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


class InboundSource(ABC):
    """A source of inbound files."""

    def records(self, layout: FileLayout) -> DataFrame:
        """Read the layout's files and parse them with ``split_records``."""
        return split_records(self.lines(layout), layout)

    @abstractmethod
    def lines(self, layout: FileLayout) -> DataFrame:
        """Read the layout's files as rows of ``file_name``, ``line_no`` and ``line_text``."""

    @abstractmethod
    def watch(
        self, layout: FileLayout, batch_size: BatchSize = BatchSize()
    ) -> DataFrame:
        """Stream the layout's files, reading each file once."""

    @abstractmethod
    def batch_lines(self, batch_df: DataFrame) -> DataFrame:
        """Convert a micro-batch from ``watch`` to the schema returned by ``lines``."""


class InboundFolder(InboundSource):
    """Reads files in ``<root>/<folder>``, ignoring subfolders such as an archive.

    Spark cannot read a file whose name starts with ``_`` or ``.``. Such a file yields one malformed
    placeholder record explaining this, which jobs log or quarantine like any other bad record.
    """

    def __init__(self, spark: SparkSession, root: str, encoding: str = "UTF-8"):
        """``encoding`` is UTF-8 or a single-byte code page such as ``windows-1252``."""
        self._spark = spark
        self._root = Location(spark, root)
        self._encoding = codecs.lookup(encoding).name

    def __repr__(self) -> str:
        return f"InboundFolder({self._root.absolute().path}, {self._encoding})"

    def lines(self, layout: FileLayout) -> DataFrame:
        folder = self._root / layout.folder
        if not folder.exists():
            raise FileNotFoundError(f"no folder {folder.path}")
        paths = [f"{folder.path}/{layout.glob}"] if folder.count(layout.glob) else []
        raw_df = self._spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
        lines_df = self.batch_lines(self._with_origin(raw_df, folder))
        hidden_files = [
            name
            for name in folder.filled_files("[._]*")
            if fnmatchcase(name, layout.glob)
        ]
        if not hidden_files:
            return lines_df
        placeholder_rows = [
            (name, FIRST_RECORD_LINE, HIDDEN_FILE_NOTICE) for name in hidden_files
        ]
        return lines_df.union(
            self._spark.createDataFrame(placeholder_rows, lines_df.columns)
        )

    def watch(
        self, layout: FileLayout, batch_size: BatchSize = BatchSize()
    ) -> DataFrame:
        folder = self._root / layout.folder
        raw_df = create_stream_reader(self._spark, batch_size).text(
            f"{folder.path}/{layout.glob}", lineSep="\n", recursiveFileLookup=True
        )
        return self._with_origin(raw_df, folder)

    def batch_lines(self, batch_df: DataFrame) -> DataFrame:
        """Assign per-file line numbers without shuffling a whole file into one task.

        Tasks read file blocks independently and number the lines within each block. Only the
        per-block line counts are shuffled to compute each block's starting offset.
        """
        lines_df = pin(
            batch_df.withColumn("place", monotonically_increasing_id()),
            reader=self._spark,
        )
        file_window = Window.partitionBy("file_name").orderBy("block")
        preceding_line_count = F.sum("lines").over(file_window) - col("lines")
        offsets_df = (
            lines_df.groupBy("file_name", "block")
            .agg(F.min("place").alias("first_place"), count("*").alias("lines"))
            .select(
                "file_name",
                "block",
                (preceding_line_count + 1 - col("first_place")).alias("shift"),
            )
        )
        return lines_df.join(pin(offsets_df), ["file_name", "block"]).select(
            "file_name", (col("place") + col("shift")).alias("line_no"), "line_text"
        )

    def _with_origin(self, raw_df: DataFrame, folder: Location) -> DataFrame:
        depth = len([part for part in folder.absolute().path.split("/") if part])
        is_direct_child = size(split("_metadata.file_path", "/+")) == depth + 1
        # Spark URL-encodes file names but leaves plus signs literal, so escape them before decoding.
        file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
        return raw_df.filter(is_direct_child).select(
            file_name.alias("file_name"),
            col("_metadata.file_block_start").alias("block"),
            self._decoded(col("value")).alias("line_text"),
        )

    def _decoded(self, line: Column) -> Column:
        if self._encoding == "utf-8":
            return make_valid_utf8(line)
        # Spark supports few code pages, so decode losslessly as Latin-1 and then translate.
        non_ascii_bytes = bytes(range(128, 256))
        return translate(
            decode(line.cast("binary"), "ISO-8859-1"),
            non_ascii_bytes.decode("latin-1"),
            non_ascii_bytes.decode(self._encoding, errors="replace"),
        )


class CapturedLines(InboundSource):
    """Reads files that were captured line by line in the ``inbound_file_lines`` table."""

    def __init__(self, tables: Warehouse):
        self._tables = tables

    def __repr__(self) -> str:
        return "CapturedLines()"

    def lines(self, layout: FileLayout) -> DataFrame:
        return self._of_layout(self._tables[schemas.INBOUND_LINES.name], layout)

    def watch(
        self, layout: FileLayout, batch_size: BatchSize = BatchSize()
    ) -> DataFrame:
        return self._of_layout(
            read_table_stream(self._tables, schemas.INBOUND_LINES.name, batch_size),
            layout,
        )

    def batch_lines(self, batch_df: DataFrame) -> DataFrame:
        return pin(batch_df, reader=self._tables.spark)

    @staticmethod
    def _of_layout(lines_df: DataFrame, layout: FileLayout) -> DataFrame:
        file_name = col("file_name")
        matches_pattern = file_name.startswith(layout.prefix) & file_name.endswith(
            layout.suffix
        )
        in_folder = col("folder") == layout.folder
        return lines_df.filter(in_folder & matches_pattern).select(
            *FILE_ORDER, "line_text"
        )


def open_inbound(
    warehouse: Warehouse, root: str | None = None, encoding: str = "UTF-8"
) -> InboundSource:
    """Return a source for the folders under ``root`` if given, else the warehouse's captured lines."""
    return (
        InboundFolder(warehouse.spark, root, encoding)
        if root
        else CapturedLines(warehouse)
    )
