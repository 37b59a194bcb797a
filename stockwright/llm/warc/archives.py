"""Read and write directories of WARC archives as chunk tables.

Tasks stream files through Arrow's filesystem API, so the directory must be on a mount shared by all
executors, or on HDFS, S3, GCS or Azure.
"""

import io
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import attrgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    make_valid_utf8,
    regexp_extract,
    substring_index,
    when,
)

from stockwright.llm.support.execution import Columns, map_partitions, settle
from stockwright.llm.warc.records import CHUNK_BYTES, Chunk, read_chunks, write_record
from stockwright.sources.filesystem import Location

CHUNK_COLUMNS = ("record_id", "chunk_no", "data", "headers", "http_head")
READ_CHUNKS_SCHEMA = (
    "record_id string, chunk_no long, data binary, headers map<string, string>, http_head binary, "
    "bytes_so_far long, digest_so_far string, is_last boolean, file string"
)
ARCHIVE_GLOB = "*.{warc,warc.gz}"
BATCH_BYTES = 4 << 20
BATCH_ROWS = 2048


def write_archives(
    chunks: DataFrame,
    directory: str,
    file_bytes: int = 1 << 30,
    compression_level: int = 1,
) -> DataFrame:
    """Write a chunk table to WARC archives and return each ``file`` with its size.

    Input rows may be in any order, and the directory must not already contain archives. Each record
    is a gzip member, and output rolls over to a new file on reaching ``file_bytes``. Files are
    renamed into place only when complete and task retries are idempotent, so executor loss cannot
    duplicate or drop records. Duplicate rows are written once. Raises ``CorruptRecordError`` if a
    record's chunks do not match its headers. Empty input produces no archives, and extra columns
    are not read. A ``_SUCCESS`` marker is written on completion.
    """
    target = Location(chunks.sparkSession, directory).absolute()
    if target.count(ARCHIVE_GLOB):
        raise FileExistsError(f"{directory} already holds archives")
    uri = target.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, root = FileSystem.from_uri(uri)
        fs.create_dir(root)
        task = TaskContext.get()
        rows = (
            Chunk(*row) for batch in batches for row in zip(*batch.to_pydict().values())
        )
        records = (record for _, record in groupby(rows, attrgetter("record_id")))
        for file_index, first_record in enumerate(records):
            name = f"part-{task.partitionId():05d}-{file_index:05d}.warc.gz"
            temp_path = f"{root}/_{name}.attempt-{task.taskAttemptId()}"
            with fs.open_output_stream(temp_path, None, buffer_size=CHUNK_BYTES) as out:
                for record in chain([first_record], records):
                    write_record(out, record, compression_level)
                    if (size := out.tell()) >= file_bytes:
                        break
            fs.move(temp_path, f"{root}/{name}")
            yield [name], [size]

    ordered = chunks.select(*CHUNK_COLUMNS).repartition("record_id")
    ordered = ordered.sortWithinPartitions("record_id", "chunk_no")
    manifest = settle(
        map_partitions(ordered, write_partition, "file string, bytes long")
    )
    (target / "_SUCCESS").try_create("")
    return manifest


def read_archives(
    spark: SparkSession, directory: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in a directory into a chunk table.

    Each row also has its source ``file``, an ``is_last`` flag for the record's final chunk, and the
    cumulative payload size and hex SHA-1 in ``bytes_so_far`` and ``digest_so_far``. A truncated
    record or a digest mismatch raises ``CorruptRecordError``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            fs, path = FileSystem.from_uri(uri)
            with io.BufferedReader(fs.open_input_stream(path), CHUNK_BYTES) as archive:
                for chunks in _batch_chunks(read_chunks(archive, chunk_bytes)):
                    yield *map(list, zip(*chunks)), [uri] * len(chunks)

    listing = spark.read.load(directory, "binaryFile", pathGlobFilter=ARCHIVE_GLOB)
    uris = listing.select(col("_metadata.file_path").alias("path"))
    return map_partitions(uris, read_partition, READ_CHUNKS_SCHEMA)


def record_summaries(chunks: DataFrame) -> DataFrame:
    """Summarize the output of ``read_archives`` as one row per record, without a shuffle.

    ``payload_bytes`` and ``payload_digest`` are computed during the read. Revisit records have no
    payload, so their values come from the headers instead.
    """
    headers = col("headers")
    is_revisit = headers["WARC-Type"] == "revisit"
    http_head = make_valid_utf8(col("http_head").cast("string"))
    size = regexp_extract(http_head, r"(?im)^content-length: *(\d+)", 1).try_cast(
        "long"
    )
    digest = substring_index(headers["WARC-Payload-Digest"], ":", -1)
    return chunks.filter("is_last").select(
        "record_id",
        headers["WARC-Type"].alias("record_type"),
        headers["WARC-Target-URI"].alias("url"),
        headers["WARC-Refers-To"].alias("refers_to"),
        when(is_revisit, size).otherwise(col("bytes_so_far")).alias("payload_bytes"),
        when(is_revisit, digest)
        .otherwise(col("digest_so_far"))
        .alias("payload_digest"),
        (col("chunk_no") + 1).alias("n_chunks"),
        "file",
    )


def _batch_chunks(chunks: Iterable[Chunk]) -> Iterator[list[Chunk]]:
    batch, size = [], 0
    for chunk in chunks:
        batch.append(chunk)
        size += len(chunk.data) + len(chunk.http_head)
        if size >= BATCH_BYTES or len(batch) == BATCH_ROWS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
