import base64
import gzip
import io
import tracemalloc
from datetime import UTC, datetime
from hashlib import sha1

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from stockwright.llm import queries, warc
from stockwright.llm.warc.records import (
    Chunk,
    CorruptRecordError,
    read_chunks,
    write_record,
)
from tests.rows import collect_by_key, values

CAPTURED_AT = datetime(2025, 8, 31, tzinfo=UTC)


def make_page_table(htmls, ids=None, urls=None, **columns):
    return pa.table(
        {
            "page_id": pa.array(range(len(htmls)) if ids is None else ids, pa.int64()),
            "url": pa.array(urls or ["http://example.com/"] * len(htmls), pa.string()),
            "html": pa.array(htmls, pa.string()),
            **columns,
        }
    )


def make_warc_record(payload, *fields, length=None):
    header_lines = [
        "WARC/1.0",
        "warc-record-id: <urn:x>",
        f"content-length: {length or len(payload)}",
        *fields,
    ]
    return "\r\n".join([*header_lines, "", ""]).encode() + payload + b"\r\n\r\n"


def test_query_deduplicates_payloads_of_at_least_1000_bytes_keeping_last(
    spark, tmp_path
):
    large = "é" * 500
    small = "x" * 999
    huge = "\r\n\r\nWARC/1.1\r\n" * 200_000
    htmls = [large, small, large, small, None, "", large, huge, huge]
    pq.write_table(make_page_table(htmls), tmp_path / "pages.parquet")
    result = queries.archive_round_trip(spark, tmp_path)
    original_ids = {0: 6, 2: 6, 7: 8}
    assert collect_by_key(result, *result.columns) == {
        page_id: (
            len(payload),
            sha1(payload).hexdigest(),
            "revisit" if page_id in original_ids else "response",
            original_ids.get(page_id),
        )
        for page_id, payload in enumerate((html or "").encode() for html in htmls)
    }


def test_chunks_have_running_digests_and_can_be_rewritten(spark, tmp_path):
    payloads = ["añb" * 10, "", "12345678"]
    first_dir = str(tmp_path / "a b")
    second_dir = str(tmp_path / "again")
    pages = spark.createDataFrame(make_page_table(payloads))
    files = warc.write_archives(
        warc.page_chunks(pages, CAPTURED_AT, chunk_bytes=3), first_dir, file_bytes=1
    )
    assert files.count() == 3
    warc.write_archives(warc.read_archives(spark, first_dir, chunk_bytes=5), second_dir)

    chunks = warc.read_archives(spark, second_dir, chunk_bytes=8)
    chunks = chunks.withColumn("page", warc.page_id_in(col("record_id")))
    assert values(chunks, "page", "chunk_no", "data", "digest_so_far", "is_last") == [
        (
            page_id,
            i // 8,
            data[i : i + 8],
            sha1(data[: i + 8]).hexdigest(),
            i + 8 >= len(data),
        )
        for page_id, data in enumerate(payload.encode() for payload in payloads)
        for i in range(0, max(len(data), 1), 8)
    ]
    with pytest.raises(FileExistsError):
        warc.write_archives(chunks, first_dir)


def test_archive_is_standard_gzipped_warc(spark, tmp_path):
    pages = spark.createDataFrame(make_page_table(["<p>hi</p>"]))
    warc.write_archives(warc.page_chunks(pages, CAPTURED_AT), str(tmp_path))
    (file,) = tmp_path.glob("*.warc.gz")
    header, _, block = gzip.decompress(file.read_bytes()).partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2025-08-31T00:00:00Z")
    assert block.startswith(b"HTTP/1.1 200") and block.endswith(
        b"\r\n\r\n<p>hi</p>\r\n\r\n"
    )
    assert int(fields["Content-Length"]) == len(block) - 4


def test_handles_edge_case_rows(spark, tmp_path):
    html = "x" * 2000
    urls = [None, "u", "u", "u", "a\r\nWARC-Type: forged"]
    pages = make_page_table(
        [html, html, html, "other", html], [None, 1, 1, 1, -2], urls, digest=[0] * 5
    )
    warc.write_archives(
        warc.page_chunks(spark.createDataFrame(pages), CAPTURED_AT), str(tmp_path)
    )
    records = warc.record_summaries(warc.read_archives(spark, str(tmp_path)))
    records = records.withColumn("page", warc.page_id_in(col("record_id")))
    assert values(records, "page", "payload_bytes", "record_type", "url") == [
        (None, 2000, "response", "about:blank"),
        (-2, 2000, "revisit", "a%0D%0AWARC-Type: forged"),
        (1, 5, "response", "u"),
        (1, 2000, "response", "u"),
    ]


def test_empty_input_produces_no_records(spark, tmp_path):
    pq.write_table(make_page_table([]), tmp_path / "pages.parquet")
    assert queries.archive_round_trip(spark, tmp_path).collect() == []


def test_reads_records_from_third_party_writers():
    digest = base64.b32encode(sha1(b"\0\xff").digest()).decode()
    record = make_warc_record(
        b"\0\xff", f"WARC-Payload-Digest: sha1:{digest}", "X-Note: one", "\ttwo"
    )
    first, second = read_chunks(io.BytesIO(record + make_warc_record(b"")))
    assert (first.data, dict(first.headers)["X-Note"], second.data) == (
        b"\0\xff",
        "one two",
        b"",
    )


# These records are intentionally corrupt.
@pytest.mark.parametrize(
    "archive",
    [
        make_warc_record(b"short", length=99),
        make_warc_record(b"x", length="many"),
        make_warc_record(
            b"altered", f"WARC-Payload-Digest: sha1:{sha1(b'').hexdigest()}"
        ),
        b"<html>",
    ],
)
def test_corrupt_record_raises(archive):
    with pytest.raises(CorruptRecordError):
        list(read_chunks(io.BytesIO(archive)))


def test_missing_chunk_raises():
    chunks = [
        Chunk("<urn:x>", n, b"ab", [("Content-Length", "6")], b"") for n in (0, 2)
    ]
    with pytest.raises(CorruptRecordError, match="do not add up"):
        write_record(io.BytesIO(), chunks, 1)


def test_large_record_is_streamed_with_bounded_memory():
    megabyte = bytes(1 << 20)
    count = 100
    buffer = io.BytesIO()
    headers = [("Content-Length", str(count << 20))]
    tracemalloc.start()
    write_record(
        buffer, (Chunk("<urn:x>", n, megabyte, headers, b"") for n in range(count)), 1
    )
    buffer.seek(0)
    sizes = [chunk.bytes_so_far for chunk in read_chunks(gzip.open(buffer))]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sizes[-1] == count << 20 and peak < 10 << 20
