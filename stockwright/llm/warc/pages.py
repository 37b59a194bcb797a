"""Convert web pages to WARC response and revisit records using built-in Spark functions."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    concat,
    create_map,
    explode,
    format_string,
    greatest,
    least,
    length,
    lit,
    map_filter,
    md5,
    octet_length,
    regexp_extract,
    replace,
    sequence,
    sha1,
    struct,
    substring,
    when,
)

from stockwright.llm.support.execution import broadcast_if_small, settle
from stockwright.llm.warc.records import CHUNK_BYTES

# Standard WARC profile URI for a revisit whose payload is identical to an earlier record's.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def page_chunks(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> DataFrame:
    """Build a chunk table with one record per page, using the UTF-8 page content as the payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    integer id becomes the response, and the rest become revisits of it with no payload. A page with
    a null id is always a response. Null payloads are treated as empty, null URLs default to
    ``about:blank``, and line breaks in URLs are percent-encoded. Duplicate rows produce the same
    record, while distinct rows that share an id produce separate records. Extra columns are not
    read. Empty input returns no rows.
    """
    url = coalesce(F.col(url_column).cast("string"), lit("about:blank"))
    for char, escape in (("\r", "%0D"), ("\n", "%0A")):
        url = replace(url, lit(char), lit(escape))
    records = (
        pages.select(
            F.col(id_column).cast("long").alias("id"),
            url.alias("url"),
            coalesce(F.col(payload_column).cast("binary"), lit(b"")).alias("payload"),
        )
        .withColumns({"digest": sha1("payload"), "size": octet_length("payload")})
        .withColumn("record_id", _record_id(F.col("id"), concat("digest", "url")))
    )
    originals = settle(
        records.filter(F.col("id").isNotNull() & (F.col("size") >= min_revisit_bytes))
        .groupBy("digest")
        .agg(
            F.max(struct("id", "record_id", "url")).alias("original"),
            F.min("id").alias("first"),
        )
        .filter(F.col("first") < F.col("original.id"))
    )
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    stored_bytes = when(F.col("original").isNull(), F.col("size")).otherwise(0)
    last_chunk_no = greatest(ceil(F.col("stored") / chunk_bytes) - 1, lit(0))
    start = (F.col("chunk_no") * chunk_bytes + 1).cast("int")
    return (
        records.join(broadcast_if_small(originals), "digest", "left")
        .withColumn(
            "original", when(F.col("id") < F.col("original.id"), F.col("original"))
        )
        .withColumns(
            {"stored": stored_bytes, "http_head": format_string(HTTP_HEAD, "size")}
        )
        .withColumn("headers", _headers(warc_date))
        .withColumn("chunk_no", explode(sequence(lit(0), last_chunk_no)))
        .select(
            "record_id",
            "chunk_no",
            substring("payload", start, least("stored", lit(chunk_bytes))).alias(
                "data"
            ),
            "headers",
            F.col("http_head").cast("binary"),
        )
    )


def page_id_in(record_id: Column) -> Column:
    """Extract the page id from a ``page_chunks`` record id, or return null for any other id."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _record_id(page_id: Column, content: Column) -> Column:
    return format_string("<urn:page:%s:%s>", page_id, md5(content))


def _headers(warc_date: str) -> Column:
    is_revisit = F.col("original").isNotNull()
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": (F.col("stored").cast("long") + length("http_head")).cast(
            "string"
        ),
    }
    headers = create_map(
        *(col for name, value in fields.items() for col in (lit(name), value))
    )
    return map_filter(headers, lambda _, value: value.isNotNull())
