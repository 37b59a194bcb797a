"""Read and write WARC 1.1 archives in chunks, so that no record has to fit in memory.

Each row of a *chunk table* has a ``record_id``, a zero-based ``chunk_no``, the payload chunk as
``data``, and the record's WARC ``headers`` and ``http_head``. This package converts web pages to
chunk tables, writes chunk tables to archives, and reads archives back into chunk tables.
"""

from stockwright.llm.warc.archives import (
    read_archives,
    record_summaries,
    write_archives,
)
from stockwright.llm.warc.pages import page_chunks, page_id_in

__all__ = [
    "page_chunks",
    "page_id_in",
    "read_archives",
    "record_summaries",
    "write_archives",
]
