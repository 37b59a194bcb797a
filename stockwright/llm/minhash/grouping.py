"""Group near-duplicates from their sketches without enumerating the pairs within a group.

1. Texts with identical shingle sets are linked to the one with the lowest id, and only that one
   is passed to the next step.
2. Each text is verified against one or two earlier texts that come first in its LSH buckets. This
   connects most of a near-duplicate group at a cost linear in its size.
3. LSH buckets that still contain multiple groups are searched for cross-group pairs that pass the
   bitmap filter, and the top k candidates per text are verified. This repeats with increasing k
   until no such pair remains, so no bucket is capped and no candidate is skipped.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode

from stockwright.llm.minhash import candidates
from stockwright.llm.minhash.sketches import (
    SKETCH_SCHEMA,
    Banding,
    meets_jaccard_threshold,
    shingle_set,
    sketch,
)
from stockwright.llm.support.components import connected_components
from stockwright.llm.support.execution import (
    Columns,
    add_computed_columns,
    to_valid_utf8,
    broadcast_if_small,
    map_partitions,
    settle,
)

BLOCK_ROWS = 512
INITIAL_PARTNERS = 2
PARTNER_GROWTH_FACTOR = 8


def near_duplicate_groups(
    documents: DataFrame,
    banding: Banding = Banding(),
    id_column: str = "doc_id",
    text_column: str = "text",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Texts are split on ASCII whitespace, with A-Z lower-cased. Two texts are linked if their shingle
    sets have a Jaccard similarity of at least ``min_percent``; ``Banding.miss_chance`` bounds the
    probability of missing a link. ``component_id`` is the smallest id in the connected component,
    and that document is marked ``kept``.

    A null or blank text has no shingles and no links. Rows with the same id are treated as one
    document, which has the links of all its texts. A row with a null id has no links and is kept.
    Other columns are not read. Empty input produces no rows.
    """
    texts_df = documents.select(
        col(id_column).cast("long"), to_valid_utf8(text_column)
    ).toDF("id", "text")
    with_sketches_df = add_computed_columns(
        texts_df, col("text"), partial(sketch, banding=banding), SKETCH_SCHEMA
    )
    sketches_df = settle(with_sketches_df.drop("text"))
    deduped_df, exact_links_df = _split_exact_duplicates(sketches_df)
    links_df = _find_near_duplicate_links(deduped_df, texts_df, banding, block_rows)
    groups_df = broadcast_if_small(connected_components(links_df.union(exact_links_df)))
    component = coalesce("component", "id")
    return sketches_df.join(groups_df, "id", "left").select(
        col("id").alias(id_column),
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def _split_exact_duplicates(sketches_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id sketch per shingle set, and links ``(a, b)`` from duplicates to it."""
    valid_df = sketches_df.filter(col("id").isNotNull() & (col("n_shingles") > 0))
    duplicate_digests_df = (
        valid_df.groupBy("digest")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .filter(col("first") < col("last"))
    )
    duplicates_df = settle(
        valid_df.join(broadcast_if_small(settle(duplicate_digests_df)), "digest")
        .filter(col("id") > col("first"))
        .select("id", "first", "digest")
    )
    deduped_df = valid_df.join(
        broadcast_if_small(duplicates_df), ["id", "digest"], "left_anti"
    )
    return deduped_df, duplicates_df.select("id", "first").toDF("a", "b")


def _find_near_duplicate_links(
    deduped_df: DataFrame, texts_df: DataFrame, banding: Banding, block_rows: int
) -> DataFrame:
    """Return enough verified links ``(a, b)`` to form the same components as the full set."""
    candidates_df = settle(candidates.find_candidate_texts(deduped_df))
    candidate_ids_df = broadcast_if_small(settle(candidates_df.select("id")))
    texts_df = settle(texts_df.join(candidate_ids_df, "id", "left_semi").distinct())
    bitmaps_df = deduped_df.join(candidate_ids_df, "id", "left_semi").select(
        "id", "n_shingles", "bitmap"
    )

    initial_pairs_df = candidates_df.select("id", explode("leaders")).toDF("a", "b")
    links_df = settle(_verify_pairs(initial_pairs_df, texts_df, banding))
    groups_df = connected_components(links_df)
    assignments_df = settle(
        candidates.assign_buckets(candidates_df, groups_df, block_rows).join(
            bitmaps_df.distinct(), "id"
        )
    )
    top_k = INITIAL_PARTNERS
    while True:
        pairs_df = settle(
            candidates.select_top_candidate_pairs(
                assignments_df, groups_df, top_k + 1, banding.min_percent
            )
        )
        top_pairs_df = pairs_df.filter(col("rank") <= top_k)
        links_df = links_df.union(
            settle(_verify_pairs(top_pairs_df, texts_df, banding))
        )
        pending_df = pairs_df.filter(col("rank") > top_k).select(col("a").alias("id"))
        if not (n_pending := pending_df.count()):
            return links_df
        # Few texts remain, so they can share a comparison budget equal to the total text count.
        top_k = max(top_k * PARTNER_GROWTH_FACTOR, deduped_df.count() // n_pending)
        groups_df = connected_components(links_df)
        pending_buckets_df = (
            assignments_df.join(pending_df, "id", "left_semi")
            .select("bucket")
            .distinct()
        )
        assignments_df = settle(
            assignments_df.join(
                broadcast_if_small(settle(pending_buckets_df)), "bucket", "left_semi"
            )
        )


def _verify_pairs(
    pairs_df: DataFrame, texts_df: DataFrame, banding: Banding
) -> DataFrame:
    """Return the pairs ``(a, b)`` whose full shingle sets meet the Jaccard threshold."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Pairs with the same ``b`` are adjacent after the join, so a small cache is enough.
        get_shingles = lru_cache(2)(
            partial(shingle_set, shingle_words=banding.shingle_words)
        )
        for batch in batches:
            is_similar = [
                meets_jaccard_threshold(
                    get_shingles(text_a.as_py()),
                    get_shingles(text_b.as_py()),
                    banding.min_percent,
                )
                for text_a, text_b in zip(batch["text_a"], batch["text_b"])
            ]
            yield batch.select(["a", "b"]).filter(is_similar).columns

    texts_df = texts_df.select("id", col("text").cast("binary")).dropna()
    joined_df = pairs_df.select("a", "b")
    for join_key in joined_df.columns:
        joined_df = joined_df.join(
            texts_df.toDF(join_key, f"text_{join_key}"), join_key
        )
    return map_partitions(joined_df, verify_partition, "a long, b long")
