"""Find collisions in the tensored LSH tables and select candidate pairs for verification."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    lit,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stockwright.llm.minhash.sketches import symmetric_difference_lower_bounds
from stockwright.llm.support.execution import Columns, broadcast_if_small, settle
from stockwright.llm.support.tiles import compare_in_tiles, with_seats

# A bucket with at least this fraction of a group is treated as containing the whole group.
WHOLE_GROUP_SHARE = 1 / 128


def find_candidate_texts(sketches_df: DataFrame) -> DataFrame:
    """Return the texts that may share an LSH key, with their shared ``halves`` and ``leaders``.

    A half-key unique to one text cannot be part of a shared LSH key, so key generation is skipped
    for most texts. A leader is an earlier text that has the minimum id for two or more of the
    half-keys. ``leaders`` lists the one with the most half-keys and the one with the lowest id.
    """
    half_keys_df = sketches_df.select("id", explode("halves").alias("half"))
    shared_keys_df = (
        half_keys_df.groupBy("half")
        .agg(F.min("id").alias("leader"), F.max("id").alias("last"))
        .filter(col("leader") < col("last"))
        .drop("last")
    )
    is_leader = (col("leader") < col("id")) & (size("halves") > 1)
    closest = F.min(when(is_leader, struct(-size("halves"), "leader")))["leader"]
    earliest = F.min(when(is_leader, col("leader")))
    return (
        half_keys_df.join(broadcast_if_small(settle(shared_keys_df)), "half")
        .repartition("id")
        .groupBy("id", "leader")
        .agg(collect_set("half").alias("halves"))
        .groupBy("id")
        .agg(
            sort_array(flatten(collect_list("halves"))).alias("halves"),
            array_distinct(array_compact(array(closest, earliest))).alias("leaders"),
        )
        .filter(size("halves") > 1)
    )


def assign_buckets(
    candidates_df: DataFrame, groups_df: DataFrame, block_rows: int
) -> DataFrame:
    """Assign buckets so that texts from different groups that share an LSH key are compared.

    Each LSH bucket maps to a comparison bucket identified by the members of its largest group,
    flagged as ``hosts``. LSH buckets with the same ``hosts`` are merged, so that a large group of
    near-duplicates is assigned once rather than in each of hundreds of tables. Each row has the
    ``id``, the comparison ``bucket``, and the ``block`` and ``partners`` for ``compare_in_tiles``.
    """
    labelled_df = _with_groups(candidates_df, groups_df)
    entries_df = _build_lsh_entries(labelled_df)
    buckets_df = broadcast_if_small(
        settle(_find_multi_group_buckets(entries_df, groups_df))
    )
    in_main_group = col("group") == col("main_group")
    by_key_df = (
        entries_df.join(buckets_df, "key")
        .filter(~(in_main_group & col("is_whole")))
        .select("id", in_main_group.alias("hosts"), "bucket")
    )
    whole_groups_df = (
        buckets_df.filter("is_whole").select("main_group", "bucket").distinct()
    )
    by_group_df = labelled_df.join(whole_groups_df, in_main_group).select(
        "id", lit(True), "bucket"
    )
    return with_seats(settle(by_key_df.union(by_group_df).distinct()), block_rows)


def select_top_candidate_pairs(
    assignments_df: DataFrame, groups_df: DataFrame, partners: int, min_percent: int
) -> DataFrame:
    """Return the top ``partners`` texts ``b`` from other groups per text ``a``, with a ``rank``.

    ``assignments_df`` must include ``n_shingles`` and ``bitmap``, which are used to prune pairs
    that cannot reach the similarity threshold.
    """
    pairs_df = compare_in_tiles(
        _with_groups(assignments_df, groups_df),
        partial(_generate_candidate_pairs, partners=partners, min_percent=min_percent),
        "a long, b long, distance double",
    )
    return (
        pairs_df.groupBy("a", "b")
        .agg(F.min("distance").alias("distance"))
        .withColumn(
            "rank", row_number().over(Window.partitionBy("a").orderBy("distance", "b"))
        )
        .filter(col("rank") <= partners)
    )


def _with_groups(rows: DataFrame, groups_df: DataFrame) -> DataFrame:
    labelled_df = rows.join(broadcast_if_small(groups_df), "id", "left")
    return labelled_df.withColumn("group", coalesce("component", "id")).drop(
        "component"
    )


def _build_lsh_entries(labelled_df: DataFrame) -> DataFrame:
    """Return ``id``, ``group`` and an LSH ``key`` for every pair of half-keys of each text."""
    later_half_keys = F.slice("halves", col("place") + 2, size("halves"))
    return (
        labelled_df.select(
            "id", "group", "halves", posexplode("halves").alias("place", "first")
        )
        .select("id", "group", "first", explode(later_half_keys).alias("second"))
        .select("id", "group", xxhash64("first", "second").alias("key"))
    )


def _find_multi_group_buckets(entries_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Return multi-group LSH keys with their ``main_group`` and comparison ``bucket``."""
    by_group_df = entries_df.groupBy("key", "group").agg(
        count("*").alias("size"), bit_xor(xxhash64("id")).alias("members")
    )
    by_key_df = by_group_df.groupBy("key").agg(
        count("*").alias("groups"),
        F.max(struct("size", "group", "members")).alias("main"),
    )
    main_group = col("main")
    group_sizes_df = broadcast_if_small(settle(groups_df.groupBy("component").count()))
    is_whole = main_group["size"] >= WHOLE_GROUP_SHARE * coalesce("count", lit(1))
    bucket_key = when(is_whole, main_group["group"]).otherwise(main_group["members"])
    return (
        by_key_df.filter(col("groups") > 1)
        .join(group_sizes_df, main_group["group"] == col("component"), "left")
        .select("key", main_group["group"], is_whole, xxhash64(is_whole, bucket_key))
        .toDF("key", "main_group", "is_whole", "bucket")
    )


def _generate_candidate_pairs(
    left: pa.RecordBatch, right: pa.RecordBatch, partners: int, min_percent: int
) -> Iterator[Columns]:
    def apply_outer(ufunc: np.ufunc, column: str) -> np.ndarray:
        return ufunc.outer(left[column].to_numpy(), right[column].to_numpy())

    min_diffs = symmetric_difference_lower_bounds(left, right)
    sizes = apply_outer(np.add, "n_shingles")
    is_candidate = (100 + min_percent) * min_diffs <= (100 - min_percent) * sizes
    is_candidate &= apply_outer(np.not_equal, "group")
    if left is right:
        is_candidate &= apply_outer(np.greater, "id")
    rows, columns = np.nonzero(is_candidate)
    if len(rows):
        ids = right["id"].to_numpy()[columns]
        distances = min_diffs[is_candidate] / sizes[is_candidate]
        order = np.lexsort((ids, distances, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < partners]
        yield left["id"].take(rows[top_k]), ids[top_k], distances[top_k]
