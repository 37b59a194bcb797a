"""Near-duplicate detection for embeddings using a pivot-permutation index.

A vector's signature is the ordered list of its nearest reference points (*pivots*), and the vector
is added to each of their inverted lists. Similar vectors have similar signatures, so pairs in the
same list that share enough pivots become candidates and are verified by cosine similarity (Tellez,
Chávez and Navarro, "Succinct nearest neighbor search", 2013).

Near-duplicate pairs (*links*) are never materialized as rows. Each tile of a list emits per-vector
link counts and a spanning forest, so output is linear rather than quadratic in the size of a dense
cluster. Vectors within half the threshold angle of a pivot form its *core*. The triangle inequality
guarantees that they are all linked, so their links are counted without pairwise comparison.

The number of pivots is capped, so inverted lists grow on very large tables. Because candidates also
share a second pivot, a long list can be partitioned into one *sublist* per secondary pivot without
losing any pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    lit,
    max_by,
    monotonically_increasing_id,
    size,
    struct,
    when,
    zeroifnull,
)

from stockwright.llm.support.arrays import (
    flatten_lists,
    to_list_array,
    concat_ranges,
    row_numbers,
)
from stockwright.llm.support.components import (
    connected_components,
    find_component_roots,
)
from stockwright.llm.support.execution import (
    Columns,
    add_computed_columns,
    broadcast_if_small,
    settle,
)
from stockwright.llm.support.tiles import compare_in_tiles, with_seats
from stockwright.llm.support.training import uniform_hash

SIMILARITIES_AT_ONCE = 1 << 21
ROUNDING_MARGIN = 1e-9
SUBLIST = ("list", "second")


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot-permutation index.

    Each vector is indexed under its ``nearest`` pivots, and candidate pairs must share at least
    ``min_shared`` of them. Enough pivots are sampled for the most frequent label's lists to hold
    about ``list_rows`` vectors each; ``max_pivots`` caps the sample and its broadcast size. Lists
    longer than ``block_rows`` are split.
    """

    nearest: int = 8
    min_shared: int = 2
    list_rows: int = 128
    max_pivots: int = 16_384
    block_rows: int = 768


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    index: PivotIndex = PivotIndex(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Return the integer ID, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two vectors with the same label and dimension are linked if the index selects them as a
    candidate pair and their double-precision cosine similarity is at least ``min_cosine``. Exact
    duplicates are always linked. ``n_links`` counts a vector's direct neighbors, ``component_id``
    is the smallest ID in its connected component, and ``kept`` marks the vector with that ID.

    A row has no links if its ID or label is null, or if its vector is null, empty, all zeros, or
    contains a null or non-finite value. Rows with the same ID are treated as one vector: the first
    when sorted by label and values. Other columns are ignored. Empty input produces empty output.
    """
    input_df = embeddings.select(
        col(id_column).cast("long").alias("id"),
        col(label_column).alias("label"),
        col(vector_column).alias("vector"),
    )
    points_by_id = settle(
        input_df.dropna()
        .filter(_is_finite_nonzero(col("vector")))
        .groupBy("id")
        .agg(F.min(struct("label", "vector")).alias("point"))
    )
    distinct_points = settle(
        points_by_id.groupBy("point").agg(
            F.min("id").alias("id"), count("*").alias("copies")
        )
    )
    partial_links = settle(
        _find_links(
            distinct_points.select("id", "copies", "point.*"), min_cosine, index
        )
    )
    components = connected_components(partial_links.select("id", "root").toDF("a", "b"))

    linked_points = (
        distinct_points.join(
            partial_links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(components, "id", "left")
        .select(
            "point",
            (coalesce("links", lit(0)) + col("copies") - 1).alias("links"),
            coalesce("component", "id").alias("component"),
        )
        .filter(col("links") > 0)
    )
    component_id = coalesce("component", "id")
    return (
        input_df.select("id")
        .join(points_by_id.join(settle(linked_points), "point"), "id", "left")
        .select(
            col("id").alias(id_column),
            coalesce("links", lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("id")).alias("kept"),
        )
    )


def choose_pivots(
    points: DataFrame, min_cosine: float, index: PivotIndex
) -> np.ndarray:
    """Sample unit-length pivots that are at least twice the threshold angle apart.

    Without this separation, a large cluster of near-duplicates would contribute many pivots, and
    its members would be assigned to different ones.
    """
    max_label_count, total_count = (
        points.groupBy("label").count().agg(F.max("count"), F.sum("count")).first()
    )
    sample_size = min(
        index.nearest * ((max_label_count or 0) // index.list_rows + 4),
        index.max_pivots,
    )
    candidates = points.filter(
        uniform_hash("id") * (total_count or 0) < 2 * sample_size
    )
    sample = (
        candidates.orderBy(uniform_hash("id"))
        .limit(sample_size)
        .select("vector")
        .toArrow()
    )
    pivots = normalize_vectors(sample["vector"].combine_chunks())
    max_pivot_cosine = 2 * max(min_cosine, 0) ** 2 - 1
    keep_mask = np.ones(len(pivots), bool)
    for start, similarities in _iter_pivot_similarities(pivots, pivots):
        is_near_earlier_pivot = np.tril(similarities > max_pivot_cosine, start - 1).any(
            axis=1
        )
        keep_mask[start : start + len(similarities)] = ~is_near_earlier_pivot
    return pivots[keep_mask]


def normalize_vectors(vectors: pa.Array, min_width: int = 1) -> np.ndarray:
    """Return L2-normalized vectors as a float64 matrix, zero-padding shorter vectors."""
    values, offsets = flatten_lists(vectors)
    sizes = np.diff(offsets)
    matrix = np.zeros((len(sizes), sizes.max(initial=min_width)))
    matrix[row_numbers(offsets), concat_ranges(np.zeros_like(sizes), sizes)] = values
    # Scale by a power of two first: it is exact and prevents overflow or underflow in the norm.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value.cast("double")) < float("inf"))
    return is_finite & exists(vector, lambda value: value != 0)


def _iter_pivot_similarities(
    vectors: np.ndarray, pivots: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each vector batch's start index and its cosine similarities to all pivots."""
    batch_size = SIMILARITIES_AT_ONCE // max(len(pivots), 1) + 1
    for start in range(0, len(vectors), batch_size):
        yield start, vectors[start : start + batch_size] @ pivots.T


def _assign_pivots(
    vectors: pa.Array, pivots: np.ndarray, nearest: int, min_cosine: float
) -> Columns:
    """Return each vector's nearest pivots, closest first, and its core's pivot (-1 if none)."""
    width = pivots.shape[1]
    nearest = min(nearest, len(pivots))
    unit_vectors = normalize_vectors(vectors, width)[:, :width]
    signatures = np.empty((len(unit_vectors), nearest), np.int32)
    for start, similarities in _iter_pivot_similarities(unit_vectors, pivots):
        top_k = np.argpartition(-similarities, nearest - 1)[:, :nearest]
        sort_order = np.argsort(-np.take_along_axis(similarities, top_k, axis=1))
        signatures[start : start + len(top_k)] = np.take_along_axis(
            top_k, sort_order, axis=1
        )
    in_core = (
        np.vecdot(unit_vectors, pivots[signatures[:, 0]])
        > sqrt((1 + min_cosine) / 2) + ROUNDING_MARGIN
    )
    offsets = np.arange(len(unit_vectors) + 1) * nearest
    return to_list_array(signatures.ravel(), offsets), np.where(
        in_core, signatures[:, 0], -1
    )


def _find_links(points: DataFrame, min_cosine: float, index: PivotIndex) -> DataFrame:
    """Return each linked point's ``links`` count and local component ``root`` per core or tile."""
    pivots = choose_pivots(points, min_cosine, index)
    broadcast_pivots = points.sparkSession.sparkContext.broadcast(pivots)
    indexed_points = settle(
        add_computed_columns(
            points.withColumn("width", size("vector")),
            col("vector"),
            lambda vectors: _assign_pivots(
                vectors, broadcast_pivots.value, index.nearest, min_cosine
            ),
            "pivots array<int>, core int",
        )
    )
    index = replace(index, min_shared=min(index.min_shared, len(pivots)))
    entries = _split_into_sublists(_build_inverted_lists(indexed_points, index), index)
    tile_links = compare_in_tiles(
        with_seats(entries, index.block_rows, SUBLIST),
        partial(
            _link_similar_vectors, min_cosine=min_cosine, min_shared=index.min_shared
        ),
        "id long, links long, root long",
        SUBLIST,
    )
    return tile_links.unionByName(_find_core_links(indexed_points))


def _build_inverted_lists(indexed_points: DataFrame, index: PivotIndex) -> DataFrame:
    """Add each point to the inverted ``list`` of each of its pivots.

    If a list's largest core has more than ``list_rows`` members, ``hosts`` flags those members.
    ``guests`` counts the list's unflagged rows.
    """
    entries = indexed_points.withColumn("pivot", explode("pivots"))
    list_key = ["label", "width", "pivot"]
    large_core_size = when(
        (col("core") >= 0) & (col("count") > index.list_rows), col("count")
    )
    list_stats = (
        entries.groupBy(*list_key, "core")
        .count()
        .groupBy(list_key)
        .agg(
            max_by("core", large_core_size).alias("main_core"),
            (F.sum("count") - zeroifnull(F.max(large_core_size))).alias("guests"),
        )
        .withColumn("list", monotonically_increasing_id())
    )
    return (
        entries.join(broadcast_if_small(settle(list_stats)), list_key)
        .withColumn("hosts", col("core").eqNullSafe(col("main_core")))
        .drop("label", "width", "main_core")
    )


def _split_into_sublists(entries: DataFrame, index: PivotIndex) -> DataFrame:
    """Partition long lists by a ``second`` pivot when that reduces the rows shuffled to tiles.

    For lists that are not split, ``second`` is the list's own pivot.
    """
    is_long = col("guests") > (index.nearest - 1) * index.block_rows
    shuffle_rows = count("*") * ceil(count_if(~col("hosts")) / index.block_rows)
    is_unsplit = col("second") == col("pivot")
    savings = (
        entries.filter(is_long & lit(index.min_shared > 1))
        .withColumn("second", explode("pivots"))
        .groupBy("pivot", *SUBLIST)
        .agg(when(is_unsplit, shuffle_rows).otherwise(-shuffle_rows).alias("saving"))
        .groupBy("list")
        .agg(F.sum("saving").alias("saving"))
    )
    lists_to_split = broadcast_if_small(settle(savings.filter(col("saving") > 0)))
    secondary_pivots = when(col("saving") > 0, array_remove("pivots", col("pivot")))
    return (
        entries.join(lists_to_split, "list", "left")
        .withColumn("second", explode(secondary_pivots.otherwise(array("pivot"))))
        .drop("guests", "saving")
    )


def _find_core_links(indexed_points: DataFrame) -> DataFrame:
    core_members = indexed_points.filter(col("core") >= 0)
    core_key = ["label", "width", "core"]
    core_stats = core_members.groupBy(core_key).agg(
        F.sum("copies").alias("size"), F.min("id").alias("root")
    )
    link_count = (col("size") - col("copies")).alias("links")
    return core_members.join(broadcast_if_small(settle(core_stats)), core_key).select(
        "id", link_count, "root"
    )


def _build_candidate_mask(
    left: pa.RecordBatch, right: pa.RecordBatch, min_shared: int
) -> np.ndarray:
    """Return a mask of the tile's pairs that share enough pivots and are assigned to this list.

    Each pair is assigned to the list of the shared pivot nearest to its lower-ID vector, and within
    that list to the sublist of the next nearest shared pivot.
    """
    signatures = np.concatenate(
        [
            flatten_lists(side["pivots"])[0].reshape(len(side), -1)
            for side in (left, right)
        ]
    )
    is_primary, is_secondary = (
        signatures == left[name][0].as_py() for name in ("pivot", "second")
    )
    is_nearer = (
        (is_primary.cumsum(axis=1) == 0) | (is_secondary.cumsum(axis=1) == 0)
    ) & ~is_primary
    unique_pivots, columns = np.unique(signatures, return_inverse=True)
    # Each shared pivot scores 1; one nearer than this list's gets a penalty that excludes the pair.
    weights = np.zeros((len(signatures), len(unique_pivots)), np.float32)
    np.put_along_axis(
        weights, columns, np.where(is_nearer, -signatures.shape[1], 1), axis=1
    )
    membership = (weights != 0).astype(np.float32)
    left_rows = slice(len(left))
    right_rows = slice(len(left), None)
    ids = left["id"].to_numpy(), right["id"].to_numpy()
    left_mask = np.less.outer(*ids) & (
        weights[left_rows] @ membership[right_rows].T >= min_shared
    )
    if left is right:
        return left_mask
    return left_mask | np.greater.outer(*ids) & (
        membership[left_rows] @ weights[right_rows].T >= min_shared
    )


def _link_similar_vectors(
    left: pa.RecordBatch, right: pa.RecordBatch, min_cosine: float, min_shared: int
) -> Iterator[Columns]:
    left_cores = left["core"].to_numpy()[:, None]
    right_cores = right["core"].to_numpy()
    no_shared_core = (left_cores != right_cores) | (left_cores < 0)
    candidate_mask = _build_candidate_mask(left, right, min_shared) & no_shared_core
    rows = np.flatnonzero(candidate_mask.any(axis=1))
    columns = np.flatnonzero(candidate_mask.any(axis=0))
    if not len(rows):
        return
    similarities = np.inner(
        normalize_vectors(left["vector"].take(rows)),
        normalize_vectors(right["vector"].take(columns)),
    )
    left_matches, right_matches = np.nonzero(
        candidate_mask[np.ix_(rows, columns)] & (similarities >= min_cosine)
    )
    tile = left if left is right else pa.concat_batches([left, right])
    src = rows[left_matches]
    dst = columns[right_matches] + len(tile) - len(right)
    ids = tile["id"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    link_counts = np.bincount(
        np.append(src, dst), copy_counts[np.append(dst, src)], len(ids)
    )
    linked_rows = np.flatnonzero(link_counts)
    if len(linked_rows):
        roots = find_component_roots(len(ids), src, dst)
        yield ids[linked_rows], link_counts[linked_rows].astype(np.int64), ids[
            roots[linked_rows]
        ]
