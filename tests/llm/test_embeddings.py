from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stockwright.llm import embeddings, queries
from stockwright.llm.embeddings import PivotIndex, near_duplicate_vectors
from tests.llm.brute_force import smallest_linked
from tests.rows import collect_by_key, values


def make_vector_table(vectors, labels, ids=None, **columns):
    return pa.table(
        {
            "vec_id": pa.array(range(len(vectors)) if ids is None else ids, pa.int64()),
            "embedding": pa.array(list(vectors), pa.list_(pa.float64())),
            "label": pa.array(labels, pa.int32()),
            **columns,
        }
    )


def brute_force_adjacency(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & np.equal.outer(labels, labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )


def make_clustered_vectors(cluster_sizes, noise):
    rng = np.random.default_rng(1)
    centroids = np.repeat(
        rng.normal(size=(len(cluster_sizes), 64)), cluster_sizes, axis=0
    )
    vectors = centroids + rng.normal(scale=noise, size=centroids.shape)
    return rng.permutation(vectors), rng.integers(2, size=len(vectors))


def test_query_has_high_recall_and_no_false_positives_near_threshold(spark, tmp_path):
    vectors, labels = make_clustered_vectors([4] * 900, noise=0.14)
    pq.write_table(make_vector_table(vectors, labels), tmp_path / "embeddings.parquet")
    actual = np.array(
        values(queries.near_duplicate_embeddings(spark, tmp_path), "vec_id", "n_links")
    )
    expected = brute_force_adjacency(vectors, labels).sum(axis=1)
    assert expected.sum() > 2000 and (actual[:, 1] <= expected).all()
    assert actual[:, 1].sum() >= 0.99 * expected.sum()


@pytest.mark.parametrize(("block_rows", "noise"), [(40, 0.13), (40, 0.07), (768, 0.01)])
def test_skewed_clusters_with_duplicates_match_brute_force(spark, block_rows, noise):
    vectors, labels = make_clustered_vectors([300, 20, *[2] * 50, *[1] * 300], noise)
    vectors = np.concatenate([vectors, vectors[[3] * 50]])
    labels = np.append(labels, [0, 1] * 25)
    adjacency = brute_force_adjacency(vectors, labels)
    components = smallest_linked(range(len(adjacency)), zip(*np.nonzero(adjacency)))
    df = spark.createDataFrame(make_vector_table(vectors, labels))
    result = near_duplicate_vectors(
        df, index=PivotIndex(list_rows=20, block_rows=block_rows)
    )
    assert collect_by_key(result, *result.columns) == {
        vec_id: (adjacency[vec_id].sum(), component, vec_id == component)
        for vec_id, component in components.items()
    }


@pytest.mark.parametrize("min_shared", [1, 2])
def test_oversized_pivot_lists_are_split_only_if_recall_is_preserved(
    spark, monkeypatch, min_shared
):
    df = spark.createDataFrame(
        make_vector_table(*make_clustered_vectors([60, *[3] * 500], noise=0.13))
    )
    with_seats_spy = Mock(wraps=embeddings.with_seats)
    monkeypatch.setattr(embeddings, "with_seats", with_seats_spy)

    def search(block_rows):
        index = PivotIndex(
            nearest=3, min_shared=min_shared, max_pivots=12, block_rows=block_rows
        )
        result = near_duplicate_vectors(df, index=index)
        is_split = (
            not with_seats_spy.call_args.args[0].filter("second != pivot").isEmpty()
        )
        return values(result, *result.columns), is_split

    unsplit_rows, is_split = search(block_rows=768)
    assert not is_split and sum(n_links for _, n_links, _, _ in unsplit_rows) > 1000
    assert search(block_rows=30) == (unsplit_rows, min_shared > 1)


def test_handles_edge_case_rows(spark):
    invalid = [None, [], [0, 0], [1, None], [1, np.nan], [1, np.inf]] * 2
    valid = [
        [1, 2],
        [1e300, 2e300],
        [1e-300, 2e-300],
        [1e-300, 2e-300],
        [1, 2],
        [1, 2],
        [1, 2, 0],
    ]
    ids = [*range(12), 20, 21, 22, 22, None, 23, 24]
    labels = [*[1] * 17, None, 1]
    table = make_vector_table(invalid + valid, labels, ids, id=ids, n_links=["x"] * 19)
    result = near_duplicate_vectors(spark.createDataFrame(table))
    assert values(result, *result.columns) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        (20, 2, 20, True),
        *((vec_id, 2, 20, False) for vec_id in (21, 22, 22)),
        *((vec_id, 0, vec_id, True) for vec_id in (23, 24)),
    ]


def test_empty_table_has_no_groups(spark):
    assert (
        near_duplicate_vectors(
            spark.createDataFrame(make_vector_table([], []))
        ).collect()
        == []
    )
