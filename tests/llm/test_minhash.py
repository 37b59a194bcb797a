from random import Random

import pyarrow as pa
import pytest

from stockwright.llm import queries
from stockwright.llm.minhash import Banding, candidates, near_duplicate_groups, sketches
from tests.llm import brute_force
from tests.llm.texts import numbered
from tests.rows import collect_by_key, values

BIGRAM_BANDING = Banding(shingle_words=2)


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"x{rng.randrange(3)}"
    return " ".join(words)


def make_sketch_batch(texts, banding):
    columns = sketches.sketch(pa.array(texts), banding)
    return pa.record_batch(list(columns), ["n_shingles", "digest", "halves", "bitmap"])


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    expected = brute_force.find_near_duplicates(sample_texts, 2)
    result = queries.near_duplicate_documents(spark, sample_dir)
    assert collect_by_key(result, *result.columns) == {
        doc_id: (n_shingles, component, doc_id == component)
        for doc_id, (n_shingles, component) in expected.items()
    }


@pytest.mark.parametrize(("block_rows", "whole_share"), [(512, 1 / 128), (16, 1 / 3)])
def test_dense_cluster_near_threshold_matches_brute_force(
    documents, monkeypatch, block_rows, whole_share
):
    monkeypatch.setattr(candidates, "WHOLE_GROUP_SHARE", whole_share)
    rng = Random(4)
    texts = [
        apply_random_edits(rng, numbered("w", 80), rng.randint(2, 7))
        for _ in range(250)
    ]
    expected = brute_force.find_near_duplicates(dict(enumerate(texts)), 2)
    assert 30 < len({component for _, component in expected.values()}) < 220
    result = near_duplicate_groups(
        documents(texts), BIGRAM_BANDING, block_rows=block_rows
    )
    assert collect_by_key(result, "doc_id", "n_shingles", "component_id") == expected


def test_threshold_is_exact_and_grouping_is_transitive(documents):
    texts = [
        numbered("a", 81),
        numbered("a", 101),
        numbered("a", 126),
        numbered("a", 158),
    ]
    result = near_duplicate_groups(
        documents(texts, doc_id=[7, 8, -9, 10]), BIGRAM_BANDING
    )
    assert collect_by_key(result, "doc_id", "component_id") == {
        7: -9,
        8: -9,
        -9: -9,
        10: 10,
    }


def test_handles_edge_case_rows(documents):
    long_text = numbered("w", 300_000)
    texts = [
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS",
        "two words",
        "two words",
        "two",
    ]
    ids = [1, 2, 3, 4, 5, 5, None, 6, 7, 8]
    edge_case_df = documents(
        [*texts, long_text, f"{long_text} end"], doc_id=ids, id=ids, kept=["x"] * 10
    )
    result = near_duplicate_groups(edge_case_df)
    assert values(result, *result.columns) == [
        (None, 1, None, True),
        *((doc_id, 0, doc_id, True) for doc_id in (1, 2, 3)),
        (4, 1, 4, True),
        (5, 1, 4, False),
        (5, 1, 4, False),
        (6, 1, 6, True),
        (7, 299_996, 7, True),
        (8, 299_997, 7, False),
    ]


def test_empty_table_has_no_groups(documents):
    assert near_duplicate_groups(documents([])).collect() == []


def test_half_key_collision_rate_matches_theoretical_probability():
    banding, trials = Banding(shingle_words=1), 600
    texts = [
        numbered(f"t{trial}w", 90, start)
        for trial in range(trials)
        for start in (0, 10)
    ]
    half_keys = make_sketch_batch(texts, banding)["halves"].to_pylist()
    collision_counts = [
        len(set(a) & set(b)) for a, b in zip(half_keys[::2], half_keys[1::2])
    ]
    assert sum(collision_counts) / trials / banding.halves == pytest.approx(
        0.8**3, abs=0.02
    )
    assert (
        min(collision_counts) >= 2
        and banding.miss_chance < 1e-5
        and banding.tables == 231
    )


def test_bitmaps_give_lower_bound_on_symmetric_difference():
    rng = Random(5)
    texts = [
        apply_random_edits(rng, numbered("w", rng.randint(50, 300)), 9)
        for _ in range(40)
    ]
    shingle_sets = [sketches.shingle_set(text.encode(), 2) for text in texts]
    batch = make_sketch_batch(texts, BIGRAM_BANDING)
    for left, bounds in zip(
        shingle_sets, sketches.symmetric_difference_lower_bounds(batch, batch)
    ):
        assert all(
            0.6 * len(left ^ right) <= bound <= len(left ^ right)
            for right, bound in zip(shingle_sets, bounds)
        )
