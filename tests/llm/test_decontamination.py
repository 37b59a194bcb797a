from random import Random

import numpy as np
import pytest

from stockwright.llm import queries
from stockwright.llm.decontamination import (
    build_index,
    contamination_report,
    find_matches,
)
from stockwright.llm.decontamination.index import pack_postings, unpack_postings
from tests.llm import brute_force
from tests.llm.texts import numbered
from tests.rows import collect_by_key, values


@pytest.fixture
def items(documents):
    return lambda texts, **columns: documents(texts, **columns).withColumnRenamed(
        "doc_id", "item_id"
    )


def build_report(documents_df, benchmark_df, **options):
    index = build_index(documents_df)
    return contamination_report(index, find_matches(index, benchmark_df, **options))


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    benchmark = dict(queries.read_table(spark, sample_dir, "benchmark").collect())
    expected = {
        doc_id: (
            n_words,
            n_hit,
            len(ids),
            brute_force.digest(",".join(sorted(map(str, ids)))),
            n_hit > 0,
        )
        for doc_id, (n_words, n_hit, ids) in brute_force.compute_contamination(
            sample_texts, benchmark
        ).items()
    }
    result = queries.benchmark_contamination(spark, sample_dir)
    assert collect_by_key(result, *result.columns[:6]) == expected
    assert any(row[-1] for row in expected.values())


@pytest.mark.parametrize("block_bytes", [40, 1 << 20])
def test_dense_overlaps_match_brute_force_for_any_block_size(
    documents, items, block_bytes
):
    rng = Random(1)

    def generate_random_text(max_words):
        return "".join(
            rng.choice("abC") + rng.choice(" ,-")
            for _ in range(rng.randint(0, max_words))
        )

    texts = [generate_random_text(40) for _ in range(80)]
    benchmark = [generate_random_text(9) for _ in range(12)]
    report = build_report(
        documents(texts), items(benchmark), window=5, block_bytes=block_bytes
    )
    expected = brute_force.compute_contamination(
        dict(enumerate(texts)), dict(enumerate(benchmark)), 5
    )
    actual = collect_by_key(report, "doc_id", "n_words", "n_hit", "item_ids")
    assert actual == {
        doc_id: (n_words, n_hit, sorted(ids))
        for doc_id, (n_words, n_hit, ids) in expected.items()
    }


def test_proximity_matches_respect_word_order_and_document_boundaries(documents, items):
    texts = ["x A, b. C", "a x b x c", "a x b x x c", "b a c", "x a b", "c"]
    index = build_index(documents(texts).coalesce(1))
    matches = find_matches(index, items(["a b c"]), slop=2)
    assert values(matches, "doc_id", "start", "end", "gap") == [
        (0, 1, 4, 0),
        (1, 0, 5, 2),
    ]
    report = collect_by_key(
        contamination_report(index, matches), "doc_id", "contaminated", "near_item_ids"
    )
    assert [report[doc_id] for doc_id in (0, 1, 2)] == [
        (True, []),
        (False, [0]),
        (False, []),
    ]


def test_handles_edge_case_rows(documents, items):
    leaked_text = numbered("q", 12)
    texts = [
        None,
        "",
        "?!",
        leaked_text,
        leaked_text,
        "clean",
        f"{numbered('w', 400_000)} {leaked_text}",
        "lone",
    ]
    edge_case_df = documents(
        texts, doc_id=[1, 2, 3, None, 5, 5, 6, 7], n_hit=["x"] * 8, term=["x"] * 8
    )
    benchmark_df = items(
        [leaked_text, leaked_text, None, "", "...", "lone"],
        doc_id=[1, 1, 2, 3, 4, None],
    )
    assert values(
        build_report(edge_case_df, benchmark_df),
        "doc_id",
        "n_words",
        "n_hit",
        "item_ids",
    ) == [
        (None, 12, 12, [1]),
        *((doc_id, 0, 0, []) for doc_id in (1, 2, 3)),
        (5, 1, 0, []),
        (5, 12, 12, [1]),
        (6, 400_012, 12, [1]),
        (7, 1, 1, []),
    ]


def test_empty_tables_produce_no_matches(documents, items):
    assert values(build_report(documents(["a b"]), items([])), "n_words", "n_hit") == [
        (2, 0)
    ]
    assert values(build_report(documents([None]), items(["a"])), "n_words") == [0]
    assert build_report(documents([]), items(["a b"])).collect() == []


def test_packed_postings_round_trip_at_every_byte_width():
    positions = np.array([0, 127, 255, 5, 2**14 + 5, 2**22, 2**29, 2**32 - 2, 128])
    offsets = np.array([0, 3, 8, 9])
    unpacked = unpack_postings(pack_postings(positions, offsets))
    assert [array.tolist() for array in unpacked] == [
        positions.tolist(),
        offsets.tolist(),
    ]
