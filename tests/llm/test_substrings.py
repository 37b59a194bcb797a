from random import Random

import pytest

from stockwright.llm import queries
from stockwright.llm.substrings import level_lengths, remove_repeated_passages
from stockwright.llm.support import exchange, execution
from stockwright.session import temporary_settings
from tests.llm import brute_force
from tests.llm.texts import numbered
from tests.rows import collect_by_key, values


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    expected = brute_force.without_repeats(sample_texts, 50)
    result = queries.repeated_passage_removal(spark, sample_dir)
    assert collect_by_key(result, *result.columns) == {
        doc_id: (n_words, n_removed, brute_force.digest(kept_text))
        for doc_id, (n_words, n_removed, kept_text) in expected.items()
    }


def test_level_lengths_double_up_to_window_size():
    assert level_lengths(16, 50) == [16, 32, 50]
    assert (level_lengths(2, 8), level_lengths(16, 5)) == ([2, 4, 8], [5])


@pytest.mark.parametrize(("window", "first_length"), [(11, 2), (9, 16), (1, 1)])
def test_dense_repeats_across_segments_and_shards_match_brute_force(
    spark, documents, monkeypatch, window, first_length
):
    monkeypatch.setattr(exchange, "shard_count", lambda texts: 7)
    monkeypatch.setattr(execution, "BROADCAST_FILE_BYTES", 0)
    rng = Random(window)
    texts = {
        doc_id: " ".join(rng.choices("aA", k=rng.randint(0, 60)))
        for doc_id in rng.sample(range(-500, 500), 90)
    }
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "8"}
    ):
        df = documents(list(texts.values()), doc_id=list(texts)).repartition(3)
        result = remove_repeated_passages(df, window, first_length)
        actual = collect_by_key(result, "doc_id", "n_words", "n_removed", "kept_text")
    assert actual == brute_force.without_repeats(texts, window)


def test_removal_requires_full_window_match_in_earlier_document(documents):
    full = numbered("a", 50)
    short = numbered("b", 49)
    self_repeat = numbered("c", 60)
    texts = [
        f"x {full} y {short} z",
        f"{short}\n{full}",
        f"{self_repeat} {self_repeat}",
    ]
    result = remove_repeated_passages(documents(texts, doc_id=[9, 2, 5]))
    actual = collect_by_key(result, "doc_id", "removed", "kept_text")
    assert actual[9] == ([(1, 51)], f"x y {short} z")
    assert actual[2] == ([], f"{short} {full}") and actual[5][0] == []


def test_handles_edge_case_rows(documents):
    first = numbered("a", 50)
    second = numbered("b", 50)
    long_text = numbered("w", 300_000)
    texts = [
        None,
        " ",
        first,
        first,
        first,
        first,
        second,
        second,
        long_text,
        f"new {long_text}",
    ]
    ids = [1, 2, 3, 3, 4, 4, None, 4, 6, 7]
    df = documents(texts, doc_id=ids, starts=["x"] * 10, n_words=["x"] * 10)
    assert values(remove_repeated_passages(df), "doc_id", "n_words", "n_removed") == [
        (None, 50, 0),
        (1, 0, 0),
        (2, 0, 0),
        *[(3, 50, 0)] * 2,
        (4, 50, 0),
        *[(4, 50, 50)] * 2,
        (6, 300_000, 0),
        (7, 300_001, 300_000),
    ]


def test_search_exits_early_without_candidates(documents):
    assert values(remove_repeated_passages(documents(["a  b", None])), "kept_text") == [
        "",
        "a b",
    ]
    assert remove_repeated_passages(documents([])).collect() == []
