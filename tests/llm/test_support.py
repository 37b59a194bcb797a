from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some
from pyspark.sql.functions import col, rand

from stockwright.llm.support import execution, words
from stockwright.llm.support.arrays import batch_slices
from stockwright.llm.support.components import connected_components
from stockwright.llm.support.training import balanced_sample
from stockwright.session import temporary_settings
from tests.llm import brute_force
from tests.rows import collect_by_key, executed_plan, values

TRICKY_TEXT = some.none() | some.text("aAzZ09_-.É é \t\n\x0b\x1c\x00😀", max_size=90)


@settings(deadline=None, database=None, derandomize=True)
@given(some.lists(TRICKY_TEXT, min_size=1))
def test_split_words_matches_regex_and_hashes_without_collisions(texts):
    rules = [
        (words.VERBATIM, brute_force.WHITESPACE_TOKEN_PATTERN, lambda text: text or ""),
        (
            words.LOWER_CASE,
            brute_force.WHITESPACE_TOKEN_PATTERN,
            brute_force.lower_ascii,
        ),
        (words.ALPHANUMERIC, brute_force.WORD_TOKEN_PATTERN, brute_force.lower_ascii),
    ]
    for mode, pattern, normalize in rules:
        tokenized = words.split_words(
            pa.array(["sliced off", *texts], pa.string())[1:], mode
        )
        tokens = [word.decode() for word in tokenized.spellings().to_pylist()]
        per_text = [tokens[start:stop] for start, stop in pairwise(tokenized.offsets)]
        assert per_text == [pattern.findall(normalize(text)) for text in texts]
        hashes = tokenized.hashes().tolist()
        assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_long_words_differing_at_any_position_have_distinct_hashes():
    text = " ".join(
        "x" * position + "y" + "x" * (99 - position) for position in range(100)
    )
    assert len(set(words.split_words(pa.array([text]), words.VERBATIM).hashes())) == 100


def test_batch_slices_are_bounded_without_splitting_or_dropping_rows():
    batches = batch_slices(np.array([4, 4, 30, 0, 0, 0, 0, 9]), max_size=10, max_rows=3)
    assert [(batch.start, batch.stop) for batch in batches] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 8),
    ]


def test_map_groups_reassembles_groups_spanning_arrow_batches(spark):
    df = spark.range(100).select((col("id") % 3).alias("key"), "id")
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        sizes = execution.map_groups(
            df, ["key"], lambda group: [[[len(group)]]], "size long"
        )
        assert values(sizes, "size") == [33, 33, 34]


def test_only_small_tables_are_broadcast(spark, spread_out, monkeypatch):
    lookup_df = execution.settle(spark.range(1000))

    def get_join_plan():
        return executed_plan(
            spark.range(9).join(execution.broadcast_if_small(lookup_df), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan()
    monkeypatch.setattr(execution, "BROADCAST_FILE_BYTES", 100)
    assert "BroadcastHashJoin" not in get_join_plan()


def test_input_with_nondeterministic_order_is_materialized(spark):
    df = spark.range(9)
    assert execution.with_deterministic_order(df) is df
    for nondeterministic_df in (df.repartition("id"), df.filter(rand() < 2)):
        assert execution.with_deterministic_order(nondeterministic_df).inputFiles()


@pytest.mark.parametrize("task_links", [0, 1000])
def test_connected_components_match_in_single_task_and_iterative_modes(
    spark, task_links
):
    rng = Random(1)
    chain = list(pairwise(rng.sample(range(100, 160), 60)))
    edges = chain + [
        (rng.randrange(-40, 40), rng.randrange(-40, 40)) for _ in range(40)
    ]
    nodes = {node for a, b in edges if a != b for node in (a, b)}
    result = connected_components(
        spark.createDataFrame(edges, "a long, b long"), task_links
    )
    expected = brute_force.smallest_linked(nodes, [(a, b) for a, b in edges if a != b])
    assert collect_by_key(result, "id", "component") == expected


def test_balanced_sample_is_bounded_keeps_rare_labels_and_ignores_partitioning(
    documents,
):
    labels = ["common"] * 2000 + ["rare"] * 5 + [None]
    examples = documents(map(str, range(len(labels))), label=labels).drop("doc_id")
    sample = balanced_sample(examples, max_rows=200, max_bytes=1 << 20)
    assert sample["label"].to_pylist().count("rare") == 5 and 60 < len(sample) <= 200
    assert sample["weight"].to_numpy().sum() == pytest.approx(2005, rel=0.3)
    assert balanced_sample(examples.repartition(5), 200, 1 << 20) == sample
    assert len(balanced_sample(examples, 200, max_bytes=100)) < 40
