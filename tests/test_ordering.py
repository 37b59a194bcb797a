from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc

from stockwright.operators.components import find_connected_components
from stockwright.operators.keyed import last_per_key
from stockwright.operators.ordering import range_partition_and_sort
from tests.rows import collect_by_key

pytestmark = pytest.mark.usefixtures("spread_out")


@pytest.fixture
def skewed(spark):
    """Return skewed rows (about a third each on a hot key and null) as a list and a DataFrame."""
    rng = Random(3)
    rows = [
        {
            "key": rng.choice(["hot", None, f"k{rng.randrange(30)}"]),
            "step": step,
            "amount": rng.choice([None, -3, 1, 8]),
            "note": f"n{step}" if rng.random() < 0.01 else None,
        }
        for step in range(900)
    ]
    return rows, spark.createDataFrame(
        pa.Table.from_pylist(rng.sample(rows, len(rows)))
    )


def test_running_values_match_sequential_reference(skewed):
    rows, df = skewed
    expected = {}
    running_totals = Counter()
    last_notes = {}
    for row in rows:
        running_totals[row["key"]] += row["amount"] or 0
        expected[row["step"]] = (running_totals[row["key"]], last_notes.get(row["key"]))
        last_notes[row["key"]] = row["note"] or last_notes.get(row["key"])

    result = range_partition_and_sort(df, ["step"], within=["key"]).running(
        totals={"sum": col("amount")}, previous={"last_note": col("note")}
    )
    assert collect_by_key(result.rows, "step", "sum", "last_note") == expected


def test_hot_key_is_split_across_partitions(skewed):
    rows, df = skewed
    partitions = range_partition_and_sort(df, ["step"], within=["key"]).slices
    assert max(partition.rows for partition in partitions) < len(rows) / 5


def test_row_numbers_are_gapless_and_start_after_offset(skewed):
    rows, df = skewed
    ranking = range_partition_and_sort(df, [desc("step")])
    assert ranking.count == len(rows)
    assert collect_by_key(
        ranking.numbered("number", after=2**40), "step", "number"
    ) == {step: 2**40 + len(rows) - step for step in range(len(rows))}


def test_last_per_key_ranks_nulls_lowest(spark):
    versions = pa.table(
        {"key": [1, 1, 2], "order": [None, 0, None], "value": ["a", None, "c"]}
    )
    latest_df = last_per_key(spark.createDataFrame(versions), ["key"], ["order"])
    assert collect_by_key(latest_df, "key", "value") == {1: None, 2: "c"}


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain_edges = [(n, n + 1) for n in range(300)]
    hub_edges = [(1000 + n, 1000) for n in range(1, 200)]
    edges = [*chain_edges, *hub_edges, (2000, 2001), (2001, 2000), (3000, 3000)]
    edges_df = spark.createDataFrame(pa.table(dict(zip("ab", zip(*edges)))))

    nodes_by_component = defaultdict(list)
    for node, component in sorted(
        collect_by_key(find_connected_components(edges_df), "node", "group").items()
    ):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(301)),
        list(range(1000, 1200)),
        [2000, 2001],
    ]
