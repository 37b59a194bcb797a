"""Connected components of a graph stored as an edge list.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020): on average, each iteration reduces the number of connected nodes by a
constant factor, so a path of any length takes a logarithmic number of iterations.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from stockwright.sources.scratch import pin


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the undirected ``edges(a, b)`` with its component id (``group``).

    A component is identified by one of its nodes. Nodes with only self-loops are omitted.
    """
    mappings = []
    edges = pin(edges.filter(col("a") != col("b")).select("a", "b").distinct())
    for seed in count():
        leaders = pin(_choose_leaders(edges, seed))
        mappings.append(leaders)
        edges = pin(_contract_edges(edges, leaders))
        if edges.isEmpty():
            break
    components = mappings.pop()
    for leaders in reversed(mappings):
        final_leaders = components.toDF("leader", "final_leader")
        components = leaders.join(final_leaders, "leader", "left").select(
            "node", coalesce("final_leader", "leader").alias("leader")
        )
    return components.toDF("node", "group")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    min_endpoint = least(
        *(
            struct(
                xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node")
            )
            for endpoint in ("a", "b")
        )
    )
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("lower")
    )
    return candidates.groupBy("node").agg(F.min("lower")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("a", "of_a"), "a")
        .join(leaders.toDF("b", "of_b"), "b")
        .filter(col("of_a") != col("of_b"))
        .select(least("of_a", "of_b").alias("a"), greatest("of_a", "of_b").alias("b"))
        .distinct()
    )
