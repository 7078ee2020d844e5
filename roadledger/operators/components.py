"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadledger.operators.joins import HotKeys, join_on_key, materialize_totals
from roadledger.sources.workspace import materialize_counted


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the undirected edge list (`a`, `b`) with a representative node as its `component`.

    Each iteration merges every node into its leader: the node with the smallest hash among itself and its
    neighbours. The graph shrinks by a constant factor each time, so even a long chain takes a logarithmic
    number of iterations. No step collects a component into one partition, and joins on high-degree nodes
    are salted. A self-loop only ensures that its node appears in the result.
    """
    iterations = []
    active_edges, n_edges = materialize_counted(_symmetrize_edges(edges))
    while not iterations or n_edges:
        leaders_with_degree, hot_keys = materialize_totals(
            _choose_leaders(active_edges, seed=len(iterations)), ["node"]
        )
        leaders = leaders_with_degree.drop("n_rows")
        iterations.append((leaders, hot_keys))
        active_edges, n_edges = materialize_counted(
            _contract_edges(active_edges, leaders, hot_keys)
        )

    labels, _ = iterations.pop()
    for leaders, hot_keys in reversed(iterations):
        # A leader with no label from a later iteration had no edges left, so it is the component's representative.
        joined_df = join_on_key(
            leaders,
            labels.toDF("component", "later"),
            ["component"],
            "left",
            left_hot=hot_keys,
        )
        labels = joined_df.select(
            "node", F.coalesce("later", "component").alias("component")
        )
    return labels


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.inline(
            F.array(
                F.struct("a", "b"),
                F.struct(F.col("b").alias("a"), F.col("a").alias("b")),
            )
        )
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    node, neighbour = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in "ab"
    )
    leader = F.min(F.least(node, neighbour))["node"].alias("component")
    return edges.groupBy(F.col("a").alias("node")).agg(
        leader, F.count("*").alias("n_rows")
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    relabelled_df = join_on_key(
        edges, leaders.toDF("a", "new_a"), ["a"], left_hot=hot_keys
    )
    relabelled_df = join_on_key(
        relabelled_df, leaders.toDF("b", "new_b"), ["b"], left_hot=hot_keys
    )
    return (
        relabelled_df.filter(F.col("new_a") != F.col("new_b"))
        .select("new_a", "new_b")
        .toDF("a", "b")
        .distinct()
    )
