"""Connected components by randomized contraction.

In each iteration, every node gets a seeded hash and selects its neighbour with the smallest hash.
Its leader is the node with the smallest hash in that neighbour's closed neighbourhood. Edges are
then rewritten to connect the leaders. A star graph contracts in one iteration and any graph shrinks
by a constant factor on average, so even a long path needs only a logarithmic number of iterations
(based on Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Each
iteration is an aggregation and joins over materialized tables; adjacency lists are never collected.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starwake.sources.scratch import (
    frees_scratch,
    drop_unused_scratch_tables,
    materialize,
)


@frees_scratch
def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in a two-column edge table.

    Each component is labelled with one of its nodes. Duplicate edges and self-loops are allowed.
    Nodes must not be null.
    """
    remaining_edges = materialize(edges.toDF("a", "b"))
    leader_mappings = []
    for seed in count():
        leader_mappings.append(materialize(_choose_leaders(remaining_edges, seed)))
        remaining_edges = materialize(
            _contract_edges(remaining_edges, leader_mappings[-1])
        )
        drop_unused_scratch_tables(remaining_edges, *leader_mappings)
        if remaining_edges.isEmpty():
            break

    components = leader_mappings.pop().toDF("node", "component")
    for leaders in reversed(leader_mappings):
        components = materialize(
            leaders.join(
                components.toDF("leader", "component"), "leader", "left"
            ).selectExpr("node", "coalesce(component, leader) AS component")
        )
    return components


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node_col: str) -> str:
        return f"struct(xxhash64({seed}, {node_col}) AS lot, {node_col} AS node)"

    min_neighbours = materialize(
        edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        .groupBy("node")
        .agg(
            expr(f"min({build_sort_key('other')}) FILTER (WHERE other != node) AS best")
        )
        .selectExpr(
            "node",
            "coalesce(best.node, node) AS neighbour",
            f"least(best, {build_sort_key('node')}).node AS leader",
        )
    )
    local_leaders = min_neighbours.selectExpr("node AS neighbour", "leader")
    return (
        min_neighbours.drop("leader")
        .join(local_leaders, "neighbour")
        .select("node", "leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("a", "leader_a"), "a")
        .join(leaders.toDF("b", "leader_b"), "b")
        .filter("leader_a != leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )
