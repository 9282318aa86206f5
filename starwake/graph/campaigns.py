"""Detect networks of ghost repositories (those without metadata) starred by the same accounts.

A group of bots that each star a million ghost repositories links nearly every pair of them, too
many to enumerate. Links are therefore counted in two ways. Repositories starred by high-degree
("busy") accounts are compared with tiled matrix multiplication, and each task returns only one
degree and one edge per repository. Every other link involves a low-degree account, which has few
enough repositories to enumerate the pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit, struct

from starwake.graph.components import connected_components
from starwake.graph.dense import first_reachable, intersection_sizes
from starwake.graph.overlap import (
    MatchRule,
    Overlaps,
    find_overlaps,
    with_actor_degree,
    with_duplicate_groups,
)
from starwake.operators.events import star_links
from starwake.operators.metadata import without_metadata
from starwake.operators.ranking import rank_all
from starwake.operators.skew import GroupStat, with_group_stats
from starwake.session import get_fixed_partition_count
from starwake.sources.scratch import frees_scratch, materialize

# An account is high-degree if it starred more ghost repositories than this. The threshold does
# not affect the result.
BUSY_ABOVE = 200
GHOSTS_PER_TILE = 4_096


@frees_scratch
def ghost_networks(
    events: DataFrame,
    metadata: DataFrame,
    min_shared: int = 3,
    busy_above: int = BUSY_ABOVE,
) -> DataFrame:
    """Group ghost repositories that share at least ``min_shared`` accounts into networks.

    Returns one row per linked repository. ``links`` is its degree and ``network`` is the smallest
    repository name in its connected component.
    """
    # Only the overlap matters here, so use a constant size to let repositories with different
    # stargazer counts share a duplicate group.
    stars = with_actor_degree(
        without_metadata(star_links(events), metadata)
    ).withColumn("size", lit(0))
    members, matches = find_overlaps(stars, MatchRule.sharing(min_shared), busy_above)
    matches = matches.filter(col("shared_busy") < min_shared)
    linked_repos = _linked_members(Overlaps(members, matches))
    edges = matches.select("a", "b")

    high_degree_stars = stars.filter(col("reach") > busy_above)
    if high_degree_stars.select("actor_id").distinct().count() >= min_shared:
        dense_repos, dense_edges = count_links_by_tile(high_degree_stars, min_shared)
        linked_repos = linked_repos.union(dense_repos)
        edges = edges.union(dense_edges)

    linked_repos = materialize(linked_repos)
    edges = edges.union(linked_repos.select("repo_name", "representative"))
    networks = with_group_stats(
        connected_components(edges).toDF("repo_name", "component"),
        ["component"],
        "repo_name",
        network=GroupStat(F.min("repo_name"), F.min),
        network_size=GroupStat(count("*")),
    )
    degrees = linked_repos.groupBy("repo_name").agg(F.sum("links").alias("links"))
    return degrees.join(networks.drop("component"), "repo_name")


def count_links_by_tile(
    stars: DataFrame, min_shared: int
) -> tuple[DataFrame, DataFrame]:
    """Count links from distinct ``(repo_name, actor_id, reach)`` rows without enumerating pairs.

    Returns ``(repo_name, representative, links)`` and an edge list that preserves connectivity
    between representatives. Repositories are tiled in order of their highest-degree account, and
    each star is replicated only to tiles that contain its account, so tiles with no accounts in
    common are never compared.
    """
    repos = stars.groupBy("repo_name").agg(
        count("*").alias("accounts"),
        F.max(struct("reach", "actor_id")).alias("busiest"),
        expr(
            "struct(bit_xor(xxhash64(0, actor_id)), bit_xor(xxhash64(1, actor_id))) AS print"
        ),
    )
    repos = materialize(
        with_duplicate_groups(repos.filter(col("accounts") >= min_shared), ["print"])
    )
    representatives = repos.filter("repo_name = representative").withColumn(
        "all", lit(0)
    )
    repo_tiles = rank_all(representatives, "all", ["busiest", "repo_name"]).selectExpr(
        "repo_name", "twins", f"(rank - 1) div {GHOSTS_PER_TILE} AS tile"
    )
    tiled_stars = materialize(
        stars.select("repo_name", "actor_id").join(repo_tiles, "repo_name")
    )
    actor_tiles = materialize(
        tiled_stars.selectExpr("actor_id", "tile AS other").distinct()
    )

    def compare_tile_pair(tile_pair: pa.Table) -> pa.Table:
        return _compare_tiles(tile_pair, min_shared)

    link_counts = materialize(
        tiled_stars.join(actor_tiles, "actor_id")
        .withColumns({"low": least("tile", "other"), "high": greatest("tile", "other")})
        .repartition(get_fixed_partition_count(stars.sparkSession), "low", "high")
        .groupBy("low", "high")
        .applyInArrow(
            compare_tile_pair, "representative string, root string, links long"
        )
        .groupBy("representative", "root")
        .agg(F.sum("links").alias("links"))
    )
    degrees = materialize(
        link_counts.groupBy("representative").agg(F.sum("links").alias("links"))
    )
    linked_repos = repos.join(degrees, "representative").select(
        "repo_name", "representative", "links"
    )
    return linked_repos, link_counts.drop("links")


def _compare_tiles(tile_pair: pa.Table, min_shared: int) -> pa.Table:
    """Return each linked representative's local component root and link count to the other tile."""
    low = tile_pair["low"][0].as_py()
    high = tile_pair["high"][0].as_py()
    names, group_sizes, memberships = [], [], []
    for tile in low, high:
        stars = tile_pair.filter(tile_pair["tile"].to_numpy() == tile)
        encoded_names = stars["repo_name"].combine_chunks().dictionary_encode()
        indices = encoded_names.indices.to_numpy()
        names.append(encoded_names.dictionary)
        group_sizes.append(
            stars["twins"].to_numpy()[np.unique(indices, return_index=True)[1]]
        )
        memberships.append((indices, stars["actor_id"].to_numpy()))

    adjacency = (
        intersection_sizes(*memberships, (len(names[0]), len(names[1]))) >= min_shared
    )
    degrees = [np.einsum("ij,j->i", adjacency, group_sizes[1]) - (low == high)]
    if low != high:
        degrees.append(np.einsum("ij,i->j", adjacency, group_sizes[0]))
    return pa.concat_tables(
        pa.table(
            [
                repo_names.filter(links > 0),
                names[0].take(roots[links > 0]),
                links[links > 0],
            ],
            ["representative", "root", "links"],
        )
        for repo_names, roots, links in zip(names, first_reachable(adjacency), degrees)
    )


def _linked_members(overlaps: Overlaps) -> DataFrame:
    """Return ``(repo_name, representative, links)`` for members of matched duplicate groups."""
    members, matches = overlaps
    group_sizes = members.filter("repo_name = representative").select(
        "representative", "twins"
    )
    group_links = (
        matches.selectExpr(
            "explode(array_distinct(array(a, b))) AS representative", "a", "b"
        )
        .selectExpr("representative", "if(representative = a, b, a) AS other")
        .join(group_sizes.toDF("other", "twins"), "other")
        .groupBy("representative")
        .agg(expr("sum(twins - int(other = representative)) AS links"))
    )
    linked_repos = members.join(materialize(group_links), "representative")
    return linked_repos.select("repo_name", "representative", "links")
