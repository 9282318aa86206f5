"""PageRank for repositories on the bipartite account-repository star graph."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, monotonically_increasing_id

from starwake.operators.events import star_links
from starwake.operators.skew import GroupStat, with_group_stats
from starwake.session import get_shuffle_partitions
from starwake.sources.scratch import cached, frees_scratch, materialize

# Repositories and accounts with more links than this are sharded across tasks.
LINKS_PER_SHARD = 50_000
_CHECKPOINT_INTERVAL = 5


@frees_scratch
def audience_rank(
    events: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Return ``(repo_name, starrers, score)``, with PageRank scores that sum to 1.

    Each iteration distributes a repository's score among its accounts, then each account's total
    among its repositories. Links are partitioned once per direction, so an iteration shuffles only
    the scores.
    """
    links = materialize(_weighted_links(materialize(star_links(events))))
    repos = materialize(
        links.groupBy("repo_name")
        .agg(
            F.sum("weight").alias("starrers"),
            count("*").alias("repo_links"),
            F.max("actor_links").alias("most_actor_links"),
        )
        .withColumn("repo", monotonically_increasing_id())
    )
    num_repos, max_repo_degree, max_actor_degree = repos.agg(
        count("*"), F.max("repo_links"), F.max("most_actor_links")
    ).first()
    if num_repos == 0:
        return repos.select("repo_name", "starrers", lit(0.0).alias("score"))

    indexed_links = links.join(repos, "repo_name").withColumnRenamed(
        "actor_id", "actor"
    )
    partition_links = partial(
        _PartitionedLinks, indexed_links, per_shard=links_per_shard
    )
    to_actors = partition_links(
        "repo", "actor", share="weight / starrers", most=max_repo_degree
    )
    to_repos = partition_links(
        "actor", "repo", share="1 / actor_links", most=max_actor_degree
    )
    scores = repos.select("repo", "repo_links", lit(1 / num_repos)).toDF(
        "node", "links", "score"
    )
    with cached(to_actors.table), cached(to_repos.table):
        for iteration in range(1, iterations + 1):
            received = to_repos.send(to_actors.send(scores))
            scores = received.withColumn(
                "score", col("score") * damping + (1 - damping) / num_repos
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materialize(scores)
    scored_repos = repos.join(scores.withColumnRenamed("node", "repo"), "repo")
    return scored_repos.select("repo_name", "starrers", "score")


def _weighted_links(links: DataFrame) -> DataFrame:
    """Return weighted links as ``(repo_name, actor_id, actor_links, weight)``.

    Most accounts star a single repository, so their score flows straight back to it. These accounts
    are aggregated into one link per repository, with their count as ``weight``.
    """
    degree = GroupStat(count("*"))
    with_degree = with_group_stats(links, ["actor_id"], "repo_name", actor_links=degree)
    return (
        with_degree.groupBy(
            "repo_name", "actor_links", expr("if(actor_links > 1, actor_id, NULL)")
        )
        .agg(F.min("actor_id").alias("actor_id"), count("*").alias("weight"))
        .select("repo_name", "actor_id", "actor_links", "weight")
    )


class _PartitionedLinks:
    """Directed links, partitioned and sorted for the join with source node scores.

    If any source node has too many links for one task, links are sharded and the source's score is
    replicated to each shard. This adds a shuffle, so it is skipped when there is no such skew.
    """

    def __init__(
        self,
        links: DataFrame,
        src_col: str,
        dst_col: str,
        share: str,
        most: int,
        per_shard: int,
    ):
        self.per_shard = per_shard
        self.keys = ["node", "shard"] if most > per_shard else ["node"]
        edges = links.selectExpr(
            f"{src_col} AS node",
            f"pmod(xxhash64({dst_col}), ceil({src_col}_links / {per_shard})) AS shard",
            f"{dst_col} AS receiver",
            f"{dst_col}_links AS links",
            f"{share} AS share",
        ).select(*self.keys, "receiver", "links", "share")
        partitioned = edges.repartition(
            get_shuffle_partitions(links.sparkSession), *self.keys
        )
        self.table = partitioned.sortWithinPartitions(*self.keys)

    def send(self, scores: DataFrame) -> DataFrame:
        """Propagate scores along the links and sum the contributions per destination node."""
        if "shard" in self.keys:
            shard_ids = expr(
                f"explode(sequence(0, ceil(links / {self.per_shard}) - 1))"
            )
            scores = scores.withColumn("shard", shard_ids)
        return (
            scores.drop("links")
            .join(self.table, self.keys)
            .groupBy("receiver")
            .agg(F.max("links"), expr("sum(score * share)"))
            .toDF("node", "links", "score")
        )
