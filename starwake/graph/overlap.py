"""Exact set-similarity join on repository audiences, without an all-pairs comparison.

Three optimizations keep the cost close to the output size:

* Deduplication: repositories with the same shared accounts are compared through one representative,
  so a campaign of many identical copies costs the same as a single repository.
* Prefix filtering (Chaudhuri, Ganti and Kaushik, 2006; Xiao et al., 2008): a repository that needs
  ``k`` shared accounts excludes its ``k - 1`` highest-degree accounts from its prefix, since any
  match must also share one of the rest. A bot that stars everything thus generates no candidates.
* Tiling: an account that still generates many candidates is split into tiles, which are joined in
  separate tasks.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from starwake.operators.events import star_links
from starwake.operators.skew import GroupStat, with_group_size, with_group_stats
from starwake.session import get_fixed_partition_count
from starwake.sources.scratch import frees_scratch, materialize

# Target number of an account's repositories per tile. The tile grid is at most _MAX_TILES wide.
TILE_SIZE = 2_000
_MAX_TILES = 256
# Accounts are ordered by degree, with ties broken by hashing into this many buckets.
_TIE_BREAKS = 1_024


class Overlaps(NamedTuple):
    """Matches between groups of repositories with duplicate audiences.

    ``members`` has columns ``(repo_name, size, representative, twins)``, where ``representative``
    is the group's minimum name and ``twins`` is its row count. ``matches`` has one
    ``(a, b, shared, shared_busy)`` row per pair of representatives, with ``a = b`` when the members
    of a group match each other.
    """

    members: DataFrame
    matches: DataFrame


class MatchRule(NamedTuple):
    """Match predicate and minimum overlap bounds for two audiences.

    ``is_met`` takes the number of shared accounts, may reference ``size_a`` and ``size_b``, and
    must stay true as that number grows. ``needed`` is the minimum overlap for an audience of
    ``size`` to match any other audience; ``needed_if_smaller`` is the minimum to match one that is
    at least as large.
    """

    is_met: Callable[[Column], Column]
    needed: Column
    needed_if_smaller: Column

    @classmethod
    def sharing(cls, min_shared: int) -> MatchRule:
        """Match audiences with at least ``min_shared`` accounts in common."""
        return cls(
            lambda shared: shared >= min_shared, lit(min_shared), lit(min_shared)
        )

    @classmethod
    def jaccard(cls, threshold: float) -> MatchRule:
        """Match audiences with a Jaccard similarity of at least ``threshold``."""
        if not 0 < threshold <= 1:
            raise ValueError("the similarity must be above 0 and at most 1")
        # The epsilon stops floating-point error from pushing a product like 0.1 * 30 just above an
        # integer.
        size = col("size") * (1 - 1e-12)
        return cls(
            lambda shared: _jaccard(shared) >= threshold,
            needed=ceil(size * threshold),
            needed_if_smaller=ceil(size * (2 * threshold / (1 + threshold))),
        )


@frees_scratch
def shared_audiences(
    events: DataFrame, min_similarity: float = 0.5, min_audience: int = 10
) -> DataFrame:
    """Return all repository pairs whose audiences have Jaccard similarity >= ``min_similarity``."""
    rule = MatchRule.jaccard(min_similarity)
    audiences = with_group_size(
        star_links(events), "repo_name", "size", at_least=min_audience
    )
    members, matches = find_overlaps(with_actor_degree(audiences), rule)
    pairs = (
        matches.join(members.drop("twins").toDF("name_a", "size_a", "a"), "a")
        # Repartition between the joins so a single task doesn't emit all pairs of a large group.
        .repartition(get_fixed_partition_count(events.sparkSession))
        .join(members.drop("twins").toDF("name_b", "size_b", "b"), "b")
        .filter("a != b OR name_a < name_b")
    )
    return pairs.select(
        least("name_a", "name_b").alias("repo_a"),
        greatest("name_a", "name_b").alias("repo_b"),
        "shared",
        _jaccard(col("shared")).alias("similarity"),
    )


def with_actor_degree(links: DataFrame) -> DataFrame:
    """Add each account's link count as ``reach``, dropping accounts with only one link."""
    return with_group_size(links, "actor_id", "reach", at_least=2)


def with_duplicate_groups(
    repos: DataFrame, fingerprint_cols: Sequence[str]
) -> DataFrame:
    """Add the minimum name (``representative``) and row count (``twins``) per fingerprint."""
    return with_group_stats(
        repos,
        fingerprint_cols,
        "repo_name",
        representative=GroupStat(F.min("repo_name"), F.min),
        twins=GroupStat(count("*")),
    )


def find_overlaps(
    links: DataFrame, rule: MatchRule, busy_above: int = sys.maxsize
) -> Overlaps:
    """Find matching audiences in distinct ``(repo_name, actor_id, size, reach)`` rows.

    Accounts with a degree over ``busy_above`` count towards a match and are also reported in
    ``shared_busy``, but never generate candidates. The caller is responsible for finding pairs that
    share only such high-degree accounts.
    """
    is_high_degree = col("reach") > busy_above
    links = links.selectExpr(
        "*",
        f"reach * {_TIE_BREAKS} + pmod(xxhash64(actor_id), {_TIE_BREAKS}) AS busyness",
    )
    profiles = materialize(_build_prefix_profiles(links, rule, is_high_degree))
    representatives = profiles.filter("repo_name = representative")
    prefixes = representatives.select("repo_name", "long_prefix", "short_prefix")
    entries = materialize(links.join(prefixes, "repo_name"))
    candidates = materialize(
        _find_candidate_pairs(entries).filter(rule.is_met(expr("shared + set_aside")))
    )

    pair_cols = ["a", "b", "size_a", "size_b"]
    suffix_matches = (
        entries.selectExpr("repo_name AS limiting", "actor_id", "reach", "busyness")
        .join(candidates, "limiting")
        .filter("busyness > cutoff")
        .withColumn("repo_name", expr("if(limiting = a, b, a)"))
        .join(entries, ["repo_name", "actor_id"], "semi")
        .select(
            *pair_cols,
            lit(1).alias("shared"),
            is_high_degree.cast("int").alias("shared_busy"),
        )
    )
    intra_group_pairs = representatives.filter("twins > 1").select(
        "repo_name", "repo_name", "size", "size", "accounts", "busy_accounts"
    )
    matches = (
        candidates.selectExpr(*pair_cols, "shared", "0 AS shared_busy")
        .unionByName(suffix_matches)
        .groupBy(pair_cols)
        .agg(F.sum("shared").alias("shared"), F.sum("shared_busy").alias("shared_busy"))
        .unionByName(intra_group_pairs.toDF(*pair_cols, "shared", "shared_busy"))
        .filter(rule.is_met(col("shared")))
    )
    return Overlaps(
        profiles.select("repo_name", "size", "representative", "twins"),
        materialize(matches.drop("size_a", "size_b")),
    )


def _jaccard(shared: Column) -> Column:
    return shared / (col("size_a") + col("size_b") - shared)


def _build_prefix_profiles(
    links: DataFrame, rule: MatchRule, is_high_degree: Column
) -> DataFrame:
    """Compute both prefixes and the duplicate group of each repository that could match.

    A prefix contains the accounts with ``busyness <= cutoff``. The cutoff comes from a histogram,
    which stays small even for the largest audience, so audiences never need sorting. Duplicates
    are detected by a 128-bit fingerprint of their accounts.
    """

    def build_prefix(min_overlap: Column) -> Column:
        in_prefix = (col("as_busy") >= min_overlap) & ~is_high_degree
        return struct(
            F.max(when(in_prefix, col("busyness"))).alias("cutoff"),
            F.sum(when(in_prefix, 0).otherwise(col("count"))).alias("set_aside"),
        )

    histogram = links.groupBy("repo_name", "size", "reach", "busyness").agg(
        count("*").alias("count"),
        expr("bit_xor(xxhash64(0, actor_id)) AS print_a"),
        expr("bit_xor(xxhash64(1, actor_id)) AS print_b"),
    )
    degree_desc_window = Window.partitionBy("repo_name").orderBy(desc("busyness"))
    profiles = (
        histogram.withColumn("as_busy", F.sum("count").over(degree_desc_window))
        .groupBy("repo_name", "size")
        .agg(
            F.sum("count").alias("accounts"),
            F.sum(when(is_high_degree, col("count")).otherwise(0)).alias(
                "busy_accounts"
            ),
            build_prefix(rule.needed).alias("long_prefix"),
            build_prefix(rule.needed_if_smaller).alias("short_prefix"),
            bit_xor("print_a").alias("print_a"),
            bit_xor("print_b").alias("print_b"),
        )
        .filter(col("accounts") >= rule.needed)
    )
    fingerprint_cols = ["size", "accounts", "print_a", "print_b"]
    return with_duplicate_groups(profiles, fingerprint_cols).drop("print_a", "print_b")


def _find_candidate_pairs(entries: DataFrame) -> DataFrame:
    """Find pairs where the smaller audience's short prefix overlaps the other's long prefix.

    ``shared`` counts every common account up to the lower of the two cutoffs. ``limiting`` is the
    repository with that ``cutoff``; any other common account must be in its suffix, whose size is
    ``set_aside``.
    """
    num_tiles_sql = f"least(ceil(reach / {TILE_SIZE}), {_MAX_TILES})"

    def build_join_side(side: str, other_side: str, prefix_col: str) -> DataFrame:
        return entries.filter(f"busyness <= {prefix_col}.cutoff").selectExpr(
            "actor_id",
            f"pmod(xxhash64(repo_name), {num_tiles_sql}) AS tile_{side}",
            f"explode(sequence(0, {num_tiles_sql} - 1)) AS tile_{other_side}",
            f"repo_name AS {side}",
            f"size AS size_{side}",
            f"struct({prefix_col}.*, repo_name AS limiting) AS prefix_{side}",
        )

    # Fix the partition count, since Spark would size tasks by this join's input, not its output.
    join_keys = ["actor_id", "tile_a", "tile_b"]
    return (
        build_join_side("a", "b", "short_prefix")
        .repartition(get_fixed_partition_count(entries.sparkSession), *join_keys)
        .join(build_join_side("b", "a", "long_prefix"), join_keys)
        .filter("size_a < size_b OR (size_a = size_b AND a < b)")
        .groupBy(
            "a", "b", "size_a", "size_b", least("prefix_a", "prefix_b").alias("lower")
        )
        .agg(count("*").alias("shared"))
        .selectExpr("* EXCEPT (lower)", "lower.*")
    )
