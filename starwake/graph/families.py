"""Group repository names into families connected by renames and name reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starwake.graph.components import connected_components
from starwake.operators.skew import GroupStat, with_group_stats
from starwake.operators.totals import repo_totals
from starwake.sources.scratch import frees_scratch, materialize


@frees_scratch
def rename_families(events: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each repository name in ``events`` with its ``family`` and the family's totals.

    Two names are linked if they ever shared a ``repo_id``. A family is a connected component,
    labelled with its smallest name. Stored counts identify repositories only by name, so
    ``family_stars`` provides the total across renames.
    """
    id_name_pairs = materialize(
        events.filter("repo_id IS NOT NULL AND repo_name != ''")
        .select("repo_id", "repo_name")
        .distinct()
    )
    # Linking each name to the smallest name for its id gives the same components as linking all
    # pairs. Ids with a single name, the vast majority, are excluded from the graph.
    names_with_anchor = with_group_stats(
        id_name_pairs,
        ["repo_id"],
        "repo_name",
        anchor=GroupStat(F.min("repo_name"), F.min),
    )
    components = connected_components(
        names_with_anchor.filter("repo_name != anchor").select("repo_name", "anchor")
    ).toDF("repo_name", "component")

    totals = repo_totals(counts)
    families = with_group_stats(
        components.join(totals, "repo_name", "left"),
        ["component"],
        "repo_name",
        family=GroupStat(F.min("repo_name"), F.min),
        family_size=GroupStat(count("*")),
        family_stars=GroupStat(F.sum("stars")),
    ).drop("stars")
    names = id_name_pairs.select("repo_name").distinct()
    return (
        names.join(totals, "repo_name", "left")
        .join(families, "repo_name", "left")
        .selectExpr(
            "repo_name",
            "coalesce(family, repo_name) AS family",
            "coalesce(family_size, 1) AS family_size",
            "coalesce(family_stars, stars, 0) AS family_stars",
        )
    )
