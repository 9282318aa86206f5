"""Repository metadata: parsing service replies, looking up repositories and enriching tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, max_by, struct

from starwake.functions.names import name_part, owner_part
from starwake.functions.strict_json import JsonField, with_json_fields
from starwake.functions.time import parse_instant
from starwake.sources.scratch import is_broadcastable, materialize
from starwake.sources.services import LookupService


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse ``http_status`` and ``body`` into ``lookup_status`` and the two metadata columns.

    A reply is ``found`` or ``not_found`` only if it has status 200 and a JSON body whose ``data``
    is an object. Anything else is an ``error`` and does not indicate whether the repository exists.
    """
    parsed = with_json_fields(
        replies.withColumn("body", expr("if(http_status = 200, body, NULL)")),
        "body",
        has_data=JsonField("data", "OBJECT"),
        has_repository=JsonField("data.repository", "OBJECT"),
        created_at=JsonField("data.repository.createdAt"),
        current_star_count=JsonField("data.repository.stargazerCount", "BIGINT"),
    )
    return parsed.select(
        *(name for name in replies.columns if name not in ("http_status", "body")),
        expr(
            "CASE WHEN has_repository THEN 'found' WHEN has_data THEN 'not_found' ELSE 'error' END"
        ).alias("lookup_status"),
        parse_instant("created_at").alias("created_at"),
        "current_star_count",
    )


def parse_non_error_replies(replies: DataFrame) -> DataFrame:
    """Parse replies and filter out errors."""
    return parse_replies(replies.filter("http_status = 200")).filter(
        "lookup_status != 'error'"
    )


def look_up(repos: DataFrame, service: LookupService) -> DataFrame:
    """Query the service once per distinct ``repo_name`` and return typed rows with a status.

    Names without a slash are marked ``invalid`` and are never sent.
    """
    return look_up_materialized(
        materialize(repos.select("repo_name").distinct()), service
    )


def look_up_materialized(materialized: DataFrame, service: LookupService) -> DataFrame:
    """Like :func:`look_up`, for a materialized table with unique ``repo_name`` values."""
    name_cols = {"owner": owner_part("repo_name"), "name": name_part("repo_name")}
    repo_names = materialized.select("repo_name")
    is_valid = col("repo_name").contains("/")
    parsed = parse_replies(
        service.ask(repo_names.filter(is_valid).withColumns(name_cols))
    )
    invalid = repo_names.filter(~is_valid).withColumn("lookup_status", lit("invalid"))
    return (
        parsed.unionByName(invalid, allowMissingColumns=True)
        .withColumns(name_cols)
        .select(
            "repo_name", *name_cols, "lookup_status", "created_at", "current_star_count"
        )
    )


def enrich(df: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add ``created_at`` and ``current_star_count``. Metadata must be unique by ``repo_name``."""
    lookup = metadata.select("repo_name", "created_at", "current_star_count")
    joined = df.join(lookup, "repo_name", "left")
    return joined.select(*df.columns, "created_at", "current_star_count")


def prefilter_metadata(metadata: DataFrame, materialized: DataFrame) -> DataFrame:
    """Semi-join and broadcast the metadata to avoid a shuffle when ``materialized`` is small."""
    if not is_broadcastable(materialized):
        return metadata
    return broadcast(
        metadata.join(broadcast(materialized.select("repo_name")), "repo_name", "semi")
    )


def enrich_leaders(leaderboard: DataFrame, metadata: DataFrame) -> DataFrame:
    """Materialize and :func:`enrich` a leaderboard that is expensive to rank and usually small."""
    materialized = materialize(leaderboard)
    return enrich(materialized, prefilter_metadata(metadata, materialized))


def without_metadata(df: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return rows whose repository has no creation time in the metadata."""
    return df.join(metadata.filter("created_at IS NOT NULL"), "repo_name", "anti")


def merge_replies(metadata: DataFrame, replies: DataFrame) -> DataFrame:
    """Upsert replies into the metadata, adding each row's ``action``: inserted, updated or kept.

    An existing row is replaced only by a strictly newer, non-error reply.
    """
    value_cols = ["created_at", "current_star_count", "fetched_at"]
    latest_replies = (
        parse_non_error_replies(replies)
        .groupBy("repo_name")
        .agg(
            max_by(struct(*value_cols), struct("fetched_at", "reply_id")).alias("reply")
        )
    )
    action = expr("""CASE WHEN known IS NULL THEN 'inserted'
                WHEN reply.fetched_at > known.fetched_at THEN 'updated'
                ELSE 'kept' END""")
    return (
        metadata.select("repo_name", struct(*value_cols).alias("known"))
        .join(latest_replies, "repo_name", "full")
        .withColumn("action", action)
        .withColumn("merged", expr("if(action = 'kept', known, reply)"))
        .select("repo_name", "merged.*", "action")
    )
