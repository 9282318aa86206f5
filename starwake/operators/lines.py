"""Parse raw archive lines into events and counts.

Events are assigned to their file's hour regardless of their own timestamp, and lines are not
deduplicated. Only top-level fields are read; a line that is not exactly one JSON object never
raises an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from starwake.defaults import STAR_EVENT
from starwake.functions.names import hour_of_file_name, name_part, owner_part
from starwake.functions.strict_json import JsonField, with_json_fields
from starwake.functions.time import parse_instant
from starwake.sources.archive import is_sound

TYPE_AND_NAME = {"event_type": JsonField("type"), "repo_name": JsonField("repo.name")}

# Maps each line class to its count column in the audit output.
_CLASS_COUNTS = {
    "bad_line": "bad_lines",
    "other_event": "other_events",
    "nameless_star": "nameless_stars",
    "star": "star_lines",
}


def star_lines(lines: DataFrame, event_type: str = STAR_EVENT) -> DataFrame:
    """Return ``(hour, repo_name)`` for each ``event_type`` line that has a repository name."""
    if event_type.isalnum():
        # Prefilter to avoid parsing most lines, which have other event types. JSON encodes letters
        # and digits only literally or as \u escapes, so there are no false negatives.
        lines = lines.filter(
            col("line").contains(event_type) | col("line").contains("\\u")
        )
    events = with_json_fields(lines, "line", **TYPE_AND_NAME)
    matching_events = events.filter(col("event_type") == event_type).filter(
        "repo_name != ''"
    )
    return matching_events.select("hour", "repo_name")


def count_star_lines(lines: DataFrame, event_type: str = STAR_EVENT) -> DataFrame:
    """Aggregate star lines into ``(hour, repo_name, count)``."""
    return star_lines(lines, event_type).groupBy("hour", "repo_name").count()


def typed_events(lines: DataFrame) -> DataFrame:
    """Parse event lines of any type, replacing ``line`` with typed columns."""
    events = with_json_fields(
        lines,
        "line",
        **TYPE_AND_NAME,
        actor_login=JsonField("actor.login"),
        created_at=JsonField("created_at"),
    )
    return events.filter("is_object").select(
        *(name for name in lines.columns if name != "line"),
        "event_type",
        "actor_login",
        "repo_name",
        owner_part("repo_name").alias("owner"),
        name_part("repo_name").alias("name"),
        parse_instant("created_at").alias("created_at"),
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_class``: bad_line, other_event, nameless_star or star."""
    line_class = (
        when(~col("is_object"), "bad_line")
        .when(~col("event_type").eqNullSafe(STAR_EVENT), "other_event")
        .when(col("repo_name") != "", "star")
        .otherwise("nameless_star")
    )
    events = with_json_fields(lines, "line", **TYPE_AND_NAME)
    return events.select(*lines.columns, line_class.alias("line_class"))


def class_counts(classified: DataFrame, archive_files: DataFrame) -> DataFrame:
    """Return the hour, integrity flag and line counts by class for each file in either table."""
    agg_exprs = {"lines": count("*")} | {
        column: count_if(col("line_class") == name)
        for name, column in _CLASS_COUNTS.items()
    }
    line_counts = classified.groupBy("file_name").agg(
        *(expr.alias(column) for column, expr in agg_exprs.items())
    )
    return line_counts.join(archive_files, "file_name", "full").select(
        "file_name",
        hour_of_file_name("file_name").alias("hour"),
        is_sound().alias("is_sound"),
        *(coalesce(column, lit(0)).alias(column) for column in agg_exprs),
    )
