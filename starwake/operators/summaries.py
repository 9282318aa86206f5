"""Generate LLM summaries for the top repositories of an enriched leaderboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from starwake.defaults import SUMMARY_COUNT
from starwake.functions.text import fill_template, strip_space
from starwake.functions.time import format_instant
from starwake.sources.services import ModelChain

PROMPT_TEMPLATE = (
    "Sum up {repo_name}. New stars: {star_count}. All stars: {current_star_count}."
    " Created: {created_at}."
)


def with_eligibility(leaderboard: DataFrame, top: int = SUMMARY_COUNT) -> DataFrame:
    """Add ``eligible``: true for rows ranked within ``top`` with both metadata columns non-null.

    Rows without metadata still count toward ``top``; lower-ranked rows do not replace them.
    """
    has_metadata = expr("created_at IS NOT NULL AND current_star_count IS NOT NULL")
    return leaderboard.withColumn("eligible", (col("rank") <= top) & has_metadata)


def prompt_text(template: str = PROMPT_TEMPLATE) -> Column:
    """Render the template from ``repo_name``, ``star_count`` and the two metadata columns."""
    values = {
        name: col(name) for name in ("repo_name", "star_count", "current_star_count")
    }
    return fill_template(
        template, {**values, "created_at": format_instant("created_at")}
    )


def with_prompts(
    leaderboard: DataFrame, template: str = PROMPT_TEMPLATE, top: int = SUMMARY_COUNT
) -> DataFrame:
    """Add ``eligible`` and, for eligible rows, ``prompt``."""
    prompt = when(col("eligible"), prompt_text(template))
    return with_eligibility(leaderboard, top).withColumn("prompt", prompt)


def summarize(requests: DataFrame, models: ModelChain) -> DataFrame:
    """Return ``(repo_name, summary, used_model, attempts)`` from the first model that succeeds."""
    return models.ask(requests).select(
        "repo_name", strip_space("content").alias("summary"), "used_model", "attempts"
    )


def annotate_top(
    leaderboard: DataFrame,
    models: ModelChain,
    template: str = PROMPT_TEMPLATE,
    top: int = SUMMARY_COUNT,
    system_message: str | None = None,
) -> DataFrame:
    """Add ``ai_summary``. Models are called only for eligible rows; other rows get null."""
    system_col = lit(system_message).cast("string").alias("system_message")
    eligible = with_prompts(leaderboard, template, top).filter("eligible")
    requests = eligible.select("repo_name", "prompt", system_col)
    summaries = summarize(requests, models).selectExpr(
        "repo_name", "summary AS ai_summary"
    )
    return leaderboard.join(summaries, "repo_name", "left").select(
        *leaderboard.columns, "ai_summary"
    )
