"""Queries that build prompts and generate repository summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwake.clock import Instant
from starwake.operators import summaries
from starwake.operators.metadata import enrich_leaders
from starwake.operators.summaries import PROMPT_TEMPLATE
from starwake.queries.common import AS_OF, load_recorded_models, read_repo_metadata
from starwake.queries.leaderboards import TRAILING_TOP_SQL, trailing_top
from starwake.queries.metadata import METADATA_ENRICH_SQL, metadata_enrich
from starwake.sources.tables import read_table

_PROMPT_SQL = """
    'Sum up ' || repo_name || '. New stars: ' || star_count || '. All stars: ' || current_star_count
    || '. Created: ' || strftime(created_at, '%Y-%m-%dT%H:%M:%SZ') || '.'"""


def _get_enriched_top_repos(
    spark: SparkSession, data_dir: str, as_of: Instant
) -> DataFrame:
    return enrich_leaders(
        trailing_top(spark, data_dir, as_of), read_repo_metadata(spark, data_dir)
    )


def annotation_eligible(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Return the top repositories of the last 24 hours with a summary eligibility flag."""
    return summaries.with_eligibility(_get_enriched_top_repos(spark, data_dir, as_of))


ANNOTATION_ELIGIBLE_SQL = f"""
    SELECT rank, repo_name, star_count, created_at, current_star_count,
        rank <= 50 AND created_at IS NOT NULL AND current_star_count IS NOT NULL AS eligible
    FROM ({TRAILING_TOP_SQL}) LEFT JOIN repo_metadata USING (repo_name)"""


def summary_prompts(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant = AS_OF,
    template: str = PROMPT_TEMPLATE,
) -> DataFrame:
    """Return the top repositories of the last 24 hours with a prompt for each eligible one."""
    prompts = summaries.with_prompts(
        _get_enriched_top_repos(spark, data_dir, as_of), template
    )
    return prompts.drop("created_at", "current_star_count")


SUMMARY_PROMPTS_SQL = f"""
    SELECT rank, repo_name, star_count, eligible, if(eligible, {_PROMPT_SQL}, NULL) AS prompt
    FROM ({ANNOTATION_ELIGIBLE_SQL})"""


def all_prompts(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant = AS_OF,
    template: str = PROMPT_TEMPLATE,
) -> DataFrame:
    """Return a prompt for every stored repository, or null where its metadata is incomplete."""
    enriched = metadata_enrich(spark, data_dir, as_of)
    return enriched.select("repo_name", summaries.prompt_text(template).alias("prompt"))


ALL_PROMPTS_SQL = (
    f"SELECT repo_name, {_PROMPT_SQL} AS prompt FROM ({METADATA_ENRICH_SQL})"
)


def annotate_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each repository in the model log using the first model that succeeds."""
    requests = (
        read_table(spark, data_dir, "model_replies").select("repo_name").distinct()
    )
    return summaries.summarize(requests, load_recorded_models(spark, data_dir))


ANNOTATE_FALLBACK_SQL = r"""
    WITH answers AS (
        SELECT *, list_position(['cedar', 'alder', 'birch', 'dogwood', 'elm'], model_name) AS place
        FROM model_replies
        QUALIFY call_id = max(call_id) OVER (PARTITION BY repo_name, model_name)
            AND http_status = 200 AND content IS NOT NULL AND place > 0)
    SELECT repo_name,
        regexp_replace(content, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS summary,
        model_name AS used_model, coalesce(place, 5) AS attempts
    FROM (SELECT DISTINCT repo_name FROM model_replies)
    LEFT JOIN (FROM answers QUALIFY place = min(place) OVER (PARTITION BY repo_name))
        USING (repo_name)"""


def annotate_top(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Return the top repositories of the last 24 hours with generated summaries where eligible."""
    return summaries.annotate_top(
        _get_enriched_top_repos(spark, data_dir, as_of),
        load_recorded_models(spark, data_dir),
    )


ANNOTATE_TOP_SQL = f"""
    SELECT t.* EXCLUDE (eligible), if(eligible, summary, NULL) AS ai_summary
    FROM ({ANNOTATION_ELIGIBLE_SQL}) t LEFT JOIN ({ANNOTATE_FALLBACK_SQL}) USING (repo_name)"""
