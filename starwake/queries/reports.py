"""End-to-end runs of the hourly and daily jobs, with output written to scratch folders."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starwake.clock import WEEK, Instant, floor_week, utc
from starwake.plans import daily
from starwake.plans.hourly import run_hourly
from starwake.plans.maintenance import describe_partitions
from starwake.queries.acceleration import ACCELERATION_BOARD_SQL
from starwake.queries.archive import ARCHIVE_COUNTS_SQL
from starwake.queries.common import (
    AS_OF,
    DAILY_STARS_SQL,
    load_recorded_models,
    load_recorded_lookup_service,
    ranked_sql,
    load_recorded_archive,
    read_repo_metadata,
    read_hourly_counts,
    create_store_from_counts,
)
from starwake.queries.ghosts import GHOST_CANDIDATES_SQL, ghost_candidates
from starwake.queries.ingest import INCREMENTAL_INGEST_SQL
from starwake.queries.leaderboards import TOP_N_ON_DAY_SQL
from starwake.queries.metadata import join_lookup_sql
from starwake.queries.streaks import FAST_GROWING_SQL
from starwake.queries.summaries import ANNOTATE_FALLBACK_SQL
from starwake.sources.scratch import materialize, create_scratch_folder
from starwake.sources.services import ModelChain

# Each run is (run_at, window_hours, keep_days). Simulates shortening the retention period twice.
MAINTENANCE_SCHEDULE = (
    ("2025-03-12T11:05:00Z", 24, 730),
    ("2025-03-12T12:05:00Z", 48, 180),
    ("2025-03-17T00:05:00Z", 24, 90),
)


def _run_hourly(
    spark: SparkSession, data_dir: str, as_of: Instant, models: ModelChain | None
) -> DataFrame:
    return run_hourly(
        spark,
        as_of,
        archive=load_recorded_archive(spark, data_dir, as_of),
        store_dir=create_store_from_counts(read_hourly_counts(spark, data_dir)).root,
        output_dir=create_scratch_folder(spark, "output").uri,
        service=load_recorded_lookup_service(spark, data_dir),
        models=models,
    )


def hot_list(spark: SparkSession, data_dir: str, as_of: Instant = AS_OF) -> DataFrame:
    """Run the hourly job and return the 24-hour top 1000 with metadata, newest repository first."""
    return _run_hourly(spark, data_dir, as_of, models=None).drop("star_rank")


_WINDOW_TOTALS_SQL = f"""
    SELECT repo_name, sum(count)::BIGINT AS star_count
    FROM ({INCREMENTAL_INGEST_SQL}) GROUP BY ALL"""

_POSITIONS_SQL = f"""
    SELECT (row_number() OVER (ORDER BY created_at DESC NULLS LAST, repo_name))::INT AS position,
        rank AS star_rank, repo_name, star_count, created_at, current_star_count
    FROM ({join_lookup_sql(ranked_sql(_WINDOW_TOTALS_SQL, "star_count", 1000))})"""

HOT_LIST_SQL = f"SELECT * EXCLUDE (star_rank) FROM ({_POSITIONS_SQL})"


def hot_list_annotated(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Run the hourly job and generate summaries for its 50 most starred repositories."""
    return _run_hourly(spark, data_dir, as_of, load_recorded_models(spark, data_dir))


HOT_LIST_ANNOTATED_SQL = f"""
    SELECT t.*,
        if(star_rank <= 50 AND created_at IS NOT NULL AND current_star_count IS NOT NULL,
            summary, NULL) AS ai_summary
    FROM ({_POSITIONS_SQL}) t LEFT JOIN ({ANNOTATE_FALLBACK_SQL}) USING (repo_name)"""


def daily_boards(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Run the daily job, writing four leaderboards as dated CSVs, and return their ranked union."""
    counts = read_hourly_counts(spark, data_dir)
    metadata = read_repo_metadata(spark, data_dir)
    ranked = daily.run_daily(
        counts, metadata, as_of, create_scratch_folder(spark, "output").uri
    )
    return ranked.drop("score")


DAILY_BOARDS_SQL = f"""
    SELECT *, (row_number() OVER (PARTITION BY board
        ORDER BY coalesce(accel, stars) DESC, repo_name, streak_start))::INT AS rank
    FROM (
        SELECT 'yesterday_top' AS board, repo_name, stars FROM ({TOP_N_ON_DAY_SQL}) WHERE rank <= 50
        UNION ALL BY NAME
        SELECT 'acceleration' AS board, repo_name, today_stars AS stars, avg7, accel
        FROM ({ACCELERATION_BOARD_SQL}) WHERE rank <= 50
        UNION ALL BY NAME
        SELECT 'fast_growing' AS board, * RENAME (streak_stars AS stars) FROM ({FAST_GROWING_SQL})
        UNION ALL BY NAME
        SELECT 'ghosts' AS board, * FROM ({GHOST_CANDIDATES_SQL}))"""

_BOARD_SCORES_SQL = f"""
    SELECT board, rank, repo_name, coalesce(accel, stars) AS score FROM ({DAILY_BOARDS_SQL})"""


def board_heads(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Write and return the dated daily digest of each leaderboard's top ten entries."""
    counts = read_hourly_counts(spark, data_dir)
    metadata = read_repo_metadata(spark, data_dir)
    entries = daily.build_board_entries(counts, metadata, as_of)
    return daily.write_digest(
        entries, as_of, create_scratch_folder(spark, "output").uri
    )


BOARD_HEADS_SQL = f"{_BOARD_SCORES_SQL} WHERE rank <= 10"


def cold_start_report(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Build a new deployment's daily leaderboards from only the archive's last 24 hours."""
    base_dir = create_scratch_folder(spark, "deployment")
    archive = load_recorded_archive(spark, data_dir, as_of)
    metadata = read_repo_metadata(spark, data_dir)
    store_dir = base_dir / "store"
    output_dir = base_dir / "output"
    ranked = daily.run_from_archive(
        spark, as_of, archive, metadata, store_dir, output_dir
    )
    return ranked.select("board", "rank", "repo_name", "score")


COLD_START_REPORT_SQL = f"""
    WITH hourly_stars AS (
        FROM ({ARCHIVE_COUNTS_SQL}) WHERE published_at <= '2025-03-12 12:30:00'
            AND hour BETWEEN '2025-03-11 12:00:00' AND '2025-03-12 10:00:00')
    {_BOARD_SCORES_SQL}"""


def snapshot_csv(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Write the ghost leaderboard as a dated CSV snapshot and read it back."""
    snapshots = daily.get_board_snapshots(
        spark, create_scratch_folder(spark, "output").uri, "ghosts"
    )
    snapshots.write(ghost_candidates(spark, data_dir, as_of), utc(as_of).date())
    return snapshots.read()


SNAPSHOT_CSV_SQL = (
    f"SELECT DATE '2025-03-12' AS snapshot_date, * FROM ({GHOST_CANDIDATES_SQL})"
)


def daily_top_history(
    spark: SparkSession, data_dir: str, as_of: Instant = AS_OF
) -> DataFrame:
    """Backfill ``yesterday_top`` snapshots for every past date and read them back."""
    output_dir = create_scratch_folder(spark, "output").uri
    return daily.backfill_yesterday_top(
        read_hourly_counts(spark, data_dir), as_of, output_dir
    )


DAILY_TOP_HISTORY_SQL = f"""
    SELECT day + 1 AS snapshot_date, rank, repo_name, stars
    FROM ({ranked_sql(DAILY_STARS_SQL, "stars", 50, "day")}) WHERE day < '2025-03-12'"""


def store_upkeep(
    spark: SparkSession,
    data_dir: str,
    schedule: Sequence[tuple[Instant, int, int]] = MAINTENANCE_SCHEDULE,
    system_message: str = "You describe code repositories in one plain sentence.",
) -> DataFrame:
    """Return statistics for the store's active partitions after each scheduled hourly run.

    The store starts with weekly partitions, followed by four weeks of uncompacted data.
    """
    counts = read_hourly_counts(spark, data_dir)
    is_recent = col("hour") >= floor_week(schedule[0][0]) - 4 * WEEK
    store = create_store_from_counts(counts.filter(~is_recent))
    store.add(counts.filter(is_recent))
    output_dir = create_scratch_folder(spark, "output").uri
    stats_per_run = []
    for run_at, window_hours, keep_days in schedule:
        run_hourly(
            spark,
            run_at,
            load_recorded_archive(spark, data_dir, run_at),
            store.root,
            output_dir,
            load_recorded_lookup_service(spark, data_dir),
            load_recorded_models(spark, data_dir),
            window_hours=window_hours,
            keep_days=keep_days,
            system_message=system_message,
        )
        partition_stats = describe_partitions(store).select(
            lit(utc(run_at)).alias("run_at"), "*"
        )
        stats_per_run.append(materialize(partition_stats))
    return reduce(DataFrame.union, stats_per_run)


_RUNS_SQL = f"""
    SELECT time::TIMESTAMPTZ AS run_at, window_hours, keep_days
    FROM (VALUES {", ".join(map(str, MAINTENANCE_SCHEDULE))}) runs(time, window_hours, keep_days)"""

STORE_UPKEEP_SQL = f"""
    WITH stored AS (
        SELECT *, NULL AS since FROM hourly_stars UNION ALL
        SELECT hour, repo_name, count, min(run_at)
        FROM ({ARCHIVE_COUNTS_SQL}) ANTI JOIN hourly_stars USING (hour)
        JOIN ({_RUNS_SQL}) ON published_at <= run_at AND hour <= run_at - INTERVAL 2 HOUR
            AND hour >= date_trunc('hour', run_at) - to_hours(window_hours)
        GROUP BY ALL)
    SELECT run_at,
        if(date_trunc('week', hour) + INTERVAL 14 DAY <= run_at, 'week', 'hour') AS unit_kind,
        date_trunc(unit_kind, hour) AS unit_start, count(DISTINCT hour) AS hours,
        count(*) AS row_count, sum(count)::BIGINT AS stars
    FROM stored JOIN ({_RUNS_SQL})
        ON coalesce(since <= run_at, true) AND hour >= run_at - to_days(keep_days)
    GROUP BY ALL"""
