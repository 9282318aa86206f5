"""The daily job: yesterday's top, acceleration, streak and ghost leaderboards at ``as_of``."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, lit

from starwake.clock import DAY, Instant, Period, floor_day, utc
from starwake.defaults import (
    BASELINE_DAYS,
    BOARD_SIZE,
    DIGEST_SIZE,
    GHOST_LOOKBACK_DAYS,
    STREAK_LOOKBACK_DAYS,
    WINDOW_HOURS,
)
from starwake.functions.time import utc_date, within
from starwake.operators.acceleration import acceleration_board
from starwake.operators.ghosts import find_candidates, look_up_ghosts
from starwake.operators.leaderboards import daily_top, top_n_on_day
from starwake.operators.metadata import without_metadata
from starwake.operators.ranking import order_by_score_desc, rank_all, top_n_per_group
from starwake.operators.streaks import streak_summary
from starwake.operators.totals import daily_stars, in_period
from starwake.plans.ingest import ingest_hours
from starwake.sources.archive import Archive
from starwake.sources.scratch import frees_scratch, materialize
from starwake.sources.services import LookupService
from starwake.sources.snapshots import SnapshotStore
from starwake.sources.store import HourlyStore

# CSV snapshot schemas for each leaderboard and for the digest.
BOARD_SCHEMAS = {
    "yesterday_top": "repo_name string, stars bigint",
    "acceleration": "repo_name string, today_stars bigint, avg7 double, accel double",
    "fast_growing": (
        "repo_name string, streak_len bigint, streak_stars bigint, streak_start date,"
        " streak_end date"
    ),
    "ghosts": "repo_name string, stars bigint",
}
DIGEST_SCHEMA = "board string, rank int, repo_name string, score double"

_TOP_LISTS = ("yesterday_top", "acceleration")
_DETAIL_COLUMNS = ("stars", "avg7", "accel", "streak_len", "streak_start", "streak_end")


def get_board_snapshots(
    spark: SparkSession, output_dir: str, board: str
) -> SnapshotStore:
    """Return the snapshot store for one leaderboard under ``output_dir``."""
    return SnapshotStore(spark, f"{output_dir}/{board}", BOARD_SCHEMAS[board])


def get_digest_snapshots(spark: SparkSession, output_dir: str) -> SnapshotStore:
    """Return the digest snapshot store under ``output_dir``."""
    return SnapshotStore(spark, f"{output_dir}/digest", DIGEST_SCHEMA)


def get_report_period(as_of: Instant) -> Period:
    """Return the period covering the ``as_of`` day and the longest leaderboard lookback."""
    lookback_days = max(STREAK_LOOKBACK_DAYS, BASELINE_DAYS, GHOST_LOOKBACK_DAYS)
    return Period(floor_day(as_of) - lookback_days * DAY, floor_day(as_of) + DAY)


def build_board_entries(
    counts: DataFrame, metadata: DataFrame | LookupService, as_of: Instant
) -> DataFrame:
    """Union all four leaderboards into one long-format DataFrame with a ranking ``score``.

    Ghost repositories are identified from a metadata table, or by a service lookup per candidate.
    """
    recent_counts = _materialize_recent_counts(counts, as_of)
    if isinstance(metadata, LookupService):
        ghosts = look_up_ghosts(recent_counts, metadata, as_of)
    else:
        ghosts = without_metadata(find_candidates(recent_counts, as_of), metadata)
    daily_counts = daily_stars(
        in_period(recent_counts, Period.days_before(as_of, STREAK_LOOKBACK_DAYS))
    )
    leaderboards = {
        "yesterday_top": top_n_on_day(
            recent_counts, (utc(as_of) - DAY).date(), BOARD_SIZE
        ),
        "acceleration": acceleration_board(recent_counts, as_of, n=BOARD_SIZE),
        "fast_growing": streak_summary(daily_counts),
        "ghosts": ghosts,
    }
    column_renames = {"today_stars": "stars", "streak_stars": "stars"}
    entries = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (
            board_df.withColumnsRenamed(column_renames).withColumn("board", lit(board))
            for board, board_df in leaderboards.items()
        ),
    )
    return entries.selectExpr(
        "board", "repo_name", "coalesce(accel, stars) AS score", *_DETAIL_COLUMNS
    )


@frees_scratch
def run_daily(
    counts: DataFrame,
    metadata: DataFrame | LookupService,
    as_of: Instant,
    output_dir: str,
) -> DataFrame:
    """Write each leaderboard as a CSV dated ``as_of``, in rank order, and return all ranked entries.

    An empty leaderboard produces a header-only file, and a rerun overwrites only that date.
    """
    entries = materialize(build_board_entries(counts, metadata, as_of))
    sort_keys = [*order_by_score_desc("score"), "streak_start"]
    aliased = entries.withColumns(
        {"today_stars": col("stars"), "streak_stars": col("stars")}
    )

    @inheritable_thread_target(counts.sparkSession)
    def write_board(board: str) -> None:
        board_df = aliased.filter(col("board") == board).orderBy(*sort_keys)
        # An explicit limit lets Spark sort a top-N list without range sampling or a shuffle.
        board_df = board_df.limit(BOARD_SIZE) if board in _TOP_LISTS else board_df
        get_board_snapshots(counts.sparkSession, output_dir, board).write(
            board_df, utc(as_of).date()
        )

    with ThreadPoolExecutor() as pool:
        writes = pool.map(write_board, BOARD_SCHEMAS)
        ranked = rank_all(entries, "board", sort_keys)
        list(writes)
    return ranked


def write_digest(
    entries: DataFrame, as_of: Instant, output_dir: str, size: int = DIGEST_SIZE
) -> DataFrame:
    """Write and return the digest dated ``as_of``: the top ``size`` entries of each leaderboard."""
    scores = entries.select("board", "repo_name", "score")
    top_entries = top_n_per_group(scores, ["board"], order_by_score_desc("score"), size)
    snapshots = get_digest_snapshots(entries.sparkSession, output_dir)
    day = utc(as_of).date()
    snapshots.write(top_entries.orderBy("board", "rank"), day)
    return snapshots.read([day]).drop("snapshot_date")


def render_digest_markdown(digest: DataFrame, as_of: Instant) -> str:
    """Collect the digest (a few dozen rows) and render it as Markdown for a chat or web page."""
    entries = digest.orderBy("rank").collect()
    lines = [f"# Star trends for {utc(as_of).date()}"]
    for board in BOARD_SCHEMAS:
        items = [
            f"{e.rank}. `{e.repo_name}`: {e.score:.6g}"
            for e in entries
            if e.board == board
        ]
        title = board.replace("_", " ").capitalize()
        lines += ["", f"## {title}", "", *(items or ["No entries."])]
    return "\n".join(lines)


def run_from_archive(
    spark: SparkSession,
    as_of: Instant,
    archive: Archive,
    metadata: DataFrame | LookupService,
    store_dir: str,
    output_dir: str,
) -> DataFrame:
    """Ingest the window's finalized hours and run the daily job. Neither directory has to exist."""
    store = HourlyStore(spark, store_dir)
    ingest_hours(
        store, archive, Period.hours_before(as_of, WINDOW_HOURS).hours(), as_of
    )
    return run_daily(store.read(get_report_period(as_of)), metadata, as_of, output_dir)


def backfill_yesterday_top(
    counts: DataFrame, as_of: Instant, output_dir: str
) -> DataFrame:
    """Backfill the ``yesterday_top`` snapshots through the ``as_of`` date, and read them all back."""
    leaderboards = daily_top(counts.filter(col("hour") < floor_day(as_of)))
    snapshots = get_board_snapshots(counts.sparkSession, output_dir, "yesterday_top")
    snapshots.write_history(
        leaderboards.withColumn("snapshot_date", date_add("day", 1)), ["rank"]
    )
    return top_n_per_group(
        snapshots.read(), ["snapshot_date"], order_by_score_desc("stars"), BOARD_SIZE
    )


def _materialize_recent_counts(counts: DataFrame, as_of: Instant) -> DataFrame:
    """Scan the store once and materialize counts at the coarsest grain the leaderboards allow.

    The only time boundaries they use are midnight and the start and end of the ghost lookback, so
    a repository's counts between two boundaries are aggregated into their earliest hour.
    """
    in_lookback = within("hour", Period.ending(as_of, GHOST_LOOKBACK_DAYS * DAY))
    return materialize(
        in_period(counts, get_report_period(as_of))
        .groupBy("repo_name", utc_date("hour"), in_lookback)
        .agg(F.min("hour").alias("hour"), F.sum("count").alias("count"))
        .select("hour", "repo_name", "count")
    )
