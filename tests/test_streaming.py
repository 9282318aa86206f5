"""Tests for streaming jobs with incremental input, restarts, crashes and replayed batches."""

import os
import random
import re
from datetime import date, timedelta
from itertools import pairwise
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from starwake.clock import HOUR, Period, utc
from starwake.operators.events import hourly_counts
from starwake.operators.tenure import trailing_top_history
from starwake.session import configured
from starwake.sources.scratch import materialize
from starwake.sources.store import HourlyStore
from starwake.sources.tables import SCHEMAS
from starwake.streaming.alerts import AccelerationAlerts
from starwake.streaming.counts import (
    FinalHourlyCounts,
    LiveHourlyCounts,
    filter_on_time_stars,
)
from starwake.streaming.feeds import read_feed, replay
from starwake.streaming.first_stars import FirstStars
from starwake.streaming.ghost_watch import GhostWatch
from starwake.streaming.ingest import start_ingest
from starwake.streaming.metadata import LiveMetadata
from starwake.streaming.streaks import StreakTracker
from starwake.streaming.trailing_top import TrailingTop
from tests.samples import (
    METADATA,
    NOT_FOUND_BODY,
    make_found_body,
    star,
    write_hour_file,
)
from tests.support import (
    NO_AUTO_BROADCAST_CONF,
    get_physical_plan,
    collect_rows,
    stopped_before_commit,
    table,
)


def at(time_str, day=1):
    return utc(f"2024-01-{day:02}T{time_str}")


def january(day):
    return date(2024, 1, day)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to the feed, run the job on all available input, and return its sorted output."""

    def run(job, table_name, *rows):
        feed_dir = str(tmp_path / "feed")
        if rows:
            table(spark, table_name, rows).coalesce(1).write.mode("append").parquet(
                feed_dir
            )
        job.catch_up(read_feed(spark, feed_dir, SCHEMAS[table_name]))
        return sorted(collect_rows(job.read()))

    return run


def remove_last_checkpoint_commit(tmp_path):
    """Delete the latest checkpoint commit to simulate a crash right after the sink write."""
    commits_dir = tmp_path / "job" / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    for checksum_path in commits_dir.glob(f"*{last_batch_id}.crc*"):
        checksum_path.unlink()


def test_final_counts_are_emitted_once_when_window_closes(spark, root, deliver):
    job = FinalHourlyCounts(spark, root)
    first_batch = [
        star("a/a", 1, at(time_str))
        for time_str in ("00:10", "00:50", "01:59:59.999999")
    ]
    future_event = star("b/b", 1, at("09:00"), received_at=at("01:00"))
    assert deliver(job, "repo_events", *first_batch, future_event) == []

    boundary_event = star("a/a", 1, at("00:00"), received_at=at("01:59:59.999999"))
    expected = [(at("00:00"), "a/a", 3)]
    assert (
        deliver(job, "repo_events", boundary_event, star("a/a", 1, at("02:00")))
        == expected
    )

    late_event = star("a/a", 1, at("01:20"), received_at=at("03:00"))
    expected.append((at("01:00"), "a/a", 1))
    assert (
        deliver(job, "repo_events", late_event, star("a/a", 1, at("03:00"))) == expected
    )


def test_live_counts_emit_and_update_open_windows(spark, root, deliver):
    job = LiveHourlyCounts(spark, root)
    first_batch = [star("a/a", 1, at("00:10")), star("b/b", 1, at("00:20"))]
    assert deliver(job, "repo_events", *first_batch) == [
        (at("00:00"), "a/a", 1),
        (at("00:00"), "b/b", 1),
    ]
    with stopped_before_commit(job.table):
        deliver(
            job, "repo_events", star("a/a", 1, at("00:30"), received_at=at("01:30"))
        )
    assert deliver(job, "repo_events") == [
        (at("00:00"), "a/a", 2),
        (at("00:00"), "b/b", 1),
    ]


def test_stars_are_deduplicated_across_replayed_batches(spark, root, deliver, tmp_path):
    job = FirstStars(spark, root)
    arrivals = [(1, "00:30"), (1, "00:10"), (None, "00:10")]
    first_batch = [
        star("a/a", actor_id, at(time_str)) for actor_id, time_str in arrivals
    ]
    assert deliver(job, "repo_events", *first_batch) == [("a/a", 1, at("00:10"))]
    remove_last_checkpoint_commit(tmp_path)
    next_year_batch = [star(name, 1, "2025-01-01") for name in ("a/a", "a/A")]
    assert deliver(job, "repo_events", *next_year_batch) == [
        ("a/A", 1, utc("2025-01-01")),
        ("a/a", 1, at("00:10")),
    ]


def test_alert_fires_once_in_triggering_batch(spark, root, deliver):
    job = AccelerationAlerts(spark, root)
    history = [(at("00:00", day), "a/a", 14) for day in range(1, 10)]
    assert deliver(job, "hourly_stars", *history, (at("01:00", 10), "a/a", 44)) == []
    assert min(job.daily.keys()) == "2024-01-03"

    with stopped_before_commit(job.daily):
        deliver(
            job,
            "hourly_stars",
            (at("02:00", 10), "a/a", 1),
            (at("03:00", 10), "a/a", 9),
        )
    expected_alerts = [(january(10), "a/a", at("02:00", 10), 45, 14.0, 3.0)]
    assert collect_rows(job.read()) == expected_alerts
    assert deliver(job, "hourly_stars", (at("04:00", 10), "a/a", 99)) == expected_alerts
    daily_totals_df = job.daily.read(["2024-01-10"]).groupBy("day", "repo_name").sum()
    assert collect_rows(daily_totals_df) == [(january(10), "a/a", 153)]


def get_shuffled_scan_paths(spark, job, batch_df, batch_id):
    """Process a batch and return the paths of file scans that are shuffled before any join."""
    plans = []
    original_parquet = DataFrameWriter.parquet
    original_write = job.write

    def capture_plan_and_write(writer, *args, **options):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **options)

    patched_write = mock.patch.object(
        DataFrameWriter, "parquet", capture_plan_and_write
    )(original_write)
    with configured(spark, NO_AUTO_BROADCAST_CONF), mock.patch.object(
        job, "write", patched_write
    ):
        job.process_batch(job.transform(batch_df), batch_id)
    shuffled_scan_pattern = (
        r"- Exchange .*\n(?:(?!.*(?:Join|FileScan)).*\n)*.*FileScan.*Location: (.*?)\]"
    )
    assert not any("SortMergeJoin" in plan for plan in plans)
    assert batch_id == 0 or any("LeftSemi, BuildRight" in plan for plan in plans)
    return " ".join(re.findall(shuffled_scan_pattern, "".join(plans)))


def test_incremental_alerts_match_single_batch_with_bounded_part_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("starwake.streaming.job.MAX_PARTS", 8)
    rng = random.Random(3)
    hours = Period.between(at("12:00"), at("12:00", 2)).hours()
    batches = [
        [(h, name, rng.randint(1, 12)) for name in rng.sample("abcdef", 3)]
        for h in hours
    ]
    hourly_job, single_batch_job = (
        AccelerationAlerts(spark, str(tmp_path / name)) for name in "ab"
    )
    single_batch_job.process_batch(
        single_batch_job.transform(table(spark, "hourly_stars", sum(batches, []))), 0
    )
    for batch_id, rows in enumerate(batches):
        shuffled_paths = get_shuffled_scan_paths(
            spark, hourly_job, table(spark, "hourly_stars", rows), batch_id
        )
        assert shuffled_paths and hourly_job.root not in shuffled_paths
    assert (
        sorted(collect_rows(hourly_job.read()))
        == sorted(collect_rows(single_batch_job.read()))
        != []
    )
    assert (
        len(hourly_job.daily.part_sizes("2024-01-01"))
        <= 8
        >= len(hourly_job.table.manifest().parts)
    )


def test_incremental_ghost_watch_matches_single_batch_without_shuffling_state(
    spark, tmp_path
):
    rng = random.Random(4)
    hours = Period.between(at("12:00"), at("12:00", 2)).hours()
    names = ["a/steady", "b/gap", "x/one", "x/two"]
    batches = [
        [star(name, 1, hour) for name in rng.choices(names, k=2)] for hour in hours
    ]
    batches = [[*rows, star("x/always", 1, rows[0][-1])] for rows in batches]
    metadata_df = materialize(table(spark, "repo_metadata", METADATA))
    hourly_job, single_batch_job = (
        GhostWatch(spark, str(tmp_path / name), metadata_df, 2, 7) for name in "ab"
    )
    single_batch_job.process_batch(
        single_batch_job.transform(table(spark, "repo_events", sum(batches, []))), 0
    )
    for batch_id, rows in enumerate(batches):
        shuffled_paths = get_shuffled_scan_paths(
            spark, hourly_job, table(spark, "repo_events", rows), batch_id
        )
        assert shuffled_paths and hourly_job.root not in shuffled_paths
        assert metadata_df.inputFiles()[0].split("/")[-2] not in shuffled_paths
    assert (
        sorted(collect_rows(hourly_job.read()))
        == sorted(collect_rows(single_batch_job.read()))
        != []
    )


def test_streaks_extend_and_end_only_on_complete_days(spark, root, deliver):
    def make_row(day, count, time_str="00:00"):
        return (at(time_str, day), "a/a", count)

    job = StreakTracker(spark, root)
    assert (
        deliver(job, "hourly_stars", make_row(1, 50), make_row(2, 60), make_row(5, 30))
        == []
    )
    streak = ("a/a", january(1), january(5))
    assert deliver(job, "hourly_stars", make_row(5, 20, "23:00"), make_row(6, 70)) == [
        (*streak, january(5), 3, 160, True)
    ]
    assert deliver(job, "hourly_stars", make_row(7, 49)) == [
        (*streak, january(6), 4, 230, True)
    ]
    job.complete_days_before("2024-01-08")
    assert collect_rows(job.read()) == [(*streak, january(6), 4, 230, False)]


def test_late_event_updates_all_windows_containing_it(spark, root, deliver):
    metadata_df = table(spark, "repo_metadata", METADATA)
    job = GhostWatch(spark, root, metadata_df, lookback_days=3, min_stars=2)
    first_batch = [
        star(name, 1, at("12:00", 3)) for name in ("b/gap", "a/steady", "a/steady")
    ]
    assert deliver(job, "repo_events", *first_batch) == []
    with stopped_before_commit(job.table):
        deliver(
            job,
            "repo_events",
            star("b/gap", 1, at("23:59", 2), received_at="2024-06-01"),
        )
    assert deliver(job, "repo_events") == [
        (january(4), "b/gap", 2),
        (january(5), "b/gap", 2),
    ]


@pytest.mark.parametrize(
    "fold_share, layers", [(0, {"settled"}), (99, {"settled", "upserts"})]
)
def test_older_reply_does_not_overwrite_newer_reply(
    spark, root, deliver, fold_share, layers
):
    job = LiveMetadata(spark, root, fold_share)
    deliver(job, "lookup_replies", (1, "a/a", at("05:00"), 200, NOT_FOUND_BODY))
    second_batch = [
        (2, "a/a", at("04:00"), 200, make_found_body()),
        (3, "a/a", at("06:00"), 500, make_found_body()),
        (4, "only/errors", at("06:00"), None, None),
    ]
    assert deliver(job, "lookup_replies", *second_batch) == [
        ("a/a", "not_found", None, None, at("05:00"), at("04:00"))
    ]
    assert job.table.keys() == layers


def test_trailing_top_is_independent_of_batch_boundaries(spark, root):
    rng = random.Random(2)
    hours = Period.between(at("00:00"), at("06:00")).hours() + [
        at("15:00"),
        at("16:00"),
    ]
    event_times = [
        hour + timedelta(minutes=rng.randrange(60)) for hour in hours for _ in range(15)
    ]
    events = [
        star(rng.choice("abcde"), 1, t, t + rng.uniform(-0.2, 2) * HOUR)
        for t in event_times
    ]

    job = TrailingTop(spark, root, hours=3, n=2)
    boundaries = [
        "2023-12-31",
        at("00:40"),
        at("03:30"),
        at("03:50"),
        at("04:50"),
        "2024-01-02",
    ]
    for batch_id, bounds in enumerate(pairwise(boundaries)):
        batch_events = [
            event for event in events if event[-1] in Period.between(*bounds)
        ]
        for _ in range(2):
            job.process_batch(
                job.transform(table(spark, "repo_events", batch_events)), batch_id
            )

    counts_df = hourly_counts(filter_on_time_stars(table(spark, "repo_events", events)))
    expected_df = trailing_top_history(counts_df, at("15:00"), hours=3, n=2)
    assert sorted(collect_rows(job.read())) == sorted(collect_rows(expected_df))
    assert set(collect_rows(job.recent.read().select("hour"))) == {
        (at("15:00"),),
        (at("16:00"),),
    }


def test_files_are_ingested_exactly_once_including_late_arrivals(spark, root, tmp_path):
    store = HourlyStore(spark, str(tmp_path / "store"))
    landing_dir = tmp_path / "landing"

    def run_ingest():
        query = start_ingest(
            store, str(landing_dir), f"{root}/checkpoint", availableNow=True
        )
        query.awaitTermination()
        return sorted(collect_rows(store.read()))

    write_hour_file(landing_dir, "2024-01-09-5", "a/a")
    write_hour_file(landing_dir, "latest", "stray/x")
    assert run_ingest() == [(at("05:00", 9), "a/a", 1)]

    def raise_timeout(*_):
        raise TimeoutError

    remove_last_checkpoint_commit(tmp_path)
    write_hour_file(landing_dir, "2024-01-01-0", "b/b")
    os.utime(landing_dir / "2024-01-01-0.json.gz", (1e9, 1e9))
    with mock.patch("starwake.sources.archive.check_in_place", raise_timeout):
        with pytest.raises(StreamingQueryException):
            run_ingest()
    assert run_ingest() == [(at("00:00"), "b/b", 1), (at("05:00", 9), "a/a", 1)]


def test_replaying_empty_table_returns_empty_result(spark, root):
    result_df = replay(
        FinalHourlyCounts(spark, root), table(spark, "repo_events", []), "received_at"
    )
    assert (result_df.columns, result_df.count()) == (["hour", "repo_name", "count"], 0)


def test_running_query_processes_new_files_on_arrival(spark, root, tmp_path):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    job = LiveHourlyCounts(spark, root)
    query = job.start(read_feed(spark, str(feed_dir), SCHEMAS["repo_events"]))
    try:
        for count in (1, 2):
            batch_df = table(spark, "repo_events", [star("a/a", 1, at("00:10"))])
            batch_df.coalesce(1).write.mode("append").parquet(str(feed_dir))
            query.processAllAvailable()
            assert collect_rows(LiveHourlyCounts(spark, root).read()) == [
                (at("00:00"), "a/a", count)
            ]
    finally:
        query.stop()
