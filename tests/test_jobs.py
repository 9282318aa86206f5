"""End-to-end tests for the scheduled jobs, using small directories of synthetic hourly files."""

from datetime import date

import pytest

from starwake.clock import Period, utc
from starwake.plans import daily
from starwake.plans.activity import ActivitySketches
from starwake.plans.hourly import get_hot_list_snapshots, run_hourly
from starwake.plans.ingest import backfill, ingest_folder, ingest_window
from starwake.plans.maintenance import reconcile
from starwake.plans.upserts import CorrectedCounts, MetadataTable
from starwake.sources.archive import FolderArchive
from starwake.sources.services import LookupService, ModelChain
from starwake.sources.store import HourlyStore
from tests.samples import (
    AS_OF,
    COUNTS,
    METADATA,
    NOT_FOUND_BODY,
    make_lookup_client,
    read_csv_lines,
    make_found_body,
    star,
    write_hour_file,
)
from tests.support import collect_rows, stopped_before_commit, table


def at(hour):
    return utc(f"2024-01-15T{hour:02}:00")


class SpyArchive(FolderArchive):
    """Archive that records which hours were requested."""

    requested = frozenset()

    def fetch(self, hours):
        self.requested |= set(hours)
        return super().fetch(hours)


@pytest.fixture
def folder(tmp_path):
    """Create an archive: hour 7 is corrupt, 8 has no stars, 9-10 are final, 11 provisional, 12 current."""
    archive_dir = tmp_path / "archive"
    write_hour_file(archive_dir, "2024-01-15-8")
    write_hour_file(archive_dir, "2024-01-15-9", "old/hit", "old/hit", "noslash")
    write_hour_file(archive_dir, "2024-01-15-10", "old/hit")
    write_hour_file(archive_dir, "2024-01-15-11", "new/comer", "new/comer")
    write_hour_file(archive_dir, "2024-01-15-12", "too/early")
    (archive_dir / "2024-01-15-7.json.gz").write_text("not gzip")
    return archive_dir


@pytest.fixture
def store(spark, tmp_path):
    return HourlyStore(spark, str(tmp_path / "store"))


def test_ingest_folder_stores_only_final_hours_with_stars(store, folder, caplog):
    report = ingest_folder(store, str(folder), AS_OF)
    assert (report.filled, report.empty) == ([at(9), at(10)], [at(8)])
    assert (list(report.unavailable), report.provisional) == ([at(7)], [at(11), at(12)])
    assert "2024-01-15-7.json.gz: damaged" in caplog.text

    manifest_before = store.table.manifest()
    assert ingest_folder(store, str(folder), AS_OF).kept == [at(9), at(10)]
    assert store.table.manifest() == manifest_before


def test_ingest_window_retries_missing_hours_and_skips_stored_hours(
    spark, store, folder
):
    counts_df, _ = ingest_window(
        store, FolderArchive(spark, str(folder)), AS_OF, hours=5
    )
    sources = set(collect_rows(counts_df.select("hour", "source")))
    assert sources == {
        (at(9), "ingested"),
        (at(10), "ingested"),
        (at(11), "provisional"),
    }

    write_hour_file(folder, "2024-01-15-10", "changed/file")
    write_hour_file(folder, "2024-01-15-7", "late/file")
    archive = SpyArchive(spark, str(folder))
    counts_df, _ = ingest_window(store, archive, AS_OF, hours=5)
    assert archive.requested == {at(7), at(8), at(11)}
    assert {
        (at(7), "late/file", 1, "ingested"),
        (at(10), "old/hit", 1, "stored"),
    } < set(collect_rows(counts_df))


def test_backfill_reports_status_for_every_hour(spark, store, folder):
    store.add(table(spark, "hourly_stars", [(at(10), "kept/x", 5)]))
    period = Period.between(at(6), at(12))
    report_df = backfill(store, FolderArchive(spark, str(folder)), period, AS_OF)
    assert collect_rows(report_df.orderBy("hour").drop("hour")) == [
        ("unavailable", 0, 0),
        ("unavailable", 0, 0),
        ("empty", 0, 0),
        ("filled", 2, 3),
        ("kept", 1, 5),
        ("provisional", 0, 0),
    ]


def test_reconcile_compares_only_stored_hours_with_valid_files(spark, folder):
    stored_df = table(
        spark, "hourly_stars", [(at(hour), "old/hit", 1) for hour in (7, 8, 9, 10)]
    )
    hours = Period.days_from("2024-01-15", 1).hours()
    assert sorted(
        collect_rows(reconcile(stored_df, FolderArchive(spark, str(folder)), hours))
    ) == [
        (at(8), "old/hit", 1, 0, -1, "only_stored"),
        (at(9), "noslash", 0, 1, 1, "only_archive"),
        (at(9), "old/hit", 1, 2, 1, "changed"),
    ]


def test_hourly_job_publishes_newest_repo_first(spark, store, folder, tmp_path):
    store.add(table(spark, "hourly_stars", [("2023-01-15T12:00", "expired/x", 1)]))
    responses = {
        "old/hit": make_found_body(stars=30),
        "new/comer": make_found_body("2024-01-14T08:00:00Z", 2),
    }
    service = LookupService(make_lookup_client(responses))
    output_dir = tmp_path / "output"
    models = ModelChain(
        {"only": lambda request: f' "{request["repo_name"]}",\nreally '}
    )
    hot_list_df = run_hourly(
        spark,
        AS_OF,
        str(folder),
        store.root,
        str(output_dir),
        service,
        models,
        summaries=1,
    )

    expected = [
        (1, 2, "new/comer", 2, utc("2024-01-14T08:00"), 2, None),
        (2, 1, "old/hit", 3, utc("2020-01-01"), 30, '"old/hit",\nreally'),
        (3, 3, "noslash", 1, None, None, None),
    ]
    assert collect_rows(hot_list_df) == expected
    assert store.hours() == [at(9), at(10)]
    published_df = get_hot_list_snapshots(spark, str(output_dir), True).read_published(
        str(output_dir / "site")
    )
    assert collect_rows(published_df) == [
        (date(2024, 1, 15), *row[2:]) for row in expected
    ]
    partition_dir = output_dir / "hot_list" / "snapshot_date=2024-01-15"
    assert read_csv_lines(partition_dir) == read_csv_lines(
        output_dir / "site" / "latest"
    )


def test_empty_hot_list_writes_no_output(spark, store, tmp_path):
    service = LookupService(make_lookup_client({}))
    output_dir = tmp_path / "output"
    hot_list_df = run_hourly(
        spark, AS_OF, str(tmp_path / "none"), store.root, str(output_dir), service
    )
    assert hot_list_df.isEmpty() and not output_dir.exists()


def test_daily_job_writes_four_boards_and_digest(spark, tmp_path):
    counts_df = table(spark, "hourly_stars", COUNTS)
    metadata_df = table(spark, "repo_metadata", METADATA)
    entries_df = daily.run_daily(counts_df, metadata_df, AS_OF, str(tmp_path))

    def read_board(board):
        return read_csv_lines(tmp_path / board / "snapshot_date=2024-01-15")

    assert read_board("yesterday_top") == ["repo_name,stars", "f/rise,21", "h/tie,21"]
    assert read_board("ghosts") == ["repo_name,stars", "b/gap,55", "g/edge,30"]
    assert read_board("acceleration") == [
        "repo_name,today_stars,avg7,accel",
        "d/new,20,0.0,20.0",
        "f/rise,40,3.0,10.0",
    ]
    assert read_board("fast_growing")[:3] == [
        "repo_name,streak_len,streak_stars,streak_start,streak_end",
        "a/steady,3,180,2024-01-10,2024-01-12",
        "b/gap,3,155,2024-01-02,2024-01-09",
    ]
    assert collect_rows(
        daily.write_digest(entries_df, AS_OF, str(tmp_path), size=1)
    ) == [
        ("acceleration", 1, "d/new", 20.0),
        ("fast_growing", 1, "a/steady", 180.0),
        ("ghosts", 1, "b/gap", 55.0),
        ("yesterday_top", 1, "f/rise", 21.0),
    ]


def test_cold_start_writes_headers_for_empty_boards(spark, folder, tmp_path):
    archive = FolderArchive(spark, str(folder))
    service = LookupService(make_lookup_client({}))
    store_dir = str(tmp_path / "store")
    output_dir = tmp_path / "output"
    assert daily.run_from_archive(
        spark, AS_OF, archive, service, store_dir, str(output_dir)
    ).isEmpty()
    assert HourlyStore(spark, store_dir).hours() == [at(9), at(10)]
    for board in daily.BOARD_SCHEMAS:
        (header,) = read_csv_lines(output_dir / board / "snapshot_date=2024-01-15")
        assert header.startswith("repo_name,")


def test_metadata_upsert_applies_only_newer_definitive_responses(spark, tmp_path):
    existing_rows = [
        (name, "2019-01-01", 5, "2024-01-10")
        for name in ("same", "stale", "failed", "gone")
    ]
    response_rows = [
        (1, "same", "2024-01-10", 200, NOT_FOUND_BODY),
        (2, "stale", "2024-01-09", 200, NOT_FOUND_BODY),
        (3, "failed", "2024-01-11", 500, make_found_body()),
        (4, "gone", "2024-01-11", 200, NOT_FOUND_BODY),
        (5, "fresh", "2024-01-01", 200, make_found_body(stars=9)),
        (6, "fresh", "2024-01-02", None, None),
    ]
    target = MetadataTable(spark, str(tmp_path))
    responses_df = table(spark, "lookup_replies", response_rows)
    target.load(table(spark, "repo_metadata", existing_rows))
    with stopped_before_commit(target.table):
        target.merge(responses_df)
    assert target.read().count() == len(existing_rows)

    target.merge(responses_df)
    assert sorted(
        collect_rows(target.read().select("repo_name", "current_star_count", "action"))
    ) == [
        ("failed", 5, "kept"),
        ("fresh", 9, "inserted"),
        ("gone", None, "updated"),
        ("same", 5, "kept"),
        ("stale", 5, "kept"),
    ]
    merged_rows = sorted(collect_rows(target.read().drop("action")))
    target.merge(responses_df)
    assert sorted(collect_rows(target.read().drop("action"))) == merged_rows


def test_merging_late_stars_is_idempotent(spark, tmp_path):
    events = [
        star("a/a", 1, "2024-01-15T09:30", "2024-01-15T10:59:59"),
        star("a/a", 1, "2024-01-15T09:30", "2024-01-15T11:00:00"),
        star("a/a", 1, "2024-01-15T09:30", "2024-01-23"),
        star("b/b", 1, "2024-01-15T10:30", "2024-01-24"),
    ]

    def load_and_merge(rows):
        counts = CorrectedCounts(spark, str(tmp_path))
        counts.load_on_time(table(spark, "repo_events", rows))
        counts.merge_late(table(spark, "repo_events", rows))
        return sorted(collect_rows(counts.read()))

    assert load_and_merge(events[:3]) == [(at(9), "a/a", 3, 2)]
    assert (
        load_and_merge(events)
        == load_and_merge(events)
        == [(at(9), "a/a", 3, 2), (at(10), "b/b", 1, 1)]
    )
    # Add stars received at the latest event's timestamp, in an earlier week, and on time.
    extended_events = [*events, events[3], events[1], events[0]]
    assert load_and_merge(extended_events) == [
        (at(9), "a/a", 5, 3),
        (at(10), "b/b", 2, 2),
    ]


def test_sketch_update_preserves_other_days(spark, tmp_path):
    sketches = ActivitySketches(spark, str(tmp_path))
    sketches.update(
        table(spark, "hourly_stars", [(at(1), "a", 1), ("2024-01-16", "a", 2)])
    )
    sketches.update(
        table(spark, "hourly_stars", [("2024-01-16", name, 2) for name in "ab"])
    )
    weekly_df = sketches.active_repos().filter("grain = 'week'")
    assert collect_rows(weekly_df) == [("week", date(2024, 1, 15), 5, 2)]
