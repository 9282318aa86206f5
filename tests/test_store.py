from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starwake.clock import Period, utc
from starwake.operators.coverage import calendar_hours
from starwake.operators.leaderboards import top_n_on_day
from starwake.plans import maintenance, rekey
from starwake.sources.flat_cache import read_cache_folder, scan_cache
from starwake.sources.sql_view import CountsView
from starwake.sources.store import HourlyStore
from tests.support import get_physical_plan, collect_rows, stopped_before_commit, table

# Three consecutive weeks: two hours in week 1, the first hour of week 2, and one hour in week 3.
ROWS = [
    (utc("2024-01-01T05:00"), "a/a", 1),
    (utc("2024-01-01T05:00"), "b/b", 2),
    (utc("2024-01-07T23:00"), "a/a", 3),
    (utc("2024-01-08T00:00"), "a/a", 4),
    (utc("2024-01-15T01:00"), "a/a", 5),
]
HOURS = sorted({hour for hour, _, _ in ROWS})


def create_populated_store(spark, root, unit="hour"):
    store = HourlyStore(spark, str(root))
    assert store.add(table(spark, "hourly_stars", ROWS), unit=unit) == HOURS
    return store


def content(store):
    return sorted(collect_rows(store.read()))


@pytest.fixture
def store(spark, tmp_path):
    return create_populated_store(spark, tmp_path / "store")


def test_writes_one_zstd_file_per_hour(store):
    (path,) = store.read(Period.between("2024-01-07T23:00", "2024-01-08")).inputFiles()
    metadata = pq.read_metadata(path.removeprefix("file://"))
    assert (metadata.num_rows, metadata.row_group(0).column(0).compression) == (
        1,
        "ZSTD",
    )


@pytest.mark.parametrize("unit", ["hour", "day"])
def test_add_skips_rows_for_existing_hours(spark, store, unit):
    new_row = (utc("2024-01-01T06:00"), "c/c", 9)
    incoming_df = table(spark, "hourly_stars", [(HOURS[0], "c/c", 9), new_row])
    assert store.add(incoming_df, unit=unit) == [new_row[0]]
    assert content(store) == sorted([*ROWS, new_row])


def test_uncommitted_write_is_not_visible(spark, store):
    with stopped_before_commit(store.table):
        store.add(table(spark, "hourly_stars", [("2024-02-01", "c/c", 1)]))
    assert (store.hours(), content(store)) == (HOURS, ROWS)


def test_replaces_single_hour_within_monthly_partition(spark, tmp_path):
    store = create_populated_store(spark, tmp_path, "month")
    store.replace(table(spark, "hourly_stars", [(HOURS[0], "c/c", 9)]))
    assert content(store) == [(HOURS[0], "c/c", 9), *ROWS[2:]]


def test_hour_expires_strictly_after_retention_period(store):
    assert maintenance.find_expired_hours(store, "2024-12-31T05:00:00") == []
    assert maintenance.find_expired_hours(store, "2024-12-31T05:00:01") == HOURS[:1]
    assert store.hours() == HOURS


@pytest.mark.parametrize("unit", ["hour", "week"])
def test_remove_hours_deletes_only_specified_hours(spark, tmp_path, unit):
    store = create_populated_store(spark, tmp_path, unit)
    unrelated_path = tmp_path / "data" / "notes.parquet"
    unrelated_path.write_text("not an hour")
    report_df = maintenance.remove_hours(
        store, maintenance.find_expired_hours(store, "2025-01-02")
    )
    assert sorted(collect_rows(report_df))[:2] == [
        (HOURS[0], True, 2, 3, 0),
        (HOURS[1], False, 1, 3, 1),
    ]
    assert content(store) == ROWS[2:]
    assert maintenance.find_expired_hours(store, "2025-01-02") == []
    assert unrelated_path.exists()
    on_disk_df = spark.read.parquet(*map(str, tmp_path.glob("data/*/*/*.parquet")))
    assert on_disk_df.count() == len(ROWS[2:])


def test_compaction_preserves_rows_and_is_idempotent(store):
    partitions_df = maintenance.compact_old_weeks(store, "2024-01-22")
    assert collect_rows(partitions_df.orderBy("unit_start")) == [
        ("week", utc("2024-01-01"), 2, 3, 6),
        ("week", utc("2024-01-08"), 1, 1, 4),
        ("hour", HOURS[3], 1, 1, 5),
    ]
    assert (content(store), len(store.read().inputFiles())) == (ROWS, 3)
    assert store.compact("2024-01-15") == []


def test_interrupted_compaction_can_be_retried(store):
    with stopped_before_commit(store.table):
        store.compact("2024-01-15")
    assert content(store) == ROWS
    assert len(store.compact("2024-01-15")) == 2
    assert content(store) == ROWS


def test_compaction_merges_backfilled_hour_into_weekly_partition(spark, store):
    store.compact("2024-01-15")
    late_row = (utc("2024-01-03T03:00"), "c/c", 9)
    store.add(table(spark, "hourly_stars", [late_row]))
    assert store.compact("2024-01-15") == [utc("2024-01-01")]
    assert (content(store), len(store.read().inputFiles())) == (
        sorted([*ROWS, late_row]),
        3,
    )


def test_view_changes_only_when_refreshed(spark, store):
    view = CountsView(store)
    statement = "SELECT sum(count) FROM hourly_counts WHERE repo_name = :name"
    pre_refresh_df = view.sql(statement, name="b/b")
    store.add(table(spark, "hourly_stars", [("2024-02-01", "b/b", 10)]))
    assert collect_rows(view.sql(statement, name="b/b")) == [(2,)]
    view.refresh()
    assert collect_rows(view.sql(statement, name="b/b")) == [(12,)]
    assert collect_rows(view.sql(statement, name="' OR ''='")) == [(None,)]
    assert collect_rows(pre_refresh_df) == [(2,)]


def test_flat_cache_import_backfills_only_missing_hours(spark, store, tmp_path):
    cache_dir = tmp_path / "cache"
    cache_dir.mkdir()
    for name in ("2024-01-01-5", "2024-01-01-6", "2024-01-01-06", "2024-02-30-1"):
        pq.write_table(
            pa.table({"repo_name": ["c/c"], "count": [4]}),
            cache_dir / f"{name}.parquet",
        )
    (cache_dir / "notes.parquet").write_text("not Parquet")
    cache_df = read_cache_folder(spark, str(cache_dir))

    merged_df = maintenance.import_flat_cache(store, cache_df, "2024-03-01")
    imported_rows = collect_rows(merged_df.filter("source = 'imported'").drop("source"))
    assert imported_rows == [(utc("2024-01-01T06:00"), "c/c", 8)]
    rerun_df = maintenance.import_flat_cache(store, cache_df, "2024-03-01")
    assert sorted(collect_rows(rerun_df)) == sorted(
        (*row, "stored") for row in ROWS + imported_rows
    )


def test_every_skipped_cache_file_is_reported(spark, caplog, tmp_path):
    paths = [r"D:\x\2024-01-01-5.parquet", "/2024-01-01-5.parquet/junk"]
    paths += [f"2024-01-01-{hour}.parquet" for hour in range(24, 73)]
    scan = scan_cache(table(spark, "cache_rows", [(path, "a/a", 1) for path in paths]))
    assert collect_rows(scan.counts) == [ROWS[0]]
    assert sorted(collect_rows(scan.report_skipped(str(tmp_path)))) == [
        (path, 1) for path in paths[1:]
    ]
    assert "50 files" in caplog.text and str(tmp_path) in caplog.text


@pytest.mark.parametrize(
    "day, stars", [("2024-01-07", 3), ("2024-01-15", 5), ("2024-01-16", 6)]
)
def test_single_day_query_prunes_other_partitions(spark, store, day, stars):
    store.compact("2024-01-15")
    store.add(table(spark, "hourly_stars", [("2024-01-16", "a/a", 6)]))
    period = Period.days_from(day, 1)
    view = CountsView(store)
    # Corrupt all files outside the period so the query fails if it reads any of them.
    for path in set(store.read().inputFiles()) - set(store.read(period).inputFiles()):
        Path.from_uri(path).write_text("not Parquet")

    leaderboard_df = top_n_on_day(store.read(), day)
    assert collect_rows(leaderboard_df) == [(1, "a/a", stars)]
    assert "PartitionFilters: []" not in get_physical_plan(leaderboard_df)
    statement = (
        "SELECT sum(count) FROM hourly_counts WHERE hour >= :since AND hour < :until"
    )
    assert collect_rows(view.sql(statement, **vars(period))) == [(stars,)]


def test_maintenance_purges_within_partitions_and_is_idempotent_after_failure(
    spark, store
):
    store.compact("2024-01-08")
    with mock.patch.object(store, "compact", side_effect=OSError), pytest.raises(
        OSError
    ):
        maintenance.run_maintenance(store, "2024-01-22", keep_days=20)
    for _ in range(2):
        retired_paths = maintenance.run_maintenance(
            HourlyStore(spark, store.root), "2024-01-22", keep_days=20
        )
        assert collect_rows(
            maintenance.describe_partitions(store).orderBy("unit_start")
        ) == [
            ("week", utc("2024-01-01"), 1, 1, 3),
            ("week", utc("2024-01-08"), 1, 1, 4),
            ("hour", HOURS[3], 1, 1, 5),
        ]
    assert Path(store.root, "retired.txt").read_text().split() == retired_paths
    assert sum("manifests" in path for path in retired_paths) == 3


def test_compacted_year_has_small_manifest(spark, tmp_path):
    hours_df = calendar_hours(spark, Period.days_from("2024-01-01", 364))
    store = HourlyStore(spark, str(tmp_path))
    store.add(
        hours_df.selectExpr("hour", "'a/a' AS repo_name", "1 AS count"), unit="week"
    )
    assert len(HourlyStore(spark, str(tmp_path)).hours()) == 364 * 24
    assert next(tmp_path.glob("manifests/*.json")).stat().st_size < 6_000


def test_rekeying_handles_repo_renames_and_name_reuse(spark, tmp_path):
    def at(time_str):
        return utc(f"2024-01-01T{time_str}")

    observations = [
        (5, 1, "old", "01:30"),
        (6, 1, "new", "02:10"),
        (8, 2, "old", "03:00"),
    ]
    observations += [
        (7, 3, "old", "03:00"),
        (9, None, "unseen", "01:00"),
        (9, 1, "", "09:00"),
    ]
    events = [
        (event_id, None, repo_id, name, None, at(t), at("12:00"))
        for event_id, repo_id, name, t in observations
    ]
    counts = [(at("00:00"), "old", 1), (at("02:00"), "new", 2), (at("02:00"), "old", 4)]
    counts += [(at("03:00"), "old", 8), (at("03:00"), "unseen", 16)]
    counts_df = table(spark, "hourly_stars", counts)
    events_df = table(spark, "repo_events", events * 2)
    assert sorted(collect_rows(rekey.migrate(counts_df, events_df, str(tmp_path)))) == [
        (*counts[0], 1, "assumed", "new", 1),
        (*counts[1], 1, "seen", "new", 7),
        (*counts[2], 1, "seen", "new", 7),
        (*counts[3], 2, "seen", "old", 8),
        (*counts[4], None, "unknown", None, None),
    ]
