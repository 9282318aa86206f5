import csv
from datetime import date

import pytest

from starwake.session import configured
from starwake.sources.snapshots import SnapshotStore
from tests.samples import read_csv_lines
from tests.support import collect_rows, table

SCHEMA = "repo_name string, stars bigint"
DAY = date(2024, 1, 15)

# Synthetic names that CSV writers and readers often mishandle.
EDGE_CASE_STRINGS = [
    'a/notes, "draft"',
    " lead/and trail ",
    "pällwyn/星砂",
    "line\nbreak",
    "both\r\nkinds\rof break",
    "back\\slash\\",
    '"',
    '""',
    "#comment",
    "repo_name",
    "null",
    "",
    None,
]


@pytest.fixture
def snapshots(spark, tmp_path):
    return SnapshotStore(spark, str(tmp_path / "board"), SCHEMA)


def test_edge_case_strings_round_trip_through_write_and_publish(
    spark, snapshots, tmp_path
):
    rows = [(text, i) for i, text in enumerate(EDGE_CASE_STRINGS)]
    snapshots.write(table(spark, SCHEMA, rows).orderBy("stars"), DAY)
    snapshots.publish_latest(str(tmp_path))

    expected = [(DAY, *row) for row in rows]
    assert collect_rows(snapshots.read()) == expected
    assert collect_rows(snapshots.read_published(str(tmp_path))) == expected
    (part_path,) = (tmp_path / "latest").glob("*.csv")
    with part_path.open(newline="", encoding="utf-8") as csv_file:
        assert [name for name, _ in csv.reader(csv_file)][1:] == [
            name or "" for name in EDGE_CASE_STRINGS
        ]


def test_empty_snapshot_overwrites_partition_with_header_only(
    spark, snapshots, tmp_path
):
    df = table(spark, SCHEMA, [("a/a", 1)])
    snapshots.write(df, "2024-01-14")
    snapshots.write(df, DAY)
    snapshots.write(df.filter("stars > 1").orderBy("stars"), DAY)
    assert read_csv_lines(tmp_path / "board" / f"snapshot_date={DAY}") == [
        "repo_name,stars"
    ]
    assert collect_rows(snapshots.read()) == [(date(2024, 1, 14), "a/a", 1)]


def test_write_history_overwrites_only_matching_partitions(spark, snapshots):
    history_schema = f"snapshot_date date, {SCHEMA}"
    initial_rows = [(date(2024, 1, 14), "a/a", 1), (DAY, "b/b", 2)]
    snapshots.write_history(table(spark, history_schema, initial_rows), ["stars"])
    snapshots.write_history(table(spark, history_schema, [(DAY, "c/c", 3)]), ["stars"])
    assert sorted(collect_rows(snapshots.read())) == [initial_rows[0], (DAY, "c/c", 3)]


def test_publishes_latest_valid_date_regardless_of_write_order(
    spark, snapshots, tmp_path
):
    snapshots.write(table(spark, SCHEMA, [("new/est", 1)]), DAY)
    snapshots.write(table(spark, SCHEMA, [("be/lated", 2)]), "2024-01-02")
    (tmp_path / "board" / "snapshot_date=2024-01-16" / "_temporary").mkdir(parents=True)
    invalid_date_dir = tmp_path / "board" / "snapshot_date=2024-02-30"
    invalid_date_dir.mkdir()
    (invalid_date_dir / "part-00000.csv").write_text("repo_name,stars\n")
    assert snapshots.publish_latest(str(tmp_path)) == DAY
    assert collect_rows(snapshots.read_published(str(tmp_path))) == [
        (DAY, "new/est", 1)
    ]


def test_publishing_multi_file_snapshot_preserves_row_order(spark, snapshots, tmp_path):
    rows = [(f"r/{'x' * i}", i) for i in range(40)]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        snapshots.write(table(spark, SCHEMA, rows).repartition(3).orderBy("stars"), DAY)
    assert len(snapshots.read().inputFiles()) > 1
    snapshots.publish_latest(str(tmp_path))
    assert read_csv_lines(tmp_path / "latest")[1:] == [
        f"{name},{stars}" for name, stars in rows
    ]

    snapshots.write(table(spark, SCHEMA, rows[:1]), DAY)
    snapshots.publish_latest(str(tmp_path))
    assert collect_rows(snapshots.read()) == [(DAY, *rows[0])]
    assert collect_rows(snapshots.read_published(str(tmp_path))) == [(DAY, *rows[0])]


def test_failed_overwrite_preserves_existing_snapshot(spark, snapshots, tmp_path):
    snapshots.write(table(spark, SCHEMA, [("a/a", 1)]), DAY)
    failing_df = spark.range(1).selectExpr(
        "string(raise_error('stopped')) repo_name", "id stars"
    )
    with pytest.raises(Exception, match="stopped"):
        snapshots.write(failing_df, DAY)
    assert collect_rows(snapshots.read()) == [(DAY, "a/a", 1)]
    assert [entry.name for entry in (tmp_path / "board").iterdir()] == [
        f"snapshot_date={DAY}"
    ]


def test_unrelated_files_are_ignored_and_preserved(spark, snapshots, tmp_path):
    unrelated_paths = [
        tmp_path / "board" / f"snapshot_date={DAY}" / "a.csv",
        tmp_path / "latest" / "a.html",
    ]
    for path in unrelated_paths:
        path.parent.mkdir(parents=True)
        path.write_text("someone else's\nfile\n")
    snapshots.write(table(spark, SCHEMA, [("a/a", 1)]), DAY)
    snapshots.publish_latest(str(tmp_path))
    assert collect_rows(snapshots.read_published(str(tmp_path))) == [(DAY, "a/a", 1)]
    assert all(path.exists() for path in unrelated_paths)


def test_empty_store_publishes_nothing(snapshots, tmp_path):
    assert snapshots.publish_latest(str(tmp_path)) is None
    published_df = snapshots.read_published(str(tmp_path))
    assert (published_df.columns, published_df.count()) == (
        ["snapshot_date", "repo_name", "stars"],
        0,
    )
