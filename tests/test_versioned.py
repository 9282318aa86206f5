import shutil
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starwake.sources.versioned import Batch, VersionedTable
from tests.support import collect_rows, stopped_before_commit, table

SCHEMA = "key string, value bigint"


@pytest.fixture
def target(spark, tmp_path):
    seeded_table = VersionedTable(spark, str(tmp_path), SCHEMA, part_key=col("key"))
    seeded_table.append(table(spark, SCHEMA, [("a", 1), ("b", 2)]))
    return seeded_table


def test_unwritten_table_is_empty(spark, tmp_path):
    df = VersionedTable(spark, str(tmp_path / "nowhere"), SCHEMA).read()
    assert df.dtypes == [("key", "string"), ("value", "bigint")]
    assert df.isEmpty()


def test_table_can_be_overwritten_from_its_own_snapshot(target):
    snapshot_df = target.read()
    target.overwrite(snapshot_df.filter("key = 'a'").withColumn("value", lit(7)))
    assert collect_rows(target.read()) == [("a", 7)]
    assert snapshot_df.count() == 2


def test_merge_rewrites_only_affected_partitions(spark, target):
    unaffected_files = target.read(["b"]).inputFiles()
    assert target.merge(table(spark, SCHEMA, [("a", 5)]), DataFrame.unionByName) == [
        "a"
    ]
    assert sorted(collect_rows(target.read())) == [("a", 1), ("a", 5), ("b", 2)]
    assert target.read(["b"]).inputFiles() == unaffected_files


def test_append_is_idempotent_per_batch(spark, target):
    df = table(spark, SCHEMA, [("c", 3)])
    for batch in (
        Batch("one", 0),
        Batch("one", 1),
        Batch("one", 0),
        Batch("two"),
        Batch("two"),
    ):
        target.append(df, batch)
    assert target.read(["c"]).count() == 3


def test_interrupted_write_preserves_previous_version(spark, target):
    with stopped_before_commit(target):
        target.overwrite(table(spark, SCHEMA, [("c", 3)]))
    assert sorted(collect_rows(target.read())) == [("a", 1), ("b", 2)]


def test_commit_with_stale_manifest_is_rejected(spark, target):
    stale_manifest = target.manifest()
    target.append(table(spark, SCHEMA, [("c", 3)]))
    with pytest.raises(FileExistsError):
        target.commit(stale_manifest, {})
    assert target.keys() == {"a", "b", "c"}


def test_sweep_deletes_only_files_written_by_current_run(spark, target, tmp_path):
    (tmp_path / "data" / "notes" / "part=x").mkdir(parents=True)
    second_writer = VersionedTable(spark, str(tmp_path), SCHEMA, part_key=col("key"))
    second_writer.overwrite(table(spark, SCHEMA, [("c", 3)]))
    second_writer.overwrite(table(spark, SCHEMA, [("d", 4)]))
    second_writer.sweep(keep_versions=1)
    assert len(list(tmp_path.glob("data/*/part=c"))) == 1
    second_writer.sweep()
    assert sorted(part.name[5:] for part in tmp_path.glob("data/*/part=*")) == list(
        "abdx"
    )
    assert sorted(int(path.stem) for path in tmp_path.glob("manifests/*.json")) == [
        1,
        3,
    ]
    assert collect_rows(second_writer.read()) == [("d", 4)]


def test_deleting_retired_paths_leaves_table_intact(spark, target, tmp_path):
    (tmp_path / "data" / "notes").mkdir()
    stale_manifest = target.manifest()
    second_writer = VersionedTable(spark, str(tmp_path), SCHEMA, col("key"))
    for value in (3, 4):
        second_writer.replace(table(spark, SCHEMA, [("a", value)]), ["a"])
    with stopped_before_commit(second_writer):
        second_writer.append(table(spark, SCHEMA, [("c", 5)]))

    for path in map(Path.from_uri, second_writer.retired()):
        shutil.rmtree(path) if path.is_dir() else path.unlink()
    assert sorted(part.name for part in tmp_path.glob("data/*/part=*")) == [
        "part=a",
        "part=b",
    ]
    assert len(list(tmp_path.glob("manifests/*.json"))) == 1
    assert (tmp_path / "data" / "notes").exists()
    assert sorted(collect_rows(target.read())) == [("a", 4), ("b", 2)]
    with pytest.raises(FileExistsError):
        target.commit(stale_manifest, {})


def test_compaction_limits_part_count_and_preserves_rows_and_batches(spark, target):
    for batch_id in range(6):
        target.append(
            table(spark, SCHEMA, [("a", 10 + batch_id)]), Batch("feed", batch_id)
        )
        target.fold_parts(most=3)
        assert len(target.part_sizes("a")) <= 3
    assert sorted(value for _, value in collect_rows(target.read())) == [
        1,
        2,
        *range(10, 16),
    ]
    assert target.manifest().includes(Batch("feed", 5))
