from unittest import mock

import pytest

from starwake.session import configured
from starwake.sources import scratch
from starwake.sources.files import Folder
from starwake.sources.scratch import (
    broadcast_if_small,
    frees_scratch,
    materialize,
    create_scratch_folder,
)
from tests.support import get_physical_plan


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path):
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "anything")


def test_frees_scratch_deletes_only_its_own_unreferenced_tables(spark):
    tables = {"given": materialize(spark.range(3))}

    @frees_scratch
    def inner():
        tables["inner step"] = materialize(tables["given"])
        tables["inner result"] = materialize(tables["inner step"])
        return tables["inner result"]

    @frees_scratch
    def outer():
        tables["result"] = materialize(inner())
        return tables["result"].filter("id > 0")

    assert outer().count() == 2
    remaining = [
        name
        for name, df in tables.items()
        if Folder(spark, df.inputFiles()[0]).exists()
    ]
    assert remaining == ["given", "result"]


def test_broadcast_if_small_respects_row_threshold(spark, monkeypatch):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 3)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for row_count, expect_broadcast in [(3, True), (4, False)]:
            joined_df = spark.range(9).join(
                broadcast_if_small(spark.range(row_count)), "id"
            )
            assert (
                "BroadcastHashJoin" in get_physical_plan(joined_df)
            ) == expect_broadcast
