import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from starwake.operators.ranking import (
    order_by_score_desc,
    rank_all,
    top_n,
    top_n_per_group,
)
from starwake.operators.skew import GroupStat, with_group_stats
from starwake.session import configured
from tests.support import collect_rows, table

SCHEMA = "board string, repo_name string, stars bigint"
FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_RNG = random.Random(3)
ROWS = [(_RNG.choice("aaab"), f"r/{i}", _RNG.randrange(20)) for i in range(500)]
EXPECTED_RANKED_ROWS = [
    (board, rank, name, stars)
    for board, rows in groupby(
        sorted(ROWS, key=lambda r: (r[0], -r[2], r[1])), lambda r: r[0]
    )
    for rank, (_, name, stars) in enumerate(rows, start=1)
]


def test_names_sort_by_code_point(spark):
    names = ["b", "B", "b ", "é", "\uff5e", "\U0001f600"]
    top_df = top_n(
        table(spark, SCHEMA, [("a", name, 1) for name in names]),
        order_by_score_desc("stars"),
        10,
    )
    assert collect_rows(top_df.select("repo_name")) == sorted(zip(names))


@pytest.mark.parametrize("group_limit", ["1000", "5"])
def test_top_n_per_group_matches_with_and_without_salting(spark, group_limit):
    with configured(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": group_limit}
    ):
        top_df = top_n_per_group(
            table(spark, SCHEMA, ROWS), ["board"], order_by_score_desc("stars"), 30
        )
        assert sorted(collect_rows(top_df)) == [
            row for row in EXPECTED_RANKED_ROWS if row[1] <= 30
        ]


def test_ranks_are_consecutive_across_partitions(spark):
    with configured(spark, FORCE_SHUFFLE_CONF):
        ranked_df = rank_all(
            table(spark, SCHEMA, ROWS).repartition(3),
            "board",
            order_by_score_desc("stars"),
        )
    assert sorted(collect_rows(ranked_df)) == EXPECTED_RANKED_ROWS


def test_group_stats_keep_skewed_key_spread_across_partitions(spark):
    skewed_df = spark.range(3000).selectExpr(
        "if(id < 2000, 0, id) AS key", "id % 500 AS value"
    )
    with configured(
        spark, {**FORCE_SHUFFLE_CONF, "spark.sql.shuffle.partitions": "16"}
    ):
        stats_df = with_group_stats(
            skewed_df,
            ["key"],
            "value",
            size=GroupStat(count("*")),
            kinds=GroupStat(count_distinct("value")),
            greatest=GroupStat(F.max("value"), F.max),
        )
        rows = collect_rows(
            stats_df.withColumn("task", spark_partition_id()).drop("value")
        )
    hot_key_rows = [row for row in rows if row[0] == 0]
    assert (len(rows), {row[1:4] for row in hot_key_rows}) == (3000, {(2000, 500, 499)})
    assert len({row[4] for row in hot_key_rows}) >= 6
