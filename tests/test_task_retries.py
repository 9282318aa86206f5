"""Retries after a mid-task failure, such as executor loss, must not affect the results."""

import io
import os

from pyspark import TaskContext

from starwake.clock import utc
from starwake.operators.metadata import look_up
from starwake.sources.archive import RemoteArchive
from starwake.sources.services import LookupService
from starwake.sources.store import HourlyStore
from tests.samples import make_found_body, gzip_lines, make_star_line
from tests.support import collect_rows


def test_retried_write_stores_each_row_exactly_once(spark, tmp_path):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("the task is lost")

    counts_df = spark.range(50_000, numPartitions=2).selectExpr(
        "timestamp_seconds(id % 3 * 3600) AS hour",
        "string(id) AS repo_name",
        "1L AS count",
    )
    store = HourlyStore(spark, str(tmp_path))
    store.add(counts_df.mapInArrow(fail_first_attempt, counts_df.schema), unit="month")
    assert store.read().count() == store.read().distinct().count() == 50_000


def test_partial_download_is_retried_after_worker_crash(spark):
    content = gzip_lines([make_star_line("a/a")])

    class CrashingResponse(io.BytesIO):
        def read(self, size):
            if self.tell() and TaskContext.get().attemptNumber() == 0:
                os._exit(1)
            return super().read(10)

    archive = RemoteArchive(
        spark, "https://a.example", open_url=lambda _: CrashingResponse(content)
    )
    lines_df, errors = archive.fetch([utc("2024-01-01")])
    assert (collect_rows(lines_df), errors) == (
        [(utc("2024-01-01"), make_star_line("a/a"))],
        {},
    )


def test_lookups_are_retried_after_worker_crash(spark):
    body = make_found_body()

    def crashing_client(request):
        if request["name"] == "7" and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        return 200, body

    repos_df = spark.range(20).selectExpr("concat('a/', id) AS repo_name")
    by_status = look_up(
        repos_df, LookupService(crashing_client, max_concurrency=2)
    ).groupBy("lookup_status")
    assert collect_rows(by_status.count()) == [("found", 20)]
