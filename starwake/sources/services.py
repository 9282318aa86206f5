"""Call external services from the executors: metadata lookups and text models.

Clients are caller-supplied functions that take one request as a dict of column values. Each task
makes one call at a time, and requests run in waves of ``max_concurrency`` short tasks, which limits
the requests in flight. Responses are materialized before use, so later actions do not repeat the
calls; a retried task repeats only its own. Client errors never fail the job.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starwake.defaults import MAX_REQUESTS
from starwake.sources.scratch import materialize, create_scratch_folder

log = logging.getLogger(__name__)

Request = dict[str, Any]

REQUESTS_PER_TASK = 200


@dataclass(frozen=True)
class LookupService:
    """A repository metadata lookup service.

    ``client`` receives ``repo_name``, ``owner`` and ``name``, and returns the HTTP status and body.
    ``prepare`` may join additional columns to the requests for the client to use.
    """

    client: Callable[[Request], tuple[int, str | bytes | None]]
    max_concurrency: int | None = MAX_REQUESTS
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def ask(self, requests_df: DataFrame) -> DataFrame:
        """Return ``(repo_name, http_status, body)`` for each request.

        The status and body are null if the client raised an exception.
        """
        return _execute_requests(
            self.prepare(requests_df) if self.prepare else requests_df,
            partial(_look_up, self.client),
            "http_status int, body string",
            self.max_concurrency,
        )


@dataclass(frozen=True)
class ModelChain:
    """Text models keyed by name, in fallback order.

    Each model receives the request, usually ``repo_name`` and ``prompt``. Any text response counts
    as success, even an empty one; if a model raises or returns anything else, the next is tried.
    ``prepare`` may join additional columns to the requests for the models to use.
    """

    models: Mapping[str, Callable[[Request], str | None]]
    max_concurrency: int | None = MAX_REQUESTS
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def ask(self, requests_df: DataFrame) -> DataFrame:
        """Return ``(repo_name, content, used_model, attempts)`` for each request."""
        return _execute_requests(
            self.prepare(requests_df) if self.prepare else requests_df,
            partial(first_answer, dict(self.models)),
            "content string, used_model string, attempts int",
            self.max_concurrency,
        )


def get_fallback_order(preferred: str | None, defaults: Sequence[str]) -> list[str]:
    """Return the preferred model, if any, followed by the defaults, without duplicates."""
    return list(dict.fromkeys(filter(None, [preferred, *defaults])))


def first_answer(
    models: Mapping[str, Callable[[Request], str | None]], request: Request
) -> dict[str, Any]:
    """Call the models in order and return the first successful response."""
    for attempts, (name, model) in enumerate(models.items(), start=1):
        try:
            if (content := _validate_text(model(request))) is not None:
                return {"content": content, "used_model": name, "attempts": attempts}
        except Exception as error:
            log.info("model %s failed: %r", name, error)
    return {"content": None, "used_model": None, "attempts": len(models)}


def _look_up(client: Callable[[Request], tuple], request: Request) -> dict[str, Any]:
    try:
        status, body = client(request)
        return {"http_status": int(status), "body": _validate_text(body)}
    except Exception as error:
        log.info("lookup of %s failed: %r", request["repo_name"], error)
        return {"http_status": None, "body": None}


def _validate_text(value: str | bytes | None) -> str | None:
    """Validate a response as UTF-8 early, so invalid text fails one call rather than the task."""
    if value is None:
        return None
    return (value if isinstance(value, bytes) else value.encode()).decode()


def _execute_requests(
    requests_df: DataFrame,
    send_request: Callable[[Request], dict],
    reply_schema: str,
    max_concurrency: int | None,
) -> DataFrame:
    schema = StructType.fromDDL(f"repo_name string, {reply_schema}")
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            replies = [
                {"repo_name": row["repo_name"], **send_request(row)}
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(replies, arrow_schema)

    if max_concurrency is None:
        return materialize(requests_df.mapInArrow(process_batches, schema))
    materialized_df = materialize(requests_df)
    replies_uri = create_scratch_folder(requests_df.sparkSession, "replies").uri
    num_waves = ceil(materialized_df.count() / (max_concurrency * REQUESTS_PER_TASK))
    for wave in range(num_waves):
        wave_df = materialized_df.where(
            pmod(xxhash64("repo_name"), lit(num_waves)) == wave
        )
        replies_df = wave_df.repartition(max_concurrency).mapInArrow(
            process_batches, schema
        )
        replies_df.write.mode("append").parquet(replies_uri)
    return requests_df.sparkSession.read.schema(schema).parquet(replies_uri)
