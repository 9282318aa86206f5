"""Services that replay recorded responses to reproduce a past run without using API quota.

Responses are joined to the requests, so the log stays distributed regardless of its size. No
remote service is called, so concurrency is not limited.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, expr, max_by, struct, when

from starwake.sources.services import LookupService, ModelChain, Request

_NOT_FOUND_BODY = '{"data":{"repository":null}}'
_MAX_BROADCAST_NAMES = 100_000


def build_recorded_lookup_service(lookup_replies: DataFrame) -> LookupService:
    """Build a service that replays each repository's latest response, or "not found" if none."""

    def join_latest_reply(requests_df: DataFrame) -> DataFrame:
        latest_df = (
            _prefilter_log(lookup_replies, requests_df)
            .groupBy("repo_name")
            .agg(
                expr(
                    "max_by(struct(http_status, body), struct(fetched_at, reply_id)) AS reply"
                )
            )
        )
        return requests_df.join(latest_df, "repo_name", "left")

    return LookupService(
        _replay_lookup, max_concurrency=None, prepare=join_latest_reply
    )


def build_recorded_model_chain(
    model_replies: DataFrame, order: Sequence[str]
) -> ModelChain:
    """Build a chain whose models replay their latest call per repository, or fail if none."""

    def join_latest_replies(requests_df: DataFrame) -> DataFrame:
        latest_call_exprs = [
            max_by(
                struct("http_status", "content"),
                when(col("model_name") == name, col("call_id")),
            )
            for name in order
        ]
        by_repo = _prefilter_log(model_replies, requests_df).groupBy("repo_name")
        replies_df = by_repo.agg(array(*latest_call_exprs).alias("replies"))
        return requests_df.join(replies_df, "repo_name", "left")

    models = {
        name: partial(_replay_model_call, position)
        for position, name in enumerate(order)
    }
    return ModelChain(models, max_concurrency=None, prepare=join_latest_replies)


def _prefilter_log(log_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Filter the log to the requested repositories if there are few enough to broadcast."""
    if requests_df.limit(_MAX_BROADCAST_NAMES + 1).count() > _MAX_BROADCAST_NAMES:
        return log_df
    return log_df.join(broadcast(requests_df.select("repo_name")), "repo_name", "semi")


def _replay_lookup(request: Request) -> tuple[int, str | None]:
    reply = request["reply"]
    if reply is None:
        return 200, _NOT_FOUND_BODY
    if reply["http_status"] is None:
        raise ConnectionError("the logged request got no reply")
    return reply["http_status"], reply["body"]


def _replay_model_call(position: int, request: Request) -> str | None:
    reply = request["replies"] and request["replies"][position]
    if not reply or reply["http_status"] != 200:
        raise ConnectionError("the model has no successful logged call")
    return reply["content"]
