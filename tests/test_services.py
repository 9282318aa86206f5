"""Tests for lookups and summaries. All replies, prompts and tokens are synthetic test data."""

import io
import json
import os
import time
from collections import Counter
from urllib.error import HTTPError

import pytest
from pyspark import TaskContext

from starwake.clock import utc
from starwake.operators.metadata import look_up, parse_replies
from starwake.operators.summaries import annotate_top, summarize
from starwake.sources import recorded, services
from starwake.sources.clients import JsonEndpoint, chat_model, graphql_lookup
from starwake.sources.services import (
    LookupService,
    ModelChain,
    get_fallback_order,
    first_answer,
)
from tests.samples import NOT_FOUND_BODY, make_found_body
from tests.support import collect_rows, table

CREATED_AT = utc("2020-01-01")


def names(spark, *repo_names):
    return table(spark, "repo_name string", zip(repo_names))


def test_parse_replies_classifies_status_and_casts_fields(spark):
    cases = {
        (200, make_found_body()): ("found", CREATED_AT, 1),
        (200, make_found_body("2020-01-01T02:00:00+02:00", 0)): (
            "found",
            CREATED_AT,
            0,
        ),
        (200, make_found_body("2020-02-30T00:00:00Z", "5")): ("found", None, None),
        (200, make_found_body(None, 5.5)): ("found", None, None),
        (200, make_found_body(2020, True)): ("found", None, None),
        (200, '{"data":{"repository":{}}}'): ("found", None, None),
        (200, NOT_FOUND_BODY): ("not_found", None, None),
        (200, '{"data":{}}'): ("not_found", None, None),
        (200, '{"data":{"repository":[]}}'): ("not_found", None, None),
        (200, '{"data":null}'): ("error", None, None),
        (200, '{"data":"{}"}'): ("error", None, None),
        (200, make_found_body()[:-1]): ("error", None, None),
        (200, make_found_body() + "x"): ("error", None, None),
        (200, None): ("error", None, None),
        (500, make_found_body()): ("error", None, None),
        (None, make_found_body()): ("error", None, None),
    }
    replies_df = table(spark, "http_status int, body string", cases)
    assert collect_rows(parse_replies(replies_df)) == list(cases.values())


def test_lookup_requests_each_valid_name_once(spark, tmp_path):
    call_log_path = tmp_path / "calls"
    found_body = make_found_body()
    not_found_body = NOT_FOUND_BODY

    def client(request):
        with call_log_path.open("a") as log:
            log.write(f"{request['owner']}|{request['name']}\n")
        if request["owner"] == "down":
            raise TimeoutError
        return 200, found_body if request["owner"] == "a" else not_found_body

    repos_df = names(spark, "a/b/c", "a/b/c", "noslash", "un/known", "down/x")
    result_df = look_up(repos_df, LookupService(client))
    assert result_df.count() == 4
    assert sorted(collect_rows(result_df)) == [
        ("a/b/c", "a", "b/c", "found", CREATED_AT, 1),
        ("down/x", "down", "x", "error", None, None),
        ("noslash", None, None, "invalid", None, None),
        ("un/known", "un", "known", "not_found", None, None),
    ]
    assert sorted(call_log_path.read_text().split()) == ["a|b/c", "down|x", "un|known"]


def test_lookup_respects_max_concurrency(spark, tmp_path):
    def client(request):
        marker = tmp_path / request["name"]
        marker.touch()
        time.sleep(0.02)
        in_flight = len(os.listdir(tmp_path))
        marker.unlink()
        return 200, json.dumps({"data": {"repository": {"stargazerCount": in_flight}}})

    repos_df = names(spark, *(f"a/{i}" for i in range(60)))
    result_df = look_up(repos_df, LookupService(client, max_concurrency=2))
    assert {
        count for (count,) in collect_rows(result_df.select("current_star_count"))
    } <= {1, 2}


def test_requests_per_task_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(services, "REQUESTS_PER_TASK", 10)
    service = LookupService(
        lambda _: (TaskContext.get().taskAttemptId(), None), max_concurrency=2
    )
    replies = collect_rows(service.ask(names(spark, *(f"a/{i}" for i in range(100)))))
    assert len({name for name, *_ in replies}) == len(replies) == 100
    assert max(Counter(task_id for _, task_id, _ in replies).values()) <= 20


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_recorded_lookup_returns_latest_reply(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(recorded, "_MAX_BROADCAST_NAMES", broadcast_limit)
    log = [
        (1, "a/failed", "2024-01-02", None, None),
        (2, "a/failed", "2024-01-01", 200, make_found_body()),
        (3, "b/retried", "2024-01-01", 200, NOT_FOUND_BODY),
        (4, "b/retried", "2024-01-01", 200, make_found_body()),
    ]
    service = recorded.build_recorded_lookup_service(
        table(spark, "lookup_replies", log)
    )
    result_df = look_up(names(spark, "a/failed", "b/retried", "c/never"), service)
    statuses = collect_rows(result_df.orderBy("repo_name").select("lookup_status"))
    assert statuses == [("error",), ("found",), ("not_found",)]


def test_fallback_order_puts_preferred_model_first_without_duplicates():
    assert get_fallback_order("b", ["a", "b", "c"]) == ["b", "a", "c"]
    assert get_fallback_order(None, ["a"]) == ["a"]


def test_fallback_stops_at_first_valid_reply():
    called_models = []

    def make_model(name, reply):
        return lambda _: called_models.append(name) or reply

    replies = {
        "none": None,
        "number": 5,
        "broken": "\ud800",
        "empty": "",
        "spare": "text",
    }
    result = first_answer(
        {name: make_model(name, reply) for name, reply in replies.items()}, {}
    )
    assert result == {"content": "", "used_model": "empty", "attempts": 4}
    assert "spare" not in called_models


def test_model_errors_trigger_fallback_without_failing_job(spark):
    models = {
        "first": lambda _: 1 / 0,
        "second": lambda r: {"a/a": " ok\n"}[r["repo_name"]],
    }
    summaries_df = summarize(names(spark, "a/a", "b/b"), ModelChain(models))
    assert sorted(collect_rows(summaries_df)) == [
        ("a/a", "ok", "second", 2),
        ("b/b", None, None, 2),
    ]


def test_repo_with_missing_metadata_counts_toward_top_limit(spark):
    leaderboard_df = table(
        spark,
        "rank int, repo_name string, star_count int, created_at timestamp, current_star_count int",
        [
            (1, "a/a", 9, CREATED_AT, None),
            (2, "b/b", 8, CREATED_AT, 80),
            (3, "c/c", 7, CREATED_AT, 70),
        ],
    )
    echo_chain = ModelChain({"echo": lambda request: request["prompt"]})
    annotated_df = annotate_top(
        leaderboard_df, echo_chain, "{repo_name} {star_count} {created_at}", top=2
    )
    assert collect_rows(annotated_df.orderBy("rank").select("ai_summary")) == [
        (None,),
        ("b/b 8 2020-01-01T00:00:00Z",),
        (None,),
    ]


def create_stub_endpoint(status, body, sent_requests):
    def open_url(request, timeout):
        sent_requests.append(request)
        if status != 200:
            raise HTTPError(request.full_url, status, "refused", None, None)
        response = io.BytesIO(body.encode())
        response.status = status
        return response

    return JsonEndpoint("https://service.example", "made-up-token", open_url=open_url)


def test_graphql_client_sends_names_as_variables():
    sent_requests = []
    request = {"owner": 'a"', "name": "b"}
    endpoint = create_stub_endpoint(200, make_found_body(), sent_requests)
    assert graphql_lookup(endpoint)(request) == (200, make_found_body().encode())
    assert json.loads(sent_requests[0].data)["variables"] == request
    assert sent_requests[0].get_header("Authorization") == "Bearer made-up-token"
    assert "made-up-token" not in repr(endpoint)
    assert graphql_lookup(create_stub_endpoint(403, "", sent_requests))(request) == (
        403,
        None,
    )


def test_chat_client_returns_content_or_raises_on_http_error():
    sent_requests = []
    body = json.dumps({"choices": [{"message": {"content": "fine"}}]})
    model = chat_model(
        create_stub_endpoint(200, body, sent_requests), "alder", temperature=0
    )
    assert model({"prompt": "Sum up"}) == "fine"
    assert json.loads(sent_requests[0].data) == {
        "model": "alder",
        "messages": [{"role": "user", "content": "Sum up"}],
        "temperature": 0,
    }
    model({"prompt": "Sum up", "system_message": "Be brief"})
    assert json.loads(sent_requests[1].data)["messages"][0] == {
        "role": "system",
        "content": "Be brief",
    }
    with pytest.raises(ConnectionError):
        chat_model(create_stub_endpoint(429, "", sent_requests), "alder")(
            {"prompt": "Sum up"}
        )
