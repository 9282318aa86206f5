"""Minimal HTTP clients for :mod:`starwake.sources.services`.

Clients are serialized to the executors with their tokens, so enable Spark's RPC encryption on a
shared network. Any other callable that takes a single request can be used instead.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any
from urllib.error import HTTPError
from urllib.request import Request as HttpRequest
from urllib.request import urlopen

from starwake.sources.services import Request

_LOOKUP_QUERY = """
query ($owner: String!, $name: String!) {
  repository(owner: $owner, name: $name) { createdAt stargazerCount }
}"""


@dataclass(frozen=True)
class JsonEndpoint:
    """An endpoint that accepts JSON POST requests, with an optional bearer token."""

    url: str
    token: str | None = field(default=None, repr=False)
    timeout_seconds: float = 30
    open_url: Callable[..., Any] = urlopen

    def post(self, payload: dict[str, Any]) -> tuple[int, bytes | None]:
        """POST the payload and return the response status and body. Network errors propagate."""
        request = HttpRequest(self.url, json.dumps(payload).encode())
        request.add_header("Content-Type", "application/json")
        if self.token:
            request.add_unredirected_header("Authorization", f"Bearer {self.token}")
        try:
            with self.open_url(request, timeout=self.timeout_seconds) as response:
                return response.status, response.read()
        except HTTPError as error:
            return error.code, None


def graphql_lookup(
    endpoint: JsonEndpoint,
) -> Callable[[Request], tuple[int, bytes | None]]:
    """Create a GraphQL client that looks up a repository's creation time and star count."""

    def fetch_metadata(request: Request) -> tuple[int, bytes | None]:
        variables = {"owner": request["owner"], "name": request["name"]}
        return endpoint.post({"query": _LOOKUP_QUERY, "variables": variables})

    return fetch_metadata


def chat_model(
    endpoint: JsonEndpoint, model: str, **settings: Any
) -> Callable[[Request], str]:
    """Create a chat completions client that adds ``settings`` (e.g. temperature) to requests."""

    def get_completion(request: Request) -> str:
        messages = [{"role": "user", "content": request["prompt"]}]
        if system_message := request.get("system_message"):
            messages.insert(0, {"role": "system", "content": system_message})
        status, body = endpoint.post({"model": model, "messages": messages, **settings})
        if status != 200:
            raise ConnectionError(f"status {status}")
        return json.loads(body)["choices"][0]["message"]["content"]

    return get_completion
