"""Small synthetic inputs shared across test modules."""

from __future__ import annotations

import gzip
import json
from pathlib import Path

from starwake.sources.services import Request

# This date is a Monday.
AS_OF = "2024-01-15T12:30"

# Star counts by repository name, as (day of January 2024, hour, count).
_STARS = {
    "a/steady": [(10, 0, 50), (11, 0, 30), (11, 23, 30), (12, 5, 70)],
    "b/gap": [(2, 0, 50), (5, 0, 50), (9, 0, 55)],
    "c/broken": [(10, 0, 60), (11, 0, 49), (12, 0, 60), (13, 0, 60)],
    "d/new": [(15, 3, 20)],
    "e/low": [(15, 3, 19)],
    "f/rise": [(14, 23, 21), (15, 0, 40)],
    "g/edge": [(8, 12, 100), (8, 13, 30)],
    "h/tie": [(14, 11, 1), (14, 12, 20)],
    "i/twice": [
        (1, 0, 50),
        (2, 0, 50),
        (3, 0, 50),
        (4, 0, 1),
        (5, 0, 51),
        (6, 0, 51),
        (7, 0, 51),
    ],
}
COUNTS = [
    (f"2024-01-{day:02}T{hour:02}:00", name, count)
    for name, entries in _STARS.items()
    for day, hour, count in entries
]
METADATA = [
    ("a/steady", "2020-01-01", 900, AS_OF),
    ("b/gap", None, 7, AS_OF),
    ("c/broken", "2021-01-01", 400, AS_OF),
    ("f/rise", "2024-01-14T20:45", 122, AS_OF),
    ("h/tie", "2024-01-01", 0, AS_OF),
    ("G/EDGE", "2019-01-01", 5, AS_OF),
]


def make_star_line(repo_name: str, event_type: str = "WatchEvent") -> str:
    """Build a JSON archive line with only the fields needed to count events."""
    return json.dumps({"type": event_type, "repo": {"name": repo_name}})


def gzip_lines(lines: list[str]) -> bytes:
    """Compress lines into the newline-delimited gzip format of an hourly archive file."""
    return gzip.compress("".join(f"{line}\n" for line in lines).encode())


def write_hour_file(archive_dir: Path, hour: str, *repo_names: str) -> None:
    """Write ``<hour>.json.gz`` with one star event per repository name."""
    archive_dir.mkdir(parents=True, exist_ok=True)
    (archive_dir / f"{hour}.json.gz").write_bytes(
        gzip_lines([make_star_line(name) for name in repo_names])
    )


def star(
    repo_name,
    actor_id,
    created_at,
    received_at=None,
    event_id=0,
    event_type="WatchEvent",
):
    """Build an event feed row."""
    return (
        event_id,
        event_type,
        None,
        repo_name,
        actor_id,
        created_at,
        received_at or created_at,
    )


def make_found_body(
    created_at: object = "2020-01-01T00:00:00Z", stars: object = 1
) -> str:
    """Build the metadata service response body for an existing repository."""
    return json.dumps(
        {"data": {"repository": {"createdAt": created_at, "stargazerCount": stars}}}
    )


NOT_FOUND_BODY = '{"data": {"repository": null}}'


def make_lookup_client(bodies_by_repo: dict[str, str]):
    """Build a stub lookup client that returns the given bodies, or not-found for other repos."""
    default_body = NOT_FOUND_BODY

    def client(request: Request) -> tuple[int, str]:
        return 200, bodies_by_repo.get(request["repo_name"], default_body)

    return client


def read_csv_lines(snapshot_dir: Path) -> list[str]:
    """Read the lines of a snapshot's CSV part files in filename order."""
    return "".join(
        part.read_text() for part in sorted(snapshot_dir.glob("*.csv"))
    ).splitlines()
