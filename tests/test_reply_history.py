"""Compare reply log histories with brute-force results on synthetic logs with many ties and errors."""

import random
from datetime import timedelta
from itertools import groupby, pairwise

import pytest

from starwake.clock import DAY, HOUR, Period, utc
from starwake.operators.ghosts import ghost_history
from starwake.operators.reply_history import availability_history, star_total_drift
from tests.samples import NOT_FOUND_BODY, make_found_body
from tests.support import collect_rows, table

START = utc("2024-01-01")
NAMES = ["hot/x"] * 12 + ["a/a", "a/A", "b/b"]


@pytest.fixture(scope="module")
def log():
    """Generate (reply_id, repo_name, fetched_at, outcome, total) rows on ten-minute boundaries."""
    rng = random.Random(5)
    return [
        (
            reply_id,
            rng.choice(NAMES),
            START + timedelta(minutes=10 * rng.randrange(450)),
            rng.choice(["found", "found", "not_found", "not_found", "error"]),
            rng.choice([None, *range(9)]),
        )
        for reply_id in range(1200)
    ]


@pytest.fixture(scope="module")
def replies(spark, log):
    bodies = {"not_found": NOT_FOUND_BODY, "error": "<html>"}
    rows = [
        (*row[:3], 200, bodies.get(row[3]) or make_found_body(stars=row[4]))
        for row in log
    ]
    return table(spark, "lookup_replies", rows)


@pytest.fixture(scope="module")
def stars():
    rng = random.Random(6)
    return [
        (START + hour * HOUR, name, rng.randint(1, 5))
        for name in ("hot/x", "a/a", "never/asked")
        for hour in rng.sample(range(-20, 90), 70)
    ]


def get_latest_per_timestamp(log, repo_name):
    latest_by_timestamp = {row[2]: row for row in log if row[1] == repo_name}
    return [latest_by_timestamp[timestamp] for timestamp in sorted(latest_by_timestamp)]


def test_availability_periods(replies, log):
    expected = []
    for name in set(NAMES):
        deduped_rows = get_latest_per_timestamp(
            [row for row in log if row[3] != "error"], name
        )
        periods = [
            list(rows) for _, rows in groupby(deduped_rows, key=lambda row: row[3])
        ]
        end_times = [period[0][2] for period in periods[1:]] + [None]
        expected += [
            (name, p[0][2], end, p[0][3], len(p)) for p, end in zip(periods, end_times)
        ]
    assert sorted(collect_rows(availability_history(replies))) == sorted(expected)


def test_drift_between_successive_totals(spark, replies, log, stars):
    expected = []
    for name in set(NAMES):
        rows_with_total = [
            row for row in log if row[3] == "found" and row[4] is not None
        ]
        deduped_rows = get_latest_per_timestamp(rows_with_total, name)
        for (_, _, since, _, old), (_, _, until, _, new) in pairwise(deduped_rows):
            stored_stars = sum(
                n for hour, repo, n in stars if repo == name and since <= hour < until
            )
            expected.append(
                (
                    name,
                    since,
                    until,
                    new - old,
                    stored_stars,
                    stored_stars - (new - old),
                )
            )
    drift_df = star_total_drift(replies, table(spark, "hourly_stars", stars))
    assert sorted(collect_rows(drift_df)) == sorted(expected)


def test_ghost_history_is_point_in_time_correct(spark, replies, log, stars):
    expected = []
    for name in set(NAMES):
        deduped_rows = get_latest_per_timestamp(
            [row for row in log if row[3] != "error"], name
        )
        for as_of in (START + days * DAY for days in range(-1, 9)):
            prior_replies = [row for row in deduped_rows if row[2] < as_of]
            period = Period.days_before(as_of, 7)
            window_counts = [
                n for hour, repo, n in stars if repo == name and hour in period
            ]
            if (
                prior_replies
                and prior_replies[-1][3] == "not_found"
                and sum(window_counts) >= 30
            ):
                expected.append(
                    (as_of.date(), name, sum(window_counts), prior_replies[-1][2])
                )
    history_df = ghost_history(
        table(spark, "hourly_stars", stars), replies, START + 8 * DAY + HOUR
    )
    assert expected
    assert sorted(collect_rows(history_df)) == sorted(expected)
