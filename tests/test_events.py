"""Tests for event feed operators on a small dataset with duplicates, nulls and late events."""

from datetime import date

import pytest

from starwake.clock import Period, utc
from starwake.operators import events
from tests.samples import star
from tests.support import collect_rows, table

DAY = date(2024, 1, 1)
HOUR_5_UTC = utc("2024-01-01T05:00")


@pytest.fixture(scope="module")
def feed(spark):
    rows = [
        star("a/a", 1, "2024-01-01T05:59", "2024-01-01T06:59:59", event_id=1),
        star("a/a", 1, "2024-01-01T05:59", "2024-01-01T07:00:00", event_id=1),
        star("a/a", 1, "2024-01-01T05:00", "2024-01-03", event_id=2),
        star("a/A", None, "2024-01-01T05:30", "2024-01-01T01:00", event_id=3),
        star("a/a", 2, HOUR_5_UTC, event_type="watchevent"),
        star("a/a", 2, HOUR_5_UTC, event_type=None),
        star("", 3, HOUR_5_UTC),
        star(None, 3, HOUR_5_UTC),
        star("a/a", 4, None, received_at=HOUR_5_UTC),
    ]
    return table(spark, "repo_events", rows)


def test_hourly_counts_keep_duplicate_and_late_rows_and_drop_invalid_rows(feed):
    assert sorted(collect_rows(events.hourly_counts(feed))) == [
        (HOUR_5_UTC, "a/A", 1),
        (HOUR_5_UTC, "a/a", 3),
    ]


def test_hourly_counts_support_custom_event_type_and_key(feed):
    assert collect_rows(events.hourly_counts(feed, "watchevent")) == [
        (HOUR_5_UTC, "a/a", 1)
    ]
    actor_counts_df = events.hourly_counts(feed, key="actor_id")
    assert sorted(collect_rows(actor_counts_df)) == [
        (HOUR_5_UTC, 1, 3),
        (HOUR_5_UTC, 3, 2),
    ]


def test_event_type_boards_are_case_sensitive(feed):
    assert sorted(collect_rows(events.event_type_boards(feed, n=1))) == [
        ("WatchEvent", DAY, 1, "a/a", 3),
        ("watchevent", DAY, 1, "a/a", 1),
    ]


def test_duplicates_inflate_stars_but_not_unique_starrers(feed):
    board_df = events.unique_starrer_board(feed, Period.days_from(DAY, 1))
    assert sorted(collect_rows(board_df)) == [(1, "a/a", 1, 2, 3), (2, "a/A", 0, 1, 1)]


def test_lag_profile_counts_stars_received_at_or_after_cutoff_as_missed(feed):
    assert collect_rows(events.final_lag_profile(feed, lags=(1, 2, 3, 48))) == [
        (DAY, 1, 4, 3, 0.75, 1),
        (DAY, 2, 4, 2, 0.5, 1),
        (DAY, 3, 4, 1, 0.25, 1),
        (DAY, 48, 4, 0, 0.0, 0),
    ]
