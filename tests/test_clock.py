from datetime import date, datetime

import pytest

from starwake.clock import (
    Period,
    floor_week,
    hour_file_name,
    parse_hour_file_name,
    latest_final_hour,
    parse_day,
    utc,
)


def test_naive_datetimes_and_dates_are_treated_as_utc():
    assert utc("2024-01-15T14:30+02:00") == utc(datetime(2024, 1, 15, 12, 30))
    assert utc(date(2024, 1, 15)) == utc("2024-01-15T00:00Z")


@pytest.mark.parametrize(
    "value",
    [
        "2025-02-30",
        "20250311",
        "2025-03-11T00:00",
        "yesterday",
        "",
        datetime(2025, 3, 11),
    ],
)
def test_parse_day_rejects_invalid_values(value):
    with pytest.raises(ValueError):
        parse_day(value)


def test_hour_is_final_exactly_two_hours_after_start():
    assert latest_final_hour("2024-01-15T11:59:59") == utc("2024-01-15T09:00")
    assert latest_final_hour("2024-01-15T12:00:00") == utc("2024-01-15T10:00")


def test_weeks_start_on_monday():
    assert floor_week("2024-01-14T23:59") == utc("2024-01-08")
    assert floor_week("2024-01-15T00:00") == utc("2024-01-15")


def test_period_lists_hours_starting_within_bounds():
    period = Period.between("2024-01-15T10:30", "2024-01-15T13:00")
    assert period.hours() == [utc("2024-01-15T11:00"), utc("2024-01-15T12:00")]
    assert Period.between("2024-01-16", "2024-01-15").hours() == []


def test_trailing_window_excludes_current_hour():
    hours = Period.hours_before("2024-01-15T12:30", 24).hours()
    assert (hours[0], hours[-1]) == (utc("2024-01-14T12:00"), utc("2024-01-15T11:00"))


def test_hour_file_name_round_trip():
    for hour in Period.days_from("2024-02-29", 1).hours():
        assert (
            parse_hour_file_name(hour_file_name(hour, ".json.gz"), ".json.gz") == hour
        )
    assert hour_file_name("2024-01-01T05:00", ".json.gz") == "2024-01-01-5.json.gz"
