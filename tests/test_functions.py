from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from starwake.clock import (
    Period,
    floor_day,
    floor_hour,
    floor_week,
    parse_hour_file_name,
    utc,
)
from starwake.functions import names, time
from starwake.functions.ratios import daily_mean, smoothed_ratio
from starwake.functions.text import fill_template, strip_space
from tests.support import collect_rows, table

# Covers both DST transitions in the session time zone, a week boundary and a pre-epoch timestamp.
TIMESTAMPS = [
    "2025-03-09T02:30:00",
    "2025-03-09T10:30:00",
    "2024-11-03T08:59:59.999999",
    "2024-11-03T09:30:00",
    "2024-01-14T23:59:59",
    "2024-01-15T00:00:00",
    "1969-12-31T23:59:59.5",
]


def evaluate_expressions(spark, sql_type, values, *expressions):
    rows = collect_rows(table(spark, f"x {sql_type}", zip(values)).select(*expressions))
    return [row[0] for row in rows] if len(expressions) == 1 else rows


def test_time_buckets_use_utc_regardless_of_session_time_zone(spark):
    buckets = [time.time_bucket("x", freq) for freq in ("hour", "day", "week")]
    assert evaluate_expressions(
        spark, "timestamp", TIMESTAMPS, *buckets, time.utc_date("x")
    ) == [
        (floor_hour(ts), floor_day(ts), floor_week(ts), utc(ts).date())
        for ts in TIMESTAMPS
    ]


def test_time_bucket_rejects_unknown_frequency(spark):
    with pytest.raises(ValueError, match="freq"):
        time.time_bucket("x", "month")


def test_format_instant_uses_utc_without_fractional_seconds(spark):
    assert evaluate_expressions(
        spark, "timestamp", [*TIMESTAMPS, None], time.format_instant("x")
    ) == [
        *(utc(ts).strftime("%Y-%m-%dT%H:%M:%SZ") for ts in TIMESTAMPS),
        None,
    ]


def test_parse_instant_accepts_iso_timestamps_with_offset(spark):
    values = [
        "2025-03-09T02:30:00Z",
        "2023-01-01T10:00:00+05:30",
        "2023-01-01T10:00:00-0800",
        "2023-01-01T10:00:00+05",
        "2023-01-01T10:00:00.250Z",
        "2023-01-01T10:00:00,5Z",
        "2023-01-01T10:00Z",
        "20230101T100007Z",
    ]
    assert evaluate_expressions(
        spark, "string", values, time.parse_instant("x")
    ) == list(map(utc, values))


def test_parse_instant_returns_null_for_invalid_input(spark):
    values = [
        None,
        "",
        "unknown",
        "now",
        "2023",
        "2023-01-01",
        "2023-01-01T10:00:00",
        "2023-02-30T10:00:00Z",
        "2023-01-01T24:00:00Z",
        "0000-01-01T10:00:00Z",
        "2023-01-01T10:00:00Z\n",
        "2023-01-01T10:00:00 Europe/Paris",
    ]
    assert set(
        evaluate_expressions(spark, "string", values, time.parse_instant("x"))
    ) == {None}


def test_hours_between_counts_only_complete_hours(spark):
    age = time.hours_between("x", lit(utc("2025-03-10T12:30")))
    start_times = ["2025-03-08T12:30", "2025-03-08T12:30:00.000001"]
    assert evaluate_expressions(spark, "timestamp", start_times, age) == [48, 47]


def test_is_in_hours_matches_only_selected_hours(spark):
    hours = Period.days_from("2025-03-08", 3).hours()
    for selected in ([], hours[5:6], hours[3:60:7], hours):
        predicate = time.is_in_hours("x", selected)
        assert evaluate_expressions(spark, "timestamp", hours, predicate) == [
            hour in selected for hour in hours
        ]


def test_at_hour_builds_utc_timestamp_from_date(spark):
    assert evaluate_expressions(
        spark, "date", [date(2025, 3, 9)], time.at_hour("x", 2)
    ) == [utc("2025-03-09T02:00")]


def test_repo_names_split_at_first_slash(spark):
    values = ["a/b", "a/b/c", "/b", "a/", "noslash", "", None]
    assert evaluate_expressions(
        spark, "string", values, names.owner_part("x"), names.name_part("x")
    ) == [
        ("a", "b"),
        ("a", "b/c"),
        ("", "b"),
        ("a", ""),
        *[(None, None)] * 3,
    ]


def test_hour_file_name_parsing_requires_exact_format(spark):
    valid = {
        "2024-01-01-5.json.gz": "2024-01-01T05:00",
        "2024-02-29-23.json.gz": "2024-02-29T23:00",
    }
    invalid = [
        "2024-01-01-05.json.gz",
        "2024-01-01-24.json.gz",
        "2025-02-30-5.json.gz",
        "0000-01-01-5.json.gz",
        "2024-1-1-5.json.gz",
        "2024-01-01-5.json.gz.tmp",
        "2024-01-01-5.json.gz\n",
        "2024-01-01-5_json.gz",
        "copy of 2024-01-01-5.json.gz",
    ]
    expected = [*map(utc, valid.values()), *[None] * len(invalid)]
    assert (
        evaluate_expressions(
            spark, "string", [*valid, *invalid], names.hour_of_file_name("x")
        )
        == expected
    )
    assert [
        parse_hour_file_name(name, ".json.gz") for name in [*valid, *invalid]
    ] == expected


def test_base_name_handles_both_path_separators(spark):
    paths = ["/a/b.x", r"D:\a\b.x", r"a\c/b.x", r"a/c\b.x", "b.x"]
    assert set(evaluate_expressions(spark, "string", paths, names.base_name("x"))) == {
        "b.x"
    }


def test_acceleration_uses_double_precision(spark):
    ratio = smoothed_ratio(lit(117), daily_mean("x"))
    assert evaluate_expressions(spark, "bigint", [3, None], ratio) == [
        117 / (3 / 7.0 + 1),
        117.0,
    ]


def test_strip_space_trims_unicode_whitespace(spark):
    texts = [" ok\n", "\u3000a \n b\xa0\u2028\x85", "\t \n", "", "\u200bkept"]
    assert evaluate_expressions(spark, "string", texts, strip_space("x")) == [
        text.strip() for text in texts
    ]


def test_template_values_are_inserted_verbatim(spark):
    prompt = fill_template("100% {{sure}}: {name}!", {"name": col("x")})
    assert evaluate_expressions(spark, "string", ["{name} %s $1", None], prompt) == [
        "100% {sure}: {name} %s $1!",
        None,
    ]


@pytest.mark.parametrize("template", ["{other}", "{}", "{name:>9}", "{name!r}"])
def test_unknown_template_fields_are_rejected(spark, template):
    with pytest.raises(ValueError):
        fill_template(template, {"name": col("x")})
