"""Test the trend analyses of hourly star counts on a dataset small enough to verify by hand."""

import random
from collections import Counter
from datetime import date

import pytest

from starwake.clock import HOUR, Period, utc
from starwake.operators import (
    acceleration,
    coverage,
    curves,
    ghosts,
    leaderboards,
    streaks,
    totals,
)
from starwake.operators.tenure import trailing_top_history
from starwake.sources.services import LookupService
from tests.samples import AS_OF, COUNTS, METADATA, NOT_FOUND_BODY, make_found_body
from tests.support import collect_rows, table


@pytest.fixture(scope="module")
def counts(spark):
    return table(spark, "hourly_stars", COUNTS)


@pytest.fixture(scope="module")
def metadata(spark):
    return table(spark, "repo_metadata", METADATA)


def january(day):
    return date(2024, 1, day)


def test_top_n_breaks_ties_by_name_including_at_cutoff(counts):
    assert collect_rows(leaderboards.top_n_on_day(counts, "2024-01-14")) == [
        (1, "f/rise", 21),
        (2, "h/tie", 21),
    ]
    assert collect_rows(leaderboards.top_n_on_day(counts, january(14), n=1)) == [
        (1, "f/rise", 21)
    ]


def test_weekly_leaderboard_can_start_on_any_day(counts):
    assert collect_rows(leaderboards.top_n_on_week(counts, "2024-01-09", n=4)) == [
        (1, "c/broken", 229),
        (2, "a/steady", 180),
        (3, "f/rise", 61),
        (4, "b/gap", 55),
    ]


@pytest.mark.parametrize(
    "board", [leaderboards.top_n_on_day, leaderboards.top_n_on_week]
)
def test_invalid_dates_are_rejected(counts, board):
    with pytest.raises(ValueError):
        board(counts, "2024-02-30")


def test_trailing_window_covers_latest_complete_hours(counts):
    assert collect_rows(leaderboards.trailing_top(counts, AS_OF).drop("rank")) == [
        ("f/rise", 61),
        ("d/new", 20),
        ("h/tie", 20),
        ("e/low", 19),
    ]


def test_curves_accumulate_across_day_and_week_boundaries(counts):
    assert collect_rows(curves.star_curve(counts, "f/rise", AS_OF)) == [
        (utc("2024-01-14"), 21, 21),
        (utc("2024-01-15"), 40, 61),
    ]
    assert collect_rows(curves.star_curve(counts, "f/rise", AS_OF, "week")) == [
        (utc("2024-01-08"), 21, 21),
        (utc("2024-01-15"), 40, 61),
    ]


def test_unknown_repo_returns_empty_curve_with_all_columns(counts):
    curve_df = curves.star_curve(counts, "F/RISE", AS_OF)
    assert (curve_df.columns, curve_df.count()) == (["bucket", "stars", "cum_stars"], 0)


def test_dense_curves_fill_gaps_and_include_lookback_in_moving_average(counts):
    dense_df = curves.dense_daily_curves(
        counts.filter("repo_name = 'b/gap'"), "2024-01-10", days=4
    )
    assert collect_rows(dense_df.orderBy("day").drop("repo_name")) == [
        (january(9), 55, 55, 100 / 7),
        (january(10), 0, 55, 105 / 7),
    ]


def test_multiple_milestones_can_be_reached_in_one_hour(counts):
    milestones_df = curves.star_milestones(
        counts.filter("repo_name = 'g/edge'"), (10, 100, 130, 131)
    )
    assert collect_rows(
        milestones_df.select("milestone", "stars_then", "hours_taken")
    ) == [
        (10, 100, 0),
        (100, 100, 0),
        (130, 130, 1),
    ]


def test_missing_day_breaks_only_calendar_streaks(counts):
    expected = [
        ("a/steady", 3, 180, january(10), january(12)),
        ("b/gap", 3, 155, january(2), january(9)),
        ("i/twice", 3, 153, january(5), january(7)),
        ("i/twice", 3, 150, january(1), january(3)),
    ]
    assert collect_rows(streaks.fast_growing(counts, AS_OF)) == expected
    assert collect_rows(streaks.fast_growing(counts, AS_OF, calendar=True)) == [
        row for row in expected if row[0] != "b/gap"
    ]


def test_streaks_exclude_incomplete_day(counts):
    steady_df = counts.filter("repo_name = 'a/steady'")
    assert streaks.fast_growing(steady_df, "2024-01-12T23:00").isEmpty()


def test_threshold_sweep_includes_settings_with_no_matches(counts):
    sweep_df = streaks.streak_threshold_sweep(counts, AS_OF, (50, 1000), (3,))
    assert sorted(collect_rows(sweep_df)) == [
        (50, 3, 4, 3, 638, 3),
        (1000, 3, 0, 0, 0, 0),
    ]


def test_acceleration_baseline_averages_seven_days_and_defaults_to_zero(counts):
    assert collect_rows(acceleration.acceleration_board(counts, AS_OF)) == [
        (1, "d/new", 20, 0.0, 20.0),
        (2, "f/rise", 40, 3.0, 10.0),
    ]


def test_same_hours_baseline_excludes_hours_missing_from_current_day(counts):
    leaderboard_df = acceleration.same_hours_acceleration(counts, AS_OF, n=1)
    assert collect_rows(leaderboard_df) == [(1, "f/rise", 40, 0.0, 40.0)]


def test_ghost_window_starts_mid_hour_and_names_are_case_sensitive(counts, metadata):
    assert collect_rows(ghosts.ghost_candidates(counts, metadata, AS_OF)) == [
        ("b/gap", 55),
        ("g/edge", 30),
    ]


def test_failed_lookups_can_be_excluded_from_ghost_repos(counts):
    bodies = {
        "a": make_found_body(),
        "b": NOT_FOUND_BODY,
        "c": make_found_body(None),
        "f": make_found_body(),
    }
    service = LookupService(lambda request: (200, bodies[request["owner"]]))
    confirmed_rows = [
        ("b/gap", 55, "not_found", True),
        ("c/broken", 229, "found", False),
    ]
    ghosts_df = ghosts.look_up_ghosts(counts, service, AS_OF)
    assert sorted(collect_rows(ghosts_df)) == [
        *confirmed_rows,
        ("g/edge", 30, "error", False),
    ]
    ghosts_df = ghosts.look_up_ghosts(counts, service, AS_OF, include_errors=False)
    assert sorted(collect_rows(ghosts_df)) == confirmed_rows


def test_ghost_repos_are_resolved_across_renames_and_name_reuse(spark):
    ghosts_df = table(
        spark, "repo_name string, stars long", [("old", 1), ("taken", 2), ("x", 3)]
    )
    name_history = [
        (1, "old", 1),
        (1, "new", 2),
        (2, "taken", 1),
        (2, "moved", 2),
        (3, "taken", 3),
    ]
    events = [
        (0, None, repo_id, name, None, f"2024-01-0{day}", AS_OF)
        for repo_id, name, day in name_history
    ]
    resolved_df = ghosts.renamed_ghosts(ghosts_df, table(spark, "repo_events", events))
    assert sorted(collect_rows(resolved_df)) == [
        ("old", 1, 1, "new", "renamed"),
        ("taken", 2, 3, "taken", "gone"),
        ("x", 3, None, None, "unseen"),
    ]


def test_young_breakouts_share_is_null_when_total_is_zero(counts, metadata):
    breakouts_df = leaderboards.young_breakouts(counts, metadata, AS_OF)
    assert sorted(
        collect_rows(breakouts_df.select("repo_name", "age_hours", "new_share"))
    ) == [
        ("f/rise", 15, 0.5),
        ("h/tie", 348, None),
    ]


def test_peak_hour_ties_resolve_to_earliest_hour(counts):
    daily_df = totals.daily_totals(counts).filter(
        "repo_name = 'a/steady' AND day = '2024-01-11'"
    )
    assert collect_rows(daily_df.drop("day", "repo_name")) == [
        (60, 2, utc("2024-01-11"), 30)
    ]


def test_gaps_are_measured_within_coverage_window(counts):
    coverage_df = coverage.missing_hours(counts, "2024-01-15T05:10", hours=5).orderBy(
        "hour"
    )
    assert collect_rows(coverage_df.drop("hour")) == [
        ("2024-01-15-0.json.gz", True, True, None, None),
        ("2024-01-15-1.json.gz", False, True, utc("2024-01-15T01:00"), 2),
        ("2024-01-15-2.json.gz", False, True, utc("2024-01-15T01:00"), 2),
        ("2024-01-15-3.json.gz", True, True, None, None),
        ("2024-01-15-4.json.gz", False, False, utc("2024-01-15T04:00"), 1),
    ]


@pytest.mark.parametrize("hours", [1, 5, 24])
def test_leaderboard_history_matches_brute_force_ranking(spark, hours):
    rng = random.Random(hours)
    all_hours = Period.days_from("2024-01-01", 4).hours()
    rows = [
        (hour, f"r/{repo_id}", rng.choice([1, 1, 2, 9]))
        for hour in all_hours[:40] + all_hours[70:]
        for repo_id in rng.sample(range(25), 6)
    ]
    expected = []
    for end in all_hours[:90]:
        window_totals = Counter()
        for hour, name, count in rows:
            window_totals[name] += count * (end - hours * HOUR <= hour < end)
        top_repos = sorted(
            (+window_totals).items(), key=lambda entry: (-entry[1], entry[0])
        )[:4]
        expected += [
            (end, rank, *entry) for rank, entry in enumerate(top_repos, start=1)
        ]
    history_df = trailing_top_history(
        table(spark, "hourly_stars", rows), all_hours[89], hours, n=4
    )
    assert sorted(collect_rows(history_df)) == expected
