"""Tests for multi-day analyses, covering ties and boundaries with hand-computed results."""

from datetime import date

from starwake.clock import Period, utc
from starwake.operators import (
    acceleration,
    coverage,
    curves,
    leaderboards,
    streaks,
    tenure,
    totals,
)
from starwake.plans.daily import backfill_yesterday_top
from tests.support import collect_rows, table


def january(day):
    return date(2024, 1, day)


def at(day, hour=0):
    return utc(f"2024-01-{day:02}T{hour:02}:00")


def counts(spark, *rows):
    return table(spark, "hourly_stars", rows)


def test_acceleration_uses_seven_day_lookback(spark):
    rows = [
        (at(1), "a", 7),
        (at(8), "a", 42),
        (at(9), "a", 21),
        (at(8), "B", 21),
        (at(8), "c", 19),
    ]
    assert sorted(
        collect_rows(acceleration.acceleration_history(counts(spark, *rows)))
    ) == [
        (january(8), 1, "B", 21, 0.0, 21.0),
        (january(8), 2, "a", 42, 1.0, 21.0),
        (january(9), 1, "a", 21, 6.0, 3.0),
    ]


def test_backtest_counts_repos_that_become_leaders_within_seven_days(spark):
    rows = [(at(1), name, 20) for name in ("already", "next", "seventh", "too_late")]
    rows += [(at(2), "next", 20), (at(8), "seventh", 1), (at(9), "too_late", 1)]
    backtest_df = acceleration.acceleration_backtest(
        counts(spark, *rows), "2024-01-02", leaders=1
    )
    assert sorted(collect_rows(backtest_df)) == [
        (january(1), 4, 3, 2, 2 / 3, 4.0),
        (january(2), 1, 0, 0, None, None),
    ]


def test_rank_movers_compare_complete_days_and_break_ties_by_name(spark):
    rows = [(at(1), name, stars) for name, stars in zip("abcd", (9, 5, 5, 1))]
    rows += [(at(2), name, stars) for name, stars in zip("abcde", (9, 5, 6, 1, 2))]
    movers_df = leaderboards.rank_movers(
        counts(spark, *rows, (at(3), "z", 99)), at(3, 12), n=4
    )
    assert sorted(collect_rows(movers_df)) == [
        *(
            (january(1), name, rank, None, "entered")
            for rank, name in enumerate("abcd", 1)
        ),
        (january(2), "a", 1, 1, "same"),
        (january(2), "b", 3, 2, "down"),
        (january(2), "c", 2, 3, "up"),
        (january(2), "d", None, 4, "dropped"),
        (january(2), "e", 4, None, "entered"),
    ]


def test_low_volume_flag_requires_three_peers_and_under_quarter_of_baseline(spark):
    repos_per_hour = {
        at(1): 8,
        at(2): 12,
        at(3): 1,
        at(4): 2,
        at(5): 1,
        at(5, 1): 1,
        at(11): 1,
    }
    rows = [
        (hour, str(n), 2)
        for hour, num_repos in repos_per_hour.items()
        for n in range(num_repos)
    ]
    flagged_df = (
        coverage.low_volume_hours(counts(spark, *rows)).orderBy("hour").drop("hour")
    )
    assert collect_rows(flagged_df) == [
        (8, 16, None, False),
        (12, 24, None, False),
        (1, 2, None, False),
        (2, 4, 8.0, False),
        (1, 2, 5.0, True),
        (1, 2, None, False),
        (1, 2, None, False),
    ]


def test_hot_run_spans_missing_day_but_ends_below_threshold(spark):
    rows = [
        (at(day), "a", stars) for day, stars in [(1, 25), (3, 50), (4, 49), (5, 51)]
    ]
    assert sorted(
        collect_rows(streaks.hot_runs(counts(spark, *rows, (at(1, 23), "a", 25))))
    ) == [
        ("a", january(1), 50, True, january(1), 1),
        ("a", january(3), 50, True, january(1), 2),
        ("a", january(4), 49, False, None, None),
        ("a", january(5), 51, True, january(5), 1),
    ]


def test_owner_totals_split_at_first_slash_and_break_ties_by_name(spark):
    rows = [
        (at(1), "o/b", 3),
        (at(1, 23), "o/a/x", 3),
        (at(1), "o/c", 2),
        (at(2), "o/b", 9),
    ]
    rows += [(at(1), "O/b", 1), (at(1), "/bare", 1), (at(1), "noslash", 9)]
    owners_df = totals.owner_totals(
        counts(spark, *rows), Period.days_from("2024-01-01", 1)
    )
    assert sorted(collect_rows(owners_df)) == [
        ("", 1, 1, "/bare", 1.0),
        ("O", 1, 1, "O/b", 1.0),
        ("o", 8, 3, "o/a/x", 0.375),
    ]


def test_weekly_buckets_start_monday_midnight_and_skip_empty_weeks(spark):
    rows = [(at(1), "a", 1), (at(7, 23), "a", 2), (at(8), "a", 4), (at(22), "a", 8)]
    weekly_df = curves.star_curves(counts(spark, *rows, (at(9), "b", 5)))
    assert sorted(
        collect_rows(weekly_df.select("repo_name", "bucket", "stars", "cum_stars"))
    ) == [
        ("a", at(1), 3, 3),
        ("a", at(8), 4, 7),
        ("a", at(22), 8, 15),
        ("b", at(8), 5, 5),
    ]


def test_backfilled_snapshots_rank_previous_day_and_truncate_ties(spark, tmp_path):
    tied_rows = [(at(1), f"tied/{i:02}", 5) for i in range(51)]
    counts_df = counts(spark, *tied_rows, (at(2, 23), "last", 1), (at(3), "today", 9))
    history_df = backfill_yesterday_top(counts_df, at(3, 12), str(tmp_path))
    assert sorted(collect_rows(history_df)) == [
        *((january(2), i + 1, f"tied/{i:02}", 5) for i in range(50)),
        (january(3), 1, "last", 1),
    ]


def test_tenure_reports_earliest_hour_of_best_rank(spark):
    # Hourly leaderboards from 01:00 to 06:00: [a, b], [b, c], [c, b], [], [a], [a].
    rows = [
        (at(1, 0), "a", 2),
        (at(1, 0), "b", 2),
        (at(1, 1), "b", 1),
        (at(1, 1), "c", 3),
    ]
    tenure_df = tenure.hot_list_tenure(
        counts(spark, *rows, (at(1, 4), "a", 7)), at(1, 6), 2, n=2
    )
    assert sorted(collect_rows(tenure_df)) == [
        ("a", at(1, 1), at(1, 6), 3, 1, at(1, 1), 7),
        ("b", at(1, 1), at(1, 3), 3, 1, at(1, 2), 3),
        ("c", at(1, 2), at(1, 3), 2, 1, at(1, 3), 3),
    ]
