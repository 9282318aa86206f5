"""Tests for held-out model accuracy on the sample tables and behaviour on small synthetic inputs."""

import random
from datetime import date
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, dayofmonth, lit

from starwake.clock import DAY, HOUR, utc
from starwake.models.ghost_risk import ghost_risk
from starwake.models.growth import breakout_probabilities, next_day_forecast
from starwake.models.inflation import inflation_scores
from starwake.models.phases import trend_phases
from starwake.models.shapes import curve_shape_clusters, peak_shapes
from starwake.queries import networks, scores
from starwake.queries.common import (
    AS_OF,
    DAILY_STARS_SQL,
    read_repo_metadata,
    read_hourly_counts,
)
from starwake.queries.ghosts import LOOKUP_CANDIDATES_SQL
from starwake.queries.metadata import IS_GHOST_SQL
from tests.samples import star
from tests.support import (
    assert_same_rows,
    get_data_dir,
    collect_rows,
    run_duckdb_sql,
    table,
)

START = utc("2024-01-01")


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.01")


def create_daily_counts(spark, **daily_stars):
    """Create a counts DataFrame with one row per repo and day from 2024-01-01, omitting zeros."""
    rows = [
        (START + offset * DAY, name, stars)
        for name, curve in daily_stars.items()
        for offset, stars in enumerate(curve)
        if stars
    ]
    return table(spark, "hourly_stars", rows)


def compute_auc(df, label_col, score_col):
    labels, predictions = np.array(
        collect_rows(df.select(label_col, score_col)), dtype=float
    ).T
    assert ((predictions >= 0) & (predictions <= 1)).all()
    margins = predictions[labels == 1, None] - predictions[None, labels == 0]
    return (np.sign(margins).mean() + 1) / 2


def test_breakout_model_meets_auc_threshold_on_held_out_days(spark, folder):
    result_df = scores.breakout_model(spark, folder)
    expected_sql = f"""
        WITH daily AS ({DAILY_STARS_SQL})
        SELECT *, EXISTS (FROM daily n WHERE n.repo_name = d.repo_name AND n.stars >= 50
            AND n.day BETWEEN d.day + 1 AND d.day + 3) AS broke_out
        FROM daily d WHERE stars BETWEEN 5 AND 49 AND day BETWEEN '2025-02-26' AND '2025-03-08'"""
    assert_same_rows(
        result_df.drop("probability"), run_duckdb_sql(folder, expected_sql)
    )
    assert compute_auc(result_df, "broke_out", "probability") >= 0.8


def test_forecast_beats_naive_baseline_without_future_leakage(spark, folder):
    result_df = scores.next_day_forecast(spark, folder)
    expected_sql = f"""
        WITH daily AS ({DAILY_STARS_SQL})
        SELECT d.*, coalesce(n.stars, 0) AS next_stars
        FROM daily d LEFT JOIN daily n ON n.repo_name = d.repo_name AND n.day = d.day + 1
        WHERE d.stars >= 20 AND d.day BETWEEN '2025-03-04' AND '2025-03-10'"""
    assert_same_rows(result_df.drop("forecast"), run_duckdb_sql(folder, expected_sql))
    baseline, actual, forecast = np.log1p(
        collect_rows(result_df.select("stars", "next_stars", "forecast"))
    ).T
    assert (forecast >= 0).all()
    assert np.linalg.norm(forecast - actual) <= 0.6 * np.linalg.norm(baseline - actual)

    history_df = read_hourly_counts(spark, folder).filter(
        col("hour") < utc("2025-03-05")
    )
    point_in_time_df = next_day_forecast(
        history_df, "2025-03-02", "2025-03-04", "2025-03-04"
    )
    first_day_forecasts = dict(
        collect_rows(
            result_df.filter("day = '2025-03-04'").select("repo_name", "forecast")
        )
    )
    assert dict(
        collect_rows(point_in_time_df.select("repo_name", "forecast"))
    ) == pytest.approx(first_day_forecasts)


def test_growth_models_fall_back_on_insufficient_training_data(spark):
    counts_df = create_daily_counts(spark, a=[6, 0, 0, 0, 30])
    forecast_df = next_day_forecast(counts_df, "2024-01-01", "2024-01-05", "2024-01-05")
    assert collect_rows(forecast_df) == [
        ("a", date(2024, 1, 5), 30, 0, pytest.approx(30))
    ]
    probabilities_df = breakout_probabilities(
        counts_df, "2024-01-01", "2024-01-05", "2024-01-05"
    )
    assert collect_rows(probabilities_df) == [("a", date(2024, 1, 5), 30, False, 0.0)]


def test_forecast_stays_bounded_far_outside_training_range(spark, folder):
    outlier_df = table(
        spark, "hourly_stars", [(f"2025-03-0{day}", "giant", 10**15) for day in (4, 5)]
    )
    counts_df = read_hourly_counts(spark, folder).union(outlier_df)
    result_df = next_day_forecast(counts_df, "2025-03-02", "2025-03-04", "2025-03-05")
    forecasts = collect_rows(result_df.filter("repo_name = 'giant'").select("forecast"))
    assert len(forecasts) == 2 and all(0 < forecast < 1e20 for (forecast,) in forecasts)


def test_rejects_training_labels_overlapping_scoring_period(spark):
    with pytest.raises(ValueError):
        breakout_probabilities(
            create_daily_counts(spark, a=[6]), "2024-01-03", "2024-01-05", "2024-01-09"
        )


def test_ghost_risk_is_trained_without_candidate_metadata(spark, folder):
    result_df = scores.ghost_risk_model(spark, folder)
    expected_sql = (
        f"SELECT *, {IS_GHOST_SQL} AS is_ghost FROM ({LOOKUP_CANDIDATES_SQL})"
    )
    assert_same_rows(result_df.drop("risk"), run_duckdb_sql(folder, expected_sql))
    assert compute_auc(result_df, "is_ghost", "risk") >= 0.7

    non_candidates_df = read_repo_metadata(spark, folder).join(
        result_df, "repo_name", "anti"
    )
    rescored_df = ghost_risk(
        read_hourly_counts(spark, folder), non_candidates_df, AS_OF
    )
    risks = dict(collect_rows(result_df.select("repo_name", "risk")))
    assert dict(collect_rows(rescored_df.select("repo_name", "risk"))) == pytest.approx(
        risks
    )


def test_clusters_explain_most_shape_variance(spark, folder):
    shapes_df = peak_shapes(read_hourly_counts(spark, folder), AS_OF)
    clustered_df = scores.curve_shape_clusters(spark, folder).join(
        shapes_df, "repo_name"
    )
    labels, points = map(
        np.array, zip(*collect_rows(clustered_df.select("cluster", "shape")))
    )

    def compute_sse(group):
        return ((group - group.mean(axis=0)) ** 2).sum()

    assert set(labels) == set(range(5))
    assert sum(
        compute_sse(points[labels == label]) for label in range(5)
    ) <= 0.5 * compute_sse(points)


def test_identical_shapes_share_cluster_and_spikes_get_lowest_id(spark):
    counts_df = create_daily_counts(
        spark,
        spike=[0, 90],
        twin=[900],
        flat=[30, 60, 60, 60],
        small=[49],
        open=[0] * 7 + [99],
    )
    flat_df = peak_shapes(counts_df, "2024-01-11").filter("repo_name = 'flat'")
    assert collect_rows(flat_df) == [
        ("flat", date(2024, 1, 2), 60, [0, 0, 0.5, 1, 1, 1, 0])
    ]
    clusters_df = curve_shape_clusters(counts_df, "2024-01-11").select(
        "repo_name", "cluster"
    )
    assert dict(collect_rows(clusters_df)) == {"spike": 0, "twin": 0, "flat": 1}


def test_trend_phases_handle_dips_outages_and_partial_day(spark):
    # No repo has rows on the 7th, simulating an outage. The 20th is a partial day.
    counts_df = create_daily_counts(
        spark,
        wave=[1, 0, 4, 0, 20, 90, 0, 80, 30, 5, 1],
        steady=[40, 55, 35, 50, 45, 60, 0, *[45] * 13],
        climber=[0] * 16 + [5, 20, 100, 8],
        tiny=[0, 4, 5],
    )
    phases_df = trend_phases(counts_df, "2024-01-20T03:00").orderBy(
        "repo_name", "phase_number"
    )
    day_cols = [dayofmonth(name) for name in ("start_day", "end_day", "took_off_on")]
    assert collect_rows(phases_df.select("repo_name", "phase", "stars", *day_cols)) == [
        ("climber", "rising", 25, 17, 18, 17),
        ("climber", "peak", 108, 19, 20, 17),
        ("steady", "quiet", 870, 1, 20, None),
        ("tiny", "quiet", 9, 2, 20, None),
        ("wave", "quiet", 1, 1, 2, 3),
        ("wave", "rising", 24, 3, 5, 3),
        ("wave", "peak", 170, 6, 8, 3),
        ("wave", "fading", 35, 9, 10, 3),
        ("wave", "quiet", 1, 11, 20, 3),
    ]


def test_surge_onset_is_detected_against_per_repo_baseline(spark):
    counts_df = create_daily_counts(
        spark,
        late_step=[0] * 200 + [10] * 110 + [300] * 55,
        long_plateau=[1] * 100 + [500] * 265,
        flat=[0] * 245 + [20] * 120,
        launch=[0] * 50 + [400, 90, 20, 4, 1],
        drift=[20 + day // 4 for day in range(365)],
    )
    phases_df = trend_phases(counts_df, START + 365 * DAY).orderBy(
        "repo_name", "phase_number"
    )
    day_offset_cols = [
        datediff(name, lit(START.date())) for name in ("start_day", "took_off_on")
    ]
    assert collect_rows(phases_df.select("repo_name", "phase", *day_offset_cols)) == [
        ("drift", "quiet", 0, None),
        ("flat", "quiet", 245, None),
        ("late_step", "quiet", 200, 310),
        ("late_step", "peak", 310, 310),
        ("launch", "peak", 50, 50),
        ("launch", "fading", 51, 50),
        ("launch", "quiet", 54, 50),
        ("long_plateau", "quiet", 0, 100),
        ("long_plateau", "peak", 100, 100),
    ]


def test_phases_cover_every_curve_without_gaps(spark, folder):
    phases_df = scores.trend_change_points(spark, folder)
    rows = sorted(
        collect_rows(phases_df.select("repo_name", "start_day", "end_day", "phase"))
    )
    for previous, current in pairwise(rows):
        if previous[0] == current[0]:
            assert previous[2] + DAY == current[1] and previous[3] != current[3]
    summary_df = phases_df.groupBy("repo_name").agg(
        F.min("start_day").alias("first_day"),
        F.sum("stars").alias("total"),
        F.max("best_day_stars").alias("best"),
    )
    expected_sql = f"""
        SELECT repo_name, min(day) AS first_day, sum(stars)::BIGINT AS total, max(stars) AS best
        FROM ({DAILY_STARS_SQL}) GROUP BY ALL"""
    assert_same_rows(summary_df, run_duckdb_sql(folder, expected_sql))


def test_inflation_flags_coordinated_stars_and_spam_but_not_organic_launch(spark):
    rng, events = random.Random(8), []

    def add_organic_events(name, num_starrers, hours):
        for actor in rng.sample(range(2000), num_starrers):
            events.append(
                star(
                    name,
                    actor,
                    START + rng.random() * hours * HOUR,
                    event_id=len(events),
                )
            )
            if rng.random() < 0.25:
                events.append(star(name, actor, START, event_type="ForkEvent"))

    for i in range(40):
        add_organic_events(f"natural/{i}", 25, hours=300)
    add_organic_events("natural/launch", 300, hours=12)
    for i in range(4):
        events += [
            star(f"bought/{i}", actor, START + i * DAY) for actor in range(-12, 0)
        ]
    redelivered = [event for event in events if event[3] == "natural/0"]
    events += [*redelivered * 9, star("natural/1", None, START), star(None, 1, START)]
    events += [star("anonymous", None, START, event_id=n) for n in range(10)]
    add_organic_events("spam/mixed", 25, hours=300)
    for name, num_accounts in ("spam/alone", 5), ("spam/mixed", 2):
        events += [
            star(name, 5000 + n % num_accounts, START, event_id=-n) for n in range(1000)
        ]

    scored_df = inflation_scores(
        table(spark, "repo_events", events), table(spark, "repo_metadata", [])
    )
    rows = scored_df.collect()
    spam_repos = {"spam/alone", "spam/mixed"}
    assert len(rows) == 48
    assert {r.repo_name for r in rows if r.flagged} == {
        f"bought/{n}" for n in range(4)
    } | spam_repos
    assert {
        row.repo_name for row in rows if row.repeat_share or row.spam_share
    } == spam_repos
    assert all(0 <= row.discounted_stars <= row.starrers for row in rows)


def test_inflation_flags_agree_with_lockstep_rings(spark, folder):
    ring_repos = {
        name for name, *_ in collect_rows(networks.lockstep_rings(spark, folder))
    }
    rows = scores.inflated_star_scores(spark, folder).collect()
    non_ring_rows = [row for row in rows if row.repo_name not in ring_repos]
    assert np.mean([row.flagged for row in rows if row.repo_name in ring_repos]) >= 0.95
    assert np.mean([row.flagged for row in non_ring_rows]) <= 0.05
    assert max(non_ring_rows, key=lambda row: row.stars).score <= 0.1


def test_inflation_flags_agree_with_moderator_labels(spark, folder):
    latest_verdicts_sql = """
        SELECT repo_name, arg_max(verdict, (reviewed_at, review_id)) = 'bought' FROM star_reviews
        WHERE verdict IN ('bought', 'organic') GROUP BY ALL"""
    is_bought = dict(
        collect_rows(run_duckdb_sql(folder, latest_verdicts_sql, ["star_reviews"]))
    )
    flags = collect_rows(
        scores.inflated_star_scores(spark, folder).select("repo_name", "flagged")
    )
    for label in (True, False):
        matches = [
            flag == label for name, flag in flags if is_bought.get(name) is label
        ]
        assert np.mean(matches) > 0.9
