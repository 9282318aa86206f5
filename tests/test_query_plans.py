"""Tests for the physical plan properties that determine query performance at scale."""

import re

import pytest

from starwake.queries import (
    acceleration,
    archive,
    curves,
    events,
    ghosts,
    ingest,
    leaderboards,
)
from starwake.queries import metadata, streaks, summaries
from starwake.session import configured
from tests.support import NO_AUTO_BROADCAST_CONF, get_data_dir


@pytest.fixture
def plan_of(spark, capsys):
    """Return a function that captures a query's physical plan with auto-broadcast disabled."""

    def explain(query):
        with configured(spark, NO_AUTO_BROADCAST_CONF):
            query(spark, get_data_dir("sf0.001")).explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


@pytest.mark.parametrize(
    "query",
    [
        leaderboards.top_n_in_range,
        leaderboards.trailing_top,
        acceleration.acceleration_board,
    ],
)
def test_leaderboard_uses_one_pruned_scan_one_shuffle_and_no_global_sort(
    plan_of, query
):
    plan = plan_of(query)
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(hour.*LessThan\(hour", plan)
    assert (plan.count("FileScan"), count_shuffles(plan)) == (1, 1)
    assert (
        "partial_sum" in plan and "TakeOrderedAndProject" in plan and "Join" not in plan
    )


def test_star_curve_pushes_down_repo_name_filter(plan_of):
    assert "EqualTo(repo_name," in plan_of(curves.star_curve)


def test_hourly_counts_pushes_down_event_type_and_prunes_columns(plan_of):
    plan = plan_of(events.hourly_counts)
    assert "EqualTo(event_type,WatchEvent)" in plan
    assert "struct<event_type:string,repo_name:string,created_at:timestamp>" in plan


@pytest.mark.parametrize(
    "query",
    [
        events.event_type_boards,
        leaderboards.rank_movers,
        leaderboards.hot_list_tenure,
        acceleration.acceleration_history,
    ],
)
def test_top_n_per_group_applies_window_group_limit_before_shuffle(plan_of, query):
    plan = plan_of(query)
    partial_limit_count = len(re.findall(r"WindowGroupLimit .*Partial", plan))
    assert partial_limit_count == plan.count("Window [row_number()") > 0


def test_enriching_top_repos_does_not_shuffle_metadata(plan_of):
    assert "SortMergeJoin" not in plan_of(summaries.summary_prompts)


@pytest.mark.parametrize("query", [ingest.stored_plus_fresh, archive.archive_hours])
def test_file_name_filter_is_pushed_down(plan_of, query):
    (file_names,) = re.findall(
        r"PushedFilters: .*In\(file_name, \[(.*?)\]", plan_of(query)
    )
    assert "2025-03-12-" in file_names and "2025-03-10-15" not in file_names


def test_filters_do_not_repeat_json_parsing(plan_of):
    plan_lines = plan_of(ingest.stored_plus_fresh).splitlines()
    from_json_lines = [line for line in plan_lines if "from_json" in line]
    assert from_json_lines and all("- Project " in line for line in from_json_lines)


@pytest.mark.parametrize(
    "query",
    [
        archive.line_fields,
        curves.dense_daily_curves,
        ghosts.ghost_candidates,
        ghosts.ghost_history,
        metadata.availability_history,
        metadata.star_total_drift,
        streaks.fast_growing,
        streaks.streak_threshold_sweep,
    ],
)
def test_queries_avoid_python_udfs_and_cross_joins(plan_of, query):
    assert not re.search("Python|InPandas|InArrow|Cartesian|NestedLoop", plan_of(query))
