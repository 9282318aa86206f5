"""Check graph algorithms against brute force on random feeds with bots, duplicates and bad rows."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from starwake.clock import DAY, HOUR, utc
from starwake.graph import campaigns, overlap
from starwake.graph.campaigns import ghost_networks
from starwake.graph.components import connected_components
from starwake.graph.families import rename_families
from starwake.graph.page_rank import audience_rank
from starwake.graph.rings import dense_core, lockstep_rings
from starwake.graph.scouts import scout_table, scout_watchlist
from tests.samples import star
from tests.support import collect_rows, table

START = utc("2024-01-01")
EDGE_CASE_EVENTS = [
    star("r/0", None, START),
    star("", 1, START),
    star(None, 1, START),
    star("r/0", 999, None, received_at=START),
    star("r/0", 998, START, event_type="watchevent"),
]


def find_connected_components(edges):
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return components


@pytest.fixture(scope="module")
def audiences():
    """Return actor sets by repo, with varied overlap, duplicates and four bots that star about half the repos."""
    rng, starrers = random.Random(4), {}
    for i in range(90):
        group_actors = range(100 * (i % 9), 100 * (i % 9) + 12)
        exclusive_actors = {
            10_000 + 10 * i + offset for offset in range(rng.randrange(4))
        }
        bots = {bot for bot in range(-4, 0) if rng.random() < 0.55}
        starrers[f"r/{i}"] = (
            set(rng.sample(group_actors, rng.randint(1, 11))) | exclusive_actors | bots
        )
    for i in range(6):
        starrers[f"copy/{i}"] = set(range(5000, 5008)) | {20_000 + i}
        starrers[f"echo/{i}"] = starrers["r/1"]
    return starrers


@pytest.fixture(scope="module")
def events(spark, audiences):
    stars = [
        star(name, actor, START)
        for name, actors in audiences.items()
        for actor in actors
    ]
    return table(spark, "repo_events", stars + stars[::7] + EDGE_CASE_EVENTS)


def test_connected_components_handle_long_chain_hub_and_self_loop(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(501, 540)),
        (900, 900),
        (501, 500),
    ]
    edges_df = table(spark, "a long, b long", edges)
    node_labels = collect_rows(connected_components(edges_df))
    assert len(node_labels) == len(find_connected_components(edges))
    assert find_connected_components(node_labels) == find_connected_components(edges)
    assert len({component for _, component in node_labels}) == 3


def test_rename_families_link_renamed_repos_and_reused_names(spark):
    id_name_pairs = [(1, "c"), (1, "b"), (2, "b"), (2, "D"), (2, "D"), (3, "a")]
    id_name_pairs += [(4, ""), (None, "x"), (3, None)]
    events = [
        (0, None, repo_id, name, None, None, START) for repo_id, name in id_name_pairs
    ]
    counts = [(START, "c", 2), (START, "b", 3), (START, "unseen", 9)]
    counts_df = table(spark, "hourly_stars", counts)
    families_df = rename_families(table(spark, "repo_events", events), counts_df)
    assert sorted(collect_rows(families_df)) == [
        ("D", "D", 3, 5),
        ("a", "a", 1, 0),
        ("b", "D", 3, 5),
        ("c", "D", 3, 5),
    ]


@pytest.mark.parametrize("threshold, tile_size", [(0.5, 2000), (0.3, 4)])
def test_shared_audiences_match_brute_force_jaccard(
    events, audiences, monkeypatch, threshold, tile_size
):
    monkeypatch.setattr(overlap, "TILE_SIZE", tile_size)
    eligible = sorted(
        (name, actors) for name, actors in audiences.items() if len(actors) >= 5
    )
    pairs = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(eligible, 2)
    ]
    result_df = overlap.shared_audiences(events, threshold, min_audience=5)
    assert sorted(collect_rows(result_df)) == [
        pair for pair in pairs if pair[3] >= threshold
    ]


@pytest.mark.parametrize("busy_above", [5, 30, 1000])
def test_ghost_networks_count_every_link(
    spark, events, audiences, monkeypatch, busy_above
):
    monkeypatch.setattr(campaigns, "GHOSTS_PER_TILE", 16)
    metadata = [
        ("r/2", START, 1, START),
        ("copy/0", START, None, START),
        ("r/3", None, 1, START),
    ]
    ghosts = sorted(set(audiences) - {"r/2", "copy/0"})
    links = [
        (a, b)
        for a, b in combinations(ghosts, 2)
        if len(audiences[a] & audiences[b]) >= 3
    ]
    degrees = Counter(name for link in links for name in link)
    expected = [
        (name, degrees[name], min(component), len(component))
        for name, component in find_connected_components(links).items()
    ]
    networks_df = ghost_networks(
        events, table(spark, "repo_metadata", metadata), busy_above=busy_above
    )
    assert sorted(collect_rows(networks_df)) == sorted(expected)


def test_bot_pool_yields_one_edge_per_ghost_instead_of_all_pairs(spark):
    rng = random.Random(5)
    bots_by_repo = {f"g/{i}": set(rng.sample(range(40), 10)) for i in range(600)}
    stars = [(name, bot, 0) for name, bots in bots_by_repo.items() for bot in bots]
    stars_df = table(spark, "repo_name string, actor_id long, reach long", stars)
    link_counts_df, edges_df = campaigns.count_links_by_tile(stars_df, min_shared=3)
    assert edges_df.count() == len(bots_by_repo)
    assert dict(collect_rows(link_counts_df.select("repo_name", "links"))) == {
        name: sum(len(bots & other_bots) >= 3 for other_bots in bots_by_repo.values())
        - 1
        for name, bots in bots_by_repo.items()
    }


def test_scout_skill_counts_only_hits_within_horizon(spark, tmp_path):
    # "hit" becomes hot on day 8. Actors 1, 2 and 3 star it 8, 7 and 1 days earlier; the rest too late.
    stars = [
        ("hit", 1, 0),
        ("hit", 2, 1),
        ("hit", 3, 7),
        *(("hit", n, 8) for n in range(2, 7)),
    ]
    stars += [("miss", 2, 9), ("miss", 2, 11), ("hit", 7, 12), ("unscouted", 1, 10)]
    stars += [("next", 2, 10), ("next", 3, 12), ("next", 4, 12), ("next", 5, 9)]
    event_rows = [
        star(name, actor, START + day * DAY) for name, actor, day in stars
    ] * 2 + EDGE_CASE_EVENTS
    events_df = table(spark, "repo_events", event_rows)
    root = str(tmp_path)
    watchlist_df = scout_watchlist(events_df, "2024-01-11", root, hot_stars=3)
    assert collect_rows(watchlist_df) == [("next", 3, 2, pytest.approx(1 / 3 + 1 / 2))]
    assert sorted(collect_rows(scout_table(spark, root).read())) == [
        (2, 2, 1, 1 / 3),
        (3, 1, 1, 1 / 2),
    ]


def test_lockstep_rings_keep_only_dense_core(spark):
    visits = {
        (f"crew{ring}/{i % 3}", START + i * HOUR, 10 * ring + member)
        for ring in (1, 2)
        for i in range(4)
        for member in range(3)
    }
    # Add a chain attached to ring 1, pruned iteratively from its far end, and single-repo actors.
    chain = [10, *range(100, 104)]
    visits |= {
        (f"chain/{a}", START, actor) for a, b in pairwise(chain) for actor in (a, b)
    }
    visits |= {
        ("one/name", START + hours * HOUR, actor)
        for hours in (0, 1)
        for actor in (200, 201)
    }
    event_rows = [
        star(name, actor, hour + HOUR / 2) for name, hour, actor in visits
    ] * 2 + EDGE_CASE_EVENTS

    rings_df = lockstep_rings(table(spark, "repo_events", event_rows), 2, 2)
    assert sorted(collect_rows(rings_df)) == sorted(
        (f"crew{ring}/{i % 3}", START + i * HOUR, 3, 10 * ring, 3, 4)
        for ring in (1, 2)
        for i in range(4)
    )


def test_dense_core_matches_reference_implementation(spark):
    rng = random.Random(3)
    visits = {
        (f"r/{rng.randrange(70)}", rng.randrange(3), rng.randrange(230))
        for _ in range(790)
    }
    core, iterations = visits, 0
    while True:
        actors_per_repo_hour = Counter(visit[:2] for visit in core)
        repos_per_actor = Counter(actor for _, actor in {visit[::2] for visit in core})
        remaining = {
            visit
            for visit in core
            if actors_per_repo_hour[visit[:2]] >= 3 and repos_per_actor[visit[2]] >= 3
        }
        if remaining == core:
            break
        core, iterations = remaining, iterations + 1
    assert core and iterations > 3

    result_df = dense_core(
        table(spark, "repo_name string, hour long, actor_id long", visits), 3, 3
    )
    assert sorted(
        collect_rows(result_df.select("repo_name", "hour", "actor_id"))
    ) == sorted(core)


@pytest.mark.parametrize("iterations, links_per_shard", [(10, 1000), (2, 5)])
def test_audience_rank_matches_reference_power_iteration(
    events, audiences, iterations, links_per_shard
):
    actor_degrees = Counter(actor for actors in audiences.values() for actor in actors)
    scores = dict.fromkeys(audiences, 1 / len(audiences))
    for _ in range(iterations):
        actor_scores = defaultdict(float)
        for name, actors in audiences.items():
            for actor in actors:
                actor_scores[actor] += scores[name] / len(actors)
        scores = {
            name: 0.15 / len(audiences)
            + 0.85 * sum(actor_scores[a] / actor_degrees[a] for a in actors)
            for name, actors in audiences.items()
        }

    ranked = collect_rows(
        audience_rank(events, iterations, links_per_shard=links_per_shard)
    )
    assert sorted(row[:2] for row in ranked) == sorted(
        (k, len(v)) for k, v in audiences.items()
    )
    assert {name: score for name, _, score in ranked} == pytest.approx(
        scores, rel=1e-12
    )
