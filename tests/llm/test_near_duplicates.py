import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starwake.llm import queries
from starwake.llm.minhash import MultiIndex
from starwake.llm.near_duplicates import Settings, near_duplicate_groups
from starwake.llm.words import shingle_sets
from starwake.sources import scratch
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample,
    get_shingles,
)
from tests.support import get_data_dir, collect_rows


def brute_force_near_duplicates(rows, width):
    shingles = {
        doc_id: get_shingles(text, width) for doc_id, text in rows if doc_id is not None
    }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if left and 5 * min(len(left), len(right)) >= 4 * max(len(left), len(right)):
            if 9 * len(left & right) >= 4 * (len(left) + len(right)):
                merged = groups[left_id] | groups[right_id]
                groups.update(dict.fromkeys(merged, merged))
    min_ids = {doc_id: min(group) for doc_id, group in groups.items()}
    return sorted(
        (i, len(shingles[i]), min_ids[i], i == min_ids[i])
        for i, _ in rows
        if i is not None
    )


@pytest.fixture(scope="module")
def corpus():
    """Build many variants around the Jaccard threshold, a transitive chain and boundary cases."""
    rng = random.Random(10)
    base = generate_text("base", 200)
    chain_words = generate_text("chain", 400)
    texts = []
    for _ in range(150):
        edited = list(base)
        for position in rng.sample(range(200), rng.randrange(8)):
            edited[position] = rng.choice(["one", "two"])
        texts.append(edited)
    texts += [chain_words[start : start + 100] for start in range(0, 300, 10)]
    texts += [
        generate_text("at 0.8", 9),
        generate_text("at 0.8", 8),
        generate_text("below", 103),
        generate_text("below", 83),
    ]
    texts += [generate_text(seed, 30) + base[:40] for seed in range(40)]
    texts = (
        [" ".join(words) for words in texts]
        + EDGE_CASE_TEXTS * 2
        + ["\n".join(base).upper()]
    )
    rows = list(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))
    return rows + rows[::40] + [(None, texts[0])]


def test_groups_match_brute_force(spark, corpus):
    groups = near_duplicate_groups(documents(spark, corpus))
    assert sorted(collect_rows(groups)) == brute_force_near_duplicates(corpus, 5)


def test_small_tiles_and_blocks_without_broadcast_match_brute_force(
    spark, corpus, monkeypatch
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", -1)
    settings = Settings(shingle_words=4, tile_size=16, block_weight=3_000)
    groups = near_duplicate_groups(documents(spark, corpus), settings)
    assert sorted(collect_rows(groups)) == brute_force_near_duplicates(corpus, 4)


def test_sample_documents_match_brute_force(spark):
    groups = queries.near_dedup(spark, get_data_dir("sf0.01"))
    assert sorted(collect_rows(groups)) == brute_force_near_duplicates(
        sample("documents", "doc_id", "text"), 4
    )


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(8, 6, 2, 8), MultiIndex(9, 3, 0)]
)
def test_signatures_within_radius_are_paired_in_exactly_one_bucket(index):
    rng = np.random.default_rng(1)
    signature = rng.integers(256, size=(1, index.length)).astype(index.symbol)
    # Mismatches distributed evenly across chunks are the worst case.
    for _ in range(50):
        positions = rng.permuted(
            np.arange(index.length).reshape(index.chunks, -1), axis=1
        )
        for distance in 0, rng.integers(index.radius), index.radius, index.radius + 1:
            mutated = signature.copy()
            mutated[0, rng.permutation(positions).T.ravel()[:distance]] ^= 1
            shared_keys = np.intersect1d(index.keys(signature), index.keys(mutated))
            pair_count = sum(
                index.close_pairs(key, signature, mutated).sum() for key in shared_keys
            )
            assert pair_count == (distance <= index.radius)


def test_signature_distances_are_binomial():
    index = MultiIndex()
    word_lists = [generate_text(seed, 104) for seed in range(2_000)]
    full_signatures, truncated_signatures = (
        index.sign(
            shingle_sets(pa.array([" ".join(words[:n]) for words in word_lists]), 5)
        )
        for n in (104, 84)
    )
    distances = (full_signatures != truncated_signatures).sum(axis=1)
    assert distances.mean() == pytest.approx(index.length * 0.2, rel=0.02)
    assert distances.var() == pytest.approx(index.length * 0.2 * 0.8, rel=0.1)
