import random
from collections import Counter

import pytest

from starwake.llm import substrings
from starwake.llm.substrings import removal_intervals, remove_repeats
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, split_words
from tests.support import collect_rows


def brute_force_substring_dedup(rows, width):
    def get_windows(words):
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    min_id_by_window = {}
    for doc_id, text in rows:
        for window in get_windows(split_words(text)) if doc_id is not None else ():
            min_id_by_window[window] = min(doc_id, min_id_by_window.get(window, doc_id))
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for start, window in enumerate(get_windows(words)):
            if doc_id is not None and min_id_by_window[window] < doc_id:
                removed_positions.update(range(start, start + width))
        retained_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, " ".join(retained_words), len(words), len(removed_positions)


@pytest.mark.parametrize(
    "width, bucket_bytes, broadcast_rows", [(13, 10**7, 10**6), (4, 9_000, 0)]
)
def test_substring_dedup_matches_brute_force(
    spark, monkeypatch, width, bucket_bytes, broadcast_rows
):
    monkeypatch.setattr(substrings, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(5)
    passage = generate_text("passage", 60)
    texts = EDGE_CASE_TEXTS * 2 + [
        " ".join(generate_text(seed, 300, vocabulary=2)) for seed in range(12)
    ]
    for seed in range(90):
        excerpt = passage[rng.randrange(30) : rng.randrange(30, 61)]
        texts.append(
            rng.choice(" \n").join(
                generate_text(seed, rng.randrange(20)) + excerpt * (seed % 3)
            )
        )
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), len(texts) - 2)]
    rows = list(zip(reversed(ids), texts))
    rows += [*rows[-9:], (None, " ".join(passage))]

    deduplicated = remove_repeats(documents(spark, rows), width, bucket_bytes).drop(
        "removed"
    )
    assert Counter(collect_rows(deduplicated)) == Counter(
        brute_force_substring_dedup(rows, width)
    )


def test_merges_overlapping_and_adjacent_windows(spark):
    rows = [(1, "a b c"), (2, "x y"), (3, "a b c x y - x y - b a"), (4, "p q p q")]
    assert collect_rows(removal_intervals(documents(spark, rows), width=2)) == [
        (3, [{"start": 0, "end": 5}, {"start": 6, "end": 8}])
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, " ".join(generate_text(1, 20)))]]
)
def test_handles_corpora_without_duplicates(spark, rows):
    deduplicated = remove_repeats(documents(spark, rows)).drop("removed")
    assert collect_rows(deduplicated) == list(brute_force_substring_dedup(rows, 13))
