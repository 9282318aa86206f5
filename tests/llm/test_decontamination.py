import random
from collections import Counter

import pytest

from starwake.llm import queries
from starwake.llm.decontamination import find_contamination
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample,
    get_shingles,
)
from tests.support import get_data_dir, collect_rows, table


def brute_force_contamination(docs, items):
    items = [(item_id, get_shingles(text, 5)) for item_id, text in items]
    return Counter(
        (doc_id, item_id, len(item & doc), len(item), len(item & doc) / len(item))
        for doc_id, doc in [(doc_id, get_shingles(text, 5)) for doc_id, text in docs]
        for item_id, item in items
        if item and 5 * len(item & doc) >= 4 * len(item)
    )


def collect_contamination(spark, docs, items, **options):
    items = table(spark, "item_id long, text string", items).selectExpr(
        "*", "1 AS sketch"
    )
    return Counter(
        collect_rows(find_contamination(documents(spark, docs), items, **options))
    )


@pytest.mark.parametrize("block_bytes", [10**7, 60_000])
def test_full_truncated_and_fragmented_items_match_brute_force(spark, block_bytes):
    rng = random.Random(7)
    items = [generate_text(f"item {size}", size) for size in [*range(3, 40), 104, 500]]
    docs = []
    for item in items * 6:
        excerpt = item[: round(len(item) * rng.uniform(0.75, 1.1))]
        excerpt.insert(rng.choice([0, rng.randrange(len(excerpt))]), "interrupted")
        docs.append(
            " ".join(
                generate_text(len(docs), rng.choice([0, 50, 2_000])) + excerpt
            ).upper()
        )
    docs = [
        *enumerate(docs + EDGE_CASE_TEXTS),
        (None, " ".join(items[9])),
        (0, docs[0]),
    ]
    items = list(enumerate([" ".join(item) for item in items] + EDGE_CASE_TEXTS))
    items += [items[20], (None, items[21][1])]

    matches = collect_contamination(spark, docs, items, block_bytes=block_bytes)
    assert matches == brute_force_contamination(docs, items)
    assert min(row[-1] for row in matches) == 0.8


def test_sample_documents_match_brute_force(spark):
    matches = Counter(
        collect_rows(queries.benchmark_contamination(spark, get_data_dir("sf0.01")))
    )
    docs = sample("documents", "doc_id", "text")
    items = sample("benchmark", "item_id", "text")
    assert matches and matches == brute_force_contamination(docs, items)


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, "")], [(1, "")])]
)
def test_empty_inputs_return_no_matches(spark, docs, items):
    assert not collect_contamination(spark, docs, items)
