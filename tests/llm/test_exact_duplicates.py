import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import length, xxhash64

from starwake.llm import exact_duplicates
from starwake.llm.exact_duplicates import Snapshot, exact_duplicate_groups, match_batch
from starwake.llm.fuse_filter import FuseFilter
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import collect_rows


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1_000, 100_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(-(2**63), 2**63, size + 100_000)
    fuse_filter = FuseFilter.build(np.tile(keys[:size], 2))
    assert fuse_filter.may_contain(keys[:size]).all()
    assert fuse_filter.may_contain(keys[size:]).mean() < 0.005
    assert len(fuse_filter.fingerprints) < 1.2 * size + 300


@pytest.mark.parametrize("batches", [1, 3])
def test_groups_match_brute_force_regardless_of_batch_count(spark, batches):
    rng = random.Random(2)
    texts = EDGE_CASE_TEXTS * 2 + ["hot"] * 100 + ["hot ", "é", "e\u0301"]
    texts += [str(rng.randrange(120)) for _ in range(200)]
    rows = list(zip(rng.sample(range(-400, 400), len(texts)), texts))
    rows += rows[::30]
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)

    groups = exact_duplicate_groups(
        documents(spark, [*rows, (None, "hot")]), batches, 25
    )
    assert sorted(collect_rows(groups)) == sorted(
        (
            doc_id,
            max(group),
            len(group),
            doc_id == max(group),
            sha256(text.encode()).hexdigest(),
        )
        for text, group in ids_by_text.items()
        for doc_id in group
    )


@pytest.mark.parametrize("keys_collide", [False, True])
def test_matches_batch_against_saved_snapshot_by_exact_content(
    spark, tmp_path, monkeypatch, keys_collide
):
    if keys_collide:
        monkeypatch.setattr(
            exact_duplicates, "_key_of", lambda sha: xxhash64(length(sha))
        )
    Snapshot.build(documents(spark, [(1, "old"), (2, None), (3, "gone")])).save(
        str(tmp_path)
    )
    batch = documents(
        spark, [(10, "old"), (11, "old"), (12, "new"), (13, "new"), (14, "")]
    )
    matched = match_batch(batch, [Snapshot.load(spark, str(tmp_path))]).drop(
        "text_sha256"
    )
    assert sorted(collect_rows(matched)) == [
        (10, 1),
        (11, 1),
        (12, 13),
        (13, 13),
        (14, 2),
    ]
