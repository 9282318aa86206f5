"""Tests for toxicity scoring. Toxic texts are synthetic: random words plus marker tokens."""

import pytest

from starwake.llm import queries
from starwake.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, sample
from tests.support import get_data_dir, collect_rows, table

LABELS_SCHEMA = "doc_id long, toxic int"


def test_held_out_recall_meets_per_class_thresholds(spark):
    labels = dict(sample("labels", "doc_id", "toxic", scale="sf0.1"))
    scores = collect_rows(queries.toxicity_scores(spark, get_data_dir("sf0.1")))
    assert len(scores) == len(sample("documents", "doc_id", scale="sf0.1"))
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in scores
    )
    for label, min_recall in (0, 0.99), (1, 0.8):
        correct = [
            row[3] == label for row in scores if row[1] and labels.get(row[0]) == label
        ]
        assert sum(correct) / len(correct) >= min_recall


@pytest.mark.parametrize("shard_bytes, max_shards", [(10**7, 1), (40_000, 2)])
def test_sparse_model_learns_word_order(spark, shard_bytes, max_shards):
    markers = ["grr {} bah", "bah {} grr", "{} hiss boo", "boo hiss {}"]
    rows = [
        (
            n,
            " ".join(
                [
                    *generate_text(n, 10),
                    markers[n % 4].format(n),
                    *generate_text(n + 0.5, 10),
                ]
            ),
        )
        for n in range(1_200)
    ]
    docs = documents(spark, rows)
    labels = [(n, 1 - n % 2) for n in range(1_000)]
    model = train_toxicity(
        docs,
        table(spark, LABELS_SCHEMA, labels),
        shard_bytes=shard_bytes,
        max_shards=max_shards,
    )
    assert model.count() < 30
    assert all(
        predicted == 1 - n % 2
        for n, _, predicted in collect_rows(score_toxicity(docs, model))
    )


def test_scores_edge_case_rows_without_truncating_text(spark):
    rows = [
        (n, "GRR, " * (n % 4 == 0) + " ".join(generate_text(n, 9))) for n in range(200)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    edge_cases = [
        *enumerate(EDGE_CASE_TEXTS, 200),
        (None, "fine"),
        (200, None),
        (300, "ok " * 50_000 + "grr!"),
    ]
    model = train_toxicity(
        documents(spark, rows + edge_cases),
        table(spark, LABELS_SCHEMA, labels + [(200, 0)]),
    )
    scores = collect_rows(score_toxicity(documents(spark, edge_cases), model))
    assert len(scores) == len(edge_cases)
    assert [doc_id for doc_id, _, predicted in scores if predicted] == [300]


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(2, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    docs = documents(spark, [(1, "some words"), (2, None)])
    model = train_toxicity(docs, table(spark, LABELS_SCHEMA, labels))
    assert [row[2] for row in collect_rows(score_toxicity(docs, model))] == [0, 0]
