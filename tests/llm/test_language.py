import pytest

from starwake.llm import queries
from starwake.llm.language import identify_languages, train_languages
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, sample
from tests.support import get_data_dir, collect_rows, table

# Synthetic languages. The word "aaab" resembles language "aa" but is only in the "zz" vocabulary.
TRAINING_ROWS = [
    ("aa", "aaa aaaa, aab aaaaa baaab"),
    ("zz", "zzz zyz aaab ŽŽ"),
    ("zz", None),
]
TRAINING_ROWS += [(None, "aaab " * 99), ("nn", "123")]


def train_model(spark, rows, **options):
    docs = table(spark, "lang string, text string", rows).selectExpr(
        "*", "0 AS n", "0 AS level"
    )
    return train_languages(docs, **options)


def test_held_out_accuracy_meets_threshold(spark):
    labels = dict(sample("documents", "doc_id", "lang"))
    predictions = collect_rows(queries.language_id(spark, get_data_dir("sf0.01")))
    assert len(predictions) == len(labels) and all(
        0 <= row[3] <= 1 for row in predictions
    )
    correct = [
        labels[doc_id] == lang for doc_id, held_out, lang, _ in predictions if held_out
    ]
    assert sum(correct) / len(correct) >= 0.97


def test_prefers_known_words_and_backs_off_for_unseen_words(spark):
    expected = {
        "aaab": "zz",
        "aaaab": "aa",
        "qqyq": "zz",
        "ž!": "zz",
        "12 - 3": "und",
        None: "und",
    }
    expected |= {"": "und", "日本語": "aa", "1 " * 200_000 + "ZZZ": "zz"}
    rows = list(enumerate(expected))
    predictions = sorted(
        collect_rows(
            identify_languages(
                documents(spark, rows), train_model(spark, TRAINING_ROWS)
            )
        )
    )
    assert [lang for _, lang, _ in predictions] == list(expected.values())
    assert [score for *_, score in predictions[4:8]] == [0, 0, 0, 0.5]


def test_training_on_edge_case_texts_respects_max_entries(spark):
    model = train_model(
        spark,
        TRAINING_ROWS + [("odd", text) for text in EDGE_CASE_TEXTS],
        max_entries=60,
    )
    assert 0 < model.count() <= 60
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "again"), (None, "again")]
    predictions = collect_rows(identify_languages(documents(spark, rows), model))
    assert len(predictions) == len(rows)
    assert [lang for doc_id, lang, _ in predictions if doc_id is None] == ["odd", "odd"]


@pytest.mark.parametrize("rows", [[], [(1, "word")]])
def test_empty_model_predicts_undetermined(spark, rows):
    predictions = identify_languages(documents(spark, rows), train_model(spark, []))
    assert collect_rows(predictions) == [(doc_id, "und", 0) for doc_id, _ in rows]
