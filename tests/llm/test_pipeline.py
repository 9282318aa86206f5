"""Tests for the corpus pipeline. Toxic texts are synthetic: random words plus a marker token."""

from collections import Counter
from hashlib import sha256

import corpus_pipeline
from starwake.llm.tables import SCHEMAS
from starwake.sources.scratch import materialize
from tests.llm.corpora import documents, generate_text
from tests.support import get_physical_plan, collect_rows, table


def write_tables(spark, data_dir, **tables):
    for name, rows in tables.items():
        table(spark, SCHEMAS[name], rows).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    texts = {n: "grr " * (n < 30) + " ".join(generate_text(n, 80)) for n in range(120)}
    benchmark_text = " ".join(generate_text("item", 20))
    texts |= {200: texts[50], 201: None, 202: "", 203: texts[60] + " more", 204: " "}
    texts |= {205: " ".join(generate_text("long", 30_000)) + " " + benchmark_text}
    labels = [(n, None, int(n < 30)) for n in range(5, 100)]
    data_dir = write_tables(
        spark, tmp_path, labels=labels, benchmark=[(1, benchmark_text), (2, None)]
    )
    rows = [*texts.items(), (70, texts[70]), (None, "no id")]

    docs = documents(spark, rows)
    *filters, (_, tokenize) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filters, [range(30), [50, 201], [203], [205]], strict=True
    ):
        filtered_docs = materialize(stage(spark, docs, data_dir))
        rows = [row for row in rows if row[0] not in dropped_ids]
        assert filtered_docs.columns == docs.columns
        assert Counter(collect_rows(filtered_docs.select("doc_id", "text"))) == Counter(
            rows
        )
        docs = filtered_docs
    tokens = tokenize(spark, docs, data_dir).select("doc_id", "decoded_sha256")
    assert Counter(collect_rows(tokens)) == Counter(
        (doc_id, sha256((text or "").encode()).hexdigest()) for doc_id, text in rows
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    data_dir = write_tables(spark, tmp_path, documents=[], labels=[], benchmark=[])
    tokens = corpus_pipeline.run(spark, data_dir)
    assert tokens.columns == ["doc_id", "token_ids", "n_tokens", "decoded_sha256"]
    assert tokens.isEmpty()


def test_tokenization_does_not_inline_vocabulary_in_query_plans(
    spark, tmp_path, monkeypatch
):
    docs = documents(spark, [(1, "so so so rare")])
    plans = []
    original_to_arrow = type(docs).toArrow

    def to_arrow_spy(df):
        plans.append(get_physical_plan(df))
        return original_to_arrow(df)

    monkeypatch.setattr(type(docs), "toArrow", to_arrow_spy)
    tokens = corpus_pipeline.tokenize(spark, docs, str(tmp_path)).select(
        "decoded_sha256"
    )
    assert collect_rows(tokens) == [(sha256(b"so so so rare").hexdigest(),)]
    assert max(map(len, plans)) < 20_000
