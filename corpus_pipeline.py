"""Corpus preprocessing pipeline: toxicity filtering, deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every
stage except the last filters ``docs`` and leaves its columns unchanged. Null text is treated as
empty. Filtering is keyed on ``doc_id``, so rows with the same id are kept or dropped together and
rows with a null id are always kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2, size

from starwake.llm.bpe import Vocabulary, decode, encode
from starwake.llm.decontamination import find_contamination
from starwake.llm.exact_duplicates import exact_duplicate_groups
from starwake.llm.near_duplicates import near_duplicate_groups
from starwake.llm.tables import read_table, without
from starwake.llm.toxicity import score_toxicity, train_toxicity
from starwake.sources.scratch import (
    frees_scratch,
    drop_unused_scratch_tables,
    materialize,
)


@frees_scratch
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return without(docs, score_toxicity(docs, model).filter("predicted = 1"))


@frees_scratch
def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return without(docs, exact_duplicate_groups(docs).filter("NOT kept"))


@frees_scratch
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the smallest id in each group."""
    return without(docs, near_duplicate_groups(docs).filter("NOT kept"))


@frees_scratch
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return without(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents into ``(doc_id, token_ids, n_tokens, decoded_sha256)``.

    ``decoded_sha256`` must match the SHA-256 of the original text.
    """
    vocabulary = Vocabulary.load()
    # Materialize before decoding so each task needs memory for one Python worker instead of two.
    return materialize(encode(docs, vocabulary)).withColumns(
        {
            "n_tokens": size("token_ids").cast("long"),
            "decoded_sha256": sha2(decode(col("token_ids"), vocabulary), 256),
        }
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


@frees_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        drop_unused_scratch_tables(docs)
    return docs
