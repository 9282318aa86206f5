"""Queries that apply each corpus operator to a full table, as functions of ``(spark, data_dir)``.

Long outputs such as texts and token ids are reported as SHA-256 digests. The SQL next to a query
is its DuckDB equivalent, and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from starwake.llm import bpe, near_duplicates
from starwake.llm.chat import format_chats
from starwake.llm.decontamination import find_contamination
from starwake.llm.exact_duplicates import exact_duplicate_groups
from starwake.llm.language import identify_languages, train_languages
from starwake.llm.secret_scan import BASE_RULES, SecretLedger
from starwake.llm.substrings import remove_repeats
from starwake.llm.tables import read_table
from starwake.llm.toxicity import score_toxicity, train_toxicity
from starwake.llm.url_filter import judge_urls
from starwake.sources.scratch import create_scratch_folder

URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load()
    id_bytes = [id_.to_bytes(4, "little") for id_ in range(len(vocabulary.pieces))]
    ids = col("token_ids")
    return bpe.encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(bpe.concat_pieces(ids, id_bytes), 256).alias("ids_sha256"),
        sha2(bpe.decode(ids, vocabulary), 256).alias("decoded_sha256"),
    )


def chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation's roles and render it as training text."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold(5) == 0
    model = train_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold(3) == 1
    predictions = identify_languages(docs, train_languages(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page with the rule that allows or blocks its URL. Unmatched URLs are allowed."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(rule_array))
        .toDF("host", "path", "verdict")
    )
    return judge_urls(read_table(spark, data_dir, "pages"), rules)


URL_VERDICTS_SQL = f"""
    WITH urls AS (
        SELECT page_id,
            translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, host, path, domain || prefix AS rule, coalesce(ruling, 'allow') AS verdict
    FROM urls LEFT JOIN (VALUES {", ".join(map(str, URL_RULES))}) rules(domain, prefix, ruling)
        ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts for the base rules."""
    ledger = SecretLedger(spark, create_scratch_folder(spark, "ledger").uri)
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end))
        return array_join(spans, ",")

    return ledger.scan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the retained copy of its text, which is the one with the highest id."""
    return exact_duplicate_groups(read_table(spark, data_dir, "documents"))


EXACT_DEDUP_SQL = """
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
        doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))"""


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the 13-word sequences that occur in an earlier document."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"))
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


SUBSTRING_DEDUP_SQL = f"""
    WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM docs),
    windows AS (
        SELECT doc_id, i, string_agg(word, ' ') OVER ahead AS passage FROM placed
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
        QUALIFY count(*) OVER ahead = 13),
    repeats AS (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
    covered AS (SELECT doc_id, unnest(range(i, i + 13)) AS i FROM repeats),
    kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY i) AS text
        FROM placed ANTI JOIN covered USING (doc_id, i) GROUP BY ALL)
    SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
        sha256(coalesce(text, '')) AS kept_sha256
    FROM docs LEFT JOIN kept USING (doc_id)"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each benchmark item with the documents that contain at least 80% of its shingles."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items)


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate group, using four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_groups(
        docs, near_duplicates.Settings(shingle_words=4)
    )
