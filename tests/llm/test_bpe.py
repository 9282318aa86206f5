import random
import struct
from collections import Counter
from hashlib import sha256

import pytest
import tiktoken
from pyspark.sql.functions import col

from starwake.llm import queries
from starwake.llm.bpe import MAX_FOLD_LENGTH, Vocabulary, decode, encode
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, sample
from tests.support import get_data_dir, get_physical_plan, collect_rows, table


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


@pytest.mark.parametrize("frequent_words", [0, 40])
def test_edge_case_texts_match_tiktoken_and_round_trip(
    spark, vocabulary, expected_ids, frequent_words
):
    rng = random.Random(1)
    code_points = [*range(0xD800), *range(0xE000, 0x33000)]
    texts = EDGE_CASE_TEXTS + [
        "It's  they'LL\n\n we've 12345 ½ <|endoftext|>   ",
        "\ufeffa\r\n\u180e b",
    ]
    texts += [
        unit * n
        for unit in ("a", " ", "ab", "!", "語")
        for n in (2, 3, 7, 42, MAX_FOLD_LENGTH)
    ]
    texts += [
        "".join(rng.choices("aeinrst", k=size))
        for size in (100, MAX_FOLD_LENGTH + 1, 5_000)
    ]
    texts += ["".join(rng.choices("the an's 1.\n\té😀", k=200)) for _ in range(30)]
    texts += [
        "".join(chr(cp) + "'s" for cp in rng.sample(code_points, 400))
        for _ in range(10)
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]

    encoded_df = encode(documents(spark, rows), vocabulary, frequent_words)
    actual = collect_rows(
        encoded_df.withColumn("bytes", decode(col("token_ids"), vocabulary))
    )
    assert Counter((doc_id, tuple(ids), raw) for doc_id, ids, raw in actual) == Counter(
        (doc_id, tuple(expected_ids(text or "")), (text or "").encode())
        for doc_id, text in rows
    )


def test_sample_documents_match_tiktoken_without_shuffle(spark, expected_ids):
    def compute_digests(text):
        ids = expected_ids(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return len(ids), sha256(packed).hexdigest(), sha256(text.encode()).hexdigest()

    result_df = queries.bpe_round_trip(spark, get_data_dir("sf0.01"))
    assert "+- Exchange" not in get_physical_plan(result_df)
    assert sorted(collect_rows(result_df)) == sorted(
        (doc_id, *compute_digests(text or ""))
        for doc_id, text in sample("documents", "doc_id", "text")
    )


def test_rank_map_is_excluded_from_adaptive_plans(spark, vocabulary, monkeypatch):
    docs_df = documents(spark, [(1, "so so so")])
    plans = []
    to_arrow = type(docs_df).toArrow

    def to_arrow_spy(df):
        plans.append(get_physical_plan(df))
        return to_arrow(df)

    monkeypatch.setattr(type(docs_df), "toArrow", to_arrow_spy)
    encode(docs_df, vocabulary)
    assert ["AdaptiveSparkPlan" in plan for plan in plans] == [False]


def test_decode_skips_unknown_token_ids(spark):
    ids_df = table(spark, "ids array<int>", [([1, None, 7, -1, 0],), ([],), (None,)])
    decoded_df = ids_df.select(decode(col("ids"), Vocabulary([b"\xff", b"ab"])))
    assert collect_rows(decoded_df) == [(b"ab\xff",), (b"",), (None,)]


def test_invalid_utf8_encodes_as_replacement_character(spark, vocabulary, expected_ids):
    # The text deliberately contains an invalid UTF-8 byte.
    docs_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF2062' AS STRING) AS text")
    assert collect_rows(encode(docs_df, vocabulary)) == [(1, expected_ids("a\ufffd b"))]


def test_unique_words_round_trip_in_batches(spark, vocabulary, expected_ids):
    rng = random.Random(2)
    texts = [
        " ".join(
            "".join(rng.choices(alphabet, k=size))
            for size in range(1, MAX_FOLD_LENGTH + 3)
        )
        for alphabet in ("ab", "aeinrst", "äöüsch", "0123456789", "-=*", "日本語の")
    ]
    encoded_df = encode(documents(spark, enumerate(texts)), vocabulary)
    result_df = encoded_df.withColumn("bytes", decode(col("token_ids"), vocabulary))
    # Spark interprets lambdas per element, which is too slow to run on every word or token ID.
    assert "lambdafunction" not in get_physical_plan(result_df)
    assert sorted(collect_rows(result_df)) == [
        (doc_id, expected_ids(text), text.encode()) for doc_id, text in enumerate(texts)
    ]
