import random
from itertools import product

import pyarrow as pa
import pytest
import regex

from starwake.llm.splitting import SPLIT_PATTERN, split_words
from tests.llm.corpora import EDGE_CASE_TEXTS


def assert_split_matches_regex(texts):
    words = split_words(pa.array(["not in the slice", *texts])[1:])
    assert words.tolist() == list(map(regex.compile(SPLIT_PATTERN).findall, texts))


def test_splits_all_short_texts_independently_of_adjacent_rows():
    texts = [
        "".join(chars)
        for size in range(6)
        for chars in product("'slé1 \n!", repeat=size)
    ]
    random.Random(3).shuffle(texts)
    assert_split_matches_regex(texts)


def test_splits_contractions_and_multibyte_characters():
    rng = random.Random(4)
    fragments = [
        *"'''  stmdlreS語½😀\u00a0\u3000\x85\x1c\u180e\u0301",
        "re",
        "ve",
        "ll",
    ]
    assert_split_matches_regex(
        ["".join(rng.choices(fragments, k=40)) for _ in range(3_000)]
    )


@pytest.mark.parametrize(
    "texts", [[], [""], ["'"], [text or "" for text in EDGE_CASE_TEXTS]]
)
def test_splits_edge_case_texts(texts):
    assert_split_matches_regex(texts)


def test_custom_pattern_returns_full_non_empty_matches():
    words = split_words(pa.array(["12345 ab", ""]), r"(\d){1,3}|\D*")
    assert words.tolist() == [["123", "45", " ab"], []]
