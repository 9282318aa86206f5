"""Pre-tokenization for byte-level BPE: split texts into the words within which merges apply.

Match boundaries of the default pattern depend only on a few surrounding characters, so they are
found for many texts at once with vectorized comparisons. Other patterns use the regex engine.
"""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from starwake.llm.arrays import (
    binary_column,
    get_bytes_and_offsets,
    list_column,
    is_run_start,
)

# The split pattern of the public 50k byte-level vocabularies, and its contraction suffixes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)


def split_words(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> pa.ListArray:
    """Return the pattern's non-empty matches in each text. Texts must be non-null, valid UTF-8."""
    if pattern != SPLIT_PATTERN:
        matches_per_text = (regex.finditer(pattern, text) for text in texts.tolist())
        words = [
            [match[0] for match in matches if match[0]] for matches in matches_per_text
        ]
        return pa.array(words, pa.list_(pa.string()))

    raw, offsets = get_bytes_and_offsets(texts)
    code_points = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
    char_offsets = np.flatnonzero(np.append(raw & 0xC0 != 0x80, True))
    is_boundary = np.zeros(len(char_offsets), bool)
    is_boundary[np.searchsorted(char_offsets, offsets)] = True
    word_offsets = char_offsets[_is_word_start(code_points, is_boundary)]
    return list_column(
        binary_column(raw, word_offsets).view(pa.string()),
        np.searchsorted(word_offsets, offsets),
    )


def _is_word_start(code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
    """Return a mask of word starts, given a mask of each text's start and the last text's end."""
    categories = _code_point_categories().take(code_points)
    is_start = np.append(is_run_start(categories), True) | is_boundary

    # Split off the last whitespace character before a word. If it is a space, it prefixes the word.
    is_whitespace = categories == _WHITE
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_boundary[1:-1]
    )
    is_start[last_whitespace] = True
    is_start[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, 1):
            positions = positions[~is_boundary[positions + offset]]
            positions = positions[code_points[positions + offset] == ord(letter)]
        is_start[positions + 1] = False
        is_start[positions + 1 + len(suffix)] = True
    return is_start


@cache
def _code_point_categories() -> np.ndarray:
    """Return each code point's category. Only the first four planes contain letters or numbers."""
    code_points = np.r_[:0xD800, 0xE000:0x40000]
    characters = pa.array(map(chr, code_points), pa.string(), size=len(code_points))
    categories = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for category, mask in (
        (_LETTER, pc.utf8_is_alpha(characters)),
        (_NUMBER, pc.utf8_is_numeric(characters)),
        (_WHITE, pc.match_substring_regex(characters, r"[\t-\r\x85\p{Z}]")),
    ):
        categories[code_points[np.asarray(mask)]] = category
    return categories
