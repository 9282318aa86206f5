"""Vectorized 64-bit hashing of words, word windows and shingle sets over batches of texts.

A word is a maximal run of characters other than ASCII whitespace, matching ``bytes.split``.
"""

from __future__ import annotations

from itertools import pairwise
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starwake.llm.arrays import (
    GOLDEN_GAMMA,
    get_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
)


class Hashes(NamedTuple):
    """The hashes of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray


# Byte translation tables for normalizing text before tokenization.
IDENTITY_TRANSLATION = bytes(range(256))
LOWER_CASE = IDENTITY_TRANSLATION.lower()
LOWER_CASE_UNPUNCTUATED = bytes(
    0x20 if chr(byte) in punctuation else byte for byte in LOWER_CASE
)


def word_hashes(texts: pa.Array, translation: bytes = IDENTITY_TRANSLATION) -> Hashes:
    """Hash the words of each text, in order. The texts must not be null."""
    raw, offsets = get_bytes_and_offsets(texts)
    data = np.frombuffer(raw.tobytes().translate(translation) + b" " * 8, np.uint8)
    in_word = (data != 0x20) & (data - np.uint8(0x09) > 4)
    continues_word = np.concatenate([[False], in_word[:-1] & in_word[1:], [False]])
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Hashes(
        hash_spans(data, starts, ends - starts), np.searchsorted(starts, offsets)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash non-empty byte spans in 8-byte chunks. Requires 7 padding bytes after the last span."""
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        shift = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
        return mix64(
            mix64(chunks[positions] << shift)
            + remaining.astype(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_spans] - 1) // 8
    span = np.repeat(long_spans, n_extra)
    offset = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
    extra_hashes = hash_chunks(starts[span] + offset, lengths[span] - offset)
    hashes[long_spans] += np.add.reduceat(
        extra_hashes, lengths_to_offsets(n_extra)[:-1]
    )
    return hashes


def rolling_hashes(
    values: np.ndarray,
    starts: np.ndarray,
    widths: np.ndarray | int,
    base: np.uint64 = GOLDEN_GAMMA,
) -> np.ndarray:
    """Compute Rabin-Karp hashes of windows of values: polynomials in an odd base, modulo 2**64.

    Each is the difference of two prefix sums, so the cost does not depend on the width.
    """
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    prefixes = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * np.cumprod(np.full(len(values), inverse)), out=prefixes[1:])
    ends = starts + widths
    return (prefixes[ends] - prefixes[starts]) * np.cumprod(np.full(len(values), base))[
        ends - 1
    ]


def shingle_hashes(texts: pa.Array, width: int) -> Hashes:
    """Hash the shingles of each text, including duplicates. See ``shingles`` for the definition."""
    words = word_hashes(texts, LOWER_CASE)
    n_words = np.diff(words.offsets)
    widths = np.clip(n_words, 1, width)
    counts = n_words - widths + 1
    starts = concat_ranges(words.offsets[:-1], counts)
    hashes = rolling_hashes(words.values, starts, np.repeat(widths, counts))
    return Hashes(mix64(hashes), lengths_to_offsets(counts))


def shingle_sets(texts: pa.Array, width: int) -> Hashes:
    """Return the distinct shingle hashes of each text in ascending order."""
    return distinct(shingle_hashes(texts, width))


def distinct(hashes: Hashes) -> Hashes:
    """Sort each text's hashes in ascending order and deduplicate them."""
    values = hashes.values.copy()
    offsets = hashes.offsets
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    keep_mask = is_run_start(values)
    keep_mask[offsets[offsets < len(values)]] = True
    return Hashes(values[keep_mask], lengths_to_offsets(keep_mask)[offsets])


def shingles(text: str, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct n-grams of ``width`` words, with ASCII letters lowercased.

    A shorter text yields a single shingle of all its words; a text without words yields none.
    """
    words = text.encode().lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))
