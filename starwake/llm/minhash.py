"""b-bit MinHash signatures and multi-index hashing to find all pairs within a Hamming radius."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np

from starwake.llm.arrays import GOLDEN_GAMMA, mix64
from starwake.llm.words import Hashes


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index over MinHash signatures of ``chunks * chunk_length`` symbols of ``bits`` bits.

    The Hamming distance is the number of symbols that differ. By the pigeonhole principle, two
    signatures within ``radius`` have a chunk with at most ``chunk_errors`` mismatches. Each chunk
    is indexed under one key per combination of that many omitted symbols, so such a pair always
    shares a key (based on Norouzi, Punjani and Fleet, "Fast search in Hamming space", 2012).

    With the defaults the radius is 47 of 120 symbols. The probability of exceeding it is about one
    in two million for sets of similarity 0.8, and one in 1e10 for sets of similarity 0.85.
    """

    chunks: int = 24
    chunk_length: int = 5
    chunk_errors: int = 1
    bits: int = 16

    def __post_init__(self):
        if self.bits not in (8, 16) or not 0 <= self.chunk_errors < self.chunk_length:
            raise ValueError(
                "symbols have 8 or 16 bits, and a chunk more symbols than errors"
            )

    @property
    def length(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.chunk_length

    @property
    def radius(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def symbol(self) -> np.dtype:
        """The NumPy dtype of a symbol."""
        return np.dtype(f"<u{self.bits // 8}")

    def sign(self, sets: Hashes) -> np.ndarray:
        """Compute one MinHash signature per set. Empty sets get an all-zero signature."""
        nonempty_rows = np.flatnonzero(np.diff(sets.offsets))
        starts = sets.offsets[nonempty_rows]
        values = sets.values.astype(np.uint32) | np.uint32(1)
        multipliers = mix64(
            np.arange(1, self.length + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).astype(np.uint32)
        min_hashes = np.zeros((self.length, len(sets.offsets) - 1), np.uint64)
        for position, multiplier in enumerate(multipliers | np.uint32(1)):
            min_hashes[position, nonempty_rows] = np.minimum.reduceat(
                values * multiplier, starts
            )
        return np.ascontiguousarray(mix64(min_hashes).T, self.symbol)

    @cached_property
    def _patterns(self) -> np.ndarray:
        """The symbol positions hashed into each key."""
        chunks = np.arange(self.length).reshape(self.chunks, -1)
        key_length = self.chunk_length - self.chunk_errors
        return np.array(
            [pattern for chunk in chunks for pattern in combinations(chunk, key_length)]
        )

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one row of index keys per signature."""
        keys = np.arange(1, len(self._patterns) + 1, dtype=np.uint64) * GOLDEN_GAMMA
        for positions in self._patterns.T:
            keys = mix64(keys + signatures[:, positions])
        return np.ascontiguousarray(keys).view(np.int64)

    def close_pairs(self, key: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of one bucket's pairs that are within the radius and share no earlier key.

        Similar signatures collide in dozens of buckets, so each pair is reported only in the first.
        """
        pair_mask = np.zeros((len(left), len(right)), bool)
        if not pair_mask.size:
            return pair_mask
        key_index = np.argmax(self.keys(left[:1]) == key)
        chunk_index, key_offset = divmod(key_index, len(self._patterns) // self.chunks)
        left = np.ascontiguousarray(left.T)
        right = np.ascontiguousarray(right.T)
        batch_size = max(1, (1 << 21) // right.size)
        for start in range(0, len(pair_mask), batch_size):
            mismatches = left[:, start : start + batch_size, None] != right[:, None, :]
            by_chunk = mismatches.view(np.uint8).reshape(
                self.chunks, -1, *mismatches.shape[1:]
            )
            chunk_distances = by_chunk.sum(axis=1, dtype=np.uint8)
            is_first = (chunk_distances[:chunk_index] > self.chunk_errors).all(axis=0)
            is_first &= (
                mismatches[self._patterns[key_index - key_offset : key_index]]
                .any(axis=1)
                .all(axis=0)
            )
            within_radius = chunk_distances.sum(axis=0, dtype=np.uint16) <= self.radius
            pair_mask[start : start + batch_size] = is_first & within_radius
        return pair_mask
