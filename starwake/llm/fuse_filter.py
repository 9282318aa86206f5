"""Static binary fuse filters (Graf and Lemire, 2022) over 64-bit keys.

A filter has no false negatives and a false positive rate of about 1/256, and uses 9 to 10 bits per
key. Each key has three slots in consecutive segments, whose bytes XOR to the key's fingerprint.
"""

from __future__ import annotations

from itertools import count
from math import ceil, log
from typing import NamedTuple

import numpy as np

from starwake.llm.arrays import mix64


class FuseFilter(NamedTuple):
    """An immutable binary fuse filter. Use ``build`` to create one."""

    seed: int
    segment_length: int
    fingerprints: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from ``keys``, which may contain duplicates."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # The paper's sizing rules for three slots per key.
        segment_length = 1 << min(18, int(log(size, 3.33) + 2.25))
        capacity = size * max(1.125, 0.875 + 0.25 * log(1e6) / log(size))
        for seed in count():
            n_segments = max(3, ceil(capacity / segment_length)) + seed // 4
            table = np.zeros(n_segments * segment_length, np.uint8)
            slots, fingerprints = _place(keys, seed, segment_length, len(table))
            if (layers := _peel(slots, len(table))) is not None:
                for key_indices, assigned_slots in reversed(layers):
                    slot_xor = np.bitwise_xor.reduce(table[slots[key_indices]], axis=1)
                    table[assigned_slots] = fingerprints[key_indices] ^ slot_xor
                return cls(seed, segment_length, table.tobytes())

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask that is False for keys that are definitely not in the filter."""
        table = np.frombuffer(self.fingerprints, np.uint8)
        slots, fingerprints = _place(keys, self.seed, self.segment_length, len(table))
        return np.bitwise_xor.reduce(table[slots], axis=1) == fingerprints


def _place(
    keys: np.ndarray, seed: int, segment_length: int, table_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each key's three slots and its fingerprint."""
    segment_hash = mix64(mix64(keys.view(np.uint64)) + np.uint64(seed))
    slot_hash = mix64(segment_hash).view(np.int64)
    segment = (segment_hash % np.uint64(table_size // segment_length - 2)).view(
        np.int64
    )
    steps = np.arange(3)
    slot_offsets = (slot_hash[:, None] >> (8 + 18 * steps)) & (segment_length - 1)
    return (segment[:, None] + steps) * segment_length + slot_offsets, slot_hash.astype(
        np.uint8
    )


def _peel(
    slots: np.ndarray, table_size: int
) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Peel keys into layers, assigning each a slot no later key uses. Return None on failure."""
    key_counts = np.bincount(slots.ravel(), minlength=table_size)
    key_index_sums = np.zeros(table_size, np.int64)
    np.add.at(key_index_sums, slots.ravel(), np.arange(len(slots)).repeat(3))
    layers = []
    singleton_slots = np.flatnonzero(key_counts == 1)
    while len(singleton_slots):
        key_indices, first_indices = np.unique(
            key_index_sums[singleton_slots], return_index=True
        )
        layers.append((key_indices, singleton_slots[first_indices]))
        peeled_slots = slots[key_indices].ravel()
        np.subtract.at(key_counts, peeled_slots, 1)
        np.subtract.at(key_index_sums, peeled_slots, key_indices.repeat(3))
        singleton_slots = peeled_slots[key_counts[peeled_slots] == 1]
    return None if key_counts.any() else layers
