"""Dense matrix helpers for comparing bounded-size tiles of a larger graph within one task."""

from __future__ import annotations

import numpy as np

Memberships = tuple[np.ndarray, np.ndarray]


def intersection_sizes(
    left: Memberships,
    right: Memberships,
    shape: tuple[int, int],
    block_size: int = 1024,
) -> np.ndarray:
    """Compute the intersection size for every pair of left and right sets.

    Each side holds distinct pairs as two parallel arrays: set indices and elements. Counts are
    computed by multiplying incidence matrices, ``block_size`` elements at a time.
    """
    common = np.intersect1d(left[1], right[1])

    def iter_blocks(memberships: Memberships, num_sets: int):
        order = np.argsort(memberships[1])
        order = order[np.isin(memberships[1][order], common)]
        rows = memberships[0][order]
        columns = np.searchsorted(common, memberships[1][order])
        for start in range(0, len(common), block_size):
            block_slice = slice(*np.searchsorted(columns, [start, start + block_size]))
            incidence = np.zeros(
                (num_sets, min(block_size, len(common) - start)), np.float32
            )
            incidence[rows[block_slice], columns[block_slice] - start] = 1
            yield incidence

    counts = np.zeros(shape, np.int32)
    for left_block, right_block in zip(
        iter_blocks(left, shape[0]), iter_blocks(right, shape[1])
    ):
        np.add(counts, left_block @ right_block.T, out=counts, casting="unsafe")
    return counts


def first_reachable(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of a bipartite graph with the smallest row index in its component.

    Columns with no edges are labelled -1.
    """
    row_roots = np.full(adjacency.shape[0], -1)
    column_roots = np.full(adjacency.shape[1], -1)
    for root in range(len(adjacency)):
        rows = [root] if row_roots[root] < 0 else []
        while len(rows):
            row_roots[rows] = root
            columns = np.flatnonzero(adjacency[rows].any(axis=0) & (column_roots < 0))
            column_roots[columns] = root
            rows = np.flatnonzero(adjacency[:, columns].any(axis=1) & (row_roots < 0))
    return row_roots, column_roots
