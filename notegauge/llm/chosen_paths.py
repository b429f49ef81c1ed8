"""Per-document and per-leaf computations for the Chosen Path set similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (ICDE 2018).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import count
from math import comb

import numpy as np

from notegauge.llm.words import odd_numbers, mix64, ngram_hashes

NUM_PERMUTATIONS = 128

_PERMUTATIONS = odd_numbers(NUM_PERMUTATIONS, seed=1).astype(np.uint32)[:, None]
_COLUMN_BATCH_SIZE = 2048


def compute_shingle_set(text: bytes, multipliers: np.ndarray) -> np.ndarray:
    """Return the sorted, distinct 64-bit shingle hashes of the ASCII-lowercased text."""
    hashes = np.sort(ngram_hashes(text.lower().split(), multipliers))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def compute_minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Return the low 16 bits of the minimum under each of ``NUM_PERMUTATIONS`` permutations."""
    values = shingles.astype(np.uint32)
    minima = [
        (_PERMUTATIONS * values[start : start + _COLUMN_BATCH_SIZE]).min(axis=1)
        for start in range(0, len(values), _COLUMN_BATCH_SIZE)
    ]
    return np.minimum.reduce(minima).astype(np.uint16)


def extend_paths(
    nodes: np.ndarray, signatures: np.ndarray, levels: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each row's paths by ``levels`` and return the resulting nodes and their row indices.

    Each node samples 1 / threshold signature positions on average and has one child per value at
    those positions. A pair at the threshold therefore shares one child on average, at any depth.
    """
    rows = np.arange(len(nodes))
    for _ in range(levels):
        uniform = (nodes >> np.uint64(11)) / float(1 << 53)
        num_branches = np.floor(1 / threshold + uniform).astype(np.int64)
        branch_index = np.arange(num_branches.sum()) - np.repeat(
            num_branches.cumsum() - num_branches, num_branches
        )
        rows = np.repeat(rows, num_branches)
        selectors = mix64(
            np.repeat(nodes, num_branches) + branch_index.astype(np.uint64)
        )
        nodes = mix64(
            selectors ^ signatures[rows, selectors % np.uint64(NUM_PERMUTATIONS)]
        )
    return nodes, rows


def compute_num_trees(threshold: float, depth: int, recall: float) -> int:
    """Return the number of trees needed to reach ``recall`` at ``depth`` for threshold pairs."""
    num_matches = np.arange(NUM_PERMUTATIONS + 1)
    match_rate = num_matches / NUM_PERMUTATIONS
    binom_coeffs = np.array([comb(NUM_PERMUTATIONS, k) for k in num_matches], float)
    pmf = (
        binom_coeffs
        * threshold**num_matches
        * (1 - threshold) ** (NUM_PERMUTATIONS - num_matches)
    )
    min_branches, extra_branch_prob = divmod(1 / threshold, 1)
    miss_prob = np.zeros(NUM_PERMUTATIONS + 1)
    for _ in range(depth):
        branch_miss_prob = 1 - match_rate * (1 - miss_prob)
        miss_prob = branch_miss_prob**min_branches * (
            1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
        )
    return next(
        num_trees for num_trees in count(1) if pmf @ miss_prob**num_trees <= 1 - recall
    )


def find_spanning_edges(
    sets: Sequence[np.ndarray], threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield an edge from each set to the first in its component, using exact Jaccard similarity."""
    sizes = np.array([len(members) for members in sets])
    intersection_sizes = _compute_intersection_sizes(sets, sizes)
    unvisited = np.ones(len(sets), bool)
    for root in range(len(sets)):
        stack = [root] if unvisited[root] else []
        unvisited[root] = False
        while stack:
            current = stack.pop()
            intersection = intersection_sizes[current].astype(np.int64)
            union = sizes[current] + sizes - intersection
            is_similar = (
                intersection * threshold.denominator >= union * threshold.numerator
            )
            neighbors = np.flatnonzero(is_similar & unvisited).tolist()
            unvisited[neighbors] = False
            stack += neighbors
            yield from ((neighbor, root) for neighbor in neighbors)


def _compute_intersection_sizes(
    sets: Sequence[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Multiply incidence matrices of shared shingles to get intersection sizes (off-diagonal)."""
    shingles = np.concatenate(sets)
    order = shingles.argsort()
    shingles = shingles[order]
    set_indices = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    is_run_start = np.concatenate([[True], shingles[1:] != shingles[:-1], [True]])
    is_shared = ~(is_run_start[:-1] & is_run_start[1:])
    set_indices = set_indices[is_shared]
    columns = is_run_start[:-1][is_shared].cumsum() - 1

    intersection_sizes = np.zeros((len(sets), len(sets)), np.int32)
    num_columns = int(columns.max(initial=-1)) + 1
    for start in range(0, num_columns, _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, num_columns - start)), np.float32
        )
        incidence[set_indices[batch], columns[batch] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int32)
    return intersection_sizes
