"""SimHash fingerprinting and near-duplicate search over subtree pairs of a binary trie."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from tastegrid.kernels.batches import Batches
from tastegrid.llm.kernels.texts import (
    lengths_to_bounds,
    shingle_hashes,
    iter_text_slices,
)

BITS = 64
HALF_BITS = BITS // 2
NODE_PAIRS_PER_BATCH = 1 << 16


def compute_simhashes(texts: pa.Array, shingle_size: int) -> pa.Array:
    """Compute each text's SimHash: the bits set in more than half of its word shingle hashes."""
    fingerprints = np.zeros(len(texts), np.uint64)
    for rows in iter_text_slices(texts):
        hashes, counts = shingle_hashes(texts[rows], shingle_size)
        non_empty = np.flatnonzero(counts)
        starts = lengths_to_bounds(counts)[non_empty]
        for bit in range(BITS):
            votes = np.add.reduceat((hashes >> bit) & 1, starts)
            fingerprints[rows][non_empty[2 * votes > counts[non_empty]]] |= 1 << bit
    return pa.array(fingerprints.view(np.int64))


def subtree_links(
    pairs: Batches, depth: int, budgets: Sequence[Sequence[int]]
) -> Batches:
    """Yield near-duplicate leaf pairs found under the node pairs at ``depth``.

    Each output row holds the ``trie`` index and the two leaf paths, ``near`` and ``far``.
    ``budgets[trie][d]`` is the maximum Hamming distance between two nodes at depth ``d``.
    """
    for batch in pairs:
        records = batch.select(["trie", "near", "far", "errors"]).to_pylist()
        for pair, near, far in zip(
            records, batch["near_paths"], batch["far_paths"], strict=True
        ):
            subtrees = [near] if pair["near"] == pair["far"] else [near, far]
            paths = np.concatenate([subtree.values.to_numpy() for subtree in subtrees])
            roots = [0, len(near), len(paths) - len(far), len(paths), pair["errors"]]
            for leaf_pairs in _traverse_trie(
                paths.view(np.uint64), roots, depth, budgets[pair["trie"]]
            ):
                trie_ids = np.full(leaf_pairs.shape[1], pair["trie"])
                yield pa.record_batch(
                    [trie_ids, *paths[leaf_pairs]], ["trie", "near", "far"]
                )


def _traverse_trie(
    paths: np.ndarray, roots: list[int], depth: int, max_distances: Sequence[int]
) -> Iterator[np.ndarray]:
    """Traverse two subtrees depth-first and yield the index pairs of near-duplicate leaves.

    Each node is represented as an index range into the sorted ``paths``.
    """
    stack = [(depth, np.array(roots)[:, None])]
    while stack:
        depth, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        leaf_pairs = pairs[[0, 2]][:, is_leaf_pair]
        distances = np.bitwise_count(paths[leaf_pairs[0]] ^ paths[leaf_pairs[1]])
        if (is_match := (distances > 0) & (distances <= max_distances[BITS])).any():
            yield leaf_pairs[:, is_match]
        if not is_leaf_pair.all():
            pairs = _expand_node_pairs(paths, pairs[:, ~is_leaf_pair], depth)
            pairs = pairs[:, pairs[4] <= max_distances[depth + 1]]
            for start in range(0, pairs.shape[1], NODE_PAIRS_PER_BATCH):
                stack.append(
                    (depth + 1, pairs[:, start : start + NODE_PAIRS_PER_BATCH])
                )


def _expand_node_pairs(paths: np.ndarray, pairs: np.ndarray, depth: int) -> np.ndarray:
    near, near_end, far, far_end, distances = pairs
    zeros_before = lengths_to_bounds((paths >> (BITS - 1 - depth)) & 1 == 0)
    near_split = near + zeros_before[near_end] - zeros_before[near]
    far_split = far + zeros_before[far_end] - zeros_before[far]
    children = np.hstack(
        [
            [near, near_split, far, far_split, distances],
            [near_split, near_end, far_split, far_end, distances],
            [near, near_split, far_split, far_end, distances + 1],
            np.array([near_split, near_end, far, far_split, distances + 1])[
                :, near != far
            ],
        ]
    )
    return children[:, (children[0] < children[1]) & (children[2] < children[3])]
