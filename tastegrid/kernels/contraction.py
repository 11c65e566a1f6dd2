"""Local graph contraction over bounded batches of edges."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tastegrid.kernels.batches import Batches, columns, rebatch

LINKS_PER_BATCH = 1_000_000


def local_roots(links: Batches) -> Batches:
    """Map each ``id`` to the ``node`` with minimum ``priority`` in its batch-local component."""
    for batch in rebatch(links, LINKS_PER_BATCH):
        ids = np.concatenate(columns(batch, "near_id", "far_id"))
        priorities, first_indices, edges = np.unique(
            np.concatenate(columns(batch, "near_priority", "far_priority")),
            return_index=True,
            return_inverse=True,
        )
        parent = np.arange(len(first_indices))
        edges = edges.reshape(2, -1)
        while edges.size:
            np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            edges = parent[edges]
            edges = edges[:, edges[0] != edges[1]]
        roots = {
            "id": ids[first_indices],
            "node": ids[first_indices[parent]],
            "priority": priorities[parent],
        }
        yield from rebatch([pa.record_batch(roots)])
