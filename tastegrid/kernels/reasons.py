"""Find the most similar liked item for each requested item, within bounded groups."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tastegrid.kernels.batches import (
    Batches,
    columns,
    run_bounds,
    to_matrix,
    align_batches_to_groups,
)
from tastegrid.kernels.regions import to_points

GROUP_KEYS = ("user_id", "liked_part", "asked_part")
DECIMALS = 9


def closest_liked(rows: Batches) -> Batches:
    """Yield the liked item with the highest cosine similarity to each requested item.

    Rows must be sorted by :data:`GROUP_KEYS`, ``asked`` and ``item_id``. ``grade`` is the rounded
    similarity used for ranking, or negative infinity if there is no candidate.
    """
    for batch in align_batches_to_groups(rows, *GROUP_KEYS):
        points = to_points(to_matrix(batch["features"]), cosine=True)
        item_ids, is_requested = columns(batch, "item_id", "asked")
        n_reasons, best_rows = np.zeros((2, len(item_ids)), np.int64)
        similarity = np.zeros(len(item_ids))
        for start, end in pairwise(run_bounds(*columns(batch, *GROUP_KEYS)).tolist()):
            split = end - np.count_nonzero(is_requested[start:end])
            liked = slice(start, split)
            requested = slice(split, end)
            is_candidate = item_ids[requested, None] != item_ids[liked]
            cosines = np.where(
                is_candidate, points[requested] @ points[liked].T, -np.inf
            )
            best_idx = cosines.round(DECIMALS).argmax(axis=1)
            n_reasons[requested], best_rows[requested] = (
                is_candidate.sum(axis=1),
                start + best_idx,
            )
            similarity[requested] = cosines[np.arange(len(best_idx)), best_idx]
        yield pa.record_batch(
            {
                "user_id": batch["user_id"],
                "item_id": item_ids,
                "n_reasons": n_reasons,
                "reason_item_id": item_ids[best_rows],
                "similarity": similarity,
                "grade": similarity.round(DECIMALS) + 0.0,
            }
        ).filter(is_requested)
