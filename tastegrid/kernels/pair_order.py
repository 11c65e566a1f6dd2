"""Concordant, discordant and tied pair counts, computed without materializing the pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tastegrid.kernels.batches import (
    Batches,
    columns,
    run_bounds,
    align_batches_to_groups,
)


def count_pairs(points: Batches) -> Batches:
    """Compute pair counts per slice for weighted points sorted by ``user_id`` and ``slice``.

    A pair is tied if its points have the same ``x`` and a different ``y``.
    """
    for batch in align_batches_to_groups(points, "user_id", "slice"):
        user_ids, slices, x, y, weight = columns(
            batch, "user_id", "slice", "x", "y", "weight"
        )
        bounds = run_bounds(user_ids, slices)
        group_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        order = np.lexsort((y, x, group_ids))
        x, y, weight = (
            x[order],
            np.unique(y, return_inverse=True)[1][order],
            weight[order],
        )

        tied_weight = _preceding_weight(weight, group_ids, x) - _preceding_weight(
            weight, group_ids, x, y
        )
        lower_weight, higher_weight = _preceding_lower_higher_weights(
            group_ids, y, weight
        )
        counts = {
            "n_concordant": lower_weight - tied_weight,
            "n_discordant": higher_weight,
            "n_tied": tied_weight,
        }
        sums = {
            name: np.add.reduceat(weight * n, bounds[:-1]) for name, n in counts.items()
        }
        yield pa.record_batch({"user_id": user_ids[bounds[:-1]], **sums})


def _preceding_weight(weight: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sum of ``weight`` within each run of equal keys."""
    bounds = run_bounds(*keys)
    prefix_sums = np.cumsum(weight) - weight
    return prefix_sums - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))


def _preceding_lower_higher_weights(
    group_ids: np.ndarray, ranks: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row, sum the weights of preceding rows in its group with lower and higher ranks.

    Processes one bit at a time, comparing ranks at their most significant differing bit.
    """
    lower_weight = np.zeros_like(weight)
    higher_weight = np.zeros_like(weight)
    for bit in range(int(ranks.max()).bit_length()):
        prefix = group_ids << 32 | ranks >> (bit + 1)
        order = np.argsort(prefix, kind="stable")
        is_set = ranks[order] >> bit & 1
        lower_weight[order] += is_set * _preceding_weight(
            weight[order] * (1 - is_set), prefix[order]
        )
        higher_weight[order] += (1 - is_set) * _preceding_weight(
            weight[order] * is_set, prefix[order]
        )
    return lower_weight, higher_weight
