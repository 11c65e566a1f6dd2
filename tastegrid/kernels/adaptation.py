"""Sequential SGD updates of user factors from rating events, with item factors held fixed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tastegrid.kernels.batches import (
    Batches,
    columns,
    run_bounds,
    to_matrix,
    to_vectors,
    with_columns,
)

# Below this many active users, per-user event chunks are faster than vectorizing across users.
MIN_USERS_PER_ROUND = 16
EVENTS_PER_CHUNK = 64


def adapt_users(step: float, penalty: float, rows: Batches) -> Batches:
    """Reduce each user's state and events to a single updated state row.

    A user's first row is its state, holding its ``features`` and ``n_updates``. The remaining rows
    are its ordered events, holding the item's ``features``. The output is also a state row, so it
    can be carried over when a user's events span batches.
    """
    carryover = []
    for batch in rows:
        states = _apply_rating_events(
            step, penalty, pa.concat_batches([*carryover, batch])
        )
        yield states.slice(0, states.num_rows - 1)
        carryover = [states.slice(states.num_rows - 1)]
    yield from carryover


def _apply_rating_events(
    step: float, penalty: float, batch: pa.RecordBatch
) -> pa.RecordBatch:
    user_ids, n_updates, scores = columns(batch, "user_id", "n_updates", "score")
    features = to_matrix(batch["features"])
    bounds = run_bounds(user_ids)
    state_rows = bounds[:-1]
    last_rows = bounds[1:] - 1

    active_rows = state_rows
    end_rows = last_rows
    offset = 1
    while (has_events := active_rows + offset <= end_rows).sum() >= MIN_USERS_PER_ROUND:
        active_rows = active_rows[has_events]
        end_rows = end_rows[has_events]
        user_vectors = features[active_rows]
        item_vectors = features[active_rows + offset]
        residual = scores[active_rows + offset] - np.vecdot(user_vectors, item_vectors)
        l2_weight = penalty / (n_updates[active_rows] + offset)
        features[active_rows] = user_vectors + 2 * step * (
            residual[:, None] * item_vectors - l2_weight[:, None] * user_vectors
        )
        offset += 1
    for state_row, end_row in zip(active_rows[has_events], end_rows[has_events]):
        for chunk_start in range(state_row + offset, end_row + 1, EVENTS_PER_CHUNK):
            chunk = np.arange(
                chunk_start, min(chunk_start + EVENTS_PER_CHUNK, end_row + 1)
            )
            decays = 1 - 2 * step * penalty / (n_updates[state_row] + chunk - state_row)
            features[state_row] = _update_user_vector(
                features[state_row], features[chunk], scores[chunk], decays, 2 * step
            )

    total_updates = n_updates[state_rows] + last_rows - state_rows
    states = with_columns(
        batch.take(last_rows),
        n_updates=total_updates,
        features=to_vectors(features[state_rows]),
    )
    return states.cast(batch.schema)


def _update_user_vector(
    user_vector: np.ndarray,
    item_vectors: np.ndarray,
    scores: np.ndarray,
    decays: np.ndarray,
    rate: float,
) -> np.ndarray:
    """Apply ``user = decay * user + rate * residual * item`` for each event and return the result.

    Each residual is linear in the previous ones, so a single triangular solve yields them all.
    Falls back to sequential updates when large steps could make the system ill-conditioned.
    """
    if rate * np.vecdot(item_vectors, item_vectors).max() > 1 or decays.min() < 0.9:
        for item_vector, score, decay in zip(item_vectors, scores, decays):
            user_vector = (
                decay * user_vector
                + rate * (score - user_vector @ item_vector) * item_vector
            )
        return user_vector
    cum_decay = np.cumprod(decays)
    prior_decay = cum_decay / decays
    coupling = np.tril(
        rate * (item_vectors @ item_vectors.T) * np.outer(prior_decay, 1 / cum_decay),
        -1,
    )
    residuals = np.linalg.solve(
        coupling + np.eye(len(item_vectors)),
        scores - prior_decay * (item_vectors @ user_vector),
    )
    return cum_decay[-1] * (user_vector + rate * (residuals / cum_decay) @ item_vectors)
