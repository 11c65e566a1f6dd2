"""A linear-chain conditional random field (CRF) that labels lines bad (0) or good (1).

The score of a label sequence is the sum of the emission scores of its good lines and the transition
weights of adjacent labels. A line's emission score is linear in its words, its own features and the
features of the previous and next lines.
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa

from tastegrid.kernels.batches import Batches, positions_in_runs
from tastegrid.llm.kernels.line_features import (
    N_FEATURES,
    WORD_BUCKETS,
    LineFeatures,
    extract_line_features,
)
from tastegrid.llm.kernels.texts import as_bytes, lengths_to_bounds, iter_text_slices

# Layout of the weight vector.
TRANSITIONS = slice(0, 4)
FEATURES = slice(4, 4 + 3 * N_FEATURES)
WORDS = slice(FEATURES.stop, FEATURES.stop + WORD_BUCKETS)
N_WEIGHTS = WORDS.stop


def line_marginals(texts: pa.Array, weights: np.ndarray) -> pa.ListArray:
    """Return each line's ``length`` and marginal probability of being ``good``, grouped by text."""
    parts = []
    for rows in iter_text_slices(texts):
        lines = extract_line_features(as_bytes(texts[rows]).to_pylist())
        scores = _emission_scores(lines, lines.per_text, weights)
        p_good, _, _ = forward_backward(
            scores, weights[TRANSITIONS].reshape(2, 2), lines.per_text
        )
        entries = pa.StructArray.from_arrays(
            [lines.lengths, p_good], ["length", "good"]
        )
        parts.append(
            pa.ListArray.from_arrays(lengths_to_bounds(lines.per_text), entries)
        )
    return pa.concat_arrays(parts)


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, chain_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return P(good) per line, the expected transition counts and the log partition function."""
    positions = positions_in_runs(chain_lengths)
    remaining = chain_lengths.repeat(chain_lengths) - 1 - positions
    log_norm = np.logaddexp(0, scores)
    emissions = np.stack([-log_norm, scores - log_norm], axis=1)[:, None, :]
    potentials = np.exp(emissions + transitions * (positions > 0)[:, None, None])

    forward = _scan_messages(potentials, positions)
    backward = _scan_messages(potentials[::-1].transpose(0, 2, 1), remaining[::-1])[
        ::-1
    ]
    prev_forward = np.where((positions > 0)[:, None], np.roll(forward, 1, axis=0), 0.5)
    next_backward = np.where(
        (remaining > 0)[:, None], np.roll(backward, -1, axis=0), 0.5
    )

    forward_joint = prev_forward[:, :, None] * potentials
    pair_probs = forward_joint * next_backward[:, None, :]
    pair_probs /= pair_probs.sum(axis=(1, 2), keepdims=True)
    log_partition = np.log(forward_joint.sum(axis=(1, 2))).sum() + log_norm.sum()
    return (
        pair_probs[:, :, 1].sum(axis=1),
        pair_probs[positions > 0].sum(axis=0),
        log_partition,
    )


def build_training_block(documents: pa.Table) -> pa.Table:
    """Serialize line features into one ``block``. Each line inherits its document's ``label``.

    Every third document is appended to the previous document's chain. Otherwise no chain would
    contain a label change, and the CRF would learn to give all lines of a text the same label.
    """
    documents = documents.sort_by([("draw", "ascending"), ("label", "ascending")])
    lines = extract_line_features(
        as_bytes(documents["text"].combine_chunks()).to_pylist()
    )
    labels = documents["label"].to_numpy().repeat(lines.per_text)
    is_chain_start = np.arange(len(documents)) % 3 < 2
    chain_lengths = np.add.reduceat(lines.per_text, np.flatnonzero(is_chain_start))
    block = io.BytesIO()
    np.savez(block, labels, chain_lengths, *lines)
    return pa.table({"block": [block.getvalue()]})


def loss_and_gradient(blocks: Batches, weights: np.ndarray) -> Batches:
    """Yield one serialized vector per block: its negative log-likelihood, then the gradient."""
    for batch in blocks:
        for block in batch["block"]:
            labels, chain_lengths, *lines = np.load(io.BytesIO(block.as_py())).values()
            terms = np.append(
                *block_loss(LineFeatures(*lines), chain_lengths, labels, weights)
            )
            yield pa.record_batch({"terms": [terms.tobytes()]})


def block_loss(
    lines: LineFeatures,
    chain_lengths: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the negative log-likelihood of the line labels and its gradient."""
    scores = _emission_scores(lines, chain_lengths, weights)
    transitions = weights[TRANSITIONS]
    p_good, expected, log_partition = forward_backward(
        scores, transitions.reshape(2, 2), chain_lengths
    )
    has_prev = positions_in_runs(chain_lengths) > 0
    observed = np.bincount((2 * np.roll(labels, 1) + labels)[has_prev], minlength=4)

    errors = p_good - labels
    gradient = np.empty(N_WEIGHTS)
    shifted = np.stack(
        [np.roll(errors * has_prev, -1), errors, np.roll(errors, 1) * has_prev]
    )
    word_errors = (errors / np.sqrt(lines.n_words)).repeat(lines.n_words)
    gradient[TRANSITIONS] = expected.ravel() - observed
    gradient[FEATURES] = (shifted @ lines.features).ravel()
    gradient[WORDS] = np.bincount(lines.word_buckets, word_errors, WORD_BUCKETS)
    return log_partition - scores @ labels - transitions @ observed, gradient


def _emission_scores(
    lines: LineFeatures, chain_lengths: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    has_prev = positions_in_runs(chain_lengths) > 0
    prev_scores, own_scores, next_scores = (
        weights[FEATURES].reshape(3, -1) @ lines.features.T
    )
    word_scores = np.add.reduceat(
        weights[WORDS].take(lines.word_buckets), lengths_to_bounds(lines.n_words)[:-1]
    )
    context_scores = np.roll(prev_scores, 1) * has_prev + np.roll(
        next_scores * has_prev, -1
    )
    return own_scores + context_scores + word_scores / np.sqrt(lines.n_words)


def _scan_messages(potentials: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Compute each step's normalized message by prefix scan, in log n array passes for n lines."""
    products, stride = potentials.copy(), 1
    while len(rows := np.flatnonzero(positions >= stride)):
        combined = products[rows - stride] @ products[rows]
        products[rows] = combined / combined.sum(axis=(1, 2), keepdims=True)
        stride *= 2
    return products.sum(axis=1) / products.sum(axis=(1, 2))[:, None]
