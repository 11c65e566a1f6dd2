"""One-permutation MinHash with optimal densification, packed to a few bits per bin."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa

from tastegrid.kernels.batches import to_vectors
from tastegrid.llm.kernels.texts import mix64, shingle_hashes, iter_text_slices

EMPTY_BIN = np.iinfo(np.uint64).max


def compute_packed_minhashes(
    texts: pa.Array, shingle_words: int, bins: int, bits: int
) -> pa.ListArray:
    """Return each text's fingerprint as 64-bit integers; all zeros for a text without words."""
    packed = np.zeros((len(texts), bins * bits // 64), np.uint64)
    shifts = np.arange(0, 64, bits, dtype=np.uint64)
    for rows in iter_text_slices(texts):
        hashes, counts = shingle_hashes(texts[rows], shingle_words)
        nonempty_rows = np.flatnonzero(counts)
        minima = densify(bin_minima(hashes, counts[nonempty_rows], bins))
        # Salt with the bin index so that bins filled from the same minimum collide independently.
        low_bits = mix64(minima + np.arange(bins, dtype=np.uint64)) & ((1 << bits) - 1)
        lanes = (
            low_bits.reshape(len(nonempty_rows), packed.shape[1], len(shifts)) << shifts
        )
        packed[rows][nonempty_rows] = np.bitwise_or.reduce(lanes, axis=2)
    return to_vectors(packed.view(np.int64))


def bin_minima(hashes: np.ndarray, counts: np.ndarray, bins: int) -> np.ndarray:
    """Return the minimum hash per text (row) and bin (column), or ``EMPTY_BIN`` for empty bins."""
    minima = np.full(len(counts) * bins, EMPTY_BIN, np.uint64)
    flat_idx = (np.arange(len(counts)) * bins).repeat(counts) + _bin_index(hashes, bins)
    np.minimum.at(minima, flat_idx, np.minimum(hashes, EMPTY_BIN - 1))
    return minima.reshape(-1, bins)


def densify(minima: np.ndarray) -> np.ndarray:
    """Fill each empty bin from the first occupied bin in its own pseudorandom probe sequence."""
    bins, dense = minima.shape[1], minima.copy()
    rows, empty_bins = np.nonzero(minima == EMPTY_BIN)
    for attempt in count(1):
        if not len(rows):
            return dense
        probes = _bin_index(
            mix64(np.arange(bins, dtype=np.uint64) + attempt * bins), bins
        )
        dense[rows, empty_bins] = fill_values = minima[rows, probes[empty_bins]]
        rows = rows[fill_values == EMPTY_BIN]
        empty_bins = empty_bins[fill_values == EMPTY_BIN]


def _bin_index(hashes: np.ndarray, bins: int) -> np.ndarray:
    return (((hashes >> 32) * bins) >> 32).astype(np.int64)
