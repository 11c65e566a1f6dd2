"""Split texts into segments so that identical windows fall in segments with the same anchor.

A window's anchor is the minimum hash of its fixed-length substrings (winnowing; Schleimer,
Wilkerson and Aiken, SIGMOD 2003). It depends only on the window's bytes, and adjacent windows
usually share it. A segment is a run of windows with the same anchor, so each window belongs to
exactly one segment.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tastegrid.kernels.batches import run_bounds
from tastegrid.llm.kernels.texts import lengths_to_bounds, flatten_bytes, mix64

WINDOWS_PER_CHUNK = 1 << 15
BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64))
POSITION_MASK = np.uint64(0xFFFFFFFF)


def segment_by_anchor(texts: pa.Array, window: int, anchor_bytes: int) -> pa.ListArray:
    """Return each text's segments as ``anchor``, ``start``, ``length`` and ``n_anchors``.

    ``n_anchors`` exceeds 1 if the anchor recurs within the segment, as it does in periodic text.
    """
    data, bounds = flatten_bytes(texts)
    anchor_starts, anchors = _find_anchor_runs(data, window, anchor_bytes)
    starts = np.sort(np.concatenate([anchor_starts, bounds]))
    starts, ends = starts[:-1], starts[1:]
    text_idx = np.searchsorted(bounds[1:-1], starts, side="right")
    ends = np.minimum(ends, bounds[text_idx + 1] - window + 1)
    starts, ends, text_idx = (
        values[starts < ends] for values in (starts, ends, text_idx)
    )
    anchors = anchors[np.searchsorted(anchor_starts, starts, side="right") - 1]
    starts, ends = starts - bounds[text_idx], ends - bounds[text_idx]

    segment_bounds = run_bounds(
        text_idx, anchors, starts // (window - anchor_bytes + 1)
    )
    first_idx = segment_bounds[:-1]
    fields = {
        "anchor": anchors[first_idx].view(np.int64),
        "start": starts[first_idx].astype(np.int32),
        "length": (
            ends[segment_bounds[1:] - 1] - starts[first_idx] + window - 1
        ).astype(np.int32),
        "n_anchors": np.diff(segment_bounds).astype(np.int32),
    }
    list_offsets = lengths_to_bounds(
        np.bincount(text_idx[first_idx], minlength=len(texts))
    )
    return pa.ListArray.from_arrays(
        list_offsets, pa.record_batch(fields).to_struct_array()
    )


def _find_anchor_runs(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the anchor substring changes, and each new anchor's hash."""
    run_starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    last_position = -1
    for start in range(0, len(data) - window + 1, WINDOWS_PER_CHUNK):
        chunk = BYTE_HASHES.take(data[start : start + WINDOWS_PER_CHUNK + window - 1])
        hashes = _sliding_reduce(chunk, anchor_bytes, _combine_hashes)
        sort_keys = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        minima = _sliding_reduce(sort_keys, window - anchor_bytes + 1, np.minimum)
        changes = run_bounds(minima)[:-1]
        positions = (minima[changes] & POSITION_MASK).astype(np.int64)
        is_new = positions + start != last_position
        run_starts.append(changes[is_new] + start)
        anchors.append(hashes[positions[is_new]])
        last_position = positions[-1] + start
    return np.concatenate(run_starts), np.concatenate(anchors)


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the span covered in each pass."""
    span = 1
    while span < width:
        shift = min(span, width - span)
        values = combine(values[:-shift], values[shift:])
        span = span + shift
    return values


def _combine_hashes(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    return (earlier ^ (earlier >> 29)) * 0x9E3779B97F4A7C15 + later
