"""Find repeated byte windows in collections of segments and remove them from texts."""

from __future__ import annotations

import io
import os
import tempfile
from collections.abc import Sequence
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from tastegrid.kernels.batches import (
    Batches,
    columns,
    run_bounds,
    rebatch,
    align_batches_to_groups,
)
from tastegrid.llm.kernels.suffixes import suffix_array
from tastegrid.llm.kernels.texts import flatten_bytes, iter_text_slices

SEGMENTS_PER_COLLECTION = 2048


def repeated_runs(segments: Batches, window: int, folder: str) -> Batches:
    """Yield the byte ranges covered by repeated windows.

    ``segments`` must be deduplicated and sorted by ``anchor``.
    """
    with _open_temp_file(folder) as current_file, _open_temp_file(folder) as spare_file:
        for batch in align_batches_to_groups(segments, "anchor"):
            # If every segment of an anchor has duplicates, comparing them finds no new repeats.
            anchors, copies = columns(batch, "anchor", "copies")
            bounds = run_bounds(anchors)
            all_duplicated = (np.minimum.reduceat(copies, bounds[:-1]) > 1).repeat(
                np.diff(bounds)
            )
            sizes = np.diff(flatten_bytes(batch["data"])[1])[all_duplicated]
            yield _build_range_batch(
                batch, np.flatnonzero(all_duplicated), np.zeros_like(sizes), sizes
            )
            candidates = rebatch(
                [batch.filter(~all_duplicated)], SEGMENTS_PER_COLLECTION
            )
            for collection in align_batches_to_groups(candidates, "anchor"):
                yield _find_repeated_runs(
                    collection, window, (current_file, spare_file)
                )


def cut_out(texts: Batches) -> Batches:
    """Merge each text's sorted ``removed`` ranges and yield the remaining bytes as ``kept``."""
    for batch in texts:
        for rows in iter_text_slices(batch["data"]):
            chunk = batch[rows]
            spans = [
                _merge_ranges(ranges or ()) for ranges in chunk["removed"].to_pylist()
            ]
            cleaned_texts = map(_remove_spans, chunk["data"].to_pylist(), spans)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "kept": pa.array(cleaned_texts, chunk["data"].type),
                    "removed": pa.array(spans, chunk["removed"].type),
                }
            )


def _open_temp_file(folder: str) -> BinaryIO:
    """Open a temporary file in the shared folder, or an in-memory buffer if it is not mounted."""
    return tempfile.TemporaryFile(dir=folder) if os.path.isdir(folder) else io.BytesIO()


def _find_repeated_runs(
    collection: pa.RecordBatch, window: int, files: Sequence[BinaryIO]
) -> pa.RecordBatch:
    data, bounds = flatten_bytes(collection["data"])
    positions, lcp = suffix_array(data, bounds, window, files)
    byte_to_row = np.arange(len(collection), dtype=np.int32).repeat(np.diff(bounds))
    rows = byte_to_row[positions]

    # Suffixes that start with the same window are adjacent. Weight each by its segment's copies.
    window_ids = np.cumsum(lcp < window)
    occurrences = np.bincount(window_ids, collection["copies"].to_numpy()[rows])[
        window_ids
    ]
    is_repeated = np.zeros(len(data), bool)
    is_repeated[positions] = (occurrences > 1) & (
        positions + window <= bounds[1:][rows]
    )

    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
    )
    rows = byte_to_row[run_starts]
    starts = run_starts - bounds[rows]
    ends = run_ends - 1 + window - bounds[rows]
    return _build_range_batch(collection, rows, starts, ends)


def _build_range_batch(
    segments: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    key_columns = segments.select(["segment", "anchor"]).take(rows).columns
    return pa.record_batch(
        [*key_columns, starts, ends], ["segment", "found_at", "start", "end"]
    )


def _merge_ranges(ranges: Sequence[dict]) -> list[dict]:
    spans = []
    for span in ranges:
        if spans and span["start"] <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], span["end"])
        else:
            spans.append(span)
    return spans


def _remove_spans(data: bytes, spans: list[dict]) -> bytes:
    span_pairs = pairwise([{"end": 0}, *spans, {"start": len(data)}])
    return b"".join(
        data[before["end"] : after["start"]] for before, after in span_pairs
    )
