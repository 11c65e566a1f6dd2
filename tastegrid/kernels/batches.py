"""Conversions between Arrow batches and NumPy arrays, and grouping of sorted batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]

ROWS_PER_BATCH = 10_000


class IdIndex:
    """Lookup from unique id to row index, optionally restricted by a boolean mask."""

    def __init__(self, ids: np.ndarray, mask: np.ndarray | None = None):
        rows = np.arange(len(ids)) if mask is None else np.flatnonzero(mask)
        rows = rows[np.argsort(ids[rows], kind="stable")]
        # Append a sentinel to handle lookups above the maximum id.
        self._ids = np.append(ids[rows], 0)
        self._rows = np.append(rows, -1)

    def find(self, ids: np.ndarray) -> np.ndarray:
        """Return the row index of each id, or -1 if not found."""
        positions = np.searchsorted(self._ids[:-1], ids)
        return np.where(self._ids[positions] == ids, self._rows[positions], -1)


def to_matrix(vectors: pa.ListArray, dtype: type = np.float64) -> np.ndarray:
    """Copy equal-length vectors into a writable matrix with one row per vector."""
    return np.array(vectors.flatten(), dtype).reshape(len(vectors), -1)


def as_matrix_view(vectors: pa.ListArray) -> np.ndarray:
    """Return a read-only, zero-copy matrix view of equal-length vectors, preserving their dtype."""
    return np.asarray(vectors.flatten()).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one vector per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def columns(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def with_columns(
    batch: pa.RecordBatch, **replacements: pa.Array | np.ndarray
) -> pa.RecordBatch:
    """Return a new batch with the given columns replaced."""
    return pa.record_batch(
        {name: replacements.get(name, batch[name]) for name in batch.schema.names}
    )


def sort_batch(batch: pa.RecordBatch, key: str) -> pa.RecordBatch:
    """Sort a batch by ``key``. Vectors are reordered in NumPy, several times faster than Arrow."""
    order = np.argsort(batch[key].to_numpy(), kind="stable")

    def reorder_column(column: pa.Array) -> pa.Array:
        if not pa.types.is_list(column.type):
            return column.take(order)
        return to_vectors(
            column.flatten().to_numpy().reshape(len(order), -1).take(order, axis=0)
        )

    return pa.record_batch(list(map(reorder_column, batch.columns)), batch.schema.names)


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the row count."""
    is_boundary = np.ones(len(keys[0]) + 1, dtype=bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def run_sums(rows: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each run of rows. Single-row runs are copied because ``reduceat`` is slow on them."""
    sums, lengths = rows[bounds[:-1]], np.diff(bounds)
    if (is_multi_row := lengths > 1).any():
        starts = np.cumsum(lengths[is_multi_row]) - lengths[is_multi_row]
        sums[is_multi_row] = np.add.reduceat(rows[is_multi_row.repeat(lengths)], starts)
    return sums


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each row's zero-based index within its run, given consecutive run lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int = ROWS_PER_BATCH
) -> Batches:
    """Yield the input in batches of ``batch_size`` rows; only the last may be smaller."""
    buffer, n_buffered = [], 0
    for batch in batches:
        while n_buffered + batch.num_rows >= batch_size:
            yield pa.concat_batches([*buffer, batch.slice(0, batch_size - n_buffered)])
            batch = batch.slice(batch_size - n_buffered)
            buffer = []
            n_buffered = 0
        buffer.append(batch)
        n_buffered += batch.num_rows
    if n_buffered:
        yield pa.concat_batches(buffer)


def groups(batches: Batches, *keys: str) -> Iterator[tuple[tuple, Batches]]:
    """Yield each group's key and an iterator over its batches. Input must be sorted by ``keys``."""

    def iter_keyed_slices():
        for batch in batches:
            key_columns = columns(batch, *keys)
            for start, end in pairwise(run_bounds(*key_columns)):
                yield tuple(column[start] for column in key_columns), batch.slice(
                    start, end - start
                )

    for key, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield key, map(itemgetter(1), group)


def group_totals(
    batches: Batches,
    aggregate_runs: Callable[[pa.RecordBatch, np.ndarray], np.ndarray],
    *keys: str,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Aggregate batches sorted by ``keys``, yielding each group's first row and total in chunks.

    ``aggregate_runs`` takes a batch and its run bounds, and returns one partial aggregate per run.
    Groups can be arbitrarily large, since only the running total is carried across batches.
    """
    pending_row = pending_total = None
    for batch in batches:
        bounds = run_bounds(*columns(batch, *keys))
        first_rows, totals = batch.take(bounds[:-1]), aggregate_runs(batch, bounds)
        if pending_row is not None and all(
            pending_row[key][0] == first_rows[key][0] for key in keys
        ):
            first_rows = pa.concat_batches([pending_row, first_rows[1:]])
            totals[:1] += pending_total
        elif pending_row is not None:
            yield pending_row, pending_total
        pending_row, pending_total = first_rows[-1:], totals[-1:]
        if len(totals) > 1:
            yield first_rows[:-1], totals[:-1]
    if pending_row is not None:
        yield pending_row, pending_total


def align_batches_to_groups(batches: Batches, *keys: str) -> Batches:
    """Rebatch input sorted by ``keys`` so no group spans batches. Each group must fit in memory."""
    buffer, pending_key = [], None
    for batch in batches:
        key_columns = columns(batch, *keys)
        last_start = run_bounds(*key_columns)[-2]
        last_key = [column[-1] for column in key_columns]
        if last_start or (buffer and last_key != pending_key):
            yield pa.concat_batches([*buffer, batch.slice(0, last_start)])
            buffer = []
        buffer.append(batch.slice(last_start))
        pending_key = last_key
    if buffer:
        yield pa.concat_batches(buffer)
