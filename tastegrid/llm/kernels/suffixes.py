"""Build the suffix array of a string collection column by column, using sequential file I/O.

All strings are scanned from right to left in lockstep. Each step inserts one more suffix of every
string into the collection's Burrows-Wheeler transform (BWT) and updates the longest common prefix
(LCP) array (Bauer, Cox, Rosone and Sciortino, WABI 2012). A step reads one file sequentially and
writes the other.

The files hold one record per suffix, in sorted order: the byte preceding the suffix and its LCP
with the previous suffix. Suffixes with the same first byte form a bucket, also called a pile.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import BinaryIO, NamedTuple

import numpy as np

from tastegrid.kernels.batches import run_bounds
from tastegrid.llm.kernels.texts import lengths_to_bounds

RECORDS_PER_BLOCK = 1 << 17
ALPHABET = np.arange(256, dtype=np.uint8)


class Insertions(NamedTuple):
    """Suffixes to insert, sorted by row, and their LCPs with the previous and next rows."""

    rows: np.ndarray
    with_previous: np.ndarray
    with_next: np.ndarray


def suffix_array(
    data: np.ndarray, bounds: np.ndarray, max_lcp: int, files: Sequence[BinaryIO]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, as offsets into ``data``, and the LCP array.

    Suffixes do not cross string boundaries. LCP values are capped at ``max_lcp``.
    """
    by_length = np.argsort(-np.diff(bounds), kind="stable")
    starts = bounds[by_length]
    lengths = np.diff(bounds)[by_length]
    bwt = _BurrowsWheelerTransform(files, max_lcp)
    string_ids = np.empty(0, np.int64)
    pending = Insertions(string_ids, string_ids, string_ids)
    for column in range(lengths[0], -1, -1):
        # Each string starts with its empty suffix. Empty suffixes sort first, in insertion order.
        new_ids = np.arange(len(string_ids), np.count_nonzero(lengths >= column))
        string_ids = np.concatenate([new_ids, string_ids])
        zero_lcps = np.zeros_like(new_ids)
        pending = Insertions(
            np.concatenate([new_ids, pending.rows + len(string_ids)]),
            np.concatenate([zero_lcps, pending.with_previous]),
            np.concatenate([zero_lcps, pending.with_next]),
        )
        symbols = data[starts[string_ids] + column - 1]
        extended = bwt.insert(pending, symbols)
        if column:
            order = np.argsort(symbols, kind="stable")
            string_ids = string_ids[order]
            pending = Insertions(*(field[order] for field in extended))

    # Invert the LF mapping: dropping the first byte of the k-th suffix that starts with a byte
    # gives the k-th suffix preceded by that byte.
    symbols, lcp = bwt.read()
    proper_suffixes = np.delete(np.arange(len(symbols)), pending.rows)
    next_row = proper_suffixes[
        np.argsort(symbols[proper_suffixes], kind="stable")
    ] - len(string_ids)
    positions = np.empty(len(data), np.int64)
    rows = pending.rows - len(string_ids)
    offsets = starts[string_ids]
    while len(rows):
        rows, offsets = rows[rows >= 0], offsets[rows >= 0]
        positions[rows] = offsets
        rows, offsets = next_row[rows], offsets + 1
    return positions, lcp[len(string_ids) :]


class _BurrowsWheelerTransform:
    """File-backed BWT and LCP records for the suffixes inserted so far."""

    def __init__(self, files: Sequence[BinaryIO], max_lcp: int):
        self._current, self._spare = files
        self._limit = max_lcp
        self._record = np.min_scalar_type(max_lcp << 8)
        self._piles = np.zeros(len(ALPHABET), np.int64)
        self._size = 0

    def read(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the BWT and the LCP array."""
        self._current.seek(0)
        records = self._next_records(self._size)
        return records.astype(np.uint8), records >> 8

    def insert(self, insertions: Insertions, symbols: np.ndarray) -> Insertions:
        """Insert suffixes preceded by ``symbols`` and return the insertions for the next step.

        These locate each suffix with its symbol prepended. Their row numbers exclude the empty
        suffixes.
        """
        self._current.seek(0)
        self._spare.seek(0)
        total_counts = np.zeros_like(self._piles)
        block_results = []
        for start, end in self._blocks(n_empty=len(symbols)):
            in_block = slice(*np.searchsorted(insertions.rows, (start, end)))
            rows = insertions.rows[in_block] - start
            is_existing = np.ones(end - start, bool)
            is_existing[rows] = False
            block = np.zeros(end - start + 1, self._record)
            block[:-1][is_existing] = self._next_records(end - start - len(rows))
            block[rows + 1] = (
                block[rows + 1] & 0xFF | insertions.with_next[in_block] << 8
            )
            block[rows] = symbols[in_block] | insertions.with_previous[in_block] << 8
            self._spare.write(block[:-1])
            counts, ranks, prev_lcp, next_lcp = _compute_ranks_and_lcps(
                block, rows, ~is_existing
            )
            block_results.append(
                (total_counts[symbols[in_block]] + ranks, prev_lcp, next_lcp)
            )
            total_counts += counts
        self._current, self._spare = self._spare, self._current
        self._piles, self._size = total_counts, self._size + len(symbols)

        ranks, prev_lcp, next_lcp = map(
            np.concatenate, zip(*block_results, strict=True)
        )
        return Insertions(
            lengths_to_bounds(total_counts)[symbols] + ranks,
            np.minimum(prev_lcp + 1, self._limit) * (ranks > 0),
            np.minimum(next_lcp + 1, self._limit) * (ranks + 1 < total_counts[symbols]),
        )

    def _blocks(self, n_empty: int) -> pairwise:
        """Group whole buckets into blocks and return each block's row range.

        Blocks share no prefixes, so each can be processed independently.
        """
        bounds = lengths_to_bounds([n_empty, *self._piles[self._piles > 0]])
        return pairwise(bounds[run_bounds(bounds[:-1] // RECORDS_PER_BLOCK)].tolist())

    def _next_records(self, count: int) -> np.ndarray:
        return np.frombuffer(
            self._current.read(count * self._record.itemsize), self._record
        )


def _compute_ranks_and_lcps(
    block: np.ndarray, rows: np.ndarray, is_new: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the block's symbol counts and, for each of ``rows``, its rank among rows with the same
    symbol and its LCPs with the previous and next such rows (0 if the block has none).
    """
    symbols = block[:-1].astype(np.uint8)
    lcp = block >> 8
    order = np.argsort(symbols, kind="stable")
    bucket_bounds = np.append(
        np.searchsorted(symbols, ALPHABET, sorter=order), len(order)
    )
    new_symbols = symbols[rows]
    counts = np.diff(bucket_bounds)
    positions = np.empty_like(rows)
    positions[np.argsort(new_symbols, kind="stable")] = np.flatnonzero(
        is_new.take(order)
    )
    ranks = positions - bucket_bounds[new_symbols]
    prev_rows = order[positions - (ranks > 0)]
    next_rows = order[positions + (ranks + 1 < counts[new_symbols])]
    return (
        counts,
        ranks,
        _range_lcp(lcp, prev_rows, rows),
        _range_lcp(lcp, rows, next_rows),
    )


def _range_lcp(
    lcp: np.ndarray, start_rows: np.ndarray, end_rows: np.ndarray
) -> np.ndarray:
    """Return the LCP of each row pair as a range minimum over ``lcp``, or 0 for the same row."""
    bounds = np.column_stack([start_rows, end_rows]).ravel() + 1
    return np.minimum.reduceat(lcp, bounds)[::2].astype(np.int64) * (
        start_rows < end_rows
    )
