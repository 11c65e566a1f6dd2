"""Best-fit-decreasing bin packing of pieces that are already sorted by descending length."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

SEQUENCE_BITS = 32


class OpenWindows:
    """Windows indexed by remaining capacity, with a segment tree of the available capacities."""

    def __init__(self, size: int):
        self._size = size
        self._first_leaf = 1 << size.bit_length()
        self._in_use = [False] * (2 * self._first_leaf)
        self._by_room: dict[int, list[int]] = {}
        self._n_windows = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece in the best-fitting window or a new one; return the window and offset."""
        if capacity := self._tightest(length):
            window = self._by_room[capacity].pop()
            self._mark(capacity, bool(self._by_room[capacity]))
        else:
            capacity, window = self._size, self._n_windows
            self._n_windows += 1
        if capacity > length:
            self._by_room.setdefault(capacity - length, []).append(window)
            self._mark(capacity - length, True)
        return window, self._size - capacity

    def _tightest(self, length: int) -> int:
        """Return the smallest available capacity of at least ``length``, or 0 if there is none."""
        in_use = self._in_use
        node = self._first_leaf + length
        while not in_use[node]:
            while node & 1:
                node >>= 1
            if not node:
                return 0
            node += 1
        while node < self._first_leaf:
            node = 2 * node if in_use[2 * node] else 2 * node + 1
        return node - self._first_leaf

    def _mark(self, capacity: int, used: bool) -> None:
        in_use = self._in_use
        node = self._first_leaf + capacity
        while node and in_use[node] != used:
            in_use[node] = used
            used, node = used or in_use[node ^ 1], node >> 1


def pack_best_fit(
    batches: Iterator[tuple[pa.Array, pa.Array]], window: int
) -> Iterator[pa.Array]:
    """Assign a ``sequence_id`` and ``offset`` to pieces sorted by shard and descending length."""
    current_shard = windows = None
    for shards, lengths in batches:
        sequence_ids, offsets = [], []
        for shard, length in zip(shards.to_pylist(), lengths.to_pylist(), strict=True):
            if length > window:
                raise ValueError(
                    f"a piece of {length} ids does not fit a window of {window}"
                )
            if shard != current_shard:
                current_shard = shard
                windows = OpenWindows(window)
            window_idx, offset = windows.place(length)
            sequence_ids.append((shard << SEQUENCE_BITS) + window_idx)
            offsets.append(offset)
        fields = [pa.array(values, pa.int64()) for values in (sequence_ids, offsets)]
        yield pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])
