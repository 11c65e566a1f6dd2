"""Convert Arrow text columns to bytes and hashed word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash

from tastegrid.kernels.batches import run_bounds

SHINGLE_SEED = 42
BYTES_PER_SLICE = 1 << 20
ROWS_PER_SLICE = 2048


def as_bytes(texts: pa.Array) -> pa.LargeBinaryArray:
    """Cast texts to UTF-8 bytes, replacing nulls with empty byte strings."""
    return texts.cast(pa.large_binary()).fill_null(b"")


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = as_bytes(texts)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def iter_text_slices(
    texts: pa.Array, target_bytes: int = BYTES_PER_SLICE
) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` to keep memory use independent of batch size.

    Unused memory is released to the OS after each slice. Arrow would otherwise retain it, even in
    an idle worker.
    """
    if len(texts):
        starts = flatten_bytes(texts)[1][:-1]
        bounds = run_bounds(
            starts // target_bytes, np.arange(len(texts)) // ROWS_PER_SLICE
        )
        for row_range in pairwise(bounds.tolist()):
            yield slice(*row_range)
            pa.default_memory_pool().release_unused()


def shingle_hashes(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the XXH64 hash of every shingle of ``shingle_size`` words, and the count per text.

    ASCII letters are lowercased and words are joined by a space. A text with fewer than
    ``shingle_size`` words produces a single shingle, and a text with no words produces none.
    """
    hashes = [
        _hash_shingles(text.lower().split(), shingle_size)
        for text in as_bytes(texts).to_pylist()
    ]
    return np.concatenate(hashes), np.fromiter(map(len, hashes), np.int64)


def _hash_shingles(words: list[bytes], shingle_size: int) -> np.ndarray:
    shifted = (
        islice(words, shift, None) for shift in range(min(shingle_size, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    return np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
