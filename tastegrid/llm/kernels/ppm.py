"""Prediction by partial matching over bytes, with escape method C and exclusions (Moffat, 1990).

An n-gram is a byte together with its preceding context. It is encoded as an integer: a leading 1
followed by the bytes in base 256. Its context is therefore ``gram >> 8``, and the empty context
is 1.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastegrid.kernels.batches import Batches, run_bounds
from tastegrid.llm.kernels.texts import flatten_bytes

MAX_ORDER = 6
BYTES_PER_CHUNK = 1 << 21


class ContextTree(NamedTuple):
    """Static model of one language: code lengths in bits for each n-gram and context escape."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class TreeShard(NamedTuple):
    """A subset of a tree's contexts, each complete, whose code lengths are additive across shards.

    A byte costs 8 bits, plus the escape cost of every known context that precedes it, plus the
    ``step_bits`` of every known n-gram that ends with it. Each step cancels its context's escape
    and the cost of the next shorter n-gram, leaving only the cost of the longest matching n-gram
    and the escapes from longer contexts.
    """

    grams: np.ndarray
    step_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


def build_context_tree(grams: np.ndarray, counts: np.ndarray) -> ContextTree:
    """Build a tree from n-grams in ascending order, which must include all of their suffixes.

    An escape excludes the bytes seen in its context. This scales all probabilities in the next
    shorter context by the same factor, which is folded into the escape cost.
    """
    _, n_distinct, totals = _context_stats(grams, counts)
    probs = counts / totals.repeat(n_distinct)
    lengths = np.searchsorted(256 ** np.arange(1, MAX_ORDER + 2), grams, side="right")
    suffix_idx = np.searchsorted(grams, _gram_suffix(grams, lengths - 1))
    return _build_tree_with_code_lengths(
        grams, counts, np.where(lengths > 1, probs[suffix_idx], 1 / 256)
    )


def build_tree_shard(
    grams: np.ndarray, counts: np.ndarray, suffix_probs: np.ndarray
) -> TreeShard:
    """Build a shard from n-grams in ascending order.

    ``suffix_probs`` holds the probability of each n-gram's next shorter suffix.
    """
    tree = _build_tree_with_code_lengths(grams, counts, suffix_probs)
    escape_bits = tree.escape_bits[np.searchsorted(tree.contexts, grams >> 8)]
    step_bits = tree.gram_bits - escape_bits + np.log2(suffix_probs)
    return TreeShard(grams, step_bits, tree.contexts, tree.escape_bits)


def _context_stats(
    grams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each context's first row, distinct n-gram count and total count including escapes."""
    bounds = run_bounds(grams >> 8)
    starts, n_distinct = bounds[:-1], np.diff(bounds)
    return starts, n_distinct, np.add.reduceat(counts, starts) + n_distinct


def _build_tree_with_code_lengths(
    grams: np.ndarray, counts: np.ndarray, suffix_probs: np.ndarray
) -> ContextTree:
    starts, n_distinct, totals = _context_stats(grams, counts)
    remaining_mass = 1 - np.add.reduceat(suffix_probs, starts)
    escape_bits = np.log2(
        totals / n_distinct * np.where(remaining_mass > 0, remaining_mass, 1)
    )
    gram_bits = np.log2(totals.repeat(n_distinct) / counts)
    return ContextTree(grams, gram_bits, grams[starts] >> 8, escape_bits)


def count_grams(batches: Batches, order: int) -> Batches:
    """Yield partial counts of the longest ``gram`` ending at each byte, per batch and ``lang``."""
    for batch in batches:
        for lang in batch["lang"].unique():
            data, bounds = flatten_bytes(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            )
            for grams, _ in _iter_gram_chunks(data, bounds, order):
                grams, counts = np.unique(grams, return_counts=True)
                langs = pa.repeat(lang, len(grams))
                yield pa.record_batch([langs, grams, counts], ["lang", "gram", "count"])


def code_lengths(
    texts: pa.Array, trees: Sequence[ContextTree], order: int
) -> np.ndarray:
    """Return the code length in bits of each full text (row) under each tree (column)."""

    def compute_costs(grams: np.ndarray) -> Iterator[np.ndarray]:
        return (_gram_bits(tree, grams, order) for tree in trees)

    return _sum_code_lengths(texts, order, len(trees), compute_costs)


def shard_code_lengths(
    texts: pa.Array, shards: Sequence[TreeShard | None], order: int
) -> np.ndarray:
    """Return the bits that each shard (column) adds to the code length of each text (row).

    Values are relative to a baseline of 8 bits per byte. A ``None`` shard contributes 0.
    """

    def compute_costs(grams: np.ndarray) -> Iterator[np.ndarray]:
        levels = []
        for length in range(1, order + 2):
            rows = np.flatnonzero(grams >= 256**length)
            levels.append(
                (rows, *_unique_with_inverse(_gram_suffix(grams[rows], length)))
            )
        for shard in shards:
            bits = np.zeros(len(grams))
            for rows, suffixes, inverse in levels if shard else ():
                step_bits = _lookup_or_zero(shard.grams, shard.step_bits, suffixes)
                escape_bits = _lookup_or_zero(
                    shard.contexts, shard.escape_bits, suffixes >> 8
                )
                bits[rows] += (step_bits + escape_bits).take(inverse)
            yield bits

    return _sum_code_lengths(texts, order, len(shards), compute_costs)


def _sum_code_lengths(
    texts: pa.Array,
    order: int,
    n_cols: int,
    cost_fn: Callable[[np.ndarray], Iterator[np.ndarray]],
) -> np.ndarray:
    """Sum the costs of each text's longest n-grams; ``cost_fn`` yields one array per column."""
    totals = np.zeros((len(texts), n_cols))
    for grams, bounds in _iter_gram_chunks(*flatten_bytes(texts), order):
        nonempty = np.flatnonzero(np.diff(bounds))
        distinct, inverse = _unique_with_inverse(grams)
        for column, bits in enumerate(cost_fn(distinct)):
            totals[nonempty, column] += np.add.reduceat(
                bits.take(inverse), bounds[nonempty]
            )
    return totals


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values, sorted for cache-friendly lookups, and the inverse indices."""
    encoded = pa.array(values).dictionary_encode()
    distinct, ranks = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, ranks.take(encoded.indices.to_numpy())


def _lookup_or_zero(
    sorted_keys: np.ndarray, values: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    idx = np.searchsorted(sorted_keys[:-1], keys)
    return np.where(sorted_keys[idx] == keys, values[idx], 0)


def _gram_bits(tree: ContextTree, grams: np.ndarray, order: int) -> np.ndarray:
    """Return each n-gram's code length, backing off to shorter contexts until one matches.

    Bytes unseen in every context fall back to a uniform distribution.
    """
    bits = np.zeros(len(grams))
    pending = np.ones(len(grams), bool)
    for length in range(order + 1, 0, -1):
        rows = np.flatnonzero(pending & (grams >= 256**length))
        suffixes = _gram_suffix(grams[rows], length)
        found, idx = _search_sorted(tree.grams, suffixes)
        bits[rows[found]] += tree.gram_bits[idx]
        pending[rows[found]] = False
        escaped, idx = _search_sorted(tree.contexts, suffixes[~found] >> 8)
        bits[rows[~found][escaped]] += tree.escape_bits[idx]
    return bits + 8 * pending


def _iter_gram_chunks(
    data: np.ndarray, bounds: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per chunk, the longest n-gram ending at each byte and chunk-relative text bounds."""
    for start in range(0, len(data), BYTES_PER_CHUNK):
        end = min(start + BYTES_PER_CHUNK, len(data))
        padded = np.concatenate([np.zeros(7, np.uint8), data[max(start - 7, 0) : end]])
        byte_windows = np.ndarray(
            end - start, ">i8", padded[start - end - 7 :], strides=(1,)
        )
        grams = _gram_suffix(byte_windows, order + 1)
        for length in range(1, order + 1):
            idx = bounds[:-1][np.diff(bounds) >= length] + length - 1
            idx = idx[(idx >= start) & (idx < end)] - start
            grams[idx] = _gram_suffix(grams[idx], length)
        yield grams, bounds.clip(start, end) - start


def _gram_suffix(grams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    return grams & (256**length - 1) | 256**length


def _search_sorted(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    idx = np.searchsorted(sorted_keys[:-1], keys)
    found = sorted_keys[idx] == keys
    return found, idx[found]
