"""Tokenize documents and split their token ids into pieces that fit a context window."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tastegrid.kernels.batches import Batches, positions_in_runs
from tastegrid.llm.kernels.texts import (
    lengths_to_bounds,
    flatten_bytes,
    iter_text_slices,
)

TOKEN_DTYPE = np.dtype("<u4")
BYTES_PER_SLICE = 1 << 22
CACHE_BYTES = 32 << 20
WORDS_PER_CALL = 1024
SPACE, LINE_FEED, COMMA, FULL_STOP = CUT_BEFORE = b" \n,."


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when this does not change the output."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._token_bytes = (
            _token_bytes(tokenizer) if _supports_word_caching(tokenizer) else None
        )
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._token_bytes is None:
            encode = partial(self._tokenizer.encode, add_special_tokens=False)
            ids = pa.array(
                [encode(text).ids for text in texts.to_pylist()], self._ids.type
            )
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        data, bounds = flatten_bytes(texts)
        is_boundary = _word_starts(data)
        is_boundary[bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = _to_string_array(data, word_bounds).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_bounds, bounds)],
        )

    def _ids_of(self, words: pa.Array) -> pa.LargeListArray:
        cache_indices = self._recall(words)
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses[i : i + WORDS_PER_CALL]
            for i in range(0, len(misses), WORDS_PER_CALL)
        )
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, *map(self._tokenized, batches)])
        return self._ids.take(cache_indices)

    def _recall(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, or -1 on a cache miss.

        If the cache exceeds its size limit, evict every entry that is not in ``words``.
        """
        # Arrow builds its hash table from the second argument, and the cache is far larger.
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[hits]] = hits
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._words, self._ids = self._words.take(hits), self._ids.take(hits)
            cache_indices[word_indices[hits]] = np.arange(len(hits))
        return cache_indices

    def _tokenized(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each word.

        Adjacent words whose tokens cannot merge are encoded as one string, which costs a third as
        much as encoding them separately.
        """
        data, bounds = flatten_bytes(words)
        can_concat = _word_starts(data)[bounds] & (np.diff(bounds, append=0) > 1)
        strings = _to_string_array(data, bounds[~can_concat]).to_pylist()
        (encoding,) = self._tokenizer.encode_batch_fast(
            [strings], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        offsets = np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), bounds)
        return pa.LargeListArray.from_arrays(offsets, ids)


def tokenize_into_pieces(
    batches: Batches, tokenizer_json: str, window: int, eos_id: int
) -> Batches:
    """Tokenize each ``text``, append ``eos_id`` and split the ids into pieces of ``window`` tokens.

    A document's last piece may be shorter. All other input columns are copied to each piece.
    """
    encoder = None
    for batch in batches:
        encoder = encoder or CachingEncoder(tokenizer_json)
        for rows in iter_text_slices(batch["text"], BYTES_PER_SLICE):
            ids, bounds = encoder.encode(batch["text"][rows])
            ids = np.insert(ids, bounds[1:], eos_id).astype(TOKEN_DTYPE)
            n_tokens = np.diff(bounds) + 1
            n_pieces = -(-n_tokens // window)
            doc_indices = np.arange(len(n_tokens)).repeat(n_pieces)
            starts = positions_in_runs(n_pieces) * window
            lengths = np.minimum(n_tokens[doc_indices] - starts, window)
            offsets = (lengths_to_bounds(lengths) * TOKEN_DTYPE.itemsize).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
            passthrough = batch[rows].drop_columns("text").take(doc_indices)
            yield pa.record_batch(
                dict(zip(passthrough.schema.names, passthrough.columns, strict=True))
                | {
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": n_tokens[doc_indices],
                }
                | {"ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers)}
            )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Mark the offsets where the byte-level pre-tokenizer splits regardless of wider context."""
    is_start = np.zeros(len(data) + 1, bool)
    is_visible = (data > 0x20) & (data < 0x7F)
    current_byte = data[1:-1]
    after_letter = (data[:-2] | 0x20) - ord("a") < 26
    is_start[1:-2] = (
        (current_byte == SPACE) & (is_visible[:-2] | is_visible[2:])
        | (current_byte == LINE_FEED) & is_visible[:-2]
        | ((current_byte == COMMA) | (current_byte == FULL_STOP)) & after_letter
    )
    return is_start


def _to_string_array(data: np.ndarray, bounds: np.ndarray) -> pa.LargeStringArray:
    return pa.LargeStringArray.from_buffers(
        len(bounds) - 1, *map(pa.py_buffer, (bounds, data))
    )


def _supports_word_caching(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and not any(
            token.lstrip
            or token.rstrip
            or set(CUT_BEFORE) & set(token.content.encode())
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, indexed by id. Byte-level tokens have one char per byte."""
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    sizes[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        sizes[token_id] = len(token.content.encode())
    return sizes
