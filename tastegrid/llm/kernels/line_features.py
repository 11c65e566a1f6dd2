"""Per-line feature extraction for the quality classifier."""

from __future__ import annotations

import string
import zlib
from collections import Counter
from collections.abc import Iterable, Sequence, Sized
from itertools import chain
from typing import NamedTuple

import numpy as np

from tastegrid.llm.kernels.texts import lengths_to_bounds

WORD_BUCKETS = 1 << 14
# Bytes are counted by these classes. All others, including non-ASCII bytes, fall into class 0.
BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
)
BYTE_CLASSES += tuple(string.punctuation)
N_CLASSES = len(BYTE_CLASSES) + 1
N_SHAPE_FEATURES = 9
N_FEATURES = N_CLASSES + N_SHAPE_FEATURES

BYTE_TO_CLASS = np.zeros(256, np.int32)
for _number, _members in enumerate(BYTE_CLASSES, 1):
    BYTE_TO_CLASS[list(_members.encode())] = _number
UNUSUAL_PUNCTUATION_CLASSES = BYTE_TO_CLASS[
    [ord(char) for char in string.punctuation if char not in ".,'-"]
]


class LineFeatures(NamedTuple):
    """Features of the non-blank lines in a batch of texts, flattened across texts."""

    per_text: np.ndarray
    lengths: np.ndarray
    n_words: np.ndarray
    word_buckets: np.ndarray
    features: np.ndarray


def extract_line_features(texts: Sequence[bytes]) -> LineFeatures:
    """Split UTF-8 texts into lines and extract byte-class, shape and hashed word features."""
    text_lines = [
        [line for raw in text.split(b"\n") if (line := raw.strip())] for text in texts
    ]
    lines = list(chain.from_iterable(text_lines))
    words = [line.lower().split() for line in lines]
    lengths = _lengths(lines)
    n_words = _lengths(words)
    hashes = np.fromiter(map(zlib.crc32, chain.from_iterable(words)), np.uint32)

    data = np.frombuffer(b"".join(lines), np.uint8)
    bounds = lengths_to_bounds(lengths)
    flat_idx = (np.arange(len(lines)) * N_CLASSES).repeat(lengths) + BYTE_TO_CLASS[data]
    counts = np.bincount(flat_idx, minlength=len(lines) * N_CLASSES).reshape(
        -1, N_CLASSES
    )
    class_freqs = counts / lengths[:, None]

    line_idx = np.arange(len(lines)).repeat(n_words)
    repeat_word_lines = line_idx[1:][
        (hashes[1:] == hashes[:-1]) & (line_idx[1:] == line_idx[:-1])
    ]
    shape_features = [
        np.ones(len(lines)),
        np.log1p(n_words) / 5,
        np.log(lengths / n_words) / 2,
        np.sqrt(class_freqs[:, UNUSUAL_PUNCTUATION_CLASSES].sum(axis=1)),
        1 - _lengths(map(set, words)) / n_words,
        np.bincount(repeat_word_lines, minlength=len(lines)) / n_words,
        BYTE_TO_CLASS[data[bounds[:-1]]] == BYTE_TO_CLASS[ord("A")],
        np.isin(data[bounds[1:] - 1], list(b'.?!"')),
        np.fromiter(chain.from_iterable(map(_flag_duplicates, text_lines)), bool),
    ]
    features = np.column_stack([np.sqrt(class_freqs), *shape_features]).astype(
        np.float32
    )
    buckets = (hashes % WORD_BUCKETS).astype(np.uint16)
    return LineFeatures(_lengths(text_lines), lengths, n_words, buckets, features)


def _flag_duplicates(lines: list[bytes]) -> list[bool]:
    counts = Counter(lines)
    return [counts[line] > 1 for line in lines]


def _lengths(items: Iterable[Sized]) -> np.ndarray:
    return np.fromiter(map(len, items), np.int64)
