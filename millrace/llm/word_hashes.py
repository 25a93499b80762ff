"""Stable 64-bit hashes of the words of many texts at once."""

from __future__ import annotations

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15 | 1
_MIX = np.uint64(0xBF58476D1CE4E5B9)
#: Word characters: ASCII letters and digits, and every byte of other characters.
_WORD_BYTES = np.array([chr(b).isalnum() or b >= 128 for b in range(256)]) & (np.arange(256) != 0)


#: Powers of the factor and of its inverse modulo 2^64, as many as the longest input so far took.
_POWERS = [np.zeros(0, np.uint64), np.zeros(0, np.uint64)]


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of the factor and of its inverse; one table serves inputs of all sizes."""
    if len(_POWERS[0]) < size:
        for i, base in enumerate((_FACTOR, pow(_FACTOR, -1, 1 << 64))):
            steps = np.full((size | 0xFFFFF) + 1, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps, out=steps)
    return _POWERS[0], _POWERS[1]


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, lower-cased, and for each text where its words begin (and the end)."""
    encoded = [text.lower().encode("utf-8", "replace") for text in texts]
    data = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    is_word = _WORD_BYTES[data]
    edges = np.flatnonzero(np.diff(is_word.view(np.int8), prepend=0, append=0))
    begins, ends = edges[::2], edges[1::2]
    powers, inverse = _powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.multiply(data, powers[: len(data)], out=sums[1:])
    np.cumsum(sums, out=sums)
    hashes = (sums[ends] - sums[begins]) * inverse[begins]
    hashes = (hashes ^ (hashes >> np.uint64(31))) * _MIX
    bounds = np.cumsum([0, *[len(text) + 1 for text in encoded]])
    return hashes ^ (hashes >> np.uint64(29)), np.searchsorted(begins, bounds)


def longer(grams: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of n-grams with one more word each; ``grams`` of zeros have none yet."""
    mixed = (grams ^ words) * np.uint64(_FACTOR)
    return mixed ^ (mixed >> np.uint64(32))


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the n-gram that begins at each word; the last ``size - 1`` words have none."""
    n = max(0, len(words) - size + 1)
    mixed = np.zeros(n, np.uint64)
    for i in range(size):
        mixed = longer(mixed, words[i: i + n])
    return mixed
