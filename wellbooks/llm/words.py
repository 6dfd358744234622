"""Words and word-sequence hashes of a text, without a Python loop over its words.

A word is a longest run of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return. In UTF-8 those six are single bytes that occur in no
longer character, so words are found on the bytes.
"""

from __future__ import annotations

import numpy as np

WORD = r"[^\x20\x09-\x0D]+"


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that any change of the input changes about half the bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _series(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random odd 64-bit numbers."""
    return mix64(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed)) | np.uint64(1)


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = _series(256, 1)
_BYTE[_SPACE] = 0
_PLACE = _series(64, 2)


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash per word of UTF-8 ``data``, in order."""
    a = np.frombuffer(data, np.uint8)
    if not a.size:
        return np.zeros(0, np.uint64)
    space = _SPACE[a]
    first = ~space
    first[1:] &= space[:-1]
    starts = np.flatnonzero(first)
    if not starts.size:
        return np.zeros(0, np.uint64)
    # Each byte is weighed by its place in the word. Places repeat after 64 bytes, where a
    # pseudo-random factor of each further 64-byte block keeps longer words apart.
    place = np.arange(a.size) - np.repeat(starts, np.diff(np.append(starts, a.size))) if starts[0] == 0 else \
        np.arange(a.size) - np.repeat(np.append(0, starts), np.diff(np.concatenate(([0], starts, [a.size]))))
    value = _BYTE[a] * _PLACE[place & 63]
    if int(place.max()) > 63:
        value = value * (mix64((place >> 6).astype(np.uint64)) | np.uint64(1))
    return mix64(np.add.reduceat(value, starts))


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of ``n`` successive words; empty if there are fewer."""
    if words.size < n:
        return np.zeros(0, np.uint64)
    k = words.size - n + 1
    total = np.zeros(k, np.uint64)
    for i, c in enumerate(_series(n, 3)):
        total += words[i:i + k] * c
    return mix64(total)


def shingles(data: bytes, n: int) -> np.ndarray:
    """The sorted set of ``n``-word shingle hashes of ``data``, A to Z lower-cased. A text
    of fewer words is one shingle, a text without words has none."""
    words = word_hashes(data.lower())
    if not words.size:
        return words
    return np.unique(window_hashes(words, min(n, words.size)) + np.uint64(max(0, n - words.size)))
