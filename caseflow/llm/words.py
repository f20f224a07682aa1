"""Words of many texts at once: numpy over the UTF-8 bytes of an Arrow column.

A word is a run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return); A-Z count as
a-z.  Separators are single bytes, so whole slices of a column are cut and
hashed without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SEED = np.random.default_rng(20240607)
_LETTER = _SEED.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTER[ord("A") : ord("Z") + 1] = _LETTER[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_UNBASE = pow(_BASE, -1, 2**64)
#: Bytes that part words: white space, or all of ASCII but letters and digits.
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


#: Bytes of text handled at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 21
_UP, _DOWN = _powers(_BASE, SLICE_BYTES + 1), _powers(_UNBASE, SLICE_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@dataclass
class Words:
    """Words of the texts ``first .. first + n - 1`` of a batch, in order."""

    first: int
    n: int
    data: np.ndarray  # bytes of all texts, one space after each
    begins: np.ndarray  # of each text, in data
    start: np.ndarray  # of each word, in data
    end: np.ndarray
    text: np.ndarray  # index of each word's text, from 0
    bounds: np.ndarray  # words of text i are bounds[i] .. bounds[i + 1] - 1
    hash: np.ndarray  # 64-bit hash of each word


def _cut(data: np.ndarray, text_ends: np.ndarray, first: int, separators: np.ndarray) -> Words:
    global _UP, _DOWN
    if len(data) >= len(_UP):
        _up, _down = _powers(_BASE, len(data) + 1), _powers(_UNBASE, len(data) + 1)
    else:
        _up, _down = _UP, _DOWN
    inside = np.empty(len(data) + 1, np.int8)
    inside[0] = 0
    inside[1:] = ~separators[data]
    turn = np.diff(inside)
    start, end = np.flatnonzero(turn == 1), np.flatnonzero(turn == -1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LETTER[data] * _up[: len(data)], out=total[1:])
    hashed = mix((total[end] - total[start]) * _down[start])
    text = np.searchsorted(text_ends, start, side="right")
    bounds = np.searchsorted(text, np.arange(len(text_ends) + 1))
    return Words(first, len(text_ends), data, np.r_[0, text_ends[:-1]], start, end, text, bounds, hashed)


def cut_words(column: pa.Array | pa.ChunkedArray, separators: np.ndarray = SPACES, slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of a string column, some megabytes of text at a time; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    raw = column.buffers()[2]
    raw = np.frombuffer(raw, np.uint8) if raw else np.zeros(0, np.uint8)
    i, n = 0, len(column)
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + slice_bytes - (1 << 16), side="right")) - 1)
        j = min(j, i + (1 << 16), n)
        ends = offsets[i + 1 : j + 1] - offsets[i]
        # one space after each text keeps words from running over
        data = np.full(int(ends[-1]) + j - i, 0x20, np.uint8)
        shift = np.repeat(np.arange(j - i), np.diff(offsets[i : j + 1]))
        data[np.arange(int(ends[-1])) + shift] = raw[offsets[i] : offsets[j]]
        yield _cut(data, ends + np.arange(1, j - i + 1), i, separators)
        i = j


def word_hash(word: str) -> int:
    """The hash that ``cut_words`` gives this word."""
    return int(next(cut_words(pa.array([word]))).hash[0])


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the index of each run's first word."""
    h, n = words.hash, len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = h[:n].copy()
    for k in range(1, size):
        out = out * np.uint64(0x9FB21C651E98DF25) + h[k : n + k]
    at = np.flatnonzero(words.text[:n] == words.text[size - 1 :])
    return mix(out[at]), at
