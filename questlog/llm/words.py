"""Vectorised word splitting and hashing of Arrow text columns, for use inside Spark tasks.

A word is a run of bytes other than the ASCII white space characters (space, tab, line feed,
vertical tab, form feed, carriage return). Texts are taken in slices of a few MB, so that memory
does not grow with the number of rows in a batch; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
_CHUNK = 1 << 18

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_CODES = np.random.default_rng(20250303).integers(1, 1 << 63, 256, np.uint64)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if len(_powers[base]) < n:
        factors = np.full(1 << (n - 1).bit_length(), base, np.uint64)
        factors[0] = 1
        _powers[base] = np.multiply.accumulate(factors)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class TextSlice:
    """Consecutive rows of a text column: `data[offsets[i]:offsets[i + 1]]` is the i-th text."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a slice: those of text i are numbers `bounds[i]` to `bounds[i + 1] - 1`."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_slices(
    column: pa.Array, limit: int = SLICE_BYTES, most_rows: int | None = None
) -> Iterator[TextSlice]:
    """Cut a text column into slices of about `limit` bytes; null counts as an empty text."""
    column = column.fill_null("").cast(pa.large_binary())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), row + (most_rows or len(column)), len(column))
        low, high = offsets[row], offsets[end]
        yield TextSlice(row, data[low:high], offsets[row : end + 1] - low)
        row = end


def split_words(texts: TextSlice) -> Words:
    data, offsets = texts.data, texts.offsets
    inside = ~_IS_SPACE[data]
    before = np.empty_like(inside)
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(starts, ends, np.searchsorted(starts, offsets))


def hash_words(texts: TextSlice, words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each word; `lower` treats A-Z as a-z."""
    codes = _LOWER_CODES if lower else _CODES
    out = np.empty(len(words.starts), np.uint64)
    word = 0
    while word < len(out):
        base = int(words.starts[word])
        last = max(word + 1, int(np.searchsorted(words.ends, base + _CHUNK, "right")))
        size = int(words.ends[last - 1]) - base
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[texts.data[base : base + size]] * _power(_BASE, size), out=sums[1:])
        start, end = words.starts[word:last] - base, words.ends[word:last] - base
        out[word:last] = (sums[end] - sums[start]) * _power(_INVERSE, size)[start]
        word = last
    return mix(out)


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each `length` consecutive words; entry i starts at word i of the slice.

    Runs may cross from one text into the next: the caller keeps those that fit into a text.
    """
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    size = len(hashes) - length + 1
    powers = _power(_BASE, length)
    out = np.zeros(size, np.uint64)
    for k in range(length):
        out += hashes[k : k + size] * powers[k]
    return mix(out)


def segment_index(counts: np.ndarray) -> np.ndarray:
    """0 .. c-1 for each c of `counts`, one after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)
