"""Vectorised word hashes over the text buffers of Arrow columns.

The helpers work on slices of a column that hold a bounded number of bytes, so
memory does not grow with the batch, only with the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit word (MurmurHash3's last steps)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers that depend on the seed alone."""
    at = np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)
    return mix(at * _BASE) | np.uint64(1)


_BYTE_VALUES = constants(256, 1)


def text_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yields (first row, bytes, offsets) for runs of rows; a null text has no bytes."""
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, body = column.buffers()
    at = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + max_bytes, "right")) - 1)
        yield first, data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of word bytes, and each row's range of words.

    ``in_word`` says for each of the 256 byte values whether it belongs to a
    word.  A word never reaches over the end of its row.
    """
    inside = in_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


_powers = np.ones((2, 1), np.uint64)


def _running_powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the base and of its inverse modulo 2^64."""
    global _powers
    if _powers.shape[1] < n:
        size = max(n, CHUNK_BYTES)
        _powers = np.stack([np.cumprod(np.full(size, x, np.uint64)) for x in (_BASE, _INVERSE)])
    return _powers[:, :n]


def hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the values in each range, the same wherever in the array they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    power, back = _running_powers(len(values))
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * power)))
    return mix((total[ends] - total[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """A 64-bit hash of every word.

    ``values`` holds a number per byte value; equal numbers make bytes count as
    the same letter, which is how case is folded.
    """
    return hash_ranges(values[data], starts, ends)


def folded_values() -> np.ndarray:
    """Byte numbers in which A-Z equal a-z and every other byte stands for itself."""
    values = _BYTE_VALUES.copy()
    values[65:91] = values[97:123]
    return values
