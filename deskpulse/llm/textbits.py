"""Words and shingles of whole Arrow text columns as numpy arrays.

Texts are handled in blocks of half a megabyte, so memory stays bounded whatever the size of an
Arrow batch; one longer text forms a block of its own. Words are runs of bytes other than ASCII
white space. Hashes depend only on content, never on where a word stands.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True


def text_blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (bytes, row offsets) for consecutive rows; null counts as empty."""
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word; ``gaps`` marks the bytes that belong to none."""
    solid = ~gaps[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    edge = offsets[offsets < len(data)]
    first[edge] = solid[edge]
    edge = offsets[offsets > 0] - 1
    last[edge] = solid[edge]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(offsets, starts, "right") - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@functools.cache
def _usual_powers(base: int) -> np.ndarray:
    return _powers(base, BLOCK_BYTES)


def _powers(base: int, size: int) -> np.ndarray:
    """Powers of an odd base modulo 2**64."""
    table = np.full(size, base, np.uint64)
    table[0] = 1
    return np.cumprod(table, dtype=np.uint64)


def _powers_of(base: int, size: int) -> np.ndarray:
    """As many powers; only those that a usual block needs are kept for the next one."""
    return _usual_powers(base)[:size] if size <= BLOCK_BYTES else _powers(base, size)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span: a polynomial, taken from running sums."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _powers_of(_BASE, len(data)), out=sums[1:])
    if not len(starts):
        return np.zeros(0, np.uint64)
    back = _powers_of(pow(_BASE, -1, 1 << 64), len(data))
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words of a row, and their rows.

    A row of fewer words gives one shingle of all its words; a row without words gives none.
    """
    found, owners = [], []
    counts = np.bincount(rows) if len(rows) else np.zeros(0, int)
    begins = np.cumsum(counts) - counts
    for length in range(1, size + 1):
        if length == size:
            at = np.flatnonzero(rows[: len(rows) - size + 1] == rows[size - 1 :]) if len(rows) >= size else []
        else:
            at = begins[counts == length]
        if len(at):
            value = words[at]
            for step in range(1, length):
                value = value * np.uint64(_BASE) + words[at + step]
            found.append(mix(value))
            owners.append(rows[at])
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(found), np.concatenate(owners)
