"""CRC-32 of many byte spans at once.

The checksum is linear: it is the XOR of what every byte contributes by its value and its distance
from the end, and of a constant for the length. Contributions within ``BLOCK`` bytes of an end come
from one table. Longer spans are cut into blocks, counted from their end, whose values are folded
in pairs: the left one is first moved on by the bytes that follow it.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 64


def _past_zeros(table: np.ndarray) -> np.ndarray:
    """Contributions of bytes one place further from the end than in ``table``."""
    return (table >> np.uint32(8)) ^ _NEAREST[table & np.uint32(255)]


_NEAREST = np.array([zlib.crc32(bytes([byte])) ^ zlib.crc32(b"\0") for byte in range(256)], np.uint32)
_PLACES = [_NEAREST]
while len(_PLACES) < BLOCK:
    _PLACES.append(_past_zeros(_PLACES[-1]))
_TABLE = np.concatenate(_PLACES)  # by distance from the end, then by byte


def _moved(values: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Apply a linear map, given by its values for each byte of a number."""
    return (tables[0][values & 255] ^ tables[1][values >> 8 & 255] ^ tables[2][values >> 16 & 255] ^ tables[3][values >> 24]).astype(np.uint32)


def _block_move() -> np.ndarray:
    """The map that moves a value on by BLOCK bytes."""
    tables = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for _ in range(BLOCK):
        tables = _past_zeros(tables)
    return tables


_BLOCK_MOVE = _block_move()


def _length_constants(lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of so many zero bytes, by the binary digits of the length."""
    state, tables, left = np.full(len(lengths), 0xFFFFFFFF, np.uint32), _past_zeros(np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]), lengths.copy()
    while left.any():
        odd = (left & 1).astype(bool)
        state[odd] = _moved(state[odd], tables)
        tables, left = _moved(tables, tables), left >> 1
    return ~state


def _contributions(data: np.ndarray, ends: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """XOR of the contributions of the ``counts`` bytes before each end; no count is 0."""
    begins = np.cumsum(counts) - counts
    left = np.repeat(begins + counts, counts) - np.arange(counts.sum()) - 1  # bytes that follow in the span
    letters = data[np.repeat(ends, counts) - left - 1]
    blocks = -(-counts // BLOCK)
    ranks = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    # a span's first block holds what is over a multiple of BLOCK
    heads = np.repeat(begins, blocks) + np.where(ranks > 0, np.repeat(counts - blocks * BLOCK, blocks) + ranks * BLOCK, 0)
    values, tables = np.bitwise_xor.reduceat(_TABLE[left % BLOCK * 256 + letters], heads), _BLOCK_MOVE
    while len(values) > len(counts):
        after = np.repeat(np.cumsum(blocks), blocks) - np.arange(len(values)) - 1  # blocks that follow in the span
        odd = after % 2 == 1
        values[odd] = _moved(values[odd], tables)
        first = np.append(True, (after[:-1] == 0) | (after[1:] // 2 != after[:-1] // 2))
        values = np.bitwise_xor.reduceat(values, np.flatnonzero(first))
        tables, blocks = _moved(tables, tables), -(-blocks // 2)
    return values


def crc32_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, at_once: int = 1 << 18) -> np.ndarray:
    """Unsigned CRC-32 of ``data[start:end]`` for every span; spans may overlap.

    Spans of about ``at_once`` bytes are handled together, which bounds the memory needed.
    """
    lengths = ends - starts
    sizes, which = np.unique(lengths, return_inverse=True)
    found = _length_constants(sizes)[which]
    some = np.flatnonzero(lengths)
    for part in np.split(some, np.flatnonzero(np.diff(np.cumsum(lengths[some]) // at_once)) + 1):
        if len(part):
            found[part] ^= _contributions(data, ends[part], lengths[part])
    return found
