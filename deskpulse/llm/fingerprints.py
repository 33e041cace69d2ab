"""Document fingerprints by one-permutation MinHash.

Every five-word shingle is hashed once. The high bits of the hash choose one of 512 bins, the
rest is the value, and a bin keeps its smallest value. An empty bin borrows from a filled one
found by hashing (bin, attempt), the same way for every document, so that two documents agree
in a borrowed bin as often as in a filled one. Of each bin only the four lowest bits are stored:
256 bytes a document, one hexadecimal digit a bin. ``likeness`` counts equal digits and removes
the share that agrees by chance.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from deskpulse.llm.textbits import mix, shingle_hashes, span_hashes, text_blocks, word_spans

SHINGLE_WORDS, BINS, BITS = 5, 512, 4
_EMPTY = np.iinfo(np.uint64).max
#: Attempts to borrow for all empty bins of a block together, before rows are filled one by one.
ATTEMPTS = 16


def _lenders(empty: np.ndarray, attempts: np.ndarray) -> np.ndarray:
    """The bins from which empty bins try to borrow at some attempts, the first being 0."""
    return (mix(empty.astype(np.uint64) * np.uint64(1 << 32) + attempts.astype(np.uint64) + np.uint64(1)) % np.uint64(BINS)).astype(int)


@functools.cache
def _first_attempts() -> np.ndarray:
    """At [bin, lender], the first attempt at which the bin tries that lender."""
    own, never = np.arange(BINS), np.iinfo(np.uint16).max
    first = np.full(BINS * BINS, never, np.uint16)
    attempts = np.arange(BINS)[:, None]
    while (first == never).any():
        tried = own * BINS + _lenders(own, attempts)
        np.minimum.at(first, tried.ravel(), np.broadcast_to(attempts, tried.shape).astype(np.uint16).ravel())
        attempts = attempts + BINS
    return first.reshape(BINS, BINS)


def _densify(bins: np.ndarray) -> None:
    """Fill the empty bins of each row that has a filled one, in place.

    A few attempts fill the bins of most texts. Short texts have few filled bins, which are hard to
    meet by trying, so what is left looks up which of them would be met first.
    """
    filled = bins != _EMPTY
    rows, empty = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    for attempt in range(ATTEMPTS):
        lender = _lenders(np.arange(BINS), np.array(attempt))[empty]
        found = filled[rows, lender]
        bins[rows[found], empty[found]] = bins[rows[found], lender[found]]
        rows, empty = rows[~found], empty[~found]
    for row in np.unique(rows):
        own, lenders = empty[slice(*np.searchsorted(rows, [row, row + 1]))], np.flatnonzero(filled[row])
        bins[row, own] = bins[row, lenders[_first_attempts()[np.ix_(own, lenders)].argmin(axis=1)]]


def minhash(texts: pa.Array) -> pa.Array:
    """The packed fingerprint of each text; all zero for a text without words or null."""
    packed = []
    for data, offsets in text_blocks(texts):
        starts, ends, rows = word_spans(data, offsets)
        hashes, owners = shingle_hashes(span_hashes(data, starts, ends), rows, SHINGLE_WORDS)
        bins = np.full((len(offsets) - 1, BINS), _EMPTY)
        shift = np.uint64(64 - BINS.bit_length() + 1)
        np.minimum.at(bins.reshape(-1), owners * BINS + (hashes >> shift).astype(np.int64),
                      hashes & ((np.uint64(1) << shift) - np.uint64(1)))
        _densify(bins)
        bins[bins == _EMPTY] = 0
        digits = (bins & np.uint64(2**BITS - 1)).astype(np.uint8)
        packed += [row.tobytes() for row in digits[:, ::2] << 4 | digits[:, 1::2]]
    return pa.array(packed, pa.binary())


def agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    """Estimated share of common shingles, 0 to 1, of two columns of fingerprints."""
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(len(x), -1) for x in (left, right))
    differing = a ^ b
    equal = ((differing & 15) == 0).mean(axis=1) / 2 + ((differing >> 4) == 0).mean(axis=1) / 2
    chance = 2.0**-BITS
    return pa.array(np.clip((equal - chance) / (1 - chance), 0, 1))


def fingerprint(text: Column) -> Column:
    """Binary fingerprint of a text column. Equal texts have equal fingerprints.

    Null and white space only count as empty; fewer than five words count as one shingle.
    """
    return F.arrow_udf(minhash, "binary")(text)


def likeness(left: Column, right: Column) -> Column:
    """Estimated Jaccard likeness of two fingerprints; two empty documents are alike (1)."""
    return F.arrow_udf(agreement, "double")(left, right)
