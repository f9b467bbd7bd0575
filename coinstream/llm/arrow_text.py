"""Byte-level text helpers for tasks that read Arrow batches.

They treat the texts of many rows as one byte array, so that tokenising and hashing run as a few
array operations per chunk instead of a Python loop per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coinstream.tasks import ship_module

#: Rows are handled together until their texts reach this many bytes. One longer text is a chunk
#: of its own, so memory is bounded by this figure or by the longest text.
CHUNK_BYTES = 1 << 20

ship_module(__name__)

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the offset at which each row starts; null counts as empty."""
    binary = pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)
    column = pc.fill_null(column.cast(pa.large_binary() if binary else pa.large_string()), b"" if binary else "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into chunks of rows of about CHUNK_BYTES of text: the rows, their bytes, the row offsets."""
    for batch in batches:
        if not batch.num_rows:
            continue
        data, offsets = utf8(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
            yield batch.slice(first, last - first), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            first = last


class Hasher:
    """Fingerprints of any substrings of a byte array, from one running sum over it."""

    def __init__(self) -> None:
        self._powers = np.ones(1, np.uint64)
        self._inverses = np.ones(1, np.uint64)

    def _grow(self, size: int) -> None:
        if len(self._powers) < size:
            size = max(size, 2 * CHUNK_BYTES)
            inverse = pow(_MULTIPLIER, -1, 1 << 64)
            self._powers = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, _MULTIPLIER, np.uint64)])
            self._inverses = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, inverse, np.uint64)])

    def inverses(self, size: int) -> np.ndarray:
        """Factors that turn differences of running sums into hashes that do not depend on the place."""
        self._grow(size)
        return self._inverses[:size]

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums for ``substring``; position i holds the sum of the bytes before i."""
        self._grow(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * self._powers[: len(data)], out=total[1:])
        return total

    def substring(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit fingerprints of the substrings [start, end)."""
        return mix((sums[ends] - sums[starts]) * self._inverses[starts])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_WORD_BYTE = np.zeros(256, bool)
_WORD_BYTE[48:58] = _WORD_BYTE[97:123] = _WORD_BYTE[128:] = True


def folded_words(data: np.ndarray, offsets: np.ndarray, hasher: Hasher) -> tuple[np.ndarray, ...]:
    """Words of ASCII letters (lower-cased), digits and non-ASCII characters.

    Returns the lower-cased bytes, the words' starts and ends, the number of words before each row
    and the words' fingerprints.
    """
    folded = _FOLD[data]
    starts, ends, first = words(_WORD_BYTE[folded], offsets)
    return folded, starts, ends, first, hasher.substring(hasher.sums(folded), starts, ends)


def run_hashes(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of the runs of ``length`` words that begin at the given words."""
    total = np.full(len(starts), length, np.uint64)
    for k in range(length):
        total = total * np.uint64(_MULTIPLIER) + hashes[starts + k]
    return mix(total)


def words(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of word bytes that never cross rows: starts, ends and the number of words before each row.

    ``inside`` marks the bytes that belong to words; the last array has one more entry than rows.
    """
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    filled = offsets[:-1][np.diff(offsets) > 0]
    before = np.r_[False, inside[:-1]]
    before[filled] = False
    after = np.r_[inside[1:], False]
    after[filled[1:] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets)
