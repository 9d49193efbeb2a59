"""Word and shingle hashes of whole Arrow batches, computed on UTF-8 bytes.

Words are maximal runs of bytes other than ASCII white space (space and
U+0009 to U+000D), with A-Z lower-cased. A shingle is a run of consecutive
words; a text with fewer words than the shingle length has one shingle, its
whole word sequence, and a text without words has none. Hashes have 64 bits
and are the same on every machine, so they may be stored and joined on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; bounds the memory of the temporary arrays.
BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_ROLL = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Bytes:
    """For every byte whether it stands between words, and its value in a hash."""

    between: np.ndarray
    value: np.ndarray

    @classmethod
    def split_at(cls, between: Iterable[int]) -> Bytes:
        """Words are what the bytes ``between`` leave; A-Z count as a-z."""
        gap = np.zeros(256, bool)
        gap[list(between)] = True
        value = np.arange(1, 257, dtype=np.uint64)
        value[65:91] = value[97:123]
        value = mix(value * _BASE)
        value[gap] = 0
        return cls(gap, value)


WHITE_SPACE = Bytes.split_at([32, *range(9, 14)])


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base**2 ... modulo 2**64."""
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class _Powers:
    """Powers of the polynomial's base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.empty(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES * 2)
            self.up = _powers(_BASE, size)
            self.down = _powers(np.uint64(pow(int(_BASE), -1, 1 << 64)), size)
        return self.up[:n], self.down


@dataclass
class Words:
    """Words of the rows ``first`` to ``last`` (exclusive) of a batch.

    ``bounds[i]:bounds[i + 1]`` are the words of the i-th of these rows;
    ``starts`` and ``ends`` are byte positions in ``data``.
    """

    first: int
    last: int
    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and row offsets of a string column; nulls count as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8), at


def words(column: pa.Array, kinds: Bytes = WHITE_SPACE) -> Iterator[Words]:
    """Hash the words of all rows, a block of rows at a time."""
    data, offsets = utf8(column)
    powers, first = _Powers(), 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, "right")) - 1)
        low, high = int(offsets[first]), int(offsets[last])
        inside = np.zeros(high - low + 2, np.int8)
        inside[1:-1] = ~kinds.between[data[low:high]]
        begins = np.diff(inside) == 1
        finishes = np.diff(inside) == -1
        # A word also ends where its row does.
        cuts = offsets[first + 1 : last] - low
        cuts = cuts[(inside[cuts] == 1) & (inside[cuts + 1] == 1)]
        begins[cuts] = finishes[cuts] = True
        starts, ends = np.flatnonzero(begins) + low, np.flatnonzero(finishes) + low
        yield Words(
            first, last, _hash_words(data, starts, ends, powers, kinds.value),
            np.searchsorted(starts, offsets[first : last + 1]), data, starts, ends,
        )
        first = last


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: _Powers, value: np.ndarray) -> np.ndarray:
    out, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK_BYTES, "right")))
        low, high = int(starts[i]), int(ends[j - 1])
        up, down = powers.upto(high - low)
        at = starts[i:j] - low
        out[i:j] = np.add.reduceat(value[data[low:high]] * up, at) * down[at]
        i = j
    return mix(out)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words of one text, in text order."""
    size = min(size, len(hashes))
    if not size:
        return np.empty(0, np.uint64)
    n = len(hashes) - size + 1
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _ROLL + hashes[k : k + n]
    return mix(total)
