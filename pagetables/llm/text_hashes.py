"""64-bit hashes of the words and lines of whole Arrow text columns, by numpy.

A word is a run of bytes other than the six ASCII white space characters. A chunk of texts needs
about 40 bytes of memory for each of its characters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\f\r"
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_POWERS: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value's bits over all of its bits (the SplitMix64 finalizer)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64; kept for the next chunk."""
    if len(_POWERS.get(base, ())) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.cumprod(steps)
    return _POWERS[base][:n]


@dataclass
class Texts:
    """The bytes of a text column; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, lower: bool = False) -> Texts:
        """``lower`` turns A-Z into a-z and leaves other letters. Null texts are empty."""
        column = pc.fill_null(column, "").cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
        return cls(_LOWER[data] if lower else data, offsets - offsets[0])

    def spans(self, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts, ends and texts of the runs of bytes that aren't ``apart``."""
        if not len(apart):
            return (np.empty(0, np.int64),) * 3
        filled = np.diff(self.offsets) > 0
        before, after = np.roll(apart, 1), np.roll(apart, -1)
        before[self.offsets[:-1][filled]] = True
        after[self.offsets[1:][filled] - 1] = True
        starts = np.flatnonzero(~apart & before)
        return (starts, np.flatnonzero(~apart & after) + 1,
                np.searchsorted(self.offsets, starts, "right") - 1)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.spans(_IS_SPACE[self.data])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of the bytes of each span; spans with equal bytes have equal hashes."""
        n = len(self.data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _powers(_BASE, n + 1)[:n], out=sums[1:])
        return mix((sums[ends] - sums[starts])
                   * _powers(pow(_BASE, -1, 2 ** 64), n + 1)[starts])


def windows(hashes: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each ``n`` words in a row of one text, and the place of its first word."""
    if len(hashes) < n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    at = np.flatnonzero(rows[n - 1:] == rows[:len(rows) - n + 1])
    total = np.full(len(at), n, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + hashes[at + k]
    return mix(total), at


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted different values; for many integers, sorting is faster than numpy's hashing."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]
