"""Words of Arrow text columns as numpy arrays: offsets, 64-bit hashes and rolling hashes.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return.  The functions read the column's UTF-8 buffer directly, so no Python object is
made per word, and they are deterministic across processes: every executor gives a word the same
hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are worked on in slices of about this many bytes, which bounds the temporary arrays;
# one longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection of 64-bit integers)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b)])
                                  for b in (_BASE, _INVERSE))
        return self.up[:n], self.down[:n]


_POWERS = Powers()


class Rolling:
    """Hashes of any range of a sequence of 64-bit symbols, independent of where it starts."""

    def __init__(self, symbols: np.ndarray) -> None:
        up, self.down = _POWERS.get(len(symbols) + 2)
        self.sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * up[:len(symbols)], out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of ``symbols[start:end]``."""
        return (self.sums[end] - self.sums[start]) * self.down[start]

    def without(self, start: np.ndarray, end: np.ndarray, gone: np.ndarray) -> np.ndarray:
        """Hash of ``symbols[start:end]`` with the symbol at ``gone`` deleted."""
        head = self.sums[gone] - self.sums[start]
        tail = (self.sums[end] - self.sums[gone + 1]) * _INVERSE
        return (head + tail) * self.down[start]


@dataclass
class Words:
    """The words of some texts, in order.  ``first[i]:first[i + 1]`` are those of text ``i``."""

    data: np.ndarray      # the texts' UTF-8 bytes, one after another
    bounds: np.ndarray    # text i is data[bounds[i]:bounds[i + 1]]
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the bounds of each text (a null is an empty text)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def split_words(data: np.ndarray, bounds: np.ndarray, lower: bool = False) -> Words:
    """Words of the texts ``data[bounds[i]:bounds[i + 1]]``; ``lower`` folds A-Z to a-z."""
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    opens = inside[1:] & ~inside[:-1]
    closes = inside[:-1] & ~inside[1:]
    # A text boundary between two words that touch ends one and starts the next.
    touching = bounds[1:-1]
    touching = touching[inside[touching] & inside[touching + 1]]
    opens[touching] = closes[touching] = True
    start, end = np.flatnonzero(opens), np.flatnonzero(closes)
    first = np.searchsorted(start, bounds)
    hashes = mix(Rolling(_CODES[data]).hash(start, end) + (end - start).astype(np.uint64))
    return Words(data, bounds, start, end, first, hashes)


def slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, last row + 1, bytes, bounds) for runs of texts of bounded total size."""
    data, bounds = text_bytes(column)
    row = 0
    while row < len(bounds) - 1:
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1)
        yield row, stop, data[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row]
        row = stop


def keep_words(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single blanks."""
    out = words.data.copy()
    inside = np.zeros(len(out) + 1, np.int8)
    start, end = words.start[keep], words.end[keep]
    np.add.at(inside, start, 1)
    np.add.at(inside, end, -1)
    taken = np.cumsum(inside[:-1]) > 0
    # A blank after each kept word but the last kept one of its text.
    last = np.r_[0, np.cumsum(keep)][words.first]
    blank = np.ones(len(start), bool)
    blank[last[1:][np.diff(last) > 0] - 1] = False
    out[end[blank]] = 32
    taken[end[blank]] = True
    bounds = np.r_[0, np.cumsum(taken)][words.bounds]
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [
        None, pa.py_buffer(bounds.astype(np.int64).tobytes()), pa.py_buffer(out[taken].tobytes())
    ]).cast(pa.string())
