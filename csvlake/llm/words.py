"""Words of many texts at once: byte ranges and 64-bit hashes as numpy arrays.

Texts arrive as an Arrow string column, whose values lie end to end in one buffer. A
slice of that buffer is scanned as a whole, so no Python object is made for each word.
Memory is bounded by the slice size, or by the longest single text where that is longer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Byte classes. White space is ASCII only: tab to carriage return, and the space.
SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
NOT_SPACE = ~SPACE
#: Letters and digits; bytes of non-ASCII characters count as letters.
ALNUM = np.array([chr(i).isalnum() or i > 127 for i in range(128)] + [True] * 128)
LOWER = np.array([i + 32 if 65 <= i <= 90 else i for i in range(256)], dtype=np.uint8)
SAME = np.arange(256, dtype=np.uint8)

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit affects every output bit."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, 1 << 20), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


@dataclass
class Texts:
    """Some consecutive texts of a column: their bytes and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes()


def text_slices(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[Texts]:
    """Cut a string column into runs of whole texts of about ``max_bytes``; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    kind = np.int64 if wide else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        last = min(last, len(column))
        lo, hi = offsets[first], offsets[last]
        yield Texts(first, data[lo:hi], offsets[first : last + 1] - lo)
        first = last


@dataclass
class Words:
    """Word ``i`` is ``data[start[i]:end[i]]``; text ``d`` has words ``of[d]`` to ``of[d + 1]``."""

    start: np.ndarray
    end: np.ndarray
    of: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.of) - 1), np.diff(self.of))


def find_words(texts: Texts, inside: np.ndarray = NOT_SPACE) -> Words:
    """Maximal runs of bytes for which ``inside`` holds; no run crosses two texts."""
    ok = inside[texts.data]
    first, last = ok.copy(), ok.copy()
    first[1:] &= ~ok[:-1]
    last[:-1] &= ~ok[1:]
    begins = texts.offsets[:-1][texts.offsets[:-1] < len(ok)]
    ends = texts.offsets[1:][texts.offsets[1:] > 0] - 1
    first[begins], last[ends] = ok[begins], ok[ends]
    start = np.flatnonzero(first)
    return Words(start, np.flatnonzero(last) + 1, np.searchsorted(start, texts.offsets))


class RangeHash:
    """Hashes of any byte ranges of the texts, equal for equal bytes everywhere."""

    def __init__(self, texts: Texts, fold: np.ndarray = SAME):
        n = len(texts.data)
        powers, self.inverse = _power_tables(n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((fold[texts.data].astype(np.uint64) + np.uint64(1)) * powers[:n], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
        raw = (self.sums[end] - self.sums[start]) * self.inverse[start]
        return mix(raw + np.uint64(seed * 0x632BE59BD9B4E019 & (1 << 64) - 1))


def shingles(words: Words, hashes: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs of ``size`` words, and where each text's begin.

    A text of one to ``size - 1`` words has one shingle of all its words; a text without
    words has none.
    """
    count = np.diff(words.of)
    n = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    of = np.concatenate([[0], np.cumsum(n)])
    at = np.repeat(words.of[:-1] - of[:-1], n) + np.arange(of[-1])
    out = np.zeros(len(at), np.uint64)
    limit = np.repeat(words.of[1:], n)
    for k in range(size):
        factor = np.uint64(mix(np.array([k + 1], np.uint64))[0] | np.uint64(1))
        here = at + k
        if len(hashes):
            out += np.where(here < limit, hashes[np.minimum(here, len(hashes) - 1)] * factor, np.uint64(0))
    return mix(out), of


def list_column(values: np.ndarray, of: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column from flat values and the offsets of its rows."""
    return pa.ListArray.from_arrays(pa.array(of.astype(np.int32)), pa.array(values, kind))


def per_text(values: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Sum of each text's values; exact for integers."""
    sums = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind == "f" else np.int64), np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return sums[of[1:]] - sums[of[:-1]]


def take_lists(values: np.ndarray, of: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flat values and offsets of the lists ``rows`` picks, in that order."""
    size = of[rows + 1] - of[rows]
    out = np.concatenate([[0], np.cumsum(size)])
    return values[np.arange(out[-1]) + np.repeat(of[rows] - out[:-1], size)], out
