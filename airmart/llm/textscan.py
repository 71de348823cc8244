"""Vectorised scans over the bytes of many texts at once.

An Arrow string column is one run of UTF-8 bytes with offsets.  The functions
here find words and hash any stretch of those bytes with NumPy, so that no text
is turned into Python strings.  A word is a maximal run of bytes other than
space, tab, line feed, vertical tab, form feed and carriage return; all of these
are single bytes in UTF-8, so words never split a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
"""Bytes scanned at a time; a longer text is a slice of its own."""

SPACES = b" \t\n\v\f\r"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """A fixed pseudo-random 64-bit value for each byte."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


_BASE = 0x5851F42D4C957F2D
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Texts:
    """Texts laid end to end: ``data[offsets[i]:offsets[i + 1]]`` is the i-th."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def space(self) -> np.ndarray:
        return _IS_SPACE[self.data]

    @cached_property
    def sums(self) -> np.ndarray:
        """Running polynomial sum of the bytes, from which any stretch is hashed."""
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_byte_values()[self.data] * _power_tables(len(out))[0][:len(self.data)],
                  out=out[1:])
        return out

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each stretch ``data[start:end]``, the same wherever it stands."""
        inverse = _power_tables(len(self.data) + 1)[1]
        length = (end - start).astype(np.uint64)
        return mix((self.sums[end] - self.sums[start]) * inverse[start] + length)

    def owner(self, position: np.ndarray) -> np.ndarray:
        """Which text each byte position belongs to."""
        return np.searchsorted(self.offsets, position, "right") - 1

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text of every word, in order."""
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        before = np.concatenate([[True], self.space])
        after = np.concatenate([self.space, [True]])
        start = np.flatnonzero((before | edge)[:-1] & ~self.space)
        end = np.flatnonzero((after | edge)[1:] & ~self.space) + 1
        return start, end, self.owner(start)

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many of the flagged bytes each text has."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words inside one text."""
        start, end, owner = self.words
        if len(start) < size:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        word, n = self.hashes(start, end), len(start) - size + 1
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total = mix(total + word[k:k + n])
        first = np.flatnonzero(owner[:n] == owner[size - 1:])
        return first, total[first]

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Text and hash of each run of ``size`` words; a shorter text is one run of all its words."""
        start, end, owner = self.words
        first, window = self.windows(size)
        count = np.bincount(owner, minlength=len(self))
        short = np.flatnonzero((count > 0) & (count < size))
        begin = (np.cumsum(count) - count)[short]
        whole = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            has = count[short] > k
            word = begin[has] + k
            whole[has] = mix(whole[has] + self.hashes(start[word], end[word]))
        return np.concatenate([owner[first], short]), np.concatenate([window, whole])

    def shingle_sets(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, hash and number of repeats of each different run of ``size`` words."""
        owner, item = self.shingles(size)
        first, count, _ = group_sizes(mix(item + owner.astype(np.uint64)))
        return owner[first], item[first], count


def texts(column: pa.Array) -> Texts:
    """The texts of an Arrow string column; a null counts as an empty text."""
    column = column.fill_null("") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if data is None or not len(column):
        return Texts(np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
    return Texts(data, offsets.astype(np.int64) - int(offsets[0]))


def slices(batch: pa.RecordBatch, column: pa.Array,
           size: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Cut a batch and its text column into pieces of about ``size`` bytes of text.

    A longer text makes a piece of its own, so the scans need memory for ``size``
    bytes or for the longest text, however many rows a batch has.
    """
    ends = texts(column).offsets[1:]
    at = 0
    while at < len(ends):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + size, "right")))
        yield batch.slice(at, to - at), column.slice(at, to - at)
        at = to


def group_sizes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first position and the size of each group of equal keys, and each key's group."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]]) if len(keys) else np.empty(0, bool)
    begin = np.flatnonzero(new)
    group = np.empty(len(keys), np.int64)
    group[order] = np.cumsum(new) - 1
    first = np.minimum.reduceat(order, begin) if len(keys) else np.empty(0, np.int64)
    return first, np.diff(np.append(begin, len(keys))), group


def spread(first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges ``first ... first + size - 1``, and the range of each."""
    which = np.repeat(np.arange(len(size)), size)
    return np.arange(len(which)) + (first - (np.cumsum(size) - size))[which], which
