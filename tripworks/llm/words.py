"""Words and word shingles of whole batches of texts, as numpy arrays.

A word is a maximal run of characters other than space and ``\\t\\n\\v\\f\\r``.
Texts are read as the UTF-8 bytes that Arrow already holds, so finding and
hashing the words of a batch takes a few array passes and no loop over words.
Hashes are 64-bit and depend only on the word, never on the process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # texts are hashed in runs of about this many bytes

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
_CODES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def to(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 1 << 16)
            up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 2**64), np.uint64)
            up[0] = down[0] = 1
            cls.up, cls.down = np.cumprod(up), np.cumprod(down)
        return cls.up[:n], cls.down[:n]


class SpanHashes:
    """Hashes of byte spans of ``data``; equal spans have equal hashes wherever they stand."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        up, self.down = _Powers.to(len(data) + 1)
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_CODES[_LOWER] if lower else _CODES)[data] * up[: len(data)], out=self.total[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.total[ends] - self.total[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and each row's offsets in them; null reads as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(column) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or one longer row."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        offsets = utf8(batch.column(text))[1]
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


@dataclass
class Words:
    """The words of several texts: byte spans, hashes and where each text's words begin."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # words of text i: first[i] to first[i + 1]

    @classmethod
    def of(cls, column: pa.Array, lower: bool = False) -> Words:
        data, offsets = utf8(column)
        word = np.zeros(len(data) + 2, bool)
        word[1:-1] = ~SPACE[data]
        edge = np.zeros(len(data) + 1, bool)  # a text ends here and another begins
        edge[offsets] = True
        starts = np.flatnonzero(word[1:] & (~word[:-1] | edge))
        ends = np.flatnonzero(word[:-1] & (~word[1:] | edge))
        return cls(data, offsets, starts, ends, SpanHashes(data, lower).of(starts, ends), np.searchsorted(starts, offsets))

    def runs(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of runs of words; equal runs have equal hashes wherever they stand."""
        up, down = _Powers.to(len(self.hashes) + 1)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes * up[: len(self.hashes)])])
        return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of ``size`` words within a text: their hashes, each text's first run, and each run's first word."""
        n = len(self.hashes)
        if n < size:
            return np.zeros(0, np.uint64), np.zeros(len(self.first), np.int64), np.zeros(0, np.int64)
        value = np.zeros(n - size + 1, np.uint64)
        for i in range(size):
            value = value * _U(_BASE) + self.hashes[i : n - size + 1 + i]
        counts = np.maximum(np.diff(self.first) - size + 1, 0)
        first = np.concatenate([[0], np.cumsum(counts)])
        at = np.repeat(self.first[:-1] - first[:-1], counts) + np.arange(first[-1])
        return mix(value[at]), first, at

    def shingle_sets(self, size: int) -> Iterator[np.ndarray]:
        """Each text's distinct shingles, sorted; a text of fewer words has its whole sequence as one."""
        values, first, _ = self.windows(size)
        for i in range(len(self.first) - 1):
            if first[i] < first[i + 1]:
                yield np.unique(values[first[i] : first[i + 1]])
            else:
                whole = self.hashes[self.first[i] : self.first[i + 1]]
                value = _U(len(whole))
                with np.errstate(over="ignore"):
                    for h in whole:
                        value = mix(value * _U(_BASE) + h)
                yield np.full(1 if len(whole) else 0, value, np.uint64)
