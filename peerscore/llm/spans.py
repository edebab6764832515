"""Vectorised hashing of words, lines and shingles in Arrow string columns.

The functions run inside Spark tasks. They take the UTF-8 bytes of many texts at
once and return numpy arrays, so no Python code runs per word. Hashes are 64-bit,
depend only on the bytes of a span, and are the same in every task and session.

Words are maximal runs of characters other than space and the controls 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_RANDOM = np.random.Generator(np.random.PCG64(20240229)).integers(0, 2**64, 256, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_POWERS = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so no two values meet)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, at least ``n`` of each."""
    if not _POWERS or len(_POWERS["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


class Texts:
    """The bytes of several texts, one after the other, with what is derived from them.

    ``starts`` has one entry more than there are texts: text ``i`` holds the bytes
    from ``starts[i]`` up to ``starts[i + 1]``.
    """

    def __init__(self, data: np.ndarray, starts: np.ndarray, lower: bool = False):
        self.data, self.starts = data, starts
        self._table = _RANDOM[_LOWER] if lower else _RANDOM
        self._sums = None

    def __len__(self) -> int:
        return len(self.starts) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[self.starts[1:]] - sums[self.starts[:-1]]

    def spans(self, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of the maximal runs of bytes where ``breaks`` is false."""
        inside = np.zeros(len(breaks) + 2, np.int8)
        inside[1:-1] = ~breaks
        change = np.diff(inside)
        first, last = change == 1, change == -1
        cuts = self.starts[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(breaks))]
        meet = cuts[inside[cuts] & inside[cuts + 1] == 1]
        first[meet] = last[meet] = True
        start = np.flatnonzero(first)
        return start, np.flatnonzero(last), np.searchsorted(self.starts, start, "right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every word."""
        return self.spans(_SPACE[self.data])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text number of every line; empty lines count, line ends are left out."""
        ends = np.flatnonzero(self.data == 10)
        start = np.sort(np.concatenate([self.starts[:-1], ends + 1]), kind="stable")
        of = np.concatenate([np.arange(len(self)), np.searchsorted(self.starts, ends, "right") - 1])
        of = np.sort(of, kind="stable")
        stop = np.sort(np.concatenate([ends, self.starts[1:]]), kind="stable")
        return start, stop, of

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes in each span."""
        up, down = _powers(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(self._table[self.data] * up[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[end] - self._sums[start]) * down[start] + (end - start).astype(np.uint64))


def blocks(texts: pa.Array, lower: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a string column into runs of whole texts of about ``block_bytes`` and yield (from, to, texts).

    A longer text is a block of its own. A null text is empty.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + block_bytes, "right")) - 1)
        j = min(j, len(texts))
        yield i, j, Texts(data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], lower)
        i = j


def shingles(hashes: np.ndarray, of: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` neighbouring words of one text, and a mask of the words that begin one."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(len(hashes), bool)
    begins = np.zeros(len(hashes), bool)
    begins[:n] = of[:n] == of[size - 1 :]
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[k : n + k]
    return mix(out[begins[:n]]), begins
