"""Words and word n-grams of whole text columns as numpy arrays.

A word is a maximal run of characters other than the space and the control characters 0x09-0x0D.
Inside a task the texts of an Arrow batch lie in one byte buffer, so words, their 64-bit hashes
and n-gram hashes of all texts come out of a few vectorised passes instead of a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
_LETTER, _MARK = np.zeros((2, 256), bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_MARK[list(b".,;:!?")] = True
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=U64) * U64(2) + U64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, U64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, 1 << 16), _powers(_INVERSE, 1 << 16)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _UP, _DOWN
    if n > len(_UP):
        _UP, _DOWN = _powers(_BASE, 2 * n), _powers(_INVERSE, 2 * n)
    return _UP, _DOWN


def text_slices(texts: pa.Array, max_bytes: int = 1 << 21) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``max_bytes``: (first row, bytes, row offsets).

    Null texts count as empty. A text longer than the limit makes a run of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    off = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(off, off[first] + max_bytes, "right")) - 1)
        last = min(last, len(texts))
        yield first, raw[off[first]:off[last]], off[first:last + 1] - off[first]
        first = last


class Words:
    """The words of a run of texts: ``start``/``end`` byte positions, ``hash``, and ``first[i]`` the
    index of text i's first word (with one entry more than there are texts). With ``cut_marks``, a
    word also ends between an ASCII letter and a punctuation mark."""

    def __init__(self, raw: np.ndarray, offsets: np.ndarray, lower: bool = True, cut_marks: bool = False):
        self.raw = raw + ((raw - np.uint8(65) < 26).view(np.uint8) << 5) if lower else raw
        self.offsets = offsets
        n = len(raw)
        inside = np.empty(n + 1, bool)
        np.logical_and(raw != 0x20, raw - np.uint8(9) > 4, out=inside[:n])
        inside[n] = False
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        if cut_marks:
            begins[1:n] |= _LETTER[raw[:-1]] & _MARK[raw[1:]]
        breaks = offsets[1:-1]
        begins[breaks] |= inside[breaks]
        self.start = np.flatnonzero(begins)
        ends = np.flatnonzero(inside[:-1] & (~inside[1:] | begins[1:])) + 1 if n else self.start
        self.end = ends
        self.first = np.searchsorted(self.start, offsets)
        up, down = _power_tables(n + 1)
        sums = np.zeros(n + 1, U64)
        codes = _CODES.take(self.raw)
        codes *= up[:n]
        np.cumsum(codes, out=sums[1:])
        self.hash = mix((sums[self.end] - sums[self.start]) * down[self.start])

    def __len__(self) -> int:
        return len(self.start)

    def grams(self, n: int) -> np.ndarray:
        """Hash of the ``n`` words from each word on; the caller leaves out the last n-1 of a text."""
        out = self.hash.copy()
        for k in range(1, min(n, len(out))):
            out[:-k] = out[:-k] * U64(_BASE) + self.hash[k:]
        return mix(out)

    def texts(self, which: np.ndarray) -> pa.Array:
        """The words at these places as a binary column."""
        lengths = self.end[which] - self.start[which]
        offsets = np.append(0, np.cumsum(lengths))
        letters = self.raw.take(np.arange(offsets[-1]) + np.repeat(self.start[which] - offsets[:-1], lengths))
        return pa.Array.from_buffers(pa.binary(), len(which), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters)])


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``n``-word shingles.

    A text of fewer than ``n`` words has its whole word sequence as one shingle; a text without
    words has none.
    """
    for _, raw, offsets in text_slices(texts):
        words = Words(raw, offsets)
        grams = words.grams(n)
        for a, b in zip(words.first[:-1], words.first[1:]):
            if b - a >= n:
                yield np.unique(grams[a:b - n + 1])
            elif b > a:
                value = np.array([b - a], U64)
                for k in range(a, b):
                    value = mix(value * U64(3) + words.hash[k:k + 1])
                yield value
            else:
                yield np.zeros(0, U64)
