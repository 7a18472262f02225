"""Words of whole texts and their hashes, computed on Arrow buffers with numpy.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D;
those bytes never occur inside a multi-byte UTF-8 character, so words can be
cut without decoding.  Hashes depend only on the bytes, not on the process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in slices of about this many bytes, so that the work
# arrays stay small however many rows an Arrow batch holds.
SLICE_BYTES = 1 << 21

_RNG = np.random.default_rng(20)
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MARKS = np.zeros(256, bool)
_MARKS[list(b"!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~")] = True
_BASE = 0x9E3779B97F4A7C13  # 3 modulo 8: few low bits are lost between positions
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i in [0, n), kept for the next slices."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        size = max(1 << 16, 1 << (n - 1).bit_length())
        have = np.full(size, base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if size <= 4 * SLICE_BYTES:
            _POWERS[base] = have
    return have[:n]


_INVERSE = pow(_BASE, -1, 2**64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every pair, independent of where it stands."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _powers(_INVERSE, len(values) + 1)[start])


@dataclass
class Words:
    """Words of consecutive texts; those of text ``d`` are ``first[d]:first[d + 1]``."""

    data: np.ndarray    # the texts' UTF-8 bytes, end to end
    start: np.ndarray   # byte offsets into ``data``
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Word index and hash of every run of ``size`` words inside one text."""
        room = np.repeat(self.first[1:], self.counts()) - np.arange(len(self.hashes))
        at = np.flatnonzero(room >= size)
        return at, _range_hashes(self.hashes, at, at + size)


def split_words(texts: pa.Array, lower: bool = False, bare: bool = False) -> Words:
    """Words of string values; a null has none.

    ``lower`` folds A-Z only; ``bare`` leaves out up to four punctuation marks
    at a word's end and one at its start, unless nothing else is left.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    if offsets[-1] == offsets[0]:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), none, none, np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint64))
    data = np.frombuffer(texts.buffers()[2], np.uint8, int(offsets[-1] - offsets[0]), int(offsets[0]))
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    inside = ~_IS_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)   # no word runs over a text's edge
    cut[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    if bare:
        for _ in range(4):
            end = end - (_MARKS[data[end - 1]] & (end - start > 1))
        start = start + (_MARKS[data[start]] & (end - start > 1))
    return Words(data, start, end, first, _range_hashes(_BYTE_VALUES[data], start, end))


def text_slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, at = np.cumsum(sizes), 0
    while at < len(sizes):
        done = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, done + most, side="right")))
        yield batch.slice(at, to - at)
        at = to
