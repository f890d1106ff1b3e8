"""Word and shingle hashes of whole texts, computed with numpy on Arrow's string buffers.

A piece of text hashes to a polynomial over random byte values, modulo 2**64.
Prefix sums make the hash of any byte range a subtraction and a
multiplication, so one pass over the bytes serves words, affixes and n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are handled together up to this many bytes; a longer text is handled alone.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

SPACE, PUNCTUATION, DIGIT, LETTER = range(4)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_classes() -> np.ndarray:
    kinds = np.full(256, PUNCTUATION, np.uint8)
    kinds[[0x20, *range(0x09, 0x0E)]] = SPACE
    kinds[ord("0") : ord("9") + 1] = DIGIT
    kinds[ord("A") : ord("Z") + 1] = kinds[ord("a") : ord("z") + 1] = LETTER
    kinds[0x80:] = LETTER
    return kinds


CLASSES = _byte_classes()
BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]


def _geometric(ratio: int, n: int) -> np.ndarray:
    out = np.full(n, ratio, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=2)
def _cached_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _geometric(_BASE, n), _geometric(_BASE_INVERSE, n)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    size = CHUNK_BYTES + 1
    while size < n:
        size *= 2
    return _cached_powers(size)


class Chunk:
    """The bytes of some texts, one after the other, with ``bounds`` between them."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first: int = 0, fold_case: bool = True):
        self.data, self.bounds, self.first = data, bounds, first
        forward, self.back = _powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        values = (FOLDED_VALUES if fold_case else BYTE_VALUES)[data]
        np.cumsum(values * forward[: len(data)], out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the byte ranges from ``start`` up to ``end``."""
        return mixed((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))

    def runs(self, group: np.ndarray, skip: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each longest run of bytes whose ``group[byte]`` is equal, without group ``skip``; runs never cross texts."""
        kinds = group[self.data]
        cut = np.ones(len(kinds) + 1, bool)
        np.not_equal(kinds[1:], kinds[:-1], out=cut[1:-1])
        cut[self.bounds] = True
        at = np.flatnonzero(cut)
        start, end = at[:-1], at[1:]
        keep = kinds[start] != skip
        return start[keep], end[keep]

    def per_text(self, start: np.ndarray) -> np.ndarray:
        """For sorted positions, the index of the first one of each text, and their number at the end."""
        return np.searchsorted(start, self.bounds)


def text_chunks(column: pa.Array, fold_case: bool = True) -> Iterator[Chunk]:
    """The texts of a string or binary column in order, nulls as empty texts."""
    binary = pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)
    column = column.cast(pa.large_binary() if binary else pa.large_string())
    if column.null_count:
        column = column.fill_null(b"" if binary else "")
    n = len(column)
    if not n:
        return
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + CHUNK_BYTES, "right")) - 1)
        yield Chunk(data[ends[i] : ends[j]], ends[i : j + 1] - ends[i], i, fold_case)
        i = j


WORD_GROUPS = (CLASSES != SPACE).astype(np.uint8)


def shingles(chunk: Chunk, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words in each text, with repeats, and where each text's begin.

    Words are separated by ASCII white space and compared without ASCII case.
    A text with fewer words gives its whole sequence as one; one without words gives none.
    """
    start, end = chunk.runs(WORD_GROUPS)
    words = chunk.hashes(start, end)
    first = chunk.per_text(start)
    counts = np.diff(first)
    made = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(made)])
    position = np.arange(offsets[-1]) - np.repeat(offsets[:-1] - first[:-1], made)
    left = np.repeat(first[1:], made) - position
    out = np.minimum(left, size).astype(np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        out = out * np.uint64(_BASE) + np.where(left > k, padded[position + k], np.uint64(0))
    return mixed(out), offsets
