"""Words, lines and windows of a column of texts as numpy arrays, for use inside Arrow functions.

All work is on UTF-8 bytes: separators are ASCII, so they never fall inside a character. A batch
is cut into slices of a bounded number of bytes, so memory follows the slice (or the longest
single text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

_BYTE_BASE, WINDOW_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Pieces of the texts of a slice. Row r owns the pieces first[r] to first[r + 1]."""

    data: np.ndarray  #: bytes of all texts of the slice, folded where asked for
    rows: np.ndarray  #: where each text begins in data, and where the last one ends
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray  #: 64 bits of each piece's bytes


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, set for the bytes in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
NEW_LINE = byte_set((0x0A, 0x0A))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word (the SplitMix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 to base ** (n - 1), modulo 2 ** 64; tables are kept and doubled when too short."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        full = np.full(max(1 << 16, 1 << int(n).bit_length()), base, np.uint64)
        full[0] = 1
        table = _powers[base] = np.cumprod(full, dtype=np.uint64)
    return table[:n]


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray, base: int) -> np.ndarray:
    """A hash of values[start:end] for every pair, from one running sum over all values.

    The sum weighs each value by a power of the base; multiplying with the inverse power makes a
    span's hash independent of where it lies.
    """
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(base, len(values)), out=total[1:])
    inverse = powers(pow(base, -1, 1 << 64), len(values) + 1)
    return mix((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The texts in order, as binary arrays without nulls of about `most` bytes, one text at least."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
        yield texts.slice(at, to - at)
        at = to


def split(texts: pa.Array, separators: np.ndarray = WHITE_SPACE, fold: np.ndarray | None = None) -> Words:
    """Maximal runs of bytes that are no separators, with their hashes, of a slice from slices()."""
    _, offsets, values = texts.buffers()
    rows = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8)[rows[0] : rows[-1]] if values else np.zeros(0, np.uint8)
    rows = rows - rows[0]
    if fold is not None:
        data = fold[data]
    inside = np.concatenate([~separators[data], [False]])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[rows] = inside[rows]
    ends = inside[:-1] & ~inside[1:]
    last = rows[1:][rows[1:] > rows[:-1]] - 1
    ends[last] = inside[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = span_hashes(_BYTE_VALUES[data], start, end, _BYTE_BASE)
    return Words(data, rows, start, end, np.searchsorted(start, rows), hashes)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every `size` consecutive hashes of one text, in order; empty if there are fewer."""
    at = np.arange(max(0, len(hashes) - size + 1))
    return span_hashes(hashes, at, at + size, WINDOW_BASE)


def sequence(hashes: np.ndarray) -> int:
    """One hash of a whole sequence of hashes."""
    return int(span_hashes(hashes, np.array([0]), np.array([len(hashes)]), WINDOW_BASE)[0])
