"""Vectorised word and shingle hashing over Arrow text columns.

Everything here works on slices of a record batch, so the memory a task needs
follows the longest single text and not the number of rows it is given.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def spaced_words() -> np.ndarray:
    """Byte table of words that end at a space, tab or line break only."""
    table = np.ones(256, dtype=bool)
    table[[0x20, *range(0x09, 0x0E)]] = False
    return table


def alphanumeric_words() -> np.ndarray:
    """Byte table of words made of ASCII letters, digits and every non-ASCII character."""
    table = np.zeros(256, dtype=bool)
    table[0x80:] = True
    for first, last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A)):
        table[first : last + 1] = True
    return table


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, end row, bytes, offsets)`` for runs of rows of about ``limit`` bytes.

    Nulls count as empty texts. ``offsets`` has one entry more than rows and starts at 0.
    """
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64, count=len(column) + 1, offset=8 * column.offset)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        end = min(end, len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
        np.multiply.accumulate(out, out=out)
    return out


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash ``values[start:end]`` for every pair of bounds from one prefix sum."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(values)), out=sums[1:])
    back = _powers(_INVERSE, len(values) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes between each pair of bounds, eight at a time.

    Every eight bytes are scrambled together with their place, so that no pattern
    of bytes cancels out as it can in the sums of ``run_hashes``.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data), dtype="<u8", buffer=padded, strides=(1,))
    sizes = ends - starts
    parts = (sizes + 7) // 8
    first = np.cumsum(parts) - parts
    place = np.arange(parts.sum()) - np.repeat(first, parts)
    left = np.minimum(np.repeat(sizes, parts) - 8 * place, 8).astype(np.uint64)
    values = eights[np.repeat(starts, parts) + 8 * place] & (np.uint64(2**64 - 1) >> (np.uint64(64) - 8 * left))
    scrambled = mix(mix(values + _BASE) ^ mix(place.astype(np.uint64) * _BASE + left))
    return mix(np.add.reduceat(scrambled, first) + sizes.astype(np.uint64)) if len(sizes) else np.empty(0, np.uint64)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and leave every other byte alone."""
    return data + (((data >= 0x41) & (data <= 0x5A)).astype(np.uint8) << 5)


def word_bounds(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the number of words before each text.

    A word never runs on from one text into the next.
    """
    inside = table[data]
    before = np.empty(len(data), dtype=bool)
    if len(data):
        before[0] = False
        before[1:] = inside[:-1]
    borders = offsets[1:-1]
    borders = borders[borders < len(data)]
    opens = inside & ~before
    opens[borders] = inside[borders]
    after = np.empty(len(data), dtype=bool)
    if len(data):
        after[-1] = False
        after[:-1] = inside[1:]
    closes = inside & ~after
    last = borders[borders > 0] - 1
    closes[last] = inside[last]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the number of runs before each text.

    A text with fewer words, but not none, has its whole word sequence as its only run.
    """
    counts = np.diff(firsts)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    before = np.concatenate(([0], np.cumsum(runs)))
    starts = np.arange(before[-1]) + np.repeat(firsts[:-1] - before[:-1], runs)
    ends = np.minimum(starts + size, np.repeat(firsts[1:], runs))
    return run_hashes(words, starts, ends), before
