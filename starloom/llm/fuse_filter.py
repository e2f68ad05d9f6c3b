"""Static binary fuse filters over 64-bit keys, built and read with numpy.

A filter answers "possibly there" or "certainly not there" at about nine bits a
key; one key in 256 that was never added passes by chance. It can't be changed
once built, which suits snapshots that never change.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starloom.llm.text import mix


@dataclass
class FuseFilter:
    seed: int
    segment: int
    cells: np.ndarray

    def __contains__(self, key: int) -> bool:
        return bool(self.may_hold(np.array([key], dtype=np.uint64))[0])

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        spots, prints = _spots(keys, self.seed, self.segment, len(self.cells))
        return np.bitwise_xor.reduce(self.cells[spots], axis=0) == prints


def build(keys: np.ndarray) -> FuseFilter:
    """Build a filter of distinct or repeated ``keys`` (uint64); none at all is fine."""
    keys = np.unique(keys)
    n = max(2, len(keys))
    segment = 1 << max(2, int(np.log(n) / np.log(3.33) + 2.25))
    room = n * max(1.125, 0.875 + 0.25 * np.log(1e6) / np.log(n))
    size = (max(1, int(np.ceil(room / segment)) - 2) + 2) * segment
    for seed in range(1, 1000):
        if (cells := _solve(keys, seed, segment, size)) is not None:
            return FuseFilter(seed, segment, cells)
    raise ValueError("no seed separates the keys")


def _spots(keys: np.ndarray, seed: int, segment: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Three cells in neighbouring segments and an eight-bit fingerprint for each key."""
    h = mix(keys.astype(np.uint64) + np.uint64(seed) * np.uint64(0x9E3779B97F4A7C15))
    first = ((h >> np.uint64(32)) * np.uint64(size // segment - 2)) >> np.uint64(32)
    within = mix(h + np.uint64(1))
    mask = np.uint64(segment - 1)
    spots = [(first + np.uint64(i)) * np.uint64(segment) + ((within >> np.uint64(20 * i)) & mask) for i in range(3)]
    return np.stack(spots).astype(np.int64), (h & np.uint64(255)).astype(np.uint8)


def _solve(keys: np.ndarray, seed: int, segment: int, size: int) -> np.ndarray | None:
    """Peel off keys that are alone in a cell, wave by wave, then fill the cells backwards."""
    spots, prints = _spots(keys, seed, segment, size)
    index = np.arange(len(keys))
    count = np.bincount(spots.ravel(), minlength=size)
    owner = np.zeros(size, dtype=np.int64)
    for row in spots:
        np.bitwise_xor.at(owner, row, index)
    waves, left = [], len(keys)
    ready = np.flatnonzero(count == 1)
    while len(ready):
        found, at = np.unique(owner[ready], return_index=True)
        waves.append((found, ready[at]))
        left -= len(found)
        touched = spots[:, found]
        np.subtract.at(count, touched.ravel(), 1)
        np.bitwise_xor.at(owner, touched.ravel(), np.tile(found, 3))
        touched = np.unique(touched)
        ready = touched[count[touched] == 1]
    if left:
        return None
    cells = np.zeros(size, dtype=np.uint8)
    for found, cell in reversed(waves):
        cells[cell] = 0
        cells[cell] = prints[found] ^ np.bitwise_xor.reduce(cells[spots[:, found]], axis=0)
    return cells
