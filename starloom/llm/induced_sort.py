"""Repeated strings in a byte text by induced suffix sorting with disk-backed queues.

The suffixes that start a rising slope are put in order first. One pass over
the alphabet then derives the order of all falling suffixes from them, and a
pass back that of all rising ones. Suffixes wait in one queue for each first
byte, together with the length of the prefix they share with their neighbour,
and a queue moves to disk when the queues hold more than the memory allowed.
Only the text itself and a few bytes for each sampled suffix stay in memory.
"""

from __future__ import annotations

import tempfile

import numpy as np

CAP = 1 << 14
# Entries that all queues together keep in memory.
QUEUED = 8 << 20
# Entries that leave a queue together, unless single pushes are larger.
BATCH = 1 << 20
ENTRY = np.dtype([("at", "<i4"), ("shared", "<i2")])


class Store:
    """First-in, first-out queues for each byte; the largest goes to disk when memory is short.

    The file has no name, belongs to one task attempt and vanishes with it.
    """

    def __init__(self, limit: int = QUEUED) -> None:
        self.limit, self.held, self.file = limit, 0, None
        self.queues: list[list] = [[] for _ in range(256)]

    def push(self, byte: int, at: np.ndarray, shared: np.ndarray) -> None:
        entries = np.empty(len(at), ENTRY)
        entries["at"], entries["shared"] = at, shared
        self.queues[byte].append(entries)
        self.held += len(entries)
        if self.held > self.limit:
            self._spill()

    def _spill(self) -> None:
        self.file = self.file or tempfile.TemporaryFile()
        for queue in self.queues:
            for i, part in enumerate(queue):
                if isinstance(part, np.ndarray):
                    place = self.file.seek(0, 2)
                    part.tofile(self.file)
                    queue[i] = (place, len(part))
        self.held = 0

    def pop(self, byte: int, last: bool = False) -> np.ndarray | None:
        """The oldest entries of a queue, or the latest ones, in the order they came."""
        queue, parts, size = self.queues[byte], [], 0
        while queue and size < BATCH:
            part = queue.pop(-1 if last else 0)
            if isinstance(part, tuple):
                self.file.seek(part[0])
                part = np.fromfile(self.file, ENTRY, part[1])
            else:
                self.held -= len(part)
            parts.append(part)
            size += len(part)
        return np.concatenate(parts[::-1] if last else parts) if parts else None


def repeated_starts(text: np.ndarray, depth: int, limit: int = QUEUED) -> np.ndarray:
    """Mark each position of ``text`` (bytes below 255) whose next ``depth`` bytes also start elsewhere."""
    n = len(text)
    repeated = np.zeros(n, dtype=bool)
    if n <= depth:
        return repeated
    rising, run = _slopes(text)
    seeds, shared = _sorted_seeds(text, rising, depth)
    bounds = np.searchsorted(text[seeds], np.arange(257))
    falling, done = Store(limit), Store(limit)
    falling.push(int(text[-1]), np.array([n - 1]), np.array([0]))
    pass_ = _Pass(text, ~rising, repeated, depth, falling)
    pass_.since[text[-1]] = 0
    for byte in range(256):
        while (batch := falling.pop(byte)) is not None:
            pass_.take(batch["at"], batch["shared"])
            done.push(byte, batch["at"], batch["shared"])
        if bounds[byte] < bounds[byte + 1]:
            own = slice(bounds[byte], bounds[byte + 1])
            pass_.take(seeds[own], pass_.after_turn(byte, seeds[own], shared[own], run), mark=False)
    rises = Store(limit)
    pass_ = _Pass(text, rising, repeated, depth, rises)
    for byte in range(255, -1, -1):
        while (batch := rises.pop(byte)) is not None:
            pass_.take(batch["at"], batch["shared"])
        following = 0
        first = True
        while (batch := done.pop(byte, last=True)) is not None:
            at = batch["at"][::-1]
            links = np.concatenate(([following], batch["shared"][:0:-1]))
            if first:
                links = pass_.after_turn(byte, at, links, run)
            pass_.take(at, links)
            following, first = batch["shared"][0], False
    return repeated


class _Pass:
    """Takes suffixes in order and queues the suffixes one byte longer that lie on the wanted slope."""

    def __init__(self, text, wanted, repeated, depth, store) -> None:
        self.text, self.wanted, self.repeated, self.depth, self.store = text, wanted, repeated, depth, store
        # Shortest shared prefix since the last suffix queued for each byte; -1 before the first.
        self.since = np.full(256, -1, np.int16)
        self.previous = -1

    def after_turn(self, byte: int, at: np.ndarray, shared: np.ndarray, run: np.ndarray) -> np.ndarray:
        """Suffixes of both slopes with one first byte share the shorter of their runs of it."""
        shared = shared.copy()
        same = self.previous >= 0 and self.text[self.previous] == byte
        shared[0] = min(run[self.previous], run[at[0]]) if same else 0
        return shared

    def take(self, at: np.ndarray, shared: np.ndarray, mark: bool = True) -> None:
        deep = np.flatnonzero(shared >= self.depth)
        if len(deep) and mark:
            self.repeated[at[deep]] = True
            self.repeated[np.where(deep > 0, at[deep - 1], self.previous)] = True
        self.previous = int(at[-1])
        before = at - 1
        fits = np.flatnonzero((at > 0) & self.wanted[before])
        byte = self.text[before[fits]]
        order = np.argsort(byte, kind="stable")
        fits, byte = fits[order], byte[order]
        cuts = np.flatnonzero(np.diff(byte, prepend=-1, append=-1) != 0) if len(byte) else np.zeros(1, np.int64)
        since, self.since = self.since, np.minimum(self.since, shared.min())
        for a, b in zip(cuts[:-1], cuts[1:]):
            own, to = fits[a:b], int(byte[a])
            least = np.minimum.reduceat(shared, np.concatenate(([0], own[:-1] + 1)))
            if own[-1] + 1 < len(shared):
                least[-1] = shared[(own[-2] + 1 if len(own) > 1 else 0) : own[-1] + 1].min()
            least[0] = min(least[0], since[to])
            self.since[to] = shared[own[-1] + 1 :].min(initial=CAP)
            self.store.push(to, before[own], np.minimum(least + 1, CAP))


def _slopes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each suffix is smaller than the next one, and how often its first byte repeats."""
    ends = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    up = np.append(text[ends[:-1]] < text[ends[:-1] + 1], False)
    lengths = np.diff(ends, prepend=-1)
    run = np.minimum(np.repeat(ends, lengths) - np.arange(len(text)) + 1, CAP).astype(np.int16)
    return np.repeat(up, lengths), run


def _words_at(text: np.ndarray) -> np.ndarray:
    """A view with the eight bytes from each position on, as big-endian numbers."""
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    return np.ndarray(len(text) + 1, ">u8", padded, strides=(1,))


def _sorted_seeds(text: np.ndarray, rising: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions where a rise begins, ordered by ``depth`` bytes at least, and what neighbours share.

    Names of the short strings between samples are ranked first. Pairs, fours
    and so on of names are then ranked until they span the depth.
    """
    begins = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    if not len(begins):
        return begins, np.zeros(0, np.int16)
    # Long gaps get further samples, so that eight bytes always reach the next one.
    gaps = np.diff(begins, append=len(text))
    extra = np.maximum(0, (gaps - 1) // 7)
    samples = np.repeat(begins, extra + 1)
    step = np.arange(len(samples)) - np.repeat(np.cumsum(extra + 1) - extra - 1, extra + 1)
    samples = samples + 7 * step
    words = _words_at(text)
    reach = np.minimum(np.diff(samples, append=len(text)), 7)
    fill = np.array([(1 << (8 * (7 - r))) - 1 for r in range(8)], np.uint64)
    names = np.unique(words[samples].astype(np.uint64) | fill[reach], return_inverse=True)[1]
    width = 1
    while names.max() + 1 < len(names) and width < len(names) and (samples[width:] - samples[:-width]).min() < depth:
        after = np.zeros(len(names), np.int64)
        after[:-width] = names[width:] + 1
        names = np.unique((names << 32) | after, return_inverse=True)[1]
        width *= 2
    own = np.flatnonzero(step == 0)
    seeds = samples[own][np.argsort(names[own], kind="stable")]
    return seeds, _shared(words, seeds, depth)


def _shared(words: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Length of the prefix that each suffix shares with the one before it, exact up to ``depth``."""
    shared = np.zeros(len(order), np.int16)
    left = np.arange(1, len(order))
    for at in range(0, depth, 8):
        a, b = order[left - 1] + at, order[left] + at
        inside = np.maximum(a, b) < len(words) - 1
        left, a, b = left[inside], a[inside], b[inside]
        differ = words[a].astype(np.uint64) ^ words[b].astype(np.uint64)
        same = differ == 0
        shared[left[same]] += 8
        odd = ~same
        shared[left[odd]] += (7 - np.floor(np.log2(differ[odd].astype(np.float64)) / 8)).clip(0, 7).astype(np.int16)
        left = left[same]
    shared[1:] = np.minimum(shared[1:], len(words) - 1 - np.maximum(order[1:], order[:-1]))
    return shared
