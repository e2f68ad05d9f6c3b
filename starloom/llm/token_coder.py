"""Adaptive context-mixing range coder for token ids, vectorised over lanes.

A block is cut into lanes of neighbouring ids that are coded side by side with
64-bit range coders. All lanes share one model, which starts afresh in every
block. Two tables guess the next id from the last one and from the last two;
the success each guess has had at its level of confidence sets its share of the
range, and what is left goes to all ids by their counts so far.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

LANES = 1024
LANE_IDS = 512
BITS = np.uint64(28)
TOTAL = 1 << 28
WORD = np.uint64(32)
LOW_WORD = np.uint64(0xFFFFFFFF)
CONFIDENCE = 16
PAIRS = 1 << 18
# Steps between two updates of the id counts' running sums.
RECOUNT = 32
HEADER = "<IIII"
HEADER_BYTES = struct.calcsize(HEADER)


class Model:
    """What both coder and decoder know before each step; they must make the same calls."""

    def __init__(self, ids: int, lanes: int) -> None:
        self.ids = ids
        self.guess = [np.zeros(ids, np.int64), np.zeros(PAIRS, np.int64)]
        self.trust = [np.zeros(ids, np.int64), np.zeros(PAIRS, np.int64)]
        self.right = [np.ones(CONFIDENCE) for _ in range(2)]
        self.tried = [np.full(CONFIDENCE, 2.0) for _ in range(2)]
        self.last = [np.zeros(lanes, np.int64) for _ in range(2)]
        self.counts, self.recent = np.ones(ids, np.int64), []
        self._sum_up()

    def _sum_up(self) -> None:
        sums = np.concatenate(([0], np.cumsum(self.counts)))
        self.sums = (sums * TOTAL // sums[-1]).astype(np.uint64)

    def look(self) -> None:
        """Guesses of each lane, and the range shares of the longer and the shorter context."""
        one, two = self.last
        self.at = [one, (one * 50021 + two * 1000003) & (PAIRS - 1)]
        self.guesses = [g[a] for g, a in zip(self.guess, self.at)]
        self.levels = [t[a] for t, a in zip(self.trust, self.at)]
        rates = [(r / n) for r, n in zip(self.right, self.tried)]
        self.wide = (rates[1][self.levels[1]] * 0.9 * TOTAL).astype(np.uint64)
        self.near = (rates[0][self.levels[0]] * 0.6 * (TOTAL - self.wide.astype(np.float64))).astype(np.uint64)
        self.rest = np.uint64(TOTAL) - self.wide - self.near

    def learn(self, ids: np.ndarray) -> None:
        for k in (0, 1):
            hit = self.guesses[k] == ids
            level = self.levels[k]
            self.tried[k] += np.bincount(level, minlength=CONFIDENCE)
            self.right[k] += np.bincount(level[hit], minlength=CONFIDENCE)
            self.guess[k][self.at[k]] = np.where(hit | (level > 0), self.guesses[k], ids)
            self.trust[k][self.at[k]] = np.where(hit, np.minimum(level + 1, CONFIDENCE - 1), level >> 1)
        self.last = [ids, self.last[0]]
        self.recent.append(ids)
        if len(self.recent) == RECOUNT:
            self.counts += 8 * np.bincount(np.concatenate(self.recent), minlength=self.ids)
            self.recent = []
            self._sum_up()


def _scaled(sums: np.ndarray, rest: np.ndarray) -> np.ndarray:
    return (sums * rest) >> BITS


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """Code up to ``LANES * LANE_IDS`` ids, each below ``vocabulary``."""
    lanes = max(1, min(LANES, -(-len(ids) // LANE_IDS)))
    steps = -(-len(ids) // lanes)
    grid = np.zeros(lanes * steps, np.int64)
    grid[: len(ids)] = ids
    grid = np.ascontiguousarray(grid.reshape(lanes, steps).T)
    model = Model(vocabulary, lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    words, owners, every = [], [], np.arange(lanes, dtype=np.uint16)
    for row in grid:
        model.look()
        wide, near = model.guesses[1] == row, model.guesses[0] == row
        base = _scaled(model.sums[row], model.rest)
        start = np.where(wide, 0, np.where(near, model.wide, model.wide + model.near + base))
        size = np.where(wide, model.wide, np.where(near, model.near, _scaled(model.sums[row + 1], model.rest) - base))
        span >>= BITS
        low += start * span
        span *= size
        short = np.flatnonzero(span <= LOW_WORD)
        if len(short):
            at, reach = low[short], span[short]
            # Where the range straddles a word boundary, only its part below that is used.
            room = LOW_WORD - (at & LOW_WORD) + np.uint64(1)
            span[short] = np.minimum(reach, room) << WORD
            words.append((at >> WORD).astype(np.uint32))
            owners.append(every[short])
            low[short] = at << WORD
        model.learn(row)
    words += [(low >> WORD).astype(np.uint32), (low & LOW_WORD).astype(np.uint32)]
    owners += [every, every]
    owner = np.concatenate(owners)
    body = (np.bincount(owner, minlength=lanes).astype("<u4").tobytes()
            + np.concatenate(words)[np.argsort(owner, kind="stable")].astype("<u4").tobytes())
    return struct.pack(HEADER, len(ids), lanes, vocabulary, zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Ids of one block; raises ValueError when its checksum doesn't hold."""
    n, lanes, vocabulary, checksum = struct.unpack_from(HEADER, block)
    if zlib.crc32(block[HEADER_BYTES :]) != checksum:
        raise ValueError("a token block is damaged")
    sizes = np.frombuffer(block, "<u4", lanes, HEADER_BYTES).astype(np.int64)
    words = np.frombuffer(block, "<u4", offset=HEADER_BYTES + 4 * lanes).astype(np.uint64)
    place = np.cumsum(sizes) - sizes
    code = (words[place] << WORD) | words[place + 1]
    place += 2
    words = np.append(words, np.uint64(0))
    steps = -(-n // lanes)
    grid = np.empty((steps, lanes), np.int64)
    model = Model(vocabulary, lanes)
    low, span = np.zeros(lanes, np.uint64), np.full(lanes, 2**64 - 1, np.uint64)
    for step in range(steps):
        model.look()
        span >>= BITS
        target = np.minimum((code - low) // span, np.uint64(TOTAL - 1))
        guessed = model.wide + model.near
        wide, near = target < model.wide, target < guessed
        over = np.where(near, np.uint64(0), target - guessed)
        ids = np.searchsorted(model.sums, (((over + np.uint64(1)) << BITS) - np.uint64(1)) // model.rest, side="right") - 1
        base = _scaled(model.sums[ids], model.rest)
        start = np.where(wide, 0, np.where(near, model.wide, guessed + base))
        size = np.where(wide, model.wide, np.where(near, model.near, _scaled(model.sums[ids + 1], model.rest) - base))
        ids = np.where(wide, model.guesses[1], np.where(near, model.guesses[0], ids))
        low += start * span
        span *= size
        short = np.flatnonzero(span <= LOW_WORD)
        if len(short):
            at, reach = low[short], span[short]
            room = LOW_WORD - (at & LOW_WORD) + np.uint64(1)
            span[short] = np.minimum(reach, room) << WORD
            low[short] = at << WORD
            code[short] = (code[short] << WORD) | words[np.minimum(place[short], len(words) - 1)]
            place[short] += 1
        grid[step] = ids
        model.learn(ids)
    return grid.T.reshape(-1)[:n]
