"""Adaptive context-mixing range coder for token ids.

Ids are coded in blocks, each reset and readable alone. Within a block, the id
that last followed the preceding two ids (order 2) and the one that last
followed the preceding id (order 1) are predictions; how much of the interval
each gets is learnt from how often such predictions held, by how often the
same one held before. The rest of the interval goes to the frequencies of all
ids in the segment (order 0). Many blocks are coded side by side: step ``t``
codes the ``t``-th id of every block with a few array operations.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

BLOCK = 1024  # ids a block
_LANES = 4096  # blocks coded side by side
_SLOTS = 1024  # remembered contexts a block and order
_MIX, _PRIOR = 16, 20  # bits of the mixing weights, and of the frequencies
_MOST_TRUST = 57_000  # leaves at least 1/64 of the interval to order 0
_U32, _U64 = np.uint64(32), np.uint64


@dataclass
class Segment:
    """Coded ids: their distinct values and frequencies (compressed), and each
    block's length in 32-bit words and its ids' CRC-32."""

    n_ids: int
    symbols: bytes
    block_words: list[int]
    block_crc32: list[int]
    payload: bytes


class _Predictions:
    """What each of ``lanes`` blocks has learnt so far. A symbol is its id's
    number plus one; 0 stands for none."""

    def __init__(self, lanes: int):
        self.slots = np.arange(lanes, dtype=np.int64) * _SLOTS
        self.rows = np.arange(lanes, dtype=np.int64) * 4
        self.last = np.zeros(lanes, np.int64)
        self.before = np.zeros(lanes, np.int64)
        self.followers = [np.zeros(lanes * _SLOTS, np.int32) for _ in range(2)]
        self.trust = [np.full(lanes * 4, 1 << 13, np.int64) for _ in range(2)]

    def guess(self, n: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For order 2, then 1: the predicted symbol and its share."""
        slots, rows = self.slots[:n], self.rows[:n]
        mixed = self.last[:n] * 40_503
        both = mixed + self.before[:n] * 3_266_489
        self.at = [slots + ((hashed >> 5) & (_SLOTS - 1)) for hashed in (both, mixed)]
        self.found = [follower.take(at) for follower, at in zip(self.followers, self.at)]
        self.symbols = [found >> 2 for found in self.found]
        self.cells = [rows + (found & 3) for found in self.found]
        self.level = [trust.take(cell) for trust, cell in zip(self.trust, self.cells)]
        second = self.level[0] * (self.found[0] > 0)
        first = self.level[1] * ((self.found[1] > 0) & (self.symbols[1] != self.symbols[0]))
        first = (((1 << _MIX) - second) * first) >> _MIX
        return [(self.symbols[0], second), (self.symbols[1], first)]

    def learn(self, symbols: np.ndarray) -> None:
        n = len(symbols)
        for order in range(2):
            held = self.symbols[order] == symbols
            level = self.level[order]
            self.trust[order][self.cells[order]] = level + ((held * (_MOST_TRUST - 64) + 64 - level) >> 5)
            streak = np.minimum((self.found[order] & 3) + 1, 3) * held
            self.followers[order][self.at[order]] = (symbols << 2) | streak
        self.before[:n] = self.last[:n]
        self.last[:n] = symbols


def _prior(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and width of every symbol's share; symbol 0 has none."""
    width = np.r_[0, 1 + counts * ((1 << _PRIOR) - len(counts)) // max(1, counts.sum())]
    return (np.cumsum(width) - width).astype(_U64), width.astype(_U64)


def _carry(words: np.ndarray, used: np.ndarray, lanes: np.ndarray) -> None:
    for lane in lanes:
        at = used[lane] - 1
        words[lane, at] += np.uint32(1)
        while words[lane, at] == 0:
            at -= 1
            words[lane, at] += np.uint32(1)


def _encode_lanes(symbols: np.ndarray, start: np.ndarray, width: np.ndarray) -> tuple[list[int], bytes]:
    lanes = -(-len(symbols) // BLOCK)
    grid = np.zeros(lanes * BLOCK, np.int64)
    grid[: len(symbols)] = symbols
    grid = grid.reshape(lanes, BLOCK).T.copy()
    short = len(symbols) - (lanes - 1) * BLOCK
    model = _Predictions(lanes)
    low, span = np.zeros(lanes, _U64), np.full(lanes, 2**64 - 1, _U64)
    words, used = np.zeros((lanes, BLOCK + 3), np.uint32), np.ones(lanes, np.int64)  # word 0 takes no carry: low starts at 0
    for t in range(BLOCK if lanes > 1 else short):
        n = lanes if t < short else lanes - 1
        x, old = grid[t, :n], low[:n].copy()
        (second, w2), (first, w1) = model.guess(n)
        hit2 = second == x
        hit1 = (first == x) & ~hit2
        miss = ~(hit1 | hit2)
        skip = np.where(hit2, 0, w2 + w1 * miss).astype(_U64)
        share = np.where(hit2, w2, np.where(hit1, w1, (1 << _MIX) - w2 - w1)).astype(_U64)
        unit = span[:n] >> _U64(_MIX)
        now, step = unit * share, unit * skip
        unit = now >> _U64(_PRIOR)
        low[:n] += step + np.where(miss, unit * start.take(x), _U64(0))
        span[:n] = np.where(miss, unit * width.take(x), now)
        over = low[:n] < old
        if over.any():
            _carry(words, used, np.flatnonzero(over))
        out = np.flatnonzero(span[:n] < _U64(1 << 32))
        words[out, used[out]] = low[out] >> _U32
        used[out] += 1
        low[out] <<= _U32
        span[out] <<= _U32
        model.learn(x)
    every = np.arange(lanes)
    for shift in (_U32, _U64(0)):
        words[every, used] = (low >> shift) & _U64(2**32 - 1)
        used += 1
    return (used - 1).tolist(), b"".join(words[i, 1 : used[i]].tobytes() for i in range(lanes))


def _decode_lanes(
    words: np.ndarray, lengths: np.ndarray, n_ids: int, start: np.ndarray, width: np.ndarray, owner: np.ndarray,
) -> np.ndarray:
    lanes = len(lengths)
    short = n_ids - (lanes - 1) * BLOCK
    grid = np.zeros((BLOCK, lanes), np.int64)
    model = _Predictions(lanes)
    words = np.r_[words, np.zeros(1, np.uint32)].astype(_U64)
    at = np.cumsum(lengths) - lengths
    code = (words[at] << _U32) | words[at + 1]
    at += 2
    span = np.full(lanes, 2**64 - 1, _U64)
    for t in range(BLOCK if lanes > 1 else short):
        n = lanes if t < short else lanes - 1
        (second, w2), (first, w1) = model.guess(n)
        unit = span[:n] >> _U64(_MIX)
        value = np.minimum(code[:n] // unit, _U64((1 << _MIX) - 1)).astype(np.int64)
        hit2 = value < w2
        hit1 = ~hit2 & (value < w2 + w1)
        miss = ~(hit1 | hit2)
        skip = np.where(hit2, 0, w2 + w1 * miss).astype(_U64)
        share = np.where(hit2, w2, np.where(hit1, w1, (1 << _MIX) - w2 - w1)).astype(_U64)
        rest, now = code[:n] - unit * skip, unit * share
        unit = np.maximum(now >> _U64(_PRIOR), _U64(1))
        drawn = owner.take(np.minimum(rest // unit, _U64(len(owner) - 1)).astype(np.int64))
        x = np.where(hit2, second, np.where(hit1, first, drawn)).astype(np.int64)
        code[:n] = np.where(miss, rest - unit * start.take(x), rest)
        span[:n] = np.where(miss, unit * width.take(x), now)
        more = np.flatnonzero(span[:n] < _U64(1 << 32))
        code[more] = (code[more] << _U32) | words[at[more]]
        at[more] += 1
        span[more] <<= _U32
        model.learn(x)
        grid[t, :n] = x
    return grid.T.ravel()[:n_ids]


def encode(ids: np.ndarray) -> Segment:
    """Code unsigned 32-bit ids; vocabularies up to half a million ids."""
    counts = np.bincount(ids) if len(ids) else np.zeros(0, np.int64)
    distinct = np.flatnonzero(counts)
    number = np.zeros(len(counts), np.int64)
    number[distinct] = np.arange(1, len(distinct) + 1)
    start, width = _prior(counts[distinct])
    lengths, payload, crcs = [], [], []
    for i in range(0, len(ids), _LANES * BLOCK):
        part = ids[i : i + _LANES * BLOCK]
        words, coded = _encode_lanes(number[part], start, width)
        lengths += words
        payload.append(coded)
        crcs += [zlib.crc32(part[j : j + BLOCK].astype("<u4")) for j in range(0, len(part), BLOCK)]
    header = np.concatenate([np.diff(distinct, prepend=0), counts[distinct]]).astype("<u4")
    return Segment(len(ids), zlib.compress(header), lengths, crcs, b"".join(payload))


def decode(segment: Segment) -> np.ndarray:
    """The ids of ``segment``; a damaged block raises an error."""
    header = np.frombuffer(zlib.decompress(segment.symbols), "<u4").astype(np.int64).reshape(2, -1)
    distinct, counts = np.r_[0, np.cumsum(header[0])], header[1]
    start, width = _prior(counts)
    owner = np.repeat(np.arange(len(width)), width.astype(np.int64))
    words, lengths = np.frombuffer(segment.payload, "<u4"), np.array(segment.block_words, np.int64)
    ends = np.r_[0, np.cumsum(lengths)]
    parts = []
    for i in range(0, len(lengths), _LANES):
        own = lengths[i : i + _LANES]
        n_ids = min(segment.n_ids - i * BLOCK, _LANES * BLOCK)
        symbols = _decode_lanes(words[ends[i] : ends[i + len(own)]], own, n_ids, start, width, owner)
        part = distinct[symbols].astype("<u4")
        for j, crc in enumerate(segment.block_crc32[i : i + _LANES]):
            if zlib.crc32(part[j * BLOCK : (j + 1) * BLOCK]) != crc:
                raise ValueError(f"block {i + j} is damaged: its ids do not match their checksum")
        parts.append(part)
    return np.concatenate(parts) if parts else np.zeros(0, "<u4")
