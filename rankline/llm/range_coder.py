"""Adaptive range coder for streams of token ids.

A stream is cut into blocks that know nothing of each other but the id frequencies of the whole stream (order 0).
Each id is predicted by the id that last followed the two ids before it (order 2), by the one that last followed
the id before it (order 1), and by these frequencies. The three share the range by weights that follow their
success in the block. All blocks of a stream are coded side by side, one id of each per step.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 1024
MAX_ID = 65_534

_U = np.uint64
_CONTEXTS = 1024
_TRUST_BITS = 16  # the weights of the predictions sum to 2 to this power
_SHARE_BITS = 18  # the frequencies sum to 2 to this power
_PARTS = _U(_TRUST_BITS + _SHARE_BITS)
_LOW_BITS = _U(56)
_LOW = (_U(1) << _LOW_BITS) - _U(1)
_SMALL = _U(1) << _U(40)


def id_shares(ids: np.ndarray) -> np.ndarray:
    """The frequency of every id, scaled to a fixed sum; at least 1 for an id that comes at all."""
    counts = np.bincount(ids).astype(np.int64)
    spare = (1 << _SHARE_BITS) - np.count_nonzero(counts)
    shares = counts * spare // counts.sum() + (counts > 0)
    shares[counts.argmax()] += (1 << _SHARE_BITS) - shares.sum()
    return shares.astype("<u4")


class _Predictor:
    """What each of ``lanes`` blocks expects next."""

    def __init__(self, lanes: int):
        self.base = np.arange(lanes, dtype=np.int32) * _CONTEXTS
        self.after_one = np.full(lanes * _CONTEXTS, MAX_ID + 1, np.uint16)
        self.after_two = np.full(lanes * _CONTEXTS, MAX_ID + 1, np.uint16)
        self.one = self.two = np.zeros(lanes, np.int32)
        # Weights of order 2 and order 1; the frequencies have the rest.
        self.trust_two = np.full(lanes, 1000, np.int64)
        self.trust_one = np.full(lanes, 1000, np.int64)

    def look(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids that order 2 and order 1 expect."""
        self.at_one = self.base + (self.one & (_CONTEXTS - 1))
        self.at_two = self.base + ((self.one * 31 + self.two * 1021) & (_CONTEXTS - 1))
        return self.after_two[self.at_two], self.after_one[self.at_one]

    def learn(self, ids: np.ndarray, by_two: np.ndarray, by_one: np.ndarray) -> None:
        """Take in the ids that came."""
        self.after_two[self.at_two] = ids
        self.after_one[self.at_one] = ids
        self.trust_two += (by_two * np.int64(40_000) - self.trust_two) >> 5
        self.trust_one += (by_one * np.int64(20_000) - self.trust_one) >> 5
        np.maximum(self.trust_two, 64, out=self.trust_two)
        np.maximum(self.trust_one, 64, out=self.trust_one)
        self.two, self.one = self.one, ids.astype(np.int32)


def encode_blocks(ids: np.ndarray) -> tuple[bytes, list[bytes], list[int]]:
    """The packed id frequencies of a stream of ids from 0 to MAX_ID, its coded blocks, and the CRC-32 of each block's ids."""
    if len(ids) and int(ids.max()) > MAX_ID:
        raise ValueError(f"ids above {MAX_ID} can't be coded")
    lanes = -(-len(ids) // BLOCK_IDS)
    if not lanes:
        return b"", [], []
    shares = id_shares(ids)
    ranges = shares.astype(np.int64)
    starts = np.cumsum(ranges) - ranges
    table = np.full(lanes * BLOCK_IDS, ids[-1], np.uint16)
    table[: len(ids)] = ids
    table = table.reshape(lanes, BLOCK_IDS)
    sums = [zlib.crc32(row.tobytes()) for row in table]
    steps = min(BLOCK_IDS, len(ids))
    model = _Predictor(lanes)
    low, span = np.zeros(lanes, _U), np.full(lanes, _LOW, _U)
    out, used = np.zeros((lanes, 3 * steps + 8), np.uint16), np.zeros(lanes, np.int64)
    flat, begins = out.ravel(), np.arange(lanes) * out.shape[1]
    columns = np.ascontiguousarray(table.T)
    for step in range(steps):
        now = columns[step]
        two, one = model.look()
        by_two = now == two
        by_one = (now == one) & ~by_two
        first = model.trust_two << _SHARE_BITS
        both = first + (model.trust_one << _SHARE_BITS)
        rest = (1 << _TRUST_BITS) - model.trust_two - model.trust_one
        start, size = both + rest * starts[now], rest * ranges[now]
        hits = np.flatnonzero(by_two | by_one)
        if len(hits):
            near = by_two[hits]
            start[hits] = np.where(near, 0, first[hits])
            size[hits] = np.where(near, first[hits], both[hits] - first[hits])
        unit = span >> _PARTS
        low += unit * start.astype(_U)
        span = unit * size.astype(_U)
        carry = np.flatnonzero(low >> _LOW_BITS)
        if len(carry):
            low[carry] &= _LOW
            at = used[carry] - 1
            while len(carry):
                out[carry, at] += 1
                over = out[carry, at] == 0
                carry, at = carry[over], at[over] - 1
        # Most blocks put out one unit; where one doesn't, the next one takes its place.
        full = span < _SMALL
        flat[begins + used] = low >> _U(40)
        used += full
        shift = full * _U(16)
        low = (low << shift) & _LOW
        span <<= shift
        rows = np.flatnonzero(span < _SMALL)
        while len(rows):
            out[rows, used[rows]] = low[rows] >> _U(40)
            used[rows] += 1
            low[rows] = (low[rows] << _U(16)) & _LOW
            span[rows] <<= _U(16)
            rows = rows[span[rows] < _SMALL]
        model.learn(now, by_two, by_one)
    for shift in (40, 24, 8):
        out[np.arange(lanes), used] = (low >> _U(shift)) & _U(65535)
        used += 1
    out[np.arange(lanes), used] = (low & _U(255)) << _U(8)
    used += 1
    return zlib.compress(shares.tobytes(), 6), [row[:n].astype("<u2").tobytes() for row, n in zip(out, used)], sums


def decode_blocks(packed: bytes, blocks: list[bytes], sums: list[int], count: int) -> np.ndarray:
    """The ``count`` ids that ``encode_blocks`` was given; raises ValueError if a block's checksum is wrong."""
    lanes = len(blocks)
    if not lanes:
        return np.zeros(0, np.uint16)
    shares = np.frombuffer(zlib.decompress(packed), "<u4")
    ranges = shares.astype(np.int64)
    starts = np.cumsum(ranges) - ranges
    slots = np.repeat(np.arange(len(shares), dtype=np.uint16), shares)
    sizes = np.array([len(b) // 2 for b in blocks])
    data = np.zeros((lanes, sizes.max() + 8), np.uint16)
    for lane, block in enumerate(blocks):
        data[lane, : sizes[lane]] = np.frombuffer(block, "<u2", sizes[lane])
    # The register holds 56 bits: three units and half of the fourth, whose other half comes in later.
    ahead = [data[:, k].astype(_U) for k in range(4)]
    bits = ahead[0] << _U(40) | ahead[1] << _U(24) | ahead[2] << _U(8) | ahead[3] >> _U(8)
    # What each place adds: the half that the unit before left and the first half of the next.
    halves = (data[:, :-1] & 255) << 8 | data[:, 1:] >> 8
    flat, begins, last = halves.ravel(), np.arange(lanes) * halves.shape[1], halves.shape[1] - 4
    used = np.full(lanes, 3)
    steps = min(BLOCK_IDS, count)
    table = np.zeros((BLOCK_IDS, lanes), np.uint16)
    model = _Predictor(lanes)
    span = np.full(lanes, _LOW, _U)
    top = np.int64((1 << int(_PARTS)) - 1)
    for step in range(steps):
        two, one = model.look()
        first = model.trust_two << _SHARE_BITS
        both = first + (model.trust_one << _SHARE_BITS)
        rest = (1 << _TRUST_BITS) - model.trust_two - model.trust_one
        unit = span >> _PARTS
        place = np.minimum((bits // unit).astype(np.int64), top)
        now = slots[np.maximum(place - both, 0) // rest]
        start, size = both + rest * starts[now], rest * ranges[now]
        by_two = place < first
        by_one = (place < both) & ~by_two
        hits = np.flatnonzero(by_two | by_one)
        if len(hits):
            near = by_two[hits]
            now[hits] = np.where(near, two[hits], one[hits])
            start[hits] = np.where(near, 0, first[hits])
            size[hits] = np.where(near, first[hits], both[hits] - first[hits])
        bits -= unit * start.astype(_U)
        span = unit * size.astype(_U)
        full = span < _SMALL
        shift = full * _U(16)
        bits = bits << shift | flat[begins + used] * full
        used += full
        span <<= shift
        rows = np.flatnonzero(span < _SMALL)
        while len(rows):
            bits[rows] = bits[rows] << _U(16) | flat[begins[rows] + used[rows]]
            used[rows] += 1
            span[rows] <<= _U(16)
            rows = rows[span[rows] < _SMALL]
        np.minimum(used, last, out=used)  # a damaged block may ask for more than there is
        table[step] = now
        model.learn(now, by_two, by_one)
    table[steps:] = table[steps - 1]
    ids = np.ascontiguousarray(table.T)
    for lane, (row, wanted) in enumerate(zip(ids, sums)):
        if zlib.crc32(row.tobytes()) != wanted:
            raise ValueError(f"block {lane} is damaged")
    return ids.ravel()[:count]
