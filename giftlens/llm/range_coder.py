"""A range coder for token ids, driven by mixed predictions of order 0 to 2.

The ids are cut into blocks of equal length. All blocks are coded side by side, one id of each at a time, so NumPy does
the work of many coders at once. Three predictions share the probability of the next id: the ids' frequencies
(order 0, stored once in front), the id that last followed the previous one (order 1) and the one that last followed
the previous two (order 2). How much the last two are trusted adapts to how often they were right in the block.
What a block has learned ends with it, and each has its own checksum, so a damaged block harms no other.

Layout, little-endian: the header (number of ids, block length, number of different ids, size of the packed table),
the table (differences of the sorted ids, then their frequencies, as 32-bit numbers packed with zlib), then for each
block the CRC-32 of its ids and its length in 16-bit words, and the words of all blocks.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK = 1024
_HEADER = struct.Struct("<QIII")
#: Frequencies add up to 2**20, and the three shares of the mix to 2**12.
_FREQ_BITS, _MIX_BITS = 20, 12
_SETTLED, _LEAST, _WORD = np.uint64(1 << 48), np.uint64(1 << 32), np.uint64(16)
#: Contexts of order 1 and 2 that a block can tell apart, and how sure it can be of a prediction.
_CONTEXT_BITS, _SURE = 8, 7
#: Room for that count in a table, next to the number of an id; no block is longer than it can count.
_COUNT_BITS = 12


def _frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to the fixed sum; every id keeps at least 1."""
    spare = (1 << _FREQ_BITS) - len(counts)
    if spare < 0:
        raise ValueError(f"more than {1 << _FREQ_BITS} different ids in one file")
    freq = 1 + (counts * spare) // max(int(counts.sum()), 1)
    freq[np.argmax(freq)] += (1 << _FREQ_BITS) - freq.sum()
    return freq


def _shares() -> np.ndarray:
    """Shares of order 0, 1 and 2 by how often in a row the guesses of order 1 and 2 were right (0 to 7 each)."""
    right = (np.arange(_SURE + 1) + 0.3) / (np.arange(_SURE + 1) + 1.5)
    whole = (1 << _MIX_BITS) - 1
    second = (whole * right[:, None] * 0.98).astype(np.int64)
    first = ((whole - second) * right[None, :] * 0.6).astype(np.int64)
    return np.stack([whole + 1 - first - second, first << _FREQ_BITS, second + 0 * first << _FREQ_BITS]).reshape(3, -1)


class _Mix:
    """The predictions of all blocks and the shares they get; row 0 of each array is order 1, row 1 order 2."""

    def __init__(self, blocks: int, freq: np.ndarray):
        self.freq, self.below = freq, np.cumsum(freq) - freq
        self._shares = _shares()
        self._table = np.zeros(2 * blocks << _CONTEXT_BITS, dtype=np.uint32)  # guess, and how often it was right in a row
        self._first = (np.arange(2 * blocks, dtype=np.int64) << _CONTEXT_BITS).reshape(2, blocks)
        self._previous = np.zeros(blocks, dtype=np.int64)
        self._at = self._first
        self._guess()

    def _guess(self) -> None:
        found = self._table.take(self._at).astype(np.int64)
        self.guesses = found >> _COUNT_BITS
        self._count = found & ((1 << _COUNT_BITS) - 1)
        sure = np.minimum(self._count, _SURE)
        both = sure[0] + (_SURE + 1) * sure[1]
        self.order0, *self.shares = (share.take(both) for share in self._shares)

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids' shares of the probability begin, and how wide they are."""
        self._right = self.guesses == ids
        (less_one, less_two), (one, two), (right_one, right_two) = self.guesses < ids, self.shares, self._right
        return (self.order0 * self.below.take(ids) + one * less_one + two * less_two,
                self.order0 * self.freq.take(ids) + one * right_one + two * right_two)

    def ids_at(self, points: np.ndarray, by_slot: np.ndarray) -> np.ndarray:
        """The ids whose intervals hold ``points``: the guesses' shares are taken out, the lower guess first."""
        (one, two), (share_one, share_two) = self.guesses, self.shares
        begin_one, begin_two = self.order0 * self.below.take(self.guesses)
        # seen from a guess, the other's share lies in front of it if the other guess is lower
        rest = points - np.clip(points - begin_one - share_two * (two < one), 0, share_one)
        rest -= np.clip(points - begin_two - share_one * (one <= two), 0, share_two)
        return by_slot.take(rest // self.order0)

    def learn(self, ids: np.ndarray) -> None:
        """Take in the ids last given to :meth:`interval`."""
        learned = (ids << _COUNT_BITS) + self._right * (self._count + 1)
        self._table[self._at.ravel()] = learned.astype(np.uint32).ravel()
        hashed = ids * 40503
        contexts = np.stack([hashed, hashed + self._previous * 30011])
        self._at = self._first + ((contexts >> 4) & ((1 << _CONTEXT_BITS) - 1))
        self._previous = hashed
        self._guess()


def _settle(low: np.ndarray, span: np.ndarray):
    """Blocks whose top 16 bits can't change any more, after cutting spans that got too small."""
    settled = (low ^ (low + span)) < _SETTLED
    small = span < _LEAST
    if small.any():
        cut = np.flatnonzero(small & ~settled)
        span[cut] = (~low[cut] + np.uint64(1)) & (_LEAST - np.uint64(1))
        settled |= small
    return np.flatnonzero(settled)


def encode(ids: np.ndarray, block: int = BLOCK) -> bytes:
    """Ids below 2**24 as bytes; an empty array is allowed."""
    n = len(ids)
    if not n:
        return _HEADER.pack(0, block, 0, 0)
    if ids.max() >= 1 << 24:
        raise ValueError("ids must be below 2**24")
    counts = np.bincount(ids)
    known = np.flatnonzero(counts)
    ranks = (np.cumsum(counts > 0) - 1).take(ids)
    freq = _frequencies(counts[known])
    table = zlib.compress(np.concatenate([np.diff(known, prepend=0), freq]).astype("<u4").tobytes())
    block = min(block, n, 1 << _COUNT_BITS)
    blocks = -(-n // block)
    steps = np.full(blocks * block, ranks[-1], dtype=np.int64)  # the last block is filled up with its last id
    steps[:n] = ranks
    steps = np.ascontiguousarray(steps.reshape(blocks, block).T)
    mix = _Mix(blocks, freq)
    low, span = np.zeros(blocks, dtype=np.uint64), np.full(blocks, 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)
    out, used = np.empty((blocks, 2 * block + 8), dtype="<u2"), np.zeros(blocks, dtype=np.int64)

    def emit(at: np.ndarray) -> None:
        top = low[at]
        out[at, used[at]] = top >> np.uint64(48)
        used[at] += 1
        low[at] = top << _WORD

    for now in steps:
        begin, width = mix.interval(now)
        unit = span >> np.uint64(_FREQ_BITS + _MIX_BITS)
        low += unit * begin.view(np.uint64)
        span = unit * width.view(np.uint64)
        while len(at := _settle(low, span)):
            emit(at)
            span[at] <<= _WORD
        mix.learn(now)
    for _ in range(4):
        emit(np.arange(blocks))
    sums = [zlib.crc32(ids[i:i + block].astype("<u4").tobytes()) for i in range(0, n, block)]
    words = out[np.arange(out.shape[1]) < used[:, None]]
    index = np.column_stack([sums, used]).astype("<u4")
    return _HEADER.pack(n, block, len(known), len(table)) + table + index.tobytes() + words.tobytes()


def decode(coded: bytes) -> np.ndarray:
    """The ids that :func:`encode` was given; raises ``ValueError`` naming the first damaged block."""
    n, block, n_known, table_size = _HEADER.unpack_from(coded)
    if not n:
        return np.empty(0, dtype="<u4")
    start = _HEADER.size + table_size
    table = np.frombuffer(zlib.decompress(coded[_HEADER.size:start]), "<u4").astype(np.int64)
    known, freq = np.cumsum(table[:n_known]), table[n_known:]
    blocks = -(-n // block)
    index = np.frombuffer(coded, "<u4", 2 * blocks, start).reshape(blocks, 2)
    words = np.frombuffer(coded, "<u2", -1, start + 8 * blocks).astype(np.uint64)
    at_word = np.cumsum(index[:, 1], dtype=np.int64) - index[:, 1]
    words = np.concatenate([words, np.zeros(8, dtype=np.uint64)])
    code = np.zeros(blocks, dtype=np.uint64)
    for _ in range(4):
        code = code << _WORD | words[at_word]
        at_word += 1
    by_slot = np.repeat(np.arange(n_known), freq)
    mix = _Mix(blocks, freq)
    low, span = np.zeros(blocks, dtype=np.uint64), np.full(blocks, 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)
    steps = np.empty((block, blocks), dtype=np.int64)
    last = np.uint64((1 << (_FREQ_BITS + _MIX_BITS)) - 1)
    for k in range(block):
        unit = span >> np.uint64(_FREQ_BITS + _MIX_BITS)
        points = np.minimum((code - low) // unit, last).view(np.int64)
        now = steps[k] = mix.ids_at(points, by_slot)
        begin, width = mix.interval(now)
        low += unit * begin.view(np.uint64)
        span = unit * width.view(np.uint64)
        while len(at := _settle(low, span)):
            low[at] <<= _WORD
            span[at] <<= _WORD
            code[at] = code[at] << _WORD | words[np.minimum(at_word[at], len(words) - 1)]
            at_word[at] += 1
        mix.learn(now)
    ids = known[steps.T.reshape(-1)[:n]].astype("<u4")
    for i in range(blocks):
        if zlib.crc32(ids[i * block:(i + 1) * block].tobytes()) != index[i, 0]:
            raise ValueError(f"block {i} of {blocks} is damaged")
    return ids
