"""Sets of hashed word shingles, computed for many texts at once."""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.default_rng(20240501)
#: A number for each byte; in _BYTES, A-Z equal a-z.
EXACT_BYTES = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_BYTES = EXACT_BYTES.copy()
_BYTES[65:91] = _BYTES[97:123]
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_PLACES = _RANDOM.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


class SpanHashes:
    """Hashes of any spans of a byte string, each in constant time."""

    def __init__(self, data: np.ndarray, byte_numbers: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(byte_numbers[data] * _powers(_BASE, len(data)), out=self.sums[1:])
        self.back = _powers(_INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word; ``data`` begins and ends with a blank."""
    blank = _BLANK[data]
    edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    return starts, SpanHashes(data, _BYTES)(starts, ends)


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """The distinct shingles of ``width`` words of each text, as sorted 64-bit hashes.

    Words lie between ASCII white space; A-Z equal a-z. A text of fewer words is one shingle; one without
    words has none.
    """
    raw = [(t or "").encode() for t in texts]
    starts, words = _word_hashes(np.frombuffer(b" " + b" ".join(raw) + b" ", np.uint8))
    ends = np.searchsorted(starts, np.cumsum([len(r) + 1 for r in raw]))
    grams = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for i in range(width):
        grams += words[i:len(grams) + i] * _PLACES[i]
    grams = mixed(grams)
    out, begin = [], 0
    for end in ends.tolist():
        if end - begin >= width:
            out.append(np.unique(grams[begin:end - width + 1]))
        elif end > begin:
            out.append(mixed(np.sum(words[begin:end] * _PLACES[:end - begin], keepdims=True, dtype=np.uint64) + np.uint64(end - begin)))
        else:
            out.append(np.zeros(0, np.uint64))
        begin = end
    return out
