"""Hashes of the words of many texts at once, in array arithmetic.

A word is a run of bytes other than white space (space, tab, line ends), with
A-Z taken as a-z. Each gets a 64-bit polynomial hash from running sums over the
bytes, so no word is ever made into a string.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SIGNS = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)
_SIGNS[0x41:0x5B] = _SIGNS[0x61:0x7B]
PIECE = 1 << 18


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts (null: none) and the offsets where each begins and the last ends."""
    array = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(array.buffers()[1], np.int64)[array.offset: array.offset + len(array) + 1]
    data = array.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return whole[offsets[0]: offsets[-1]], offsets - offsets[0]


@lru_cache(maxsize=4)
def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first ``n`` powers of the base, or of its inverse, modulo 2**64."""
    out = np.full(n, pow(_BASE, -1, 1 << 64) if inverse else _BASE, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spreads every bit of the hashes over all 64."""
    h = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of the texts, in order, and each text's first word
    as an index into them (with their number at the end)."""
    data, offsets = text_bytes(texts)
    inside = np.ones(len(data) + 2, bool)
    inside[0] = inside[-1] = False
    inside[1:-1] = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (cut[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (cut[1:] | ~inside[2:])) + 1
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):  # in pieces, so that memory doesn't grow with a long text
        begin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, begin + PIECE, "right")))
        piece = data[begin: ends[last - 1]]
        size = max(PIECE, 1 << int(len(piece)).bit_length())
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_SIGNS[piece] * powers(size)[: len(piece)], out=sums[1:])
        a, b = starts[first:last] - begin, ends[first:last] - begin
        out[first:last] = (sums[b] - sums[a]) * powers(size, True)[a]
        first = last
    return mixed(out), np.searchsorted(starts, offsets)
