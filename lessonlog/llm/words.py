"""Words of many texts as arrays of 64-bit hashes.

A word is a run of bytes other than ASCII white space. Hashes come from
polynomials over bytes (for words) and over word hashes (for runs of words),
computed for a whole slice of texts at once with prefix sums, and are the same
in every process. Two different words share a hash with a chance of about
2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: A random value for each byte, and an odd base with its inverse modulo 2**64.
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)

#: Bytes hashed at once; a piece ends at white space.
PIECE = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, by doubling."""
    out = np.ones(max(n, 1), dtype=np.uint64)
    done = 1
    while done < n:
        step = min(done, n - done)
        out[done : done + step] = out[:step] * np.uint64(pow(base, done, 2**64))
        done += step
    return out


_UP, _DOWN = _powers(BASE, PIECE + 2), _powers(INVERSE, PIECE + 2)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    return (_UP, _DOWN) if n <= len(_UP) else (_powers(BASE, n), _powers(INVERSE, n))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of each value over all of its bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _pieces(data: np.ndarray) -> Iterator[np.ndarray]:
    """``data`` cut at white space into pieces of about ``PIECE`` bytes; a longer word stays whole."""
    begin = 0
    while begin < len(data):
        end = begin + PIECE
        if end < len(data):
            last = np.flatnonzero(IS_SPACE[data[begin:end]])
            if len(last) and last[-1]:
                end = begin + int(last[-1])
            else:
                later = np.flatnonzero(IS_SPACE[data[end:]])
                end = end + int(later[0]) if len(later) else len(data)
        yield data[begin:end]
        begin = end


class Words(NamedTuple):
    """Words of several texts: text ``i`` holds words ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def hashed_words(texts: list[str], lower: bool = False) -> Words:
    """Hash of every word of every text; ``lower`` treats A-Z as a-z."""
    encoded = [t.encode() for t in texts]
    data = np.frombuffer(b"\n" + b"\n".join(encoded) + b"\n", dtype=np.uint8)
    starts = np.cumsum([1] + [len(t) + 1 for t in encoded])
    if lower:
        data = LOWER[data]
    hashes, begins, at = [], [], 0
    for piece in _pieces(data):
        space = np.concatenate(([True], IS_SPACE[piece], [True]))
        edges = np.flatnonzero(space[1:] != space[:-1])
        first, last = edges[::2], edges[1::2]
        up, down = _tables(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[piece] * up[: len(piece)], out=sums[1:])
        hashes.append(mixed((sums[last] - sums[first]) * down[first]))
        begins.append(first + at)
        at += len(piece)
    where = np.concatenate(begins)
    return Words(np.concatenate(hashes), np.searchsorted(where, starts))


def runs(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of every ``k`` consecutive hashes, ``len(hashes) - k + 1`` of them (none if fewer)."""
    n = len(hashes)
    if n < k:
        return np.zeros(0, dtype=np.uint64)
    up, down = _tables(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(hashes * up[:n], out=sums[1:])
    return mixed((sums[k:] - sums[:-k]) * down[: n - k + 1] + np.uint64(k))


def runs_inside(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every run of ``k`` words that lies within one text."""
    found = runs(words.hashes, k)
    end = np.repeat(words.offsets[1:], words.counts())[: len(found)]
    inside = np.flatnonzero(np.arange(len(found)) + k <= end)
    return inside, found[inside]
