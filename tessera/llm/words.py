"""Word and shingle hashes of whole texts, computed on byte arrays.

Words are runs of bytes other than space and \\x09-\\x0D.  A word's hash is a
polynomial over its bytes, read off prefix sums, so one pass over the text
hashes all of its words.
"""

from __future__ import annotations

import re

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: White space and ASCII punctuation, for jobs that compare words without what is attached to them.
PUNCTUATION = _SPACE.copy()
PUNCTUATION[[c for c in range(33, 127) if not chr(c).isalnum()]] = True
_GAP = re.compile(rb"[\x20\x09-\x0D]")
#: Bytes hashed at a time; longer texts are cut between words.
_PIECE = 1 << 20


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base = base
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = 1 << (n - 1).bit_length()
            self.up = self._grow(self.base, size)
            self.down = self._grow(pow(self.base, -1, 1 << 64), size)
        return self.up[:n], self.down[:n]

    @staticmethod
    def _grow(base: int, size: int) -> np.ndarray:
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps)


_bytes, _words = _Powers(_BASE), _Powers(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_piece(data: bytes, breaks: np.ndarray, letters: int | None) -> np.ndarray:
    codes = np.frombuffer(data, dtype=np.uint8)
    edges = np.flatnonzero(np.diff(~breaks[codes], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if letters:
        ends = np.minimum(ends, starts + letters)
    up, down = _bytes(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum((codes + np.uint64(1)) * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: bytes, breaks: np.ndarray = _SPACE, letters: int | None = None) -> np.ndarray:
    """One 64-bit hash for each word of ``data``, in order; of its first ``letters`` bytes if that is given."""
    pieces, at = [], 0
    while at < len(data):
        gap = _GAP.search(data, at + _PIECE)
        end = gap.start() if gap else len(data)
        pieces.append(_hash_piece(data[at:end], breaks, letters))
        at = end
    return np.concatenate(pieces) if pieces else np.zeros(0, dtype=np.uint64)


def span_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the word sequences ``words[start:end]``; equal sequences hash alike wherever they stand."""
    up, down = _words(len(words) + 1)
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words; a shorter text is one run, an empty one has none."""
    if not len(words):
        return words
    starts = np.arange(max(1, len(words) - size + 1))
    return span_hashes(words, starts, np.minimum(starts + size, len(words)))
