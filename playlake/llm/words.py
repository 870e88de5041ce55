"""Hashes of the words of a text, computed with numpy inside tasks."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
from pyspark import cloudpickle

# Workers run these functions: ship them by value, so workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICE = 1 << 22
SPACES = b" \t\n\x0b\x0c\r"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_IS_SPACE = np.isin(np.arange(256), list(SPACES))
_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _slices(data: bytes) -> Iterator[bytes]:
    """The text in pieces of a few megabytes, cut at spaces."""
    at = 0
    while at < len(data):
        end = at + SLICE
        while end < len(data) and not _IS_SPACE[data[end]]:
            end += 1
        yield data[at:end]
        at = end


def span_hashes(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    firsts = np.cumsum(sizes) - sizes
    places = np.arange(firsts[-1] + sizes[-1]) - np.repeat(firsts, sizes)
    powers = np.cumprod(np.full(sizes.max(), _BASE, dtype=np.uint64))
    letters = codes[places + np.repeat(starts, sizes)]
    return mix(np.add.reduceat(_BYTE[letters] * powers[places], firsts))


def _hashes(data: bytes) -> np.ndarray:
    codes = np.frombuffer(data, dtype=np.uint8)
    turns = np.diff(_IS_SPACE[codes].view(np.int8), prepend=1, append=1)
    starts, ends = np.flatnonzero(turns == -1), np.flatnonzero(turns == 1)
    return span_hashes(codes, starts, ends - starts)


def word_hashes(data: bytes) -> np.ndarray:
    """A 64-bit hash of each word of UTF-8 text, in order; words lie between ASCII white space."""
    parts = [_hashes(piece) for piece in _slices(data)]
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = words[:count].copy()
    for i in range(1, size):
        total = total * _BASE + words[i : i + count]
    return mix(total)


def labelled(hashes: np.ndarray) -> np.ndarray:
    """The hashes with their occurrence number mixed in, so that no two of a text are equal."""
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
    if new.all():
        return hashes
    firsts = np.flatnonzero(new)
    nth = np.arange(len(hashes)) - np.repeat(firsts, np.diff(np.append(firsts, len(hashes))))
    out = hashes.copy()
    again = nth > 0
    out[order[again]] = mix(ordered[again] + nth[again].astype(np.uint64) * _BASE)
    return out
