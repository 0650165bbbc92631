"""Vectorised hashes of the words of a text and of runs of words."""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
SLICE_BYTES = 1 << 21


def mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of a text in bytes, and where each starts; only spaces separate words.

    A word's hash is the difference of two running sums of byte times a power
    of ``BASE``, divided by the power at its start.
    """
    starts, hashes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while at < len(text):
        end = text.find(b" ", at + SLICE_BYTES)
        part = np.frombuffer(text, np.uint8, (len(text) if end < 0 else end) - at, at)
        edges = np.flatnonzero(np.diff(part != 32, prepend=False, append=False))
        first, last = edges[::2], edges[1::2]
        powers = np.full(len(part), BASE)
        powers[:1] = 1
        powers = np.cumprod(powers)
        sums = np.append(np.uint64(0), np.cumsum(powers * part))
        inverse = np.full(len(part), np.uint64(pow(int(BASE), -1, 1 << 64)))
        inverse[:1] = 1
        hashes.append(mixed((sums[last] - sums[first]) * np.cumprod(inverse)[first]))
        starts.append(first + at)
        at += len(part)
    return np.concatenate(hashes), np.concatenate(starts)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive words."""
    out = np.full(max(0, len(words) - size + 1), size, np.uint64)
    for i in range(size):
        out = mixed(out * BASE + words[i : i + len(out)])
    return out
