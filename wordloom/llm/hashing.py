"""Hashes of words and of runs of words, computed for many texts at once with numpy."""

from __future__ import annotations

import numpy as np

_RNG = np.random.default_rng(20240607)
CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER = CODES.copy()
LOWER[ord("A") : ord("Z") + 1] = CODES[ord("a") : ord("z") + 1]
SOLID = np.ones(256, dtype=bool)
SOLID[[32, *range(9, 14)]] = False
BASE = 0x9E3779B97F4A7C15
STEPS = _RNG.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every bit of a 64-bit number over all of them; one-to-one."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: list[str | None], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word, and where each text's words begin, with the end added.

    A word is hashed as a polynomial of its bytes, taken from running sums over all
    texts.  ``lower`` makes A-Z equal a-z.
    """
    data = [(t or "").encode("utf-8", "replace") for t in texts]
    raw = np.frombuffer(b" " + b" ".join(data) + b" ", dtype=np.uint8)
    solid = SOLID[raw]
    edges = np.flatnonzero(solid[1:] != solid[:-1]) + 1
    first, last = edges[::2], edges[1::2]
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum((LOWER if lower else CODES)[raw] * _powers(BASE, len(raw)), out=sums[1:])
    hashes = (sums[last] - sums[first]) * _powers(pow(BASE, -1, 2**64), len(raw))[first]
    begins = np.cumsum([1] + [len(d) + 1 for d in data])
    return mix(hashes), np.searchsorted(first, begins)


def runs(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``size`` words inside a text, and the index of its first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    total = np.zeros(n, dtype=np.uint64)
    for j in range(size):
        total += words[j : j + n] * STEPS[j]
    ends = np.repeat(bounds[1:], np.diff(bounds))[:n]
    at = np.flatnonzero(np.arange(n) + size <= ends)
    return mix(total[at]), at


def slices(texts: list[str | None], characters: int = 2_000_000):
    """Cuts a list of texts into (from, to) ranges of about so many characters."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= characters:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
