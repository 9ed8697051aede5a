"""Hashes of words, computed for a whole text at once."""

from __future__ import annotations

import functools

import numpy as np

ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


@functools.cache
def _byte_values(fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes are white space, and a random number for each byte."""
    codes = np.arange(256)
    lower = np.where((codes >= 65) & (codes <= 90), codes + 32, codes) if fold_case else codes
    return (codes == 32) | ((codes >= 9) & (codes <= 13)), np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)[lower]


class _Powers:
    """Powers of an odd number and of its inverse, modulo 2**64, as far as texts have needed."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            inverse = np.uint64(pow(int(ODD[0]), -1, 1 << 64))
            self.up, self.down = (np.cumprod(np.append(np.uint64(1), np.full(max(2 * n, 1 << 16), f)), dtype=np.uint64)
                                  for f in (ODD[0], inverse))
        return self.up, self.down


_powers = _Powers()


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes with their bits spread."""
    x = (x ^ (x >> np.uint64(32))) * ODD[1]
    return x ^ (x >> np.uint64(29))


def word_hashes(text: bytes, fold_case: bool = False) -> np.ndarray:
    """A 64-bit hash of every word of an UTF-8 text, in order. Words are separated by ASCII white
    space. With ``fold_case``, A-Z count as a-z."""
    data = np.frombuffer(text, np.uint8)
    space, values = _byte_values(fold_case)
    gap = np.concatenate([[True], space[data], [True]])
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    begin, end = edges[::2], edges[1::2]
    if not len(begin):
        return np.zeros(0, np.uint64)
    # A word's bytes, each times a power by its place, are a difference of running sums; the
    # inverse power then makes the place of the word not matter.
    up, down = _powers(len(data))
    total = np.append(np.uint64(0), np.cumsum(values[data] * up[:len(data)], dtype=np.uint64))
    return mixed((total[end] - total[begin]) * down[begin])


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` words in a row."""
    found = np.full(max(0, len(words) - length + 1), length, np.uint64)
    for i in range(length if len(found) else 0):
        found = found * ODD[2] + words[i:len(words) - length + 1 + i]
    return mixed(found)


def text_hash(words: np.ndarray) -> np.uint64:
    """A hash of all ``words`` in their order."""
    placed = words * _powers(len(words))[0][:len(words)]
    return mixed(placed.sum(dtype=np.uint64, keepdims=True) + np.uint64(len(words)))[0]
