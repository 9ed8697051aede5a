"""Directly addressable codes: token ids stored so that any one of them can be read
without decoding its neighbours.

An id is cut into 8-bit chunks. Level 0 holds the lowest chunk of every id, level 1 the
next chunk of those ids that have one, and so on. A bit for each chunk says whether the
id continues on the next level, and a directory counts the continued ids before every
512th bit, so the place of an id's next chunk takes one count over at most 512 bits.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_BLOCK = 512


class Level(NamedTuple):
    chunks: bytes   # one byte for each id that reaches this level
    more: bytes     # a bit for each chunk: the id has another chunk; empty if none has
    before: bytes   # unsigned 32-bit counts of set bits before each block of 512


def encode(ids: np.ndarray) -> list[Level]:
    """The levels of ``ids`` (unsigned 32-bit integers); none for no ids."""
    levels = []
    while len(ids):
        rest = ids >> 8
        more = rest > 0
        bits, before = b"", b""
        if more.any():
            padded = np.zeros(-(-len(ids) // _BLOCK) * _BLOCK, bool)
            padded[:len(ids)] = more
            counts = padded.reshape(-1, _BLOCK).sum(axis=1)
            bits = np.packbits(padded, bitorder="little").tobytes()
            before = (np.cumsum(counts) - counts).astype("<u4").tobytes()
        levels.append(Level((ids & 255).astype(np.uint8).tobytes(), bits, before))
        ids = rest[more]
    return levels


def decode(levels: list[Level]) -> np.ndarray:
    """All ids of ``levels`` in order."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        own = np.frombuffer(level.chunks, np.uint8).astype(np.uint32)
        if level.more:
            bits = np.unpackbits(np.frombuffer(level.more, np.uint8), count=len(own), bitorder="little")
            own[bits.view(bool)] |= ids << 8
        ids = own
    return ids


def lookup(levels: list[Level], positions: np.ndarray) -> np.ndarray:
    """The ids at ``positions``, touching one chunk a level for each of them."""
    ids = np.zeros(len(positions), np.uint32)
    at, live = np.asarray(positions, np.int64), np.arange(len(positions))
    for depth, level in enumerate(levels):
        ids[live] |= np.frombuffer(level.chunks, np.uint8)[at].astype(np.uint32) << (8 * depth)
        if not level.more:
            break
        words = np.frombuffer(level.more, "<u8")
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        goes_on = (words[word] >> bit & 1).astype(bool)
        live, at, word, bit = live[goes_on], at[goes_on], word[goes_on], bit[goes_on]
        block = at // _BLOCK
        whole = np.bitwise_count(words.reshape(-1, 8)[block]).astype(np.int64)
        whole[np.arange(8) >= (word & 7)[:, None]] = 0
        part = np.bitwise_count(words[word] & ((np.uint64(1) << bit) - np.uint64(1))).astype(np.int64)
        at = np.frombuffer(level.before, "<u4")[block].astype(np.int64) + whole.sum(axis=1) + part
    return ids
