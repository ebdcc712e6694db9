"""Canonical Huffman codes of limited length for token ids.

A stream of codes carries the bit at which every ``STRIDE``-th id begins, so all these
stretches are decoded side by side, one id of each per step, by looking up the next bits.
"""

from __future__ import annotations

import numpy as np

STRIDE = 256
MAX_BITS = 20


def code_lengths(counts: np.ndarray, limit: int = MAX_BITS) -> np.ndarray:
    """Bits of each id's code, none over ``limit``, with the least total; 0 for unused ids.

    Packages and merges: each of ``limit`` levels pairs up the level below and sorts the
    pairs in among the ids by weight; an id's length is how many levels' lightest items it is in.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} ids have no codes of up to {limit} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights, pairs, levels = counts[order].astype(np.int64), np.zeros(0, np.int64), []
    for _ in range(limit):
        items = np.concatenate([weights, pairs])
        rank = np.argsort(items, kind="stable")
        levels.append(rank < len(order))
        items = items[rank]
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(1)
    taken = 2 * len(order) - 2
    for is_id in reversed(levels):
        ids = int(is_id[:taken].sum())
        lengths[order[:ids]] += 1
        taken = 2 * (taken - ids)
    return lengths


class HuffmanCode:
    """Codes in order of length, then id, so that the lengths alone say what they are."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = np.asarray(lengths, np.int64)
        self.width = max(1, int(self.lengths.max(initial=0)))
        used = np.flatnonzero(self.lengths)
        ranked = used[np.lexsort((used, self.lengths[used]))]
        room = 1 << (self.width - self.lengths[ranked])  # entries of the table that a code fills
        self.codes = np.zeros(len(self.lengths), np.int64)
        self.codes[ranked] = (np.cumsum(room) - room) >> (self.width - self.lengths[ranked])
        self.table = np.zeros(1 << self.width, np.int64)
        self.table[: int(room.sum())] = np.repeat(ranked, room)

    def __reduce__(self):
        return HuffmanCode, (self.lengths,)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The codes, most significant bit first, and the bit at which every stretch begins."""
        sizes = self.lengths[ids]
        begins = np.cumsum(sizes) - sizes
        words = begins >> 5
        # A code lies in one or two words of 32 bits. Codes share no bit, so sums join them,
        # and a double holds such sums exactly.
        placed = self.codes[ids] << (64 - sizes - (begins & 31))
        n = int(words[-1]) + 2 if len(ids) else 0
        high = np.bincount(words, (placed >> 32) & 0xFFFFFFFF, n)
        low = np.bincount(words + 1, placed & 0xFFFFFFFF, n)
        return (high + low).astype(">u4").tobytes(), begins[::STRIDE]

    def decode(self, data: bytes, begins: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` ids of a stream."""
        stretches = len(begins)
        ids = np.zeros((STRIDE, stretches), np.int64)
        raw = np.frombuffer(data + bytes(8), np.uint8).astype(np.int64)
        at = begins.astype(np.int64)
        last = 8 * len(data)
        for step in ids:
            byte = np.minimum(at, last) >> 3
            window = (raw[byte] << 24) | (raw[byte + 1] << 16) | (raw[byte + 2] << 8) | raw[byte + 3]
            step[:] = self.table[(window >> (32 - self.width - (at & 7))) & ((1 << self.width) - 1)]
            at = at + self.lengths[step]
        return ids.T.ravel()[:count]
