"""Canonical Huffman codes of limited length for token ids.

Encoding and decoding are vectorised. A bit stream carries the bit offset of
every LANE-th id, so decoding advances all lanes side by side, each step one
lookup in a table of 2**limit entries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LANE = 256
"""Ids between two stored bit offsets."""


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Optimal code length of each symbol, at most `limit` bits (package-merge).

    Symbols with count 0 get length 0, that is no code. A single used symbol
    gets one bit.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols do not fit codes of {limit} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    packages, is_leaf = np.empty(0), []
    for _ in range(limit):
        merged = np.concatenate([leaves, packages])
        rank = np.argsort(merged, kind="stable")
        is_leaf.append(rank < len(leaves))
        merged = merged[rank]
        pairs = len(merged) // 2 * 2
        packages = merged[:pairs:2] + merged[1:pairs:2]
    taken, depth = 2 * len(leaves) - 2, np.zeros(len(leaves), np.uint8)
    for level in reversed(is_leaf):
        chosen = int(level[:taken].sum())
        depth[:chosen] += 1
        taken = 2 * (taken - chosen)
    lengths[order] = depth
    return lengths


@dataclass(frozen=True)
class Codebook:
    """Codes and decoding table, both implied by the lengths alone."""

    lengths: np.ndarray
    codes: np.ndarray
    limit: int
    symbols: np.ndarray
    """Symbol that each `limit`-bit window begins with."""

    @classmethod
    def of(cls, lengths: np.ndarray) -> Codebook:
        limit = max(1, int(lengths.max(initial=0)))
        used = np.flatnonzero(lengths)
        order = used[np.argsort(lengths[used], kind="stable")]
        width = np.left_shift(1, limit - lengths[order].astype(np.int64))
        first = np.cumsum(width) - width
        codes = np.zeros(len(lengths), np.uint64)
        codes[order] = first >> (limit - lengths[order].astype(np.int64))
        table = np.zeros(1 << limit, np.uint32)
        table[: int(width.sum())] = np.repeat(order, width)
        return cls(lengths, codes, limit, table)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bit stream, and the bit offset of every LANE-th id."""
        if not len(ids):
            return b"", np.empty(0, np.uint32)
        sizes = self.lengths[ids].astype(np.int64)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        word = starts >> 5
        shifted = self.codes[ids] << (64 - (starts & 31) - sizes).astype(np.uint64)
        groups = np.flatnonzero(np.diff(word, prepend=-1))
        filled = np.bitwise_or.reduceat(shifted, groups)
        out = np.zeros((int(ends[-1]) >> 5) + 2, np.uint32)
        out[word[groups]] |= (filled >> np.uint64(32)).astype(np.uint32)
        out[word[groups] + 1] |= filled.astype(np.uint32)
        return out.astype(">u4").tobytes()[: (int(ends[-1]) + 7) // 8], starts[::LANE].astype(np.uint32)

    def decode(self, bits: bytes, offsets: np.ndarray, count: int) -> np.ndarray:
        """The `count` ids of a stream made by `encode`."""
        if not count:
            return np.empty(0, np.uint32)
        data = np.frombuffer(bits + bytes(LANE * self.limit // 8 + 8), np.uint8).astype(np.uint32)
        windows = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        at, out = offsets.astype(np.int64), np.empty((min(LANE, count), len(offsets)), np.uint32)
        mask = np.uint32((1 << self.limit) - 1)
        for step in out:
            window = windows[at >> 3] >> (32 - self.limit - (at & 7)).astype(np.uint32) & mask
            step[:] = self.symbols[window]
            at += self.lengths[step]
        return out.T.reshape(-1)[:count]
