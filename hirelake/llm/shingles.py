"""64-bit hashes of words and word shingles, vectorised over Arrow text columns.

A word is a maximal run of bytes other than space and the control characters
TAB to CR; A-Z count as a-z. All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 16
"""Texts are hashed in blocks of about this size, so that the work arrays stay in the CPU cache."""

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> tuple[np.ndarray, np.ndarray]:
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += np.uint64(32)
    space = np.zeros(256, dtype=bool)
    space[[32, *range(9, 14)]] = True
    codes = mix((folded + np.uint64(1)) * _STEP)
    codes[space] = 0
    return codes, space


_CODES, IS_SPACE = _byte_codes()


def _powers(base: np.uint64, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, 2 * BLOCK_BYTES), _powers(_BASE_INVERSE, 2 * BLOCK_BYTES)


def _hash_block(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    up, down = _UP, _DOWN
    if len(data) > len(up):
        up, down = _powers(_BASE, len(data)), _powers(_BASE_INVERSE, len(data))
    space = IS_SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_CODES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64)), starts, ends


def hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end (exclusive) of every word of a UTF-8 byte array."""
    parts, at = [], 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while end < len(data):
            gap = np.flatnonzero(IS_SPACE[data[end : end + BLOCK_BYTES]])
            if len(gap):
                end += int(gap[0])
                break
            end = min(end + BLOCK_BYTES, len(data))
        hashes, starts, ends = _hash_block(data[at:end])
        parts.append((hashes, starts + at, ends + at))
        at = end
    if not parts:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*parts))


def hash_windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` words; a shorter sequence counts as one window, an empty one has none."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    out = words[:n].copy()
    for k in range(1, size):
        out = out * _STEP + words[k : k + n]
    return mix(out + np.uint64(size))


def text_bytes(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of a string column, without copying; a null gives none."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    values = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        yield values[a:b]


BATCH_BYTES = 1 << 21

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 32


def plain_bytes(data: np.ndarray) -> np.ndarray:
    """A copy of UTF-8 bytes with ASCII punctuation as spaces, so that words are runs of
    letters and digits, and accented Latin-1 capitals as small letters."""
    plain = _PLAIN[data]
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    second = plain[accented]
    plain[accented] = np.where((second >= 0x80) & (second <= 0x9E) & (second != 0x97), second + np.uint8(32), second)
    return plain


def batched_bytes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Several texts at a time, a line feed after each: the row of the first, their bytes,
    and where each starts (one more entry at the end)."""
    empty, gap = (pa.scalar(x, pa.large_string()) for x in ("", "\n"))
    column = pc.binary_join_element_wise(column.cast(pa.large_string()).fill_null(empty), empty, gap)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(ends, ends[row] + BATCH_BYTES, side="right")) - 1)
        yield row, np.frombuffer(data, np.uint8)[ends[row] : ends[last]], ends[row : last + 1] - ends[row]
        row = last


def batched_shingles(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the hash of each run of `size` words, repeats included; all words
    as one run if there are fewer, nothing without words."""
    for _, data, ends in batched_bytes(column):
        words, starts, _ = hash_words(data)
        cuts = np.searchsorted(starts, ends)
        windows = hash_windows(words, size) if len(words) >= size else words[:0]
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            yield windows[a : b - size + 1] if b - a >= size else hash_windows(words[a:b], size)
