"""Word shingles of whole texts as sorted arrays of 64-bit hashes, computed for many texts at a time.

Words are runs of bytes outside space and 0x09-0x0D after lower-casing A-Z.
A text's set holds its distinct shingles of ``width`` consecutive words; a text
with fewer words has its whole word sequence as the only one, and a text
without words has the empty set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from lakeloom.llm.textbytes import SMALL_BLOCK, padded_blocks

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
AS_IS = np.arange(256, dtype=np.uint8)
BY_SPACE = np.ones(256, dtype=np.int8)  # 0 separates words; a change of class ends one, too
BY_SPACE[[32, 9, 10, 11, 12, 13]] = 0
_PIECE = 1 << 17  # bytes hashed at a time
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, extended as longer blocks come."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            size = max(n, 2 * len(self.up))
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))


_POWERS = _Powers()


def word_hashes(
    data: np.ndarray, classes: np.ndarray = BY_SPACE, folded: np.ndarray = LOWER
) -> tuple[np.ndarray, np.ndarray]:
    """Start offsets and 64-bit hashes of the runs of bytes of one class other than 0."""
    kinds = classes[data]
    edge = np.concatenate(([0], np.flatnonzero(kinds[1:] != kinds[:-1]) + 1, [len(data)]))
    word = kinds[edge[:-1]] > 0 if len(data) else np.zeros(1, dtype=bool)
    start, end = edge[:-1][word], edge[1:][word]
    hashes = np.empty(len(start), dtype=np.uint64)
    first = 0
    while first < len(start):
        # A hash doesn't depend on where its word stands, so a long text is hashed piece by piece.
        origin = int(start[first])
        last = max(first + 1, int(np.searchsorted(end, origin + _PIECE, side="right")))
        piece = data[origin : int(end[last - 1])]
        _POWERS.reach(len(piece) + 1)
        total = np.zeros(len(piece) + 1, dtype=np.uint64)
        np.multiply(_BYTE_VALUES[folded[piece]], _POWERS.up[: len(piece)], out=total[1:])
        np.cumsum(total, out=total)
        low, high = start[first:last] - origin, end[first:last] - origin
        hashes[first:last] = mix((total[high] - total[low]) * _POWERS.down[low])
        first = last
    return start, hashes


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's set as a sorted array of distinct unsigned 64-bit hashes."""
    for data, _, ends in padded_blocks(texts, 1, SMALL_BLOCK):
        start, words = word_hashes(data)
        rolled = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
        for i in range(width):
            rolled = mix(rolled + words[i : i + len(rolled)])
        low = 0
        for high in np.searchsorted(start, ends).tolist():
            if high - low >= width:
                yield np.unique(rolled[low : high - width + 1])
            elif high > low:
                value = np.full(1, high - low, dtype=np.uint64)
                for word in words[low:high]:
                    value = mix(value + word)
                yield value
            else:
                yield np.zeros(0, dtype=np.uint64)
            low = high
