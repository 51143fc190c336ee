"""Whole texts of an Arrow batch as one byte array, so that numpy can work on many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 4 << 20
SMALL_BLOCK = 1 << 19  # for work that holds many numbers for each byte
SPACE = 32


def padded_blocks(texts: pa.Array, pad: int, size: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of texts as (bytes, starts, ends), with ``pad`` spaces put before each text.

    A block holds up to ``size`` bytes of whole texts, or one text if that is longer.
    NULL counts as an empty text.
    """
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        lengths = np.diff(offsets[first : last + 1])
        ends = np.cumsum(lengths + pad)
        starts = ends - lengths
        out = np.full(int(ends[-1]), SPACE, dtype=np.uint8)
        keep = np.ones(len(out), dtype=bool)
        keep[(starts[:, None] - np.arange(1, pad + 1)).ravel()] = False
        out[keep] = data[offsets[first] : offsets[last]]
        yield out, starts, ends
        first = last


def segment_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of values[start:end] for each pair of bounds, along the first axis; 0 for empty ranges."""
    out = np.zeros((len(starts), *values.shape[1:]), dtype=np.float64)
    full = np.flatnonzero(ends > starts)
    if len(full):
        cuts = np.stack((starts[full], ends[full]), axis=1).ravel()
        closed = np.concatenate((values, np.zeros((1, *values.shape[1:]), values.dtype)))
        out[full] = np.add.reduceat(closed, cuts, axis=0, dtype=np.float64)[::2]
    return out
