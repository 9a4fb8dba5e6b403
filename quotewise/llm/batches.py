"""Arrow batches of texts in pieces of bounded size, and sums over the bytes or words of each text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def text_slices(texts: pa.Array, most_bytes: int) -> Iterator[pa.Array]:
    """Consecutive slices of at most so many bytes, or of one longer text; nulls become empty texts."""
    texts = texts.fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most_bytes, "right")))
        yield texts.slice(start, stop - start)
        start = stop


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after the other, and where each text starts; the last entry is the end."""
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    starts = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return held[starts[0]:starts[-1]], starts - starts[0]


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of the values between each start and the next one; 0 where nothing lies between them."""
    total = np.zeros(len(starts) - 1, np.float64 if values.dtype.kind == "f" else np.int64)
    held = np.flatnonzero(starts[1:] > starts[:-1])
    if len(held):
        total[held] = np.add.reduceat(values, starts[held], dtype=total.dtype)
    return total
