"""Texts of Arrow batches as flat byte buffers, for numpy passes inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts handled at once, in bytes; numpy's intermediate arrays take several times as much.
CHUNK_BYTES = 1 << 20


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text",
                most_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts fill ``most_bytes``; a longer text comes alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            limit = (ends[start - 1] if start else 0) + most_bytes
            end = max(start + 1, int(np.searchsorted(ends, limit, "right")))
            yield batch.slice(start, end - start)
            start = end


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and each text's bounds in them; a null text is empty."""
    array = pc.fill_null(texts, "").cast(pa.large_binary())
    bounds = np.frombuffer(array.buffers()[1], np.int64)[array.offset:array.offset + len(array) + 1]
    if not len(array) or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(array) + 1, np.int64)
    return np.frombuffer(array.buffers()[2], np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def is_space(data: np.ndarray) -> np.ndarray:
    """ASCII white space: the space and the codes 9 to 13."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def run_bounds(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True, cut where one text meets the next."""
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = bounds[:-1] < bounds[1:]
    first, last = bounds[:-1][filled], bounds[1:][filled] - 1
    starts[first], ends[last] = inside[first], inside[last]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values in each interval between neighbouring bounds; 0 for an empty one."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]
