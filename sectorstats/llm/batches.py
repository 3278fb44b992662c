"""Helpers for processing Arrow batches inside Spark tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Batches default to at most 64 MB, and each task holds several copies, all outside the executor's heap.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20)}


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches until each is at most ``max_bytes`` or has a single row. Empty batches are dropped."""
    for batch in batches:
        if batch.nbytes > max_bytes and len(batch) > 1:
            yield from split_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]], max_bytes
            )
        elif len(batch):
            yield batch


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string array's bytes and the value offsets. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_run_bounds(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) indices of each run of consecutive equal rows."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    (boundaries,) = is_boundary.nonzero()
    return boundaries[:-1], boundaries[1:]
