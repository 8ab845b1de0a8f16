"""Helpers for processing Arrow text batches in size-bounded slices inside executor tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their ``len(texts) + 1`` boundary offsets."""
    _, offsets_buffer, data_buffer = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a binary array of zero-copy slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slices_by_size(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes`` each. An oversized text gets its own slice."""
    offsets, start = flatten_to_bytes(texts)[1], 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`slices_by_size` to its ``text`` column."""
    for batch in batches:
        for row_slice in slices_by_size(batch["text"], max_bytes):
            yield batch[row_slice]
