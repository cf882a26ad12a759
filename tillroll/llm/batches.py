"""Arrow helpers for operators that work on texts in Python."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that a task works on at a time.  A longer text makes a slice of its own.
SLICE_BYTES = 1_000_000


def slices(batches: Iterable[pa.RecordBatch], text_column: str,
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``size`` bytes of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(text_column))[1][1:].astype(np.int64)
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else ends[0] * 0
            last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(first, last - first)
            first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the bounds of its rows in them; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64 if wide else np.int32,
                           column.offset + len(column) + 1)[column.offset:]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def texts(column: pa.Array) -> list[str]:
    """The rows of a string column; null is empty."""
    return column.fill_null("").to_pylist()


def arrow_map(function: Callable[[pa.RecordBatch], pa.RecordBatch | None], text_column: str,
              size: int = SLICE_BYTES) -> Callable:
    """A ``mapInArrow`` function that applies ``function`` to bounded slices."""
    def mapped(batches):
        for part in slices(batches, text_column, size):
            out = function(part)
            if out is not None and out.num_rows:
                yield out
    return mapped
