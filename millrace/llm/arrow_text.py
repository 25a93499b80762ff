"""Helpers for Arrow functions over texts: slices of bounded size, plain Python values."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of about ``max_bytes`` of ``column`` each.

    A slice has at least one row, so a text over the limit is alone in its
    slice.  Empty batches give nothing.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        begin = 0
        while begin < batch.num_rows:
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(begin, end - begin)
            begin = end


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column's texts, null as empty."""
    return [text or "" for text in batch.column(column).to_pylist()]


def with_columns(batch: pa.RecordBatch, drop: str, **columns: pa.Array) -> pa.RecordBatch:
    """``batch`` without ``drop`` and with new columns at the end."""
    kept = {name: batch.column(name) for name in batch.schema.names if name != drop}
    return pa.RecordBatch.from_pydict(kept | columns)
