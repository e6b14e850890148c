"""Arrow batches in slices of bounded size, for functions that hold several numbers for each byte of text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def slices(batches: Iterator[pa.RecordBatch], column: int, size: int) -> Iterator[pa.RecordBatch]:
    """The rows in order, in runs whose values in ``column`` take about ``size`` bytes.

    A larger value is never cut; it ends its run.
    """
    for batch in batches:
        start, seen = 0, 0
        for i in range(len(batch)):
            value = batch.column(column)[i]
            if value.is_valid:
                seen += len(value) * 4 if pa.types.is_list(value.type) else value.as_buffer().size
            if seen >= size:
                yield batch.slice(start, i + 1 - start)
                start, seen = i + 1, 0
        if start < len(batch):
            yield batch.slice(start)


def runs(batches: Iterator[pa.RecordBatch], key: int) -> Iterator[pa.Table]:
    """One table for each run of equal values in column ``key``; runs may cross batches."""
    parts: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(key).to_numpy(zero_copy_only=False)
        edges = np.flatnonzero(values[1:] != values[:-1]) + 1
        for start, end in zip([0, *edges.tolist()], [*edges.tolist(), len(values)]):
            if start == end:
                continue
            if parts and parts[-1].column(key)[0] != batch.column(key)[start]:
                yield pa.Table.from_batches(parts)
                parts = []
            parts.append(batch.slice(start, end - start))
    if parts:
        yield pa.Table.from_batches(parts)
