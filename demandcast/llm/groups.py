"""Streaming over groups of rows that a sort has brought together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Yield the rows of each run of equal ``keys`` as one table; holds one group at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        change = np.zeros(n, bool)
        for key in keys:
            column = batch.column(key)
            change[1:] |= pc.not_equal(column.slice(1), column.slice(0, n - 1)).to_numpy(zero_copy_only=False)
        head = tuple(batch.column(k)[0].as_py() for k in keys)
        change[0] = last is not None and head != last
        begin = 0
        for cut in np.flatnonzero(change).tolist():
            if cut > begin:
                held.append(batch.slice(begin, cut - begin))
            yield pa.Table.from_batches(held)
            held, begin = [], cut
        held.append(batch.slice(begin))
        last = tuple(batch.column(k)[n - 1].as_py() for k in keys)
    if held:
        yield pa.Table.from_batches(held)
