"""Arrow batches of long texts in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 300_000
MOST_TEXTS = 100_000


def slices(batches: Iterable[pa.RecordBatch], text: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in pieces of about ``most`` bytes of text, at least one row each.

    What a task holds then depends on the longest single text, not on the
    number of rows Spark puts in a batch. ``text`` is the text column's position.
    """
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        at, total = 0, np.cumsum(size, dtype=np.int64)
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + most, "right")))
            end = min(end, at + MOST_TEXTS)
            yield batch.slice(at, end - at)
            at = end
