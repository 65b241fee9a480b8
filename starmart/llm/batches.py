"""Cut columns of texts into lists of bounded size, so that a task's memory does not follow the batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 1 << 20


def text_lists(texts: pa.Array, limit: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Every text of ``texts`` in order, NULL as the empty text, in lists of about ``limit`` bytes.

    A single text longer than ``limit`` comes alone and whole.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield [text or "" for text in texts.slice(start, stop - start).to_pylist()]
        start = stop
