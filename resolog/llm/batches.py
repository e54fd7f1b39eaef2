"""Arrow-batch helpers shared by the operators that run Python inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 4 << 20


def text_slices(batches: Iterable[pa.RecordBatch], text_col: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``limit`` bytes of text, or one longer row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[text_col]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def extended_schema(schema: StructType, added: list[StructField]) -> StructType:
    """``schema`` followed by ``added``; an input column of the same name gives way."""
    names = {f.name.lower() for f in added}
    return StructType([f for f in schema.fields if f.name.lower() not in names] + added)


def extended_batch(batch: pa.RecordBatch, added: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch with the ``added`` columns at its end, as ``extended_schema`` orders them."""
    names = {n.lower() for n in added}
    kept = {n: batch.column(i) for i, n in enumerate(batch.schema.names) if n.lower() not in names}
    return pa.RecordBatch.from_pydict(kept | added)
