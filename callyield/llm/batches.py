"""Split Arrow batches by byte size to bound each task's memory usage."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 * 1024 * 1024


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose ``column`` exceeds ``limit`` bytes by at most one row."""
    for batch in batches:
        row_bytes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        slice_ids = (np.cumsum(row_bytes) - row_bytes) // limit
        _, starts, counts = np.unique(slice_ids, return_index=True, return_counts=True)
        for start, count in zip(starts, counts):
            yield batch.slice(start, count)
        # Spark keeps idle workers alive, and they would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()


def slice_texts(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Apply :func:`slice_batches` to a single array of texts."""
    return (
        part["text"]
        for part in slice_batches([pa.record_batch({"text": texts})], limit=limit)
    )
