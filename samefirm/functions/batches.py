"""Utilities for resizing and grouping Arrow batches within a task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bounds task memory: counting n-grams uses about 50 times the size of the input text.
BATCH_BYTES = 1_000_000


def to_single_batch(table: pa.Table) -> pa.RecordBatch:
    """Combine a table's chunks into a single record batch, even if the table is empty."""
    columns = [column.combine_chunks() for column in table.columns]
    return pa.record_batch(columns, table.column_names)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Coalesce small batches and split large ones to roughly ``target_bytes`` each."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        rows_per_chunk = max(1, len(batch) * target_bytes // max(1, batch.nbytes))
        for start in range(0, len(batch), rows_per_chunk):
            chunk = batch.slice(start, rows_per_chunk)
            if buffer and buffered_bytes + chunk.nbytes > target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(chunk)
            buffered_bytes += chunk.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def split_by(
    batch: pa.RecordBatch, key_columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per distinct key. ``key_columns`` must not contain nulls."""
    group_ids = np.zeros(len(batch), np.int64)
    for name in key_columns:
        encoded = batch[name].dictionary_encode()
        group_ids = group_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
    order = np.argsort(group_ids, kind="stable")
    for row_indices in np.split(order, np.flatnonzero(np.diff(group_ids[order])) + 1):
        yield batch.take(row_indices)


def group_consecutive_rows(
    batches: Iterable[pa.RecordBatch], key_columns: Sequence[str]
) -> Iterator[tuple[list, Iterator[pa.RecordBatch]]]:
    """Yield ``(key, batches)`` for each run of consecutive rows with the same key.

    ``key_columns`` must not contain nulls. Groups are not buffered, so advancing to the next group
    invalidates the previous one.
    """

    def split_at_key_changes() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            change_masks = [
                pc.not_equal(batch[name][1:], batch[name][:-1]) for name in key_columns
            ]
            key_changed = np.any(
                [mask.to_numpy(zero_copy_only=False) for mask in change_masks], axis=0
            )
            for start, end in pairwise(
                [0, *(1 + np.flatnonzero(key_changed)), len(batch)]
            ):
                yield batch[start:end]

    return groupby(
        split_at_key_changes(),
        lambda chunk: [chunk[name][0].as_py() for name in key_columns],
    )


def release_memory() -> None:
    """Release unused memory from Arrow's memory pool to the operating system.

    The allocator otherwise retains it, even while the worker is idle or running lighter tasks.
    """
    pa.default_memory_pool().release_unused()
