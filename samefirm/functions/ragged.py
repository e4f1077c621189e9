"""Ragged arrays: variable-length rows, such as each text's tokens, stored in flat NumPy arrays."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Table rows gathered per batch, sized to fit in the CPU cache.
_ROWS_PER_BATCH = 2048


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    positions = np.repeat(starts - (lengths.cumsum() - lengths), lengths)
    positions += np.arange(len(positions))
    return positions


def sum_runs(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments of ``values`` with the given lengths. Empty segments sum to 0."""
    sums = np.zeros(len(lengths))
    non_empty = lengths > 0
    sums[non_empty] = np.add.reduceat(values, (lengths.cumsum() - lengths)[non_empty])
    return sums


def positions_in_runs(groups: np.ndarray) -> np.ndarray:
    """Return each entry's zero-based position within its group. ``groups`` must be sorted."""
    return np.arange(len(groups)) - groups.searchsorted(groups)


def batch_slices(sizes: np.ndarray, size_limit: int) -> list[slice]:
    """Return consecutive batches, each totaling under ``size_limit`` excluding its last entry."""
    starts = np.flatnonzero(np.diff((sizes.cumsum() - sizes) // size_limit, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


class Ragged(NamedTuple):
    """An array of variable-length rows, where row ``n`` is ``items[offsets[n]:offsets[n + 1]]``."""

    offsets: np.ndarray
    items: np.ndarray

    @classmethod
    def from_rows(cls, row_ids: np.ndarray, items: np.ndarray, n_rows: int) -> "Ragged":
        """Build from items and their row indices. The items must already be sorted by row."""
        return cls(
            row_ids.searchsorted(np.arange(n_rows + 1, dtype=row_ids.dtype)), items
        )

    @classmethod
    def from_lengths(cls, lengths: np.ndarray, items: np.ndarray) -> "Ragged":
        """Build from row lengths and the flattened items."""
        return cls(np.concatenate([[0], lengths.cumsum()]), items)

    @property
    def n_rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row_of_item(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_rows), self.lengths)

    def locate(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated item positions of ``rows``, and the length of each row."""
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        return spans(starts, lengths), lengths

    def part(self, rows: slice) -> "Ragged":
        """Return a contiguous slice of rows."""
        offsets = self.offsets[rows.start : rows.stop + 1]
        return Ragged(offsets - offsets[0], self.items[offsets[0] : offsets[-1]])

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        positions, lengths = self.locate(rows)
        return Ragged.from_lengths(lengths, self.items[positions])

    def spelled_out(self, lookup: "Ragged") -> "Ragged":
        """Replace each item with the ``lookup`` row it indexes, flattening within each row."""
        expanded = lookup.take(self.items)
        return Ragged(expanded.offsets[self.offsets], expanded.items)

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow array with one list per row."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.items)

    def without(self, item: int) -> "Ragged":
        """Return a copy with every occurrence of ``item`` removed."""
        positions = np.flatnonzero(self.items != item)
        return Ragged(positions.searchsorted(self.offsets), self.items[positions])


class RowSums:
    """Sums the table rows referenced by each row of a ragged index.

    Rows of equal length are batched together, so the output is sorted by length: the sum for row
    ``n`` is at ``place[n]``. Likewise, table row ``n`` is expected at ``table_positions[n]``.
    If given, ``tiebreaker`` orders rows of equal length.
    """

    def __init__(
        self,
        index: Ragged,
        table_positions: np.ndarray,
        tiebreaker: np.ndarray | None = None,
        batch_size: int = _ROWS_PER_BATCH,
    ):
        order = np.lexsort(
            [index.lengths] if tiebreaker is None else [tiebreaker, index.lengths]
        )
        self.place = np.empty_like(order)
        self.place[order] = np.arange(len(order))
        self._steps = []
        length_groups = np.unique(
            index.lengths[order], return_index=True, return_counts=True
        )
        for length, first_row, n_rows in zip(*length_groups):
            rows_per_batch = max(1, batch_size // max(1, length))
            for start in range(first_row, first_row + n_rows, rows_per_batch):
                batch = slice(start, min(start + rows_per_batch, first_row + n_rows))
                indices = index.items[
                    index.offsets[order[batch]] + np.arange(length)[:, None]
                ]
                self._steps.append((batch, table_positions[indices]))

    def __call__(self, table: np.ndarray) -> np.ndarray:
        sums = np.empty((len(self.place), table.shape[1]), table.dtype)
        buffer_rows = max((indices.size for _, indices in self._steps), default=0)
        return self.into(
            sums, table, np.empty((buffer_rows, table.shape[1]), table.dtype)
        )

    def into(
        self, sums: np.ndarray, table: np.ndarray, buffer: np.ndarray
    ) -> np.ndarray:
        """Write results to the first rows of ``sums``. ``buffer`` must fit one batch of rows."""
        for batch, indices in self._steps:
            rows = buffer[: indices.size].reshape(*indices.shape, table.shape[1])
            out = sums[batch]
            # Indices are always in range; "clip" avoids the extra copy of NumPy's default mode.
            table.take(indices, axis=0, out=rows, mode="clip")
            np.add.reduce(rows, 0, table.dtype, out, initial=None if len(rows) else 0)
        return sums
