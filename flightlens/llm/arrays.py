"""Helpers for ragged NumPy arrays, stored as flat values plus row offsets (``bounds``)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row along the last axis. Empty rows sum to zero."""
    is_non_empty = np.diff(bounds) > 0
    sums = np.zeros((*values.shape[:-1], len(is_non_empty)), values.dtype)
    sums[..., is_non_empty] = np.add.reduceat(
        values, bounds[:-1][is_non_empty], axis=-1
    )
    return sums


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def is_in(values: np.ndarray, test_values: np.ndarray) -> np.ndarray:
    """Test membership like ``np.isin``, with less overhead on short arrays.

    ``test_values`` must not be empty.
    """
    test_values = np.sort(test_values)
    return test_values.take(test_values.searchsorted(values), mode="clip") == values


def build_slot_lookup(selected_ids: np.ndarray, bits: int) -> np.ndarray:
    """Map each integer below ``2 ** bits`` to its index in ``selected_ids``, or -1 if absent."""
    slots = np.full(1 << bits, -1, np.int32)
    slots[selected_ids] = np.arange(len(selected_ids))
    return slots


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def to_list_array(
    values: np.ndarray | pa.Array, bounds: np.ndarray, null_mask: pa.Array | None = None
) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(
        pa.array(bounds, pa.int32()), values, mask=null_mask
    )


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of a numeric Arrow list array, treating null lists as empty."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    sizes = list_array.value_lengths().fill_null(0).to_numpy()
    return list_array.flatten().to_numpy(zero_copy_only=False), sizes_to_bounds(sizes)


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    SCHEMA = "columns array<int>, values array<float>"

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, n_rows: int, bits: int
    ) -> SparseRows:
        """Build a count matrix from (row, column) pairs. Columns must be below ``2 ** bits``."""
        dtype = np.uint32 if (n_rows + 1) << bits < 1 << 32 else np.uint64
        keys = rows.astype(dtype) << dtype(bits) | columns.astype(dtype)
        keys.sort()
        run_bounds = find_run_bounds(keys)
        keys = keys[run_bounds[:-1]]
        bounds = np.searchsorted(
            keys, np.arange(n_rows + 1, dtype=dtype) << dtype(bits)
        )
        columns = (keys & dtype((1 << bits) - 1)).astype(np.int32)
        return cls(columns, np.diff(run_bounds).astype(np.float32), bounds)

    @classmethod
    def from_arrow(cls, table: pa.Table | pa.RecordBatch) -> SparseRows:
        return cls(
            from_list_array(table["columns"])[0], *from_list_array(table["values"])
        )

    def to_arrow(self) -> list[pa.Array]:
        return [
            to_list_array(self.columns, self.bounds),
            to_list_array(self.values, self.bounds),
        ]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __add__(self, other: SparseRows) -> SparseRows:
        keys = [
            bounds_to_row_indices(mat.bounds) << 32 | mat.columns
            for mat in (self, other)
        ]
        keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        values = np.bincount(inverse, np.concatenate([self.values, other.values]))
        bounds = np.searchsorted(keys, np.arange(len(self) + 1) << 32)
        return SparseRows(keys.astype(np.int32), values.astype(np.float32), bounds)

    def take(self, rows: np.ndarray) -> SparseRows:
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        indices = concat_ranges(self.bounds[rows], sizes)
        return SparseRows(
            self.columns[indices], self.values[indices], sizes_to_bounds(sizes)
        )

    def renumbered(self, column_map: np.ndarray) -> SparseRows:
        """Remap column indices with ``column_map``, dropping those mapped to a negative index."""
        columns = column_map.take(self.columns)
        valid = np.flatnonzero(columns >= 0)
        return SparseRows(
            columns[valid], self.values[valid], np.searchsorted(valid, self.bounds)
        )

    def with_values(self, values: np.ndarray) -> SparseRows:
        return SparseRows(
            self.columns, values.astype(np.float32, copy=False), self.bounds
        )

    def spread(self, row_values: np.ndarray) -> np.ndarray:
        """Repeat each row's value once per stored entry in that row."""
        return np.repeat(row_values, np.diff(self.bounds))

    def normalised(self) -> SparseRows:
        """Return the matrix with each row scaled to unit L2 norm."""
        norms = np.sqrt(row_sums(self.values**2, self.bounds))
        return self.with_values(self.values / self.spread(norms))

    def dot(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one entry per column."""
        return row_sums(vector.take(self.columns) * self.values, self.bounds)

    def transposed_dot(self, vector: np.ndarray, n_cols: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one entry per row."""
        return np.bincount(
            self.columns, self.spread(vector) * self.values, n_cols
        ).astype(float)
