"""NumPy and Arrow utilities for vectorized text processing inside a task.

Lists are stored flattened: ``offsets`` holds the start index of each list, followed by the total length.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays use tens of bytes per byte of text, so a slice needs well under 100 MB.
SLICE_BYTES = 2 << 20


def balanced_ranges(sizes: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """Return contiguous index ranges of similar total size, as close to ``limit`` as element boundaries allow."""
    if not len(sizes):
        return []
    offsets = counts_to_offsets(sizes)
    num_ranges = max(1, round(offsets[-1] / limit))
    boundaries = (
        np.flatnonzero(np.diff(offsets[:-1] * num_ranges // (offsets[-1] + 1))) + 1
    )
    return list(pairwise([0, *boundaries.tolist(), len(sizes)]))


def iter_slices(
    columns: list[pa.Array], limit: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield similarly sized slices of the columns, measured by the first column's bytes or list elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(columns[0].type) else pc.binary_length
    )
    for start, end in balanced_ranges(
        length_fn(columns[0]).fill_null(0).to_numpy(), limit
    ):
        yield [column[start:end] for column in columns]


def sliced_udf(
    func: Callable[..., pa.Array], return_type: str, limit: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that splits its input columns with :func:`iter_slices` and applies ``func`` to each slice."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in iter_slices(batch.flatten(), limit):
                yield func(*columns)

    udf = F.arrow_udf(apply_to_slices, return_type)
    return lambda *columns: udf(F.struct(*columns))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lists(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the concatenated elements and offsets of a list array. Null lists are treated as empty."""
    return values.flatten(), counts_to_offsets(
        pc.list_value_length(values).fill_null(0).to_numpy()
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets. Inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def isin_bytes(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a mask of the bytes in ``data`` that occur in ``byte_set``."""
    lookup_table = bytes(value in byte_set for value in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``counts`` with a leading zero."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list of integers."""
    return np.diff(counts_to_offsets(values)[offsets])


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row of each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def duplicate_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that belong to a run of two or more."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def sort_into_groups(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return stable sort indices that group equal rows of 64-bit integers, and the resulting :func:`run_start_mask`.

    Sorting on a single key, with a hash in the high bits and the row index in the low bits, is several times
    faster than a multi-column sort. Only the few rows with hash collisions are then re-sorted by column values.
    """
    num_rows, keys = len(columns[0]), np.int64(0)
    for column in columns:
        keys = scramble(keys + column)
    index_mask = (1 << num_rows.bit_length()) - 1
    keys = np.sort((keys & ~index_mask) | np.arange(num_rows))
    order = keys & index_mask
    is_hash_run_start = run_start_mask(keys | index_mask)
    is_run_start = run_start_mask(*[column.take(order) for column in columns])
    if (is_collision := is_run_start != is_hash_run_start).any():
        group = np.cumsum(is_hash_run_start)
        collided = np.flatnonzero(np.isin(group, group[is_collision]))
        order[collided] = order[collided][
            np.lexsort(
                [*[column[order[collided]] for column in columns], group[collided]]
            )
        ]
        is_run_start = run_start_mask(*[column.take(order) for column in columns])
    return order, is_run_start


def merge_spans(
    owners: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge each owner's overlapping or adjacent spans. Starts and ends must both be ascending within an owner."""
    is_run_start = run_start_mask(owners)
    is_run_start[1:] |= starts[1:] > ends[:-1]
    return owners[is_run_start], starts[is_run_start], ends[np.roll(is_run_start, -1)]


def group_spans_by_owner(
    owners: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[pa.Array]:
    """Return the distinct owners and a list of merged spans for each."""
    owners, starts, ends = merge_spans(owners, starts, ends)
    group_starts = np.flatnonzero(run_start_mask(owners))
    return [
        pa.array(owners[group_starts]),
        to_list_array(
            to_struct_array(start=starts, end=ends),
            np.append(group_starts, len(owners)),
        ),
    ]


def remove_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove spans from the flattened bytes and rebuild the values. Spans must be sorted, disjoint and non-empty."""
    boundaries = np.concatenate(
        [[0], np.stack([starts, ends], axis=1).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    return to_binary_array(
        data[keep_mask],
        offsets - counts_to_offsets(ends - starts)[np.searchsorted(starts, offsets)],
    )


def scramble(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    bits = values.view(np.uint64) ^ (values.view(np.uint64) >> 30)
    bits *= np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> 27
    bits *= np.uint64(0x94D049BB133111EB)
    bits ^= bits >> 31
    return bits.view(np.int64)
