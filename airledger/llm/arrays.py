"""NumPy helpers for ragged arrays: variable-length rows stored contiguously in a flat array."""

from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous one. The first is always true."""
    mask = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(run_start_mask(values))
    return starts, np.diff(starts, append=len(values))


def count_pairs(row_indices: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct pairs from two arrays of 31-bit integers, with their counts."""
    pairs = np.sort(row_indices.astype(np.int64) << 32 | ids)
    starts, counts = find_runs(pairs)
    return pairs[starts] >> 32, pairs[starts] & 0xFFFFFFFF, counts


def blocks(weights: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous slices that exceed ``limit`` by at most their last row's weight."""
    starts, _ = find_runs(lengths_to_offsets(weights)[:-1] // limit)
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    ]


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, row_indices: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans, which must be sorted by start.

    If ``row_indices`` is given, adjacent spans from different rows are not merged.
    """
    max_ends = np.maximum.accumulate(ends)
    is_new_span = np.ones(len(starts), dtype=bool)
    is_new_span[1:] = starts[1:] > max_ends[:-1]
    if row_indices is not None:
        is_new_span |= run_start_mask(row_indices)
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by the sorted, disjoint spans."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_span_list_array(
    starts: np.ndarray, ends: np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    """Build an Arrow list array of span structs with ``start`` and ``end`` fields."""
    return to_list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), lengths
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array containing each row's raw bytes."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, offsets, data])


def from_binary_array(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row lengths of an Arrow string or binary array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize
