"""NumPy helpers for ragged arrays, stored as a flat array of values with ``offsets`` marking the segment boundaries."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to offsets, so that segment ``i`` spans ``offsets[i]:offsets[i + 1]``."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment. Empty segments sum to zero."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[offsets])


def sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    """Sort each segment in place."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()


def find_run_starts(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the indices where a segment starts or the value differs from the previous one."""
    is_run_start = np.ones(len(values) + 1, bool)
    is_run_start[1:-1] = values[1:] != values[:-1]
    is_run_start[offsets] = True
    return np.flatnonzero(is_run_start[:-1])


def unique_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of each segment and their offsets. Reorders ``values`` in place."""
    sort_segments(values, offsets)
    unique_indices = find_run_starts(values, offsets)
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def lookup_indices(values: np.ndarray, lookup_table: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in ``lookup_table``, or -1 if it is not found."""
    return (
        pc.index_in(pa.array(values), value_set=pa.array(lookup_table))
        .fill_null(-1)
        .to_numpy()
    )


def arrow_to_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of an Arrow string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each element holds the raw bytes of one segment."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(
    values: np.ndarray | pa.Array,
    offsets: np.ndarray,
    is_null: np.ndarray | None = None,
) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    mask = None if is_null is None else pa.array(is_null)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=mask)
