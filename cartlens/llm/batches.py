"""Vectorized text processing within a task, using flat NumPy and Arrow arrays of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Token IDs are packed into binary values as little-endian uint32.
ID_TYPE = np.dtype("<u4")

# Fixed per-row overhead, so that a slice of empty strings is also bounded.
_ROW_OVERHEAD_BYTES = 64


def slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield contiguous row slices totalling at most ``max_size``. An oversized row gets its own slice."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slices_by_bytes(values: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Yield contiguous slices of about ``slice_bytes`` over a string or binary array, keeping values whole."""
    return slices_by_size(
        pc.binary_length(values).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        slice_bytes,
    )


def apply_in_slices(
    function: Callable[[pa.Array], pa.Array],
    values: Column,
    result_type: str,
    slice_bytes: int,
) -> Column:
    """Apply an array function to a string or binary column, about ``slice_bytes`` at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slices_by_bytes(batch, slice_bytes):
                yield function(batch[row_slice])
        # Spark reuses the Python worker, and Arrow's pool would otherwise retain the memory this task freed.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(apply, result_type)(values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert contiguous segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of contiguous segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray | slice]:
    """Return uint64 hashes in ascending order, along with the indexer that sorts them.

    Packing each index into the hash's low bits and sorting the values directly is several times faster
    than ``argsort``. A stable sort then corrects the few hashes that differ only in the overwritten bits.
    """
    if _is_sorted(hashes):
        return hashes, slice(None)
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = hashes & ~index_mask
    order |= np.arange(len(hashes), dtype=np.uint32)
    order.sort()
    order &= index_mask
    order = order.view(np.int64)
    hashes = hashes.take(order)
    correction = (
        slice(None) if _is_sorted(hashes) else np.argsort(hashes, kind="stable")
    )
    return hashes[correction], order[correction]


def _is_sorted(values: np.ndarray) -> bool:
    return bool((values[:-1] <= values[1:]).all())


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the segments of ``values`` delimited by ``offsets``."""
    buffers = [
        None,
        pa.array(offsets * values.itemsize, pa.int32()).buffers()[1],
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_binary_runs(parts: pa.Array, counts: np.ndarray) -> pa.Array:
    """Concatenate consecutive binary values in groups whose sizes are given by ``counts``."""
    data, offsets = flatten_bytes(parts)
    return to_binary_array(data, offsets[lengths_to_offsets(counts)])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning all words in order and the word count of each text."""
    parts = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.greater(pc.binary_length(parts.values), 0)
    word_offsets = lengths_to_offsets(is_nonempty.to_numpy(zero_copy_only=False))
    return parts.values.filter(is_nonempty), np.diff(
        word_offsets[parts.offsets.to_numpy()]
    )
