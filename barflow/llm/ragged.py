"""Ragged array helpers for use within a task: variable-length rows stored as one flat array plus offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the end index of the last run."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def stretches(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and stop of each maximal run of true ``mask`` values within a row."""
    bounds = np.union1d(run_bounds(mask), offsets)
    start = bounds[:-1][mask[bounds[:-1]]]
    stop = bounds[1:][mask[bounds[:-1]]]
    return np.searchsorted(offsets, start, "right") - 1, start, stop


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items with total size at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slices_by_text_size(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def release_memory() -> None:
    """Release unused memory to the OS. A reused Python worker would otherwise retain both allocators' peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``max_bytes`` of ``text``. An oversized row gets its own batch."""
    for batch in batches:
        for row_slice in slices_by_text_size(batch["text"], max_bytes):
            yield batch[row_slice]
        pa.default_memory_pool().release_unused()
    release_memory()


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unpack_binary_column(
    values: pa.Array | pa.ChunkedArray, dtype: np.dtype | str
) -> np.ndarray:
    """Decode all rows of a column built by ``pack_binary_column`` into one flat numeric array."""
    return np.frombuffer(flatten_bytes(values)[0], dtype)


def pack_binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of ``values`` into a binary column, with one row per pair of consecutive offsets."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, data]
    ).cast(pa.binary())


def substrings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Extract possibly overlapping substrings of ``data`` as a binary column."""
    parts = [
        data.take(concat_ranges(starts[chunk], sizes[chunk]))
        for chunk in slices_by_size(sizes, 1 << 16)
    ]
    return pack_binary_column(
        np.concatenate([data[:0], *parts]), lengths_to_offsets(sizes)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values uniformly using the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
