"""Helpers for vectorized processing of Arrow columns as flat NumPy buffers."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use tens of bytes of memory per byte of text.
WORKING_BYTES = 1 << 20

_ROW_OVERHEAD_BYTES = 256


def build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each of `byte_values`."""
    mask = np.zeros(256, bool)
    mask[list(byte_values)] = True
    return mask


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from `data`, split at the given element `offsets`."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array from `values`, split at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def split_and_dictionary_encode(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts before each byte flagged in `split_mask` and dictionary-encode the parts.

    Returns the dictionary of distinct parts, the dictionary index of each part, and each text's
    offset into those indices.
    """
    is_start = np.append(split_mask, True)
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    parts = to_binary_array(data, starts).dictionary_encode()
    return parts.dictionary, parts.indices.to_numpy(), np.searchsorted(starts, offsets)


def lookup_indices(table: pa.Array, values: pa.Array) -> np.ndarray:
    """Return the index of each of the distinct `values` in a much larger `table` (-1 if absent)."""
    indices = np.full(len(values) + 1, -1)
    indices[pc.index_in(table, values).fill_null(len(values)).to_numpy()] = np.arange(
        len(table)
    )
    return indices[:-1]


def join_parts(parts: pa.Array, indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary `parts` selected by `indices` into one value per `offsets` range."""
    data, part_offsets = flatten_bytes(parts.take(indices))
    return to_binary_array(data, part_offsets[offsets])


def iter_row_slices(
    texts: pa.Array, target_bytes: int = WORKING_BYTES
) -> Iterator[slice]:
    """Yield slices of whole rows, each covering about `target_bytes` of text.

    Releases unused Arrow memory after the last slice; the pool would otherwise never return it.
    """
    row_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    starts = np.flatnonzero(np.diff(row_offsets // target_bytes, prepend=-1)).tolist()
    yield from (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))
    pa.default_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = WORKING_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each has about `target_bytes` in its `text` column."""
    for batch in batches:
        for row_slice in iter_row_slices(batch["text"], target_bytes):
            yield batch[row_slice]


def batch_rows(
    rows: Iterable[dict],
    size_fn: Callable[[dict], int],
    schema: pa.Schema | None = None,
) -> Iterator[pa.RecordBatch]:
    """Group variable-size rows into record batches of a few megabytes."""
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += size_fn(row) + _ROW_OVERHEAD_BYTES
        if buffered_bytes >= 4 * WORKING_BYTES:
            yield pa.RecordBatch.from_pylist(buffered_rows, schema)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.RecordBatch.from_pylist(buffered_rows, schema)
