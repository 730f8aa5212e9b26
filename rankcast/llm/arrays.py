"""Vectorized NumPy and Arrow helpers for processing batches of texts within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Texts are processed in chunks of this size so that intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 2**19
CHUNK_ROWS = 2**12

HASH_BASE = 0x9E3779B97F4A7C15
LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and position within the row for each element of a flattened ragged array."""
    row_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        row_indices,
        np.arange(len(row_indices)) - sizes_to_offsets(sizes)[row_indices],
    )


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def find(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `sorted_keys`, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(values.shape, -1)
    indices = np.minimum(sorted_keys.searchsorted(values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every input bit affects every output bit."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(HASH_BASE)
    return values ^ (values >> np.uint64(29))


def hash_ngrams(values: np.ndarray, ngram_size: int) -> np.ndarray:
    """Compute the polynomial hash of every n-gram by repeatedly doubling the window length."""
    hashes = unigram_hashes = values.astype(np.uint64) * np.uint64(HASH_BASE)
    span = 1
    for bit in f"{ngram_size:b}"[1:]:
        hashes = hashes[:-span] * np.uint64(pow(HASH_BASE, span, 2**64)) + hashes[span:]
        span *= 2
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(HASH_BASE) + unigram_hashes[span:]
            span += 1
    return hashes


def sliding_window_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the first hash with the smallest upper 32 bits in each sliding window.

    Selection depends only on window contents, so identical windows select the same element at any offset.
    """
    minima = (hashes & ~LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & LOW_32_BITS_MASK).view(np.int64)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. The texts must be non-null."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = (
        np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
        if len(binary)
        else np.zeros(1, np.int64)
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices between consecutive offsets, without copying `data`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: pa.Array | np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split the values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_chunk_slices(
    sizes: np.ndarray, target_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices that group rows of the given sizes into chunks of about `target_size`, never splitting a row."""
    starts, _ = find_runs(
        sizes_to_offsets(sizes)[:-1] // target_size, np.arange(len(sizes)) // CHUNK_ROWS
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches until each has about `target_rows` rows."""
    pending, row_count = [], 0
    for batch in batches:
        pending.append(batch)
        row_count += batch.num_rows
        if row_count >= target_rows:
            yield pa.concat_batches(pending)
            pending, row_count = [], 0
    if row_count:
        yield pa.concat_batches(pending)


def sort_and_split_batch(
    batch: pa.RecordBatch, key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Stably sort a batch by the numeric `key` and split it at key boundaries into about `target_rows` rows each."""
    keys = batch[key].to_numpy()
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.unique(keys.searchsorted(keys[::target_rows]))
    return (
        batch.take(order[start:end])
        for start, end in pairwise([*starts.tolist(), len(keys)])
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is already sorted by the numeric `key` so that no key spans two batches."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(keys.searchsorted(keys[-1]))
        if last_group_start or (pending and pending[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
