"""Executor-side helpers for processing Arrow batches in blocks of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_BASE = 0x9E3779B97F4A7C15
# Fixed per-row overhead, so that empty texts also count towards the block size.
_ROW_SIZE = 64


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch],
    size_fn: Callable[[pa.RecordBatch], pa.Array],
    limit: int,
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks whose total size exceeds ``limit`` by less than one row."""
    for batch in batches:
        sizes = size_fn(batch).to_numpy().astype(np.int64) + _ROW_SIZE
        starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // limit)
        for start, stop in zip(starts, [*starts[1:], len(sizes)]):
            yield batch.slice(start, stop - start)
    # Workers are reused across tasks, and Arrow would otherwise retain the largest block's memory.
    pa.default_memory_pool().release_unused()


def split_text_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int = 2**22, name: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks with about ``block_bytes`` of text in column ``name``."""
    return split_batches_by_size(
        batches, lambda batch: pc.binary_length(batch[name]), block_bytes
    )


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def unpack_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the offsets of a list array."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def build_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets. Inverse of ``unpack_list_array``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate each group of lists delimited by ``offsets`` into a single list."""
    values, value_offsets = unpack_list_array(lists)
    return build_list_array(values, value_offsets[offsets])


def unpack_binary_array(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the item offsets of a string or binary array."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each ``width``-symbol window in log(width) passes."""
    if len(symbols) < width:
        return np.empty(0, np.uint64)
    symbol_hashes = symbols.astype(np.uint64) * np.uint64(_HASH_BASE)
    hashes, span = symbol_hashes, 1
    for bit in bin(width)[3:]:
        combined = hashes[:-span] * np.uint64(pow(_HASH_BASE, span, 2**64))
        combined += hashes[span:]
        hashes, span = combined, 2 * span
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_BASE) + symbol_hashes[span:]
            span = span + 1
    return hashes
