"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices whose total size, excluding the last item, is within `limit`."""
    slice_ids = sizes_to_offsets(sizes)[:-1] // limit
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(sizes)]
    return (slice(start, end) for start, end in pairwise(boundaries))


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open ranges and return the sorted starts and ends."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_range_start], max_ends[np.roll(is_range_start, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that spreads 64-bit integers evenly over the unsigned range."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31


def sort_with_order(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative 64-bit integers and return the sorted values and their original indices.

    NumPy's sort is several times faster than argsort, so each index is packed into the low bits of its value
    before sorting. Values too wide to leave room for the index are sorted in two passes.
    """
    index_bits = len(values).bit_length()
    value_bits = 63 - index_bits
    if values.max(initial=0) >> value_bits:
        _, order = sort_with_order(values & (1 << value_bits) - 1)
        values = values[order]
        _, high_bits_order = sort_with_order(values >> value_bits)
        return values[high_bits_order], order[high_bits_order]
    packed = values << index_bits
    packed |= np.arange(len(values))
    packed.sort()
    order = packed & (1 << index_bits) - 1
    packed >>= index_bits
    return packed, order


def invert_permutation(order: np.ndarray) -> np.ndarray:
    """Return the inverse permutation, which maps each item to its position in `order`."""
    inverse = np.empty(len(order), np.int32)
    inverse[order] = np.arange(len(order), dtype=np.int32)
    return inverse


def find_in_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return the index of each value in an ascending array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def take_or_default(
    values: np.ndarray, indices: np.ndarray, default: float
) -> np.ndarray:
    """Return the values at `indices`, using `default` where the index is -1."""
    result = values[indices] if len(values) else np.empty(len(indices), values.dtype)
    result[indices < 0] = default
    return result


def factorize(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode `values` and return the codes and the distinct values in order of first appearance."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Group consecutive values into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` so that all rows with the same key are in one batch."""
    pending = []
    for batch in batches:
        if batch.num_rows:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = pc.index(batch[key], batch[key][-1]).as_py()
            pending = [batch.slice(last_group_start)]
            if last_group_start:
                yield batch.slice(0, last_group_start)
    yield from pending
