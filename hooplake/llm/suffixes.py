"""Executor-side steps of suffix array deduplication: sample suffixes, verify candidates and remove duplicates.

A *substring* here is any window of `min_length` bytes in a text. Each substring selects the suffix that starts at
its *minimizer*, the `depth`-byte sequence with the lowest hash. The minimizer depends only on the substring's
bytes, so identical substrings select suffixes with the same prefix. The substrings that select a given suffix
start at consecutive offsets, and together form its *span*.
"""

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from hooplake.llm.arrays import (
    factorize,
    to_list_array,
    merge_ranges,
    sizes_to_offsets,
    owners,
    slice_by_size,
    concat_ranges,
    rebatch_by_key,
)
from hooplake.llm.text import (
    byte_lengths,
    iter_chunks,
    slice_ranges,
    flatten,
    iter_full_chunks,
    to_binary_array,
)

SHARED_DIGESTS_SCHEMA = "digest binary, first int, last int"
PARTITIONED_STRINGS_SCHEMA = "part bigint, strings array<struct<string: binary, digest: binary, first: int, last: int>>"

_STRINGS_PER_BATCH = 1 << 16
_STRINGS_PER_SHUFFLE_BATCH = 1 << 19
_DIGEST_BYTES = 16
_TEXT_BYTES_PER_SAMPLE = 16 << 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def sample_suffixes(
    batches: Iterator[pa.RecordBatch], min_length: int, depth: int
) -> Iterator[pa.RecordBatch]:
    """Sample suffixes from keyed texts, yielding the key columns plus `start`, `length`, `lead`, `prefix` and `tied`.

    A suffix starts `lead` bytes into its span and begins with `prefix`. Duplicates are resolved map-side where
    possible, which limits the shuffle size for periodic text and very common passages:

    * Suffixes that share a prefix are all marked `tied`, and only the first keeps its `prefix`.
    * Nearby identical spans are all emitted with a null `lead`, and only the first also yields a suffix.
    """
    for chunk in iter_full_chunks(batches, _TEXT_BYTES_PER_SAMPLE):
        data, offsets = flatten(chunk["text"], b"\0")
        spans = [np.empty((3, 0), np.int64)]
        duplicate_ranges = [np.empty((2, 0), np.int64)]
        for block_start in range(0, len(data) - min_length, _STRINGS_PER_BATCH):
            block_spans = _spans(data, offsets, block_start, min_length, depth)
            is_first, is_duplicate = _flag_duplicates(
                pa.array(
                    slice_ranges(data, block_spans[0], block_spans[1]), pa.binary()
                )
            )
            spans.append(block_spans[:, is_first])
            duplicate_ranges.append(
                np.stack(merge_ranges(*block_spans[:2, is_duplicate]))
            )

        starts, ends, suffix_starts = np.hstack(spans)
        prefixes = pa.array(
            slice_ranges(data, suffix_starts, suffix_starts + depth), pa.binary()
        )
        is_first, is_tied = _flag_duplicates(prefixes)
        keys = chunk.drop_columns("text")
        suffix_offsets = pa.array(suffix_starts - starts, pa.int32())
        yield _build_suffix_batch(
            keys,
            offsets,
            starts,
            ends,
            suffix_offsets,
            pc.if_else(is_first, prefixes, None),
            is_tied,
        )
        starts, ends = np.hstack(duplicate_ranges)
        nulls = pa.nulls(len(starts))
        yield _build_suffix_batch(
            keys,
            offsets,
            starts,
            ends,
            nulls.cast(pa.int32()),
            nulls.cast(pa.binary()),
            starts < ends,
        )


def compare_spans(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Find the `first` and `last` offset of the duplicate substrings in each span.

    Spans must be distinct and sorted by `prefix`. The suffixes in each prefix group are sorted by their first
    `min_length` bytes, and adjacent ones are compared.
    """
    for batch in rebatch_by_key(batches, "prefix"):
        group_ids, _ = factorize(batch["prefix"])
        substring_counts = byte_lengths(batch["span"]) - min_length + 1
        group_starts = sizes_to_offsets(np.bincount(group_ids))
        for group_slice in slice_by_size(
            np.add.reduceat(substring_counts, group_starts[:-1]),
            _STRINGS_PER_BATCH // 8,
        ):
            row_slice = slice(
                group_starts[group_slice.start], group_starts[group_slice.stop]
            )
            data, offsets = flatten(batch["span"][row_slice])
            starts = concat_ranges(offsets[:-1], substring_counts[row_slice])
            windows = sliding_window_view(np.frombuffer(data, np.uint8), min_length)
            substrings = windows[starts].view(f"S{min_length}").ravel()
            order = np.argsort(substrings)
            substrings = substrings[order]
            equals_next = np.append(substrings[:-1] == substrings[1:], False)
            duplicate_starts = np.sort(
                starts[order[equals_next | np.roll(equals_next, 1)]]
            )
            bounds = np.searchsorted(duplicate_starts, offsets)
            matched_rows = np.flatnonzero(np.diff(bounds))
            yield pa.record_batch(
                {
                    "digest": batch["digest"][row_slice].take(matched_rows),
                    "first": pa.array(
                        duplicate_starts[bounds[matched_rows]] - offsets[matched_rows],
                        pa.int32(),
                    ),
                    "last": pa.array(
                        duplicate_starts[bounds[matched_rows + 1] - 1]
                        - offsets[matched_rows],
                        pa.int32(),
                    ),
                }
            )


def deal_strings(
    batches: Iterator[pa.RecordBatch], min_length: int, parts: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition the distinct substrings of spans by 128-bit digest, yielding one row per partition.

    Duplicates within a batch are resolved map-side and shuffled as one entry per span with a null `string`, so
    even the most frequent substring is sent to its partition only once per batch.
    """
    for batch in batches:
        substring_counts = byte_lengths(batch["span"]) - min_length + 1
        for row_slice in slice_by_size(substring_counts, _STRINGS_PER_SHUFFLE_BATCH):
            data, offsets = flatten(batch["span"][row_slice])
            starts = concat_ranges(offsets[:-1], substring_counts[row_slice])
            relative_starts = concat_ranges(0, substring_counts[row_slice]).astype(
                np.int32
            )
            digest_buffer = b"".join(
                map(_digest, slice_ranges(data, starts, starts + min_length))
            )
            substring_digests = to_binary_array(
                digest_buffer, np.arange(len(starts) + 1) * _DIGEST_BYTES
            )
            locations = pa.table(
                {
                    "digest": batch["digest"][row_slice].take(
                        owners(substring_counts[row_slice])
                    ),
                    "first": relative_starts,
                    "last": relative_starts,
                }
            )
            is_first, is_duplicate = _flag_duplicates(substring_digests)

            known_duplicates = _aggregate_bounds(locations.filter(is_duplicate))
            candidates = locations.add_column(0, "string", substring_digests).filter(
                is_first
            )
            entries = pa.concat_tables(
                [candidates, known_duplicates], promote_options="default"
            ).to_struct_array()
            partition_ids = (
                np.append(
                    np.frombuffer(digest_buffer, "<i8")[::2][is_first],
                    np.arange(known_duplicates.num_rows),
                )
                % parts
            )
            nonempty_partitions, sizes = np.unique(partition_ids, return_counts=True)
            sorted_entries = entries.take(np.argsort(partition_ids)).combine_chunks()
            yield pa.record_batch(
                {
                    "part": nonempty_partitions,
                    "strings": to_list_array(sizes, sorted_entries),
                }
            )


def match_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find duplicates among partitioned substrings sorted by `part`, with the same output as `compare_spans`."""
    for batch in rebatch_by_key(batches, "part"):
        entries = pa.RecordBatch.from_struct_array(batch["strings"].flatten())
        known_duplicates = entries.filter(entries["string"].is_null())
        candidates = entries.filter(entries["string"].is_valid())
        new_duplicates = candidates.filter(_flag_duplicates(candidates["string"])[1])
        yield from _aggregate_bounds(
            pa.Table.from_batches([known_duplicates, new_duplicates])
        ).to_batches()


def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge overlapping `repeats` and remove them from `text`, yielding `doc_id`, `n_bytes`, `removed` and `kept`."""
    for chunk in iter_chunks(batches):
        data, offsets = flatten(chunk["text"], b"\0")
        duplicate_ranges = chunk["repeats"].flatten()
        base_offsets = offsets[
            owners(pc.fill_null(pc.list_value_length(chunk["repeats"]), 0).to_numpy())
        ]
        starts, ends = merge_ranges(
            duplicate_ranges.field("start").to_numpy() + base_offsets,
            duplicate_ranges.field("end").to_numpy() + base_offsets,
        )
        text_indices = np.searchsorted(offsets, starts, side="right") - 1

        keep_mask = np.ones(len(data), bool)
        keep_mask[offsets[1:] - 1] = False
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
            keep_mask[start:end] = False
        input_sizes = np.diff(offsets) - 1
        output_sizes = input_sizes - np.bincount(
            text_indices, ends - starts, chunk.num_rows
        ).astype(np.int64)
        removed_ranges = pa.record_batch(
            {
                "start": starts - offsets[text_indices],
                "end": ends - offsets[text_indices],
            }
        ).to_struct_array()
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": input_sizes,
                "removed": to_list_array(
                    np.bincount(text_indices, minlength=chunk.num_rows), removed_ranges
                ),
                "kept": to_binary_array(
                    np.frombuffer(data, np.uint8)[keep_mask],
                    sizes_to_offsets(output_sizes),
                ),
            }
        )


def _spans(
    data: bytes, offsets: np.ndarray, block_start: int, min_length: int, depth: int
) -> np.ndarray:
    """Return the start, end and suffix position of each span in a block, skipping substrings that cross texts."""
    block = np.frombuffer(data, np.uint8)[
        block_start : block_start + _STRINGS_PER_BATCH + min_length - 1
    ]
    hashes = _rolling_reduce(block.astype(np.uint32), depth, _mix_hashes).astype(
        np.uint64
    )
    minimizers = _rolling_reduce(
        hashes << 32 | np.arange(len(hashes), dtype=np.uint64),
        min_length - depth + 1,
        np.minimum,
    )
    suffix_starts = minimizers.astype(np.int32)

    terminators = offsets[1:] - 1 - block_start
    for terminator in terminators[
        (terminators >= 0) & (terminators < len(block))
    ].tolist():
        suffix_starts[max(terminator - min_length + 1, 0) : terminator + 1] = -1
    bounds = np.flatnonzero(
        np.diff(suffix_starts, prepend=np.int32(-2), append=np.int32(-2))
    )
    spans = np.stack(
        [bounds[:-1], bounds[1:] - 1 + min_length, suffix_starts[bounds[:-1]]]
    )
    return block_start + spans[:, spans[2] >= 0]


def _rolling_reduce(
    values: np.ndarray, window_size: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of `window_size` values with `combine`, doubling the window at each step."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size = current_size + step
    return values


def _mix_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left + 1) * _HASH_MULTIPLIER
    return (mixed ^ mixed >> 15) + right


def _flag_duplicates(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return boolean masks for first occurrences and for values that occur more than once."""
    codes, _ = factorize(values)
    return (
        np.diff(np.maximum.accumulate(codes), prepend=-1) > 0,
        np.bincount(codes)[codes] > 1,
    )


def _digest(string: bytes) -> bytes:
    return blake2b(string, digest_size=_DIGEST_BYTES).digest()


def _aggregate_bounds(locations: pa.Table) -> pa.Table:
    bounds = locations.group_by("digest", use_threads=False).aggregate(
        [("first", "min"), ("last", "max")]
    )
    return bounds.select(["digest", "first_min", "last_max"]).rename_columns(
        ["digest", "first", "last"]
    )


def _build_suffix_batch(
    keys: pa.RecordBatch,
    offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    suffix_offsets: pa.Array,
    prefixes: pa.Array,
    is_tied: np.ndarray,
) -> pa.RecordBatch:
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    location_columns = [
        pa.array(starts - offsets[text_indices], pa.int32()),
        pa.array(ends - starts, pa.int32()),
    ]
    names = [*keys.column_names, "start", "length", "lead", "prefix", "tied"]
    return pa.record_batch(
        [
            *keys.take(text_indices).columns,
            *location_columns,
            suffix_offsets,
            prefixes,
            pa.array(is_tied),
        ],
        names,
    )
