"""Harmonic packing of tokenized documents into training sequences (Lee and Lee, 1985).

With capacity C, size class k covers lengths in (C / (k + 1), C / k], and each of its sequences holds exactly
k segments. This needs no search or knowledge of other segments, so each task packs its partition in one
streaming pass without a shuffle. A task holds at most one open sequence per size class.

Standard harmonic packing pads a segment to C / k, which can waste up to half a sequence. Here, a segment that
would waste more than `max_slack` tokens is split to fill a slot of the next class exactly, and the remainder
becomes a new segment. At the end of a partition, the segments of all open sequences are packed together.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooplake.llm.arrays import to_list_array, sizes_to_offsets
from hooplake.llm.storage import configure_arrow_batch_size
from hooplake.llm.text import iter_chunks
from hooplake.llm.tokens import Encoder, Vocabulary

ID_BYTES = 4

_SEGMENT_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEGMENTS_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: bigint' for name in _SEGMENT_FIELDS)}>>"
)
_SEQUENCES_SCHEMA = (
    f"sequence_id bigint, n_tokens bigint, ids binary, pieces {_SEGMENTS_SCHEMA}"
)
_TEXT_BYTES_PER_BATCH = 2 << 20
_TOKENS_PER_BATCH = 1 << 19


class Segment(NamedTuple):
    """A contiguous span of one document's token ids, stored as little-endian 32-bit integers."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


def pack_sequences(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 4096,
    max_slack: int = 16,
) -> DataFrame:
    """Tokenize documents, append the EOS token to each, and pack every token into exactly one sequence.

    Returns one row per sequence: a unique `sequence_id`, `n_tokens` excluding padding, `ids` as little-endian
    uint32 values, and its segments in `pieces`. Each segment has its `doc_id`, its `start` in the document, its
    `length`, the document's `doc_tokens`, and its `offset` in the sequence. `ids` is padded to `capacity` unless
    its length is a power of two. Null or empty text yields only the EOS token. Input rows are not deduplicated.

    If `max_slack` equals `capacity`, only documents longer than a sequence are split. The assignment of segments
    to sequences depends on input partitioning, so materialize the result before reading it more than once.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError(
            "capacity must be positive, and max_slack must not be negative"
        )
    configure_arrow_batch_size(documents.sparkSession)
    encoder = documents.sparkSession.sparkContext.broadcast(Encoder(vocabulary))
    pack = partial(
        _pack_partition, encoder=encoder, capacity=capacity, max_slack=max_slack
    )
    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        pack, _SEQUENCES_SCHEMA
    )


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Explode `pack_sequences` output into one row per segment, with its `sequence_id` and its slice of `ids`."""
    segments = sequences.select("sequence_id", "ids", F.inline("pieces"))
    first_byte = (F.col("offset") * ID_BYTES + 1).cast("int")
    num_bytes = (F.col("length") * ID_BYTES).cast("int")
    return segments.withColumn("ids", F.substring("ids", first_byte, num_bytes))


def split_segment_lengths(
    num_tokens: int, capacity: int, max_slack: int
) -> Iterator[int]:
    """Yield a document's segment lengths, each at most `max_slack` tokens below the slot size of its class."""
    while num_tokens:
        size_class = capacity // num_tokens
        fits = size_class > 0 and capacity // size_class - num_tokens <= max_slack
        length = num_tokens if fits else capacity // (size_class + 1)
        yield length
        num_tokens -= length


def bin_pack_segments(
    segments: Iterable[Segment], capacity: int
) -> Iterator[list[Segment]]:
    """Pack segments of size class k in groups of k, then pack the remainder using first-fit decreasing."""
    open_bins = defaultdict(list)
    for segment in segments:
        size_class = capacity // segment.length
        open_bins[size_class].append(segment)
        if len(open_bins[size_class]) == size_class:
            yield open_bins.pop(size_class)

    remaining = sorted(
        chain.from_iterable(open_bins.values()), key=lambda segment: -segment.length
    )
    while remaining:
        sequence = []
        free_capacity = capacity
        overflow = []
        for segment in remaining:
            if segment.length <= free_capacity:
                sequence.append(segment)
                free_capacity -= segment.length
            else:
                overflow.append(segment)
        yield sequence
        remaining = overflow


def _count_tokens(sequence: list[Segment]) -> int:
    return sum(segment.length for segment in sequence)


def _pack_partition(
    batches: Iterator[pa.RecordBatch],
    encoder: Broadcast[Encoder],
    capacity: int,
    max_slack: int,
) -> Iterator[pa.RecordBatch]:
    sequences = bin_pack_segments(
        _tokenize_and_split(batches, encoder.value, capacity, max_slack), capacity
    )
    next_id = TaskContext.get().partitionId() << 32
    while chunk := list(islice(sequences, max(1, _TOKENS_PER_BATCH // capacity))):
        yield _to_record_batch(
            chunk,
            next_id,
            capacity,
            encoder.value.vocabulary.pad_id.to_bytes(ID_BYTES, "little"),
        )
        next_id += len(chunk)


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, capacity: int, max_slack: int
) -> Iterator[Segment]:
    eos_bytes = encoder.vocabulary.end_id.to_bytes(ID_BYTES, "little")
    for chunk in iter_chunks(batches, _TEXT_BYTES_PER_BATCH):
        encoded = encoder(chunk["text"])
        # Arrow's allocator would otherwise retain the encoder's temporary buffers for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        ids = encoded.values.to_numpy().astype("<u4")
        offsets = encoded.offsets.to_pylist()
        for row, doc_id in enumerate(chunk["doc_id"].to_pylist()):
            doc_bytes = ids[offsets[row] : offsets[row + 1]].tobytes() + eos_bytes
            start, doc_tokens = 0, len(doc_bytes) // ID_BYTES
            for length in split_segment_lengths(doc_tokens, capacity, max_slack):
                yield Segment(
                    doc_id,
                    start,
                    length,
                    doc_tokens,
                    doc_bytes[start * ID_BYTES : (start + length) * ID_BYTES],
                )
                start += length


def _to_record_batch(
    sequences: list[list[Segment]], first_id: int, capacity: int, pad: bytes
) -> pa.RecordBatch:
    segment_counts = [len(seq) for seq in sequences]
    token_counts = [_count_tokens(seq) for seq in sequences]
    pad_lengths = [
        0 if num_tokens.bit_count() == 1 else capacity - num_tokens
        for num_tokens in token_counts
    ]
    ids = [
        b"".join(segment.ids for segment in seq) + pad * n
        for seq, n in zip(sequences, pad_lengths, strict=True)
    ]
    doc_ids, starts, lengths, doc_tokens, _ = zip(
        *(segment for seq in sequences for segment in seq), strict=True
    )
    offsets = sizes_to_offsets(lengths)[:-1] - np.repeat(
        sizes_to_offsets(token_counts)[:-1], segment_counts
    )
    fields = [
        pa.array(values, pa.int64())
        for values in (doc_ids, starts, lengths, doc_tokens, offsets)
    ]
    return pa.record_batch(
        {
            "sequence_id": first_id + np.arange(len(sequences)),
            "n_tokens": pa.array(token_counts, pa.int64()),
            "ids": pa.array(ids, pa.binary()),
            "pieces": to_list_array(
                segment_counts, pa.StructArray.from_arrays(fields, _SEGMENT_FIELDS)
            ),
        }
    )
